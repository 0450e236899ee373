"""Forecasts of a video's views from what is known before it is published.

The regression is on ln(1 + views). What matters most is how long a video has been
online when its views are counted, then what its channel usually gets. A fitted
forecast is a folder: the regression, the channels' levels, and one row of constants.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.operators import join_small

#: A channel's level counts as if it had this many more videos with the usual views.
PRIOR_VIDEOS = 20
_CLASSES = ["category", "upload_day", "upload_hour"]
_NUMBERS = ["log_days_online", "channel_level", "log_subscribers", "log_seconds", "title_length", "tag_count"]
_KNOWN = [*_CLASSES, "channel_id", "published_at", "subscriber_count", "duration_seconds", "title", "tags"]


def _features(videos: DataFrame, channels: DataFrame, constants: dict, is_training: bool) -> DataFrame:
    """Add the regression's inputs; nothing but ``_KNOWN`` columns is read, unless ``is_training``.

    A training row doesn't count towards its own channel's level.
    """
    rows = join_small(videos, channels, ["channel_id"], "left")
    own, one = (F.col("log_views"), 1) if is_training else (F.lit(0.0), 0)
    n, total = F.coalesce("channel_videos", F.lit(one)), F.coalesce("channel_total", own)
    days = F.timestamp_diff("SECOND", F.col("published_at"), F.lit(constants["counted_at"]).cast("timestamp_ntz")) / 86_400.0
    numbers = {
        "log_days_online": F.log1p(F.greatest(days, F.lit(0.0))),
        "channel_level": (total - own + PRIOR_VIDEOS * constants["usual"]) / (n - one + PRIOR_VIDEOS),
        "log_subscribers": F.log1p(F.greatest(F.coalesce("subscriber_count", F.lit(0)), F.lit(0)).cast("double")),
        "log_seconds": F.log1p(F.greatest(F.coalesce("duration_seconds", F.lit(0)), F.lit(0)).cast("double")),
        "title_length": F.length(F.coalesce("title", F.lit(""))).cast("double"),
        "tag_count": F.size(F.split(F.coalesce("tags", F.lit("")), ",")).cast("double"),
    }
    classes = {f"{name}_class": F.coalesce(F.col(name).cast("string"), F.lit("missing")) for name in _CLASSES}
    return rows.withColumns(numbers | classes)


def fit_view_forecast(videos: DataFrame, path: str) -> None:
    """Learn from ``videos``, at least one with a publish time and views, and save the forecast in the new folder ``path``."""
    rows = videos.where("published_at IS NOT NULL AND view_count >= 0").select(
        *_KNOWN, "collected_at", F.log1p(F.col("view_count").cast("double")).alias("log_views"))
    constants = rows.agg(F.coalesce(F.max("collected_at"), F.max("published_at")).alias("counted_at"),
                         F.avg("log_views").alias("usual"), F.max("log_views").alias("most"))
    constants.write.parquet(f"{path}/constants")
    rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("channel_videos"), F.sum("log_views").alias("channel_total")).write.parquet(f"{path}/channels")
    channels, known = _saved(rows, path)
    indexed = [f"{name}_index" for name in _CLASSES]
    vectors = [f"{name}_vector" for name in _CLASSES]
    stages = [
        StringIndexer(inputCols=[f"{name}_class" for name in _CLASSES], outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=vectors),
        VectorAssembler(inputCols=[*_NUMBERS, *vectors], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="log_views", predictionCol="log_forecast", regParam=0.01, solver="normal"),
    ]
    Pipeline(stages=stages).fit(_features(rows, channels, known, is_training=True)).save(f"{path}/regression")


def _saved(videos: DataFrame, path: str) -> tuple[DataFrame, dict]:
    read = videos.sparkSession.read.parquet
    return read(f"{path}/channels"), read(f"{path}/constants").first().asDict()


def forecast_views(videos: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_views`` to every row of ``videos`` that has a publish time, by the forecast saved in ``path``.

    A forecast is never negative and never above the most views it was learned from. Missing values count as a class of
    their own or as 0, and unknown channels as usual ones.
    """
    channels, constants = _saved(videos, path)
    dated = videos.where("published_at IS NOT NULL")
    own = [c for c in dated.columns if c not in _KNOWN]
    rows = dated.select(*_KNOWN, F.struct(*[F.col(c) for c in own], F.lit(0).alias("__none")).alias("__own"))
    found = PipelineModel.load(f"{path}/regression").transform(_features(rows, channels, constants, is_training=False))
    log_views = F.least(F.greatest(F.nanvl("log_forecast", F.lit(constants["usual"])), F.lit(0.0)), F.lit(constants["most"]))
    return found.select(*[F.col(f"__own.{c}") if c in own else F.col(c) for c in videos.columns], F.expm1(log_views).alias("predicted_views"))
