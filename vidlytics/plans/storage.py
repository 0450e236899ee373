"""Keyed upserts of the stored tables and their constraint checks.

Plain Parquet enforces no keys, so the constraints a database would enforce
(unique non-NULL keys, the channel foreign key, column length limits) are
counted here instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlytics.operators import latest_per_key, upsert
from vidlytics.schemas import CHANNEL_COLUMNS, CLEANED_COLUMNS, RATIO, VIDEO_COLUMNS

RATIO_COLUMNS = ["engagement_rate", "like_to_view_ratio", "comment_to_view_ratio"]

# Length limits (in characters) of the stored string columns.
LENGTH_LIMITS = [
    ("channels", "channel_id", 50),
    ("channels", "channel_name", 255),
    ("channels", "country", 100),
    ("videos", "video_id", 50),
    ("videos", "title", 500),
    ("videos", "channel_id", 50),
    ("videos", "category", 50),
    ("videos", "upload_day", 20),
]


def upsert_channels(channels: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows replace stored channels by channel_id (largest seq wins within the batch)."""
    rows = latest_per_key(batch, ["channel_id"], [F.col("seq")], CHANNEL_COLUMNS)
    return upsert(channels, rows, ["channel_id"], CHANNEL_COLUMNS)


def conform_video_batch(batch: DataFrame) -> DataFrame:
    """Batch rows in the stored videos layout: ratios as decimal(10,4), seq kept for ordering."""
    cols = [F.col(c).cast(RATIO).alias(c) if c in RATIO_COLUMNS else F.col(c) for c in VIDEO_COLUMNS]
    return batch.select(*cols, "seq")


def upsert_videos(videos: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows replace stored videos by video_id, category and channel included (largest seq wins)."""
    rows = latest_per_key(conform_video_batch(batch), ["video_id"], [F.col("seq")], VIDEO_COLUMNS)
    return upsert(videos, rows, ["video_id"], VIDEO_COLUMNS)


def upsert_cleaned(videos_cleaned: DataFrame, cleaned: DataFrame) -> DataFrame:
    """A fresh cleaning result replaces analysis rows by video_id; nothing is ever deleted."""
    return upsert(videos_cleaned, cleaned.select(*CLEANED_COLUMNS), ["video_id"], CLEANED_COLUMNS)


def conform(batch: DataFrame, schema: StructType, *extra: str) -> DataFrame:
    """The columns of ``schema`` in its order and types, then ``extra`` as they are; others are dropped."""
    return batch.select(*[batch[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], *extra)


def reconcile_cleaned(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Videos whose stored analysis row is not what a fresh cleaning gives.

    ``obsolete`` rows are only stored, ``missing`` ones only fresh; for ``changed``
    ones the differing columns are listed. NULL equals NULL.
    """
    sides = stored.select("video_id", F.struct(*CLEANED_COLUMNS).alias("old")), fresh.select("video_id", F.struct(*CLEANED_COLUMNS).alias("new"))
    both = sides[0].join(sides[1], "video_id", "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in CLEANED_COLUMNS if c != "video_id"]))
    status = F.when(F.col("new").isNull(), "obsolete").when(F.col("old").isNull(), "missing").when(F.size(changed) > 0, "changed")
    columns = F.when(status == "changed", changed).otherwise(F.array().cast("array<string>"))
    return both.select("video_id", status.alias("status"), columns.alias("changed_columns")).filter(F.col("status").isNotNull())


def _duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    g = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return g.filter(F.col("n") > 1).select(F.coalesce(F.sum("n"), F.lit(0)).cast("long"))


def integrity_check(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Fourteen rules with their violation counts, zero included."""
    tables = {"channels": channels, "videos": videos}
    rules = [
        ("channels_null_key", channels.select(F.count_if(F.col("channel_id").isNull()))),
        ("channels_duplicate_key", _duplicate_rows(channels, "channel_id")),
        ("videos_null_key", videos.select(F.count_if(F.col("video_id").isNull()))),
        ("videos_duplicate_key", _duplicate_rows(videos, "video_id")),
        ("videos_null_channel", videos.select(F.count_if(F.col("channel_id").isNull()))),
        ("videos_orphan_channel",
         videos.filter(F.col("channel_id").isNotNull()).join(channels.select("channel_id"), "channel_id",
                                                             "left_anti").select(F.count(F.lit(1)))),
    ]
    for table, col, limit in LENGTH_LIMITS:
        rules.append((f"too_long:{table}.{col}", tables[table].select(F.count_if(F.length(col) > limit))))
    pairs = [F.struct(F.lit(name).alias("rule"), df.scalar().cast("long").alias("violations")) for name, df in rules]
    return channels.sparkSession.range(1).select(F.inline(F.array(*pairs)))
