"""Cleaning: stored videos joined with their channels into the analysis table.

Order of steps: join, filter, fill tags, standardise categories, cap the
engagement rate at its 99th percentile, add tier and duration classes, then
zero-fill the remaining count and ratio NULLs. The plan reads its input twice,
once for the percentile (a single aggregate) and once to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.functions import duration_category, performance_tier, title_case
from vidlytics.operators import approx_quantile, quantiles_by_value
from vidlytics.schemas import CLEANED_COLUMNS, RATIO

CHANNEL_ATTRIBUTES = ["channel_name", "subscriber_count", "total_video_count", "total_channel_views", "country"]
MIN_DURATION_SECONDS = 30
CAP_QUANTILE = 0.99
NO_TAGS = "no_tags"
MISSING_CATEGORY = "None"
ZERO_FILLED = [
    "tag_count", "title_length", "title_word_count", "engagement_rate", "like_to_view_ratio",
    "comment_to_view_ratio", "subscriber_count", "total_video_count", "total_channel_views",
]


def join_videos_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Inner equi-join on channel_id, adding five channel attributes; the video's collected_at is kept.

    ``channels`` grows with the data, so no broadcast is forced: adaptive
    execution broadcasts it when its measured size is small and otherwise
    splits skewed channel keys of the sort-merge join.
    """
    ch = channels.select("channel_id", *CHANNEL_ATTRIBUTES)
    return videos.join(ch, "channel_id", "inner")


def valid_rows(df: DataFrame) -> Column:
    return (F.col("view_count") > 0) & (F.col("duration_seconds") >= MIN_DURATION_SECONDS)


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep views > 0 and duration >= 30 s; NULL fails both."""
    return df.filter(F.coalesce(valid_rows(df), F.lit(False)))


def fill_tags(df: DataFrame) -> DataFrame:
    """NULL tags become 'no_tags' and NULL tag counts 0; the empty string stays."""
    return df.withColumn("tags", F.coalesce("tags", F.lit(NO_TAGS))).withColumn(
        "tag_count", F.coalesce("tag_count", F.lit(0)))


def standardize_category(df: DataFrame) -> DataFrame:
    """Title-case each letter run of the category; NULL becomes the text 'None'."""
    return df.withColumn("category", title_case(F.coalesce(F.col("category"), F.lit(MISSING_CATEGORY))))


def engagement_p99(df: DataFrame, q: float = CAP_QUANTILE, approx: bool = False) -> Column:
    """The interpolated q-quantile of engagement_rate over ``df`` as a scalar subquery (NULL if none)."""
    if approx:
        return df.select(approx_quantile(F.col("engagement_rate"), q)).scalar()
    return quantiles_by_value(df, "engagement_rate", [q]).select(F.col("q")[0]).scalar()


def cap_value(p: Column, approx: bool = False) -> Column:
    """The cap as stored: the exact quantile has at most 6 decimals, so shed float noise there, then round half-up to 4."""
    if approx:
        return p.cast(RATIO)
    return F.round(p.cast("decimal(12,6)"), 4).cast(RATIO)


def cap_engagement(df: DataFrame, p: Column, approx: bool = False) -> DataFrame:
    """Rows above ``p`` get the cap; the others, NULLs included, keep their value. Adds ``is_capped``."""
    capped = F.col("engagement_rate") > p
    return df.withColumn("is_capped", F.coalesce(capped, F.lit(False))).withColumn(
        "engagement_rate", F.when(capped, cap_value(p, approx)).otherwise(F.col("engagement_rate")))


def add_classes(df: DataFrame) -> DataFrame:
    return df.withColumn("performance_tier", performance_tier(F.col("view_count"))).withColumn(
        "duration_category", duration_category(F.col("duration_seconds")))


def zero_fill(df: DataFrame) -> DataFrame:
    out = df
    for c in ZERO_FILLED:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)))
    return out


def _prepared(videos: DataFrame, channels: DataFrame) -> DataFrame:
    return standardize_category(fill_tags(filter_valid(join_videos_channels(videos, channels))))


def clean_videos(videos: DataFrame, channels: DataFrame, approx: bool = False) -> DataFrame:
    """The analysis table: one row per kept video, 26 columns in table order."""
    kept = _prepared(videos, channels)
    p = engagement_p99(kept, approx=approx)
    out = zero_fill(add_classes(cap_engagement(kept, p, approx)))
    return out.select(*CLEANED_COLUMNS)


def approx_engagement_cap(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Cleaning with an approximate 99th percentile cap: video_id, engagement_rate, is_capped.

    The cap is ``percentile_approx``, an actual value of the column whose rank
    is within n / accuracy of the exact one, computed with bounded memory.
    """
    kept = _prepared(videos, channels)
    p = engagement_p99(kept, approx=True)
    out = zero_fill(add_classes(cap_engagement(kept, p, approx=True)))
    return out.select("video_id", "engagement_rate", "is_capped")


def cleaning_report(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Audit counters of one cleaning, as one row."""
    joined = join_videos_channels(videos, channels)
    ok = F.coalesce(valid_rows(joined), F.lit(False))
    first = joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(ok).alias("rows_after_filters"),
        F.count_if(ok & F.col("tags").isNull()).alias("nulls_fixed_tags"),
        F.count_if(ok & F.col("tag_count").isNull()).alias("nulls_fixed_tag_count"),
    )
    p99 = engagement_p99(joined.filter(ok))
    outliers = joined.filter(ok).select(F.count_if(F.col("engagement_rate") > p99)).scalar()
    return first.select(
        "rows_before", "rows_after_filters", "nulls_fixed_tags", "nulls_fixed_tag_count", p99.alias("engagement_p99"),
        F.when(p99.isNull(), F.lit(0).cast("long")).otherwise(outliers).alias("outliers_capped"),
        F.col("rows_after_filters").alias("rows_after"),
    )


def coerce_types(vc: DataFrame) -> DataFrame:
    """The analysis table as the dashboard loads it: 14 numeric columns as numbers, hour NULL as 0, weekday as text."""
    numeric = ["engagement_rate", "view_count", "like_count", "comment_count", "duration_seconds", "subscriber_count",
               "upload_hour", "tag_count", "title_length", "title_word_count", "like_to_view_ratio",
               "comment_to_view_ratio", "total_channel_views", "total_video_count"]
    cols = [F.col("video_id")]
    for c in numeric:
        if c == "upload_hour":
            cols.append(F.coalesce(F.col(c).try_cast("int"), F.lit(0)).alias(c))
        else:
            cols.append(F.col(c).try_cast("double").alias(c))
    cols.append(F.coalesce(F.col("upload_day").cast("string"), F.lit("None")).alias("upload_day"))
    return vc.select(*cols)
