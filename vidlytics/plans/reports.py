"""The analyses over the analysis table (``vc``): the twenty reports and two more views.

Each is a function of the analysis DataFrame and keyword parameters. Group
keys keep NULL as a group of its own, as SQL does. Every aggregate is an
ordinary map-side-combined aggregate; windows run only over aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions import (
    DURATION_CLASSES,
    TIERS,
    mean,
    rounded_quotient,
    strip_ws,
    title_bucket_order,
    title_length_bucket,
    total,
)
from vidlytics.operators import (
    best_per_group,
    equal_count_buckets,
    join_on,
    join_small,
    rank_within_groups,
    top_k,
    top_k_per_group,
)
from vidlytics.schemas import RATIO


def _eng():
    return F.col("engagement_rate")


def _views():
    return F.col("view_count")


CHANNEL = ["channel_id", "channel_name"]


def top_videos_per_category(vc: DataFrame, k: int = 10) -> DataFrame:
    """The k highest engagement videos per category, ties by video_id."""
    out = top_k_per_group(vc, ["category"], [_eng().desc_nulls_last(), F.col("video_id").asc()], k)
    return out.select("category", "video_id", "title", "channel_name", "engagement_rate")


def category_averages(vc: DataFrame) -> DataFrame:
    return vc.groupBy("category").agg(
        mean(_eng()).alias("avg_engagement_rate"),
        mean(_views()).alias("avg_view_count"),
        mean(F.col("like_to_view_ratio")).alias("avg_like_to_view_ratio"),
    ).orderBy(F.col("avg_engagement_rate").desc_nulls_last(), F.col("category").asc_nulls_first())


def best_upload_hours(vc: DataFrame) -> DataFrame:
    return vc.groupBy("upload_hour").agg(mean(_views()).alias("avg_view_count")).orderBy(
        F.col("avg_view_count").desc_nulls_last(), F.col("upload_hour").asc_nulls_first())


def best_upload_days(vc: DataFrame) -> DataFrame:
    return vc.groupBy("upload_day").agg(mean(_eng()).alias("avg_engagement_rate")).orderBy(
        F.col("avg_engagement_rate").desc_nulls_last(), F.col("upload_day").asc_nulls_first())


def tier_counts_by_category(vc: DataFrame) -> DataFrame:
    tier = F.col("performance_tier")
    return vc.groupBy("category").agg(
        F.count_if(tier == "Viral").alias("viral_videos"),
        F.count_if(tier == "High").alias("high_videos"),
        F.count_if(tier == "Medium").alias("medium_videos"),
        F.count_if(tier == "Low").alias("low_videos"),
        F.count(F.lit(1)).alias("total_videos"),
    ).orderBy(F.col("total_videos").desc(), F.col("category").asc_nulls_first())


def _channel_order(metric: str, descending: bool = True, nulls_first: bool = False) -> list:
    m = F.col(metric)
    if descending:
        first = m.desc_nulls_first() if nulls_first else m.desc_nulls_last()
    else:
        first = m.asc_nulls_first() if nulls_first else m.asc_nulls_last()
    return [first, F.col("channel_id").asc_nulls_first(), F.col("channel_name").asc_nulls_first()]


def top_channels_by_engagement(vc: DataFrame, k: int = 10, min_videos: int = 5) -> DataFrame:
    g = vc.groupBy(*CHANNEL).agg(mean(_eng()).alias("avg_engagement_rate"), F.count(F.lit(1)).alias("video_count"))
    return top_k(g.filter(F.col("video_count") >= min_videos), _channel_order("avg_engagement_rate"), k)


def weekly_growth(vc: DataFrame) -> DataFrame:
    """Views per category and ISO week (Monday start) against the category's previous week with videos."""
    wk = vc.filter(F.col("published_at").isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("published_at"))))
    g = wk.groupBy("category", "week_start").agg(F.sum(_views()).alias("weekly_views"))
    w = Window.partitionBy("category").orderBy("week_start")
    g = g.withColumn("previous_week_views", F.lag("weekly_views").over(w))
    growth = F.col("weekly_views") - F.col("previous_week_views")
    return g.select(
        "category", "week_start", "weekly_views", "previous_week_views",
        growth.alias("week_over_week_growth_views"),
        rounded_quotient(growth, F.col("previous_week_views"), 2, times=100).alias("week_over_week_growth_pct"),
    )


def channel_rank_in_category(vc: DataFrame) -> DataFrame:
    """Channels ranked by total views within each category; ties share a rank and leave a gap.

    The ranking runs over channel aggregates and splits a large category across
    tasks (``rank_within_groups``).
    """
    g = vc.groupBy("category", *CHANNEL).agg(F.sum(_views()).alias("total_views"))
    return rank_within_groups(g, ["category"], [F.col("total_views").desc_nulls_last()], method="rank",
                              rank_col="views_rank")


def running_video_total(vc: DataFrame) -> DataFrame:
    """Videos per publish date and their running total. The window runs over one row per date."""
    d = vc.filter(F.col("published_at").isNotNull()).groupBy(
        F.to_date("published_at").alias("published_date")).agg(F.count(F.lit(1)).alias("videos_per_day"))
    w = Window.orderBy("published_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumn("running_total_videos", F.sum("videos_per_day").over(w)).orderBy("published_date")


def above_category_average(vc: DataFrame) -> DataFrame:
    """Videos strictly above their category's exact mean engagement (compared as eng * n > sum)."""
    stats = vc.groupBy("category").agg(F.sum(_eng()).alias("__s"), F.count(_eng()).alias("__n"))
    j = join_small(vc, stats, ["category"])
    return j.filter(_eng() * F.col("__n") > F.col("__s")).select(
        "category", "video_id", "title", "channel_name", "engagement_rate")


def channels_above_category(vc: DataFrame) -> DataFrame:
    """Channels whose mean views beat the unweighted mean of channel means in their category.

    Channel means are fixed-scale decimals, so their sum is exact and the
    result does not depend on partitioning.
    """
    ch = vc.groupBy("category", *CHANNEL).agg(
        F.try_divide(F.sum(_views()).cast("decimal(30,0)"), F.count(_views())).alias("__m"))
    cat = ch.groupBy("category").agg(F.sum("__m").alias("__s"), F.count("__m").alias("__k"))
    j = join_small(ch, cat, ["category"], null_safe=True)
    # m > s / k, compared exactly as m * k > s on the fixed-scale channel means.
    return j.filter(F.col("__m") * F.col("__k") > F.col("__s")).select(
        "category", *CHANNEL, F.col("__m").cast("double").alias("avg_channel_views"),
        F.try_divide(F.col("__s").cast("double"), F.col("__k")).alias("avg_category_views"))


def tag_pieces(vc: DataFrame) -> DataFrame:
    """One row per non-blank comma-separated tag occurrence, trimmed, with its lower-case form."""
    pieces = vc.select(F.explode(F.split(F.col("tags"), ",", -1)).alias("piece"))
    pieces = pieces.select(strip_ws(F.col("piece")).alias("piece")).filter(F.col("piece") != "")
    return pieces.select(F.lower("piece").alias("tag"))


def top_tags(vc: DataFrame, k: int = 5, exclude_no_tags: bool = False) -> DataFrame:
    t = tag_pieces(vc)
    if exclude_no_tags:
        t = t.filter(F.col("tag") != "no_tags")
    g = t.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_usage_count"))
    return top_k(g, [F.col("tag_usage_count").desc(), F.col("tag").asc()], k)


def distinct_tags() -> Column:
    """A video's distinct tags: trimmed, in lower case, without empty ones."""
    pieces = F.filter(F.transform(F.split("tags", ",", -1), strip_ws), lambda piece: piece != "")
    return F.array_distinct(F.transform(pieces, F.lower))


def tag_performance(vc: DataFrame) -> DataFrame:
    """Mean engagement and views of each category's videos with a tag, and how they compare with the whole category.

    A tag counts once per video, whatever its case. A lift of 1 is usual for the category.
    """
    means = [F.count(F.lit(1)).alias("videos"), mean(F.col("engagement_rate")).alias("avg_engagement_rate"),
             mean(F.col("view_count")).alias("avg_views")]
    tagged = vc.select("category", "engagement_rate", "view_count", F.explode(distinct_tags()).alias("tag"))
    usual = vc.groupBy("category").agg(*means[1:]).withColumnsRenamed({"avg_engagement_rate": "__engagement", "avg_views": "__views"})
    out = join_small(tagged.groupBy("category", "tag").agg(*means), usual, ["category"], "left", null_safe=True)
    return out.select("category", "tag", "videos", "avg_engagement_rate", "avg_views",
                      F.try_divide("avg_engagement_rate", "__engagement").alias("engagement_lift"),
                      F.try_divide("avg_views", "__views").alias("views_lift"))


def engagement_deciles(vc: DataFrame, n: int = 10) -> DataFrame:
    b = equal_count_buckets(vc, "engagement_rate", n)
    return b.select(
        F.col("bucket").alias("engagement_bucket"),
        F.col("min_value").cast(RATIO).alias("bucket_min_engagement"),
        F.col("max_value").cast(RATIO).alias("bucket_max_engagement"),
        F.col("count").alias("video_count"),
    ).orderBy("engagement_bucket")


def title_length_buckets(vc: DataFrame) -> DataFrame:
    g = vc.groupBy(title_length_bucket(F.col("title_length")).alias("title_length_bucket")).agg(
        mean(_views()).alias("avg_views"), F.count(F.lit(1)).alias("video_count"))
    return g.orderBy(title_bucket_order(F.col("title_length_bucket")))


def consistent_channels(vc: DataFrame, k: int = 10, min_videos: int = 5) -> DataFrame:
    g = vc.groupBy(*CHANNEL).agg(
        F.stddev_pop(_views().cast("double")).alias("stddev_view_count"), F.count(F.lit(1)).alias("video_count"))
    return top_k(g.filter(F.col("video_count") >= min_videos),
                 _channel_order("stddev_view_count", descending=False, nulls_first=True), k)


def category_view_share(vc: DataFrame) -> DataFrame:
    """Each category's views and its share of all views, half-up at 2 places."""
    whole = vc.select(F.sum(_views())).scalar()
    g = vc.groupBy("category").agg(F.sum(_views()).alias("category_views"))
    return g.withColumn("pct_of_total_views", rounded_quotient(F.col("category_views"), whole, 2, times=100)).orderBy(
        F.col("category_views").desc_nulls_last(), F.col("category").asc_nulls_first())


def recent_vs_older(vc: DataFrame, as_of: dt.datetime = dt.datetime(2026, 7, 1), days: int = 30) -> DataFrame:
    """'Last 30 days' (from as_of minus days on, future included) against 'Older' (NULL time included)."""
    start = F.lit((as_of - dt.timedelta(days=days)).isoformat(" ")).cast("timestamp_ntz")  # text has no machine's zone
    grp = F.when(F.col("published_at") >= start, "Last 30 days").otherwise("Older")
    return vc.groupBy(grp.alias("period_group")).agg(
        F.count(F.lit(1)).alias("video_count"), mean(_eng()).alias("avg_engagement_rate"), mean(_views()).alias("avg_views"))


def duration_performance(vc: DataFrame) -> DataFrame:
    return vc.groupBy("duration_category").agg(
        F.count(F.lit(1)).alias("video_count"), mean(_views()).alias("avg_views"),
        mean(_eng()).alias("avg_engagement_rate")).orderBy(F.col("avg_views").desc_nulls_last())


def engagement_by_duration_and_tier(vc: DataFrame) -> DataFrame:
    """Videos, mean engagement and mean views per (duration class, performance tier) pair that occurs.

    A two-way view of the two classes the cleaning adds, in class order
    (Short to Long, Viral to Low).
    """
    g = vc.groupBy("duration_category", "performance_tier").agg(
        F.count(F.lit(1)).alias("video_count"), mean(_eng()).alias("avg_engagement_rate"),
        mean(_views()).alias("avg_views"))
    order = [F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(col))
             for col, classes in (("duration_category", DURATION_CLASSES), ("performance_tier", TIERS))]
    return g.orderBy(*order, "duration_category", "performance_tier")


def weekly_channel_rank(vc: DataFrame) -> DataFrame:
    """Each channel's rank within its category per ISO week (Monday start) of publishing.

    Weekly views are the channel's views of videos of that category published
    in that week; ties share a rank and leave a gap. The ranking runs over
    (category, week, channel) aggregates with ``rank_within_groups``, so a
    category-week holding most channels is still ranked by many tasks.
    """
    wk = vc.filter(F.col("published_at").isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("published_at"))))
    g = wk.groupBy("category", "week_start", *CHANNEL).agg(F.sum(_views()).alias("weekly_views"))
    return rank_within_groups(g, ["category", "week_start"], [F.col("weekly_views").desc_nulls_last()],
                              method="rank", rank_col="views_rank")


def top_quintile_channels(vc: DataFrame, frac: Decimal = Decimal("0.2")) -> DataFrame:
    """The best ceil(frac * channels) channels of each category by mean engagement.

    Positions come from ``rank_within_groups`` over channel aggregates, so a
    category holding most channels is still ranked by many tasks.
    """
    g = vc.groupBy("category", *CHANNEL).agg(
        mean(_views()).alias("avg_views"), mean(_eng()).alias("avg_engagement_rate"),
        F.count(F.lit(1)).alias("video_count"), F.sum(_views()).alias("total_views"))
    ranked = rank_within_groups(g, ["category"], _channel_order("avg_engagement_rate"), rank_col="rn",
                                total_col="__n")
    keep = F.col("rn") <= F.ceil(F.lit(frac) * F.col("__n"))
    return ranked.filter(keep).select("category", *CHANNEL, "avg_views", "avg_engagement_rate", "video_count",
                                      "total_views", "rn")


def category_scorecard(vc: DataFrame) -> DataFrame:
    """Per category: size, means, the channel with most total views and the hour with the best mean views.

    Arg-max picks are min-of-struct aggregates, so no category is gathered
    into a single task.
    """
    base = vc.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_videos"), mean(_views()).alias("avg_views"),
        mean(_eng()).alias("avg_engagement_rate"))
    ch = vc.groupBy("category", *CHANNEL).agg(F.sum(_views()).alias("__v"))
    top_ch = best_per_group(
        ch, ["category"],
        [F.col("__v").isNull(), -F.col("__v"), F.col("channel_id"), F.col("channel_name")],
        ["channel_name"]).withColumnRenamed("channel_name", "top_channel_name")
    hr = vc.groupBy("category", "upload_hour").agg(mean(_views()).alias("__m"))
    best_hr = best_per_group(
        hr, ["category"],
        [F.col("__m").isNull(), -F.col("__m"), F.col("upload_hour").isNotNull(), F.col("upload_hour")],
        ["upload_hour"]).withColumnRenamed("upload_hour", "best_upload_hour")
    out = join_on(join_on(base, top_ch, ["category"], "left"), best_hr, ["category"], "left")
    return out.select("category", "total_videos", "avg_views", "avg_engagement_rate", "top_channel_name",
                      "best_upload_hour").orderBy(F.col("total_videos").desc(), F.col("category").asc_nulls_first())
