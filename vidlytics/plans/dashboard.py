"""The data behind each dashboard page, as DataFrames over the analysis table.

The dashboard loads the table with a missing upload hour read as hour 0, so
every slot and hour computation here does the same. Group keys that are NULL
are left out, as the dashboard's grouping drops them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions import WEEKDAYS, mean, total
from vidlytics.operators import best_per_group, top_k

CHANNEL = ["channel_id", "channel_name"]
ENGAGEMENT_BENCHMARK = 4.5


def _hour0() -> Column:
    return F.coalesce(F.col("upload_hour"), F.lit(0))


def _eng() -> Column:
    return F.col("engagement_rate")


def _views() -> Column:
    return F.col("view_count")


def _channel_order(metric: str) -> list[Column]:
    return [F.col(metric).desc_nulls_last(), F.col("channel_id").asc_nulls_first(),
            F.col("channel_name").asc_nulls_first()]


def overview_kpis(vc: DataFrame) -> DataFrame:
    """Videos, mean engagement, total views and the category with most videos (ties by name)."""
    counts = vc.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, [F.col("n").desc(), F.col("category").asc()], 1).select("category").scalar()
    return vc.agg(
        F.count(F.lit(1)).alias("total_videos"),
        mean(_eng()).alias("avg_engagement"),
        total(_views()).alias("total_views"),
    ).withColumn("top_category", top)


def category_counts(vc: DataFrame) -> DataFrame:
    return vc.groupBy("category").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("category").asc_nulls_first())


def category_engagement(vc: DataFrame) -> DataFrame:
    return vc.groupBy("category").agg(mean(_eng()).alias("avg_engagement")).orderBy(
        F.col("avg_engagement").desc_nulls_last(), F.col("category").asc_nulls_first())


def tier_distribution(vc: DataFrame) -> DataFrame:
    tiered = vc.filter(F.col("performance_tier").isNotNull())
    whole = tiered.select(F.count(F.lit(1))).scalar()
    g = tiered.groupBy("performance_tier").agg(F.count(F.lit(1)).alias("count"))
    return g.withColumn("pct", F.try_divide(F.col("count") * 100.0, whole.cast("double"))).orderBy(
        F.col("count").desc(), F.col("performance_tier"))


def overview_insights(vc: DataFrame, benchmark: float = ENGAGEMENT_BENCHMARK) -> DataFrame:
    """Best category by engagement, peak hour by views, and the platform mean against the benchmark."""
    cats = vc.filter(F.col("category").isNotNull()).groupBy("category").agg(mean(_eng()).alias("m"))
    best_cat = top_k(cats, [F.col("m").desc_nulls_last(), F.col("category").asc()], 1)
    hours = vc.groupBy(_hour0().alias("h")).agg(mean(_views()).alias("m"))
    best_hour = top_k(hours, [F.col("m").desc_nulls_last(), F.col("h").asc()], 1).select("h").scalar()
    overall = vc.select(mean(_eng())).scalar()
    return vc.sparkSession.range(1).select(
        best_cat.select("category").scalar().alias("best_category"),
        best_cat.select("m").scalar().alias("best_engagement"),
        best_hour.cast("int").alias("best_hour"),
        F.abs(overall - F.lit(benchmark)).alias("delta"),
        F.when(overall >= F.lit(benchmark), "above").otherwise("below").alias("direction"),
    )


def engagement_heatmap(vc: DataFrame) -> DataFrame:
    """Weekday x hour mean engagement, Monday first, always 7 rows and 24 hour columns."""
    days = vc.filter(F.col("upload_day").isin(WEEKDAYS))
    cells = [mean(F.when(_hour0() == h, _eng())).alias(f"h{h}") for h in range(24)]
    g = days.groupBy("upload_day").agg(*cells)
    spark = vc.sparkSession
    frame = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)], "day_order int, upload_day string")
    out = frame.join(g, "upload_day", "left").orderBy("day_order")
    return out.select("upload_day", *[f"h{h}" for h in range(24)])


def _slots(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return df.filter(F.col("upload_day").isNotNull()).groupBy(*extra, "upload_day", _hour0().alias("upload_hour")).agg(
        mean(_eng()).alias("avg_engagement"), F.count(F.lit(1)).alias("__n"))


def best_posting_slot(vc: DataFrame, min_videos: int = 1) -> DataFrame:
    s = _slots(vc).filter(F.col("__n") >= min_videos)
    return top_k(s, [F.col("avg_engagement").desc_nulls_last(), F.col("upload_day"), F.col("upload_hour")], 1).select(
        "upload_day", F.col("upload_hour").cast("int"), "avg_engagement")


def hourly_views(vc: DataFrame) -> DataFrame:
    g = vc.groupBy(_hour0().alias("upload_hour")).agg(mean(_views()).alias("avg_views"))
    peak = top_k(g, [F.col("avg_views").desc_nulls_last(), F.col("upload_hour").asc()], 1).select("upload_hour").scalar()
    return g.select(F.col("upload_hour").cast("int"), "avg_views",
                    F.coalesce(F.col("upload_hour") == peak, F.lit(False)).alias("is_peak")).orderBy("upload_hour")


def day_ranking(vc: DataFrame) -> DataFrame:
    """Weekdays numbered by mean engagement; the window runs over one row per day."""
    g = vc.filter(F.col("upload_day").isNotNull()).groupBy("upload_day").agg(
        mean(_eng()).alias("avg_engagement"), mean(_views()).alias("avg_views"))
    w = Window.orderBy(F.col("avg_engagement").desc_nulls_last(), F.col("upload_day").asc())
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "upload_day", "avg_engagement", "avg_views")


def _channel_stats(vc: DataFrame, category: str | None) -> DataFrame:
    df = vc if category is None else vc.filter(F.col("category") == category)
    return df.groupBy(*CHANNEL).agg(
        mean(_eng()).alias("avg_engagement"), total(_views()).alias("total_views"),
        F.count(F.lit(1)).alias("video_count"))


def channel_leaderboard(vc: DataFrame, category: str | None = None, k: int = 20) -> DataFrame:
    """The k channels with the best mean engagement, numbered 1..k (no minimum video count)."""
    top = top_k(_channel_stats(vc, category), _channel_order("avg_engagement"), k)
    w = Window.orderBy(*_channel_order("avg_engagement"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *CHANNEL, "avg_engagement", "total_views",
                      "video_count")


def top_channels_by_views(vc: DataFrame, category: str | None = None, k: int = 10) -> DataFrame:
    df = vc if category is None else vc.filter(F.col("category") == category)
    g = df.groupBy(*CHANNEL).agg(total(_views()).alias("total_views"))
    return top_k(g, _channel_order("total_views"), k)


def rising_stars(vc: DataFrame, category: str | None = None, pool: int = 20, min_videos: int = 3,
                 k: int = 5) -> DataFrame:
    """From the leaderboard's top ``pool`` only: channels with >= min_videos, best k."""
    board = channel_leaderboard(vc, category, pool).filter(F.col("video_count") >= min_videos)
    order = [F.col("avg_engagement").desc_nulls_last(), F.col("video_count").desc(),
             F.col("channel_id").asc_nulls_first(), F.col("channel_name").asc_nulls_first()]
    return top_k(board, order, k).select(*CHANNEL, "avg_engagement", "total_views", "video_count")


def video_explorer(vc: DataFrame, search: str | None = "boss|raid", categories: Sequence[str] = ("Gaming", "Tech"),
                   tiers: Sequence[str] = ("Viral", "High", "Medium"), hours: tuple[int, int] = (6, 22),
                   min_views: int = 1000, literal: bool = False) -> DataFrame:
    """Explorer filters: a case-insensitive title regex (or literal text), category and tier lists
    (empty means no filter), an inclusive hour range (NULL as 0) and minimum views; sorted by engagement."""
    df = vc
    if search:
        pattern = search
        if literal:
            pattern = "\\Q" + search.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        df = df.filter(F.col("title").rlike("(?iu)" + pattern))
    if categories:
        df = df.filter(F.col("category").isin(list(categories)))
    if tiers:
        df = df.filter(F.col("performance_tier").isin(list(tiers)))
    df = df.filter(_hour0().between(hours[0], hours[1]))
    df = df.filter(_views() >= min_views)
    return df.select("video_id", "title", "channel_name", "category", "view_count", "engagement_rate",
                     "performance_tier").orderBy(F.col("engagement_rate").desc_nulls_last(), "video_id")


def filter_domains(vc: DataFrame) -> DataFrame:
    """Distinct non-NULL categories with the table-wide largest view count (0 if none)."""
    mx = vc.select(F.coalesce(F.max(_views()), F.lit(0).cast("long"))).scalar()
    return vc.filter(F.col("category").isNotNull()).select("category").distinct().withColumn(
        "max_views", mx).orderBy("category")


def category_kpis(vc: DataFrame, category: str | None = None) -> DataFrame:
    df = vc.filter(F.col("category").isNotNull())
    if category is not None:
        df = df.filter(F.col("category") == category)
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("videos"), mean(_eng()).alias("avg_engagement"), mean(_views()).alias("avg_views"),
        F.try_divide(F.count_if(F.col("performance_tier") == "Viral") * 100.0, F.count(F.lit(1))).alias("viral_pct"),
    ).orderBy("category")


def category_top_videos(vc: DataFrame, category: str = "Gaming", k: int = 5) -> DataFrame:
    df = vc.filter(F.col("category") == category)
    return top_k(df, [_eng().desc_nulls_last(), F.col("video_id").asc()], k).select(
        "video_id", "title", "channel_name", "view_count", "engagement_rate", "performance_tier")


def category_best_slot(vc: DataFrame) -> DataFrame:
    """Per category, the slot with the highest mean engagement (ties by day, then hour)."""
    s = _slots(vc.filter(F.col("category").isNotNull()), ["category"])
    best = best_per_group(
        s, ["category"],
        [F.col("avg_engagement").isNull(), -F.col("avg_engagement"), F.col("upload_day"), F.col("upload_hour")],
        ["upload_day", "upload_hour", "avg_engagement"])
    return best.select("category", "upload_day", F.col("upload_hour").cast("int"), "avg_engagement").orderBy("category")


def dataset_status(vc: DataFrame) -> DataFrame:
    return vc.agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.count_distinct("category").alias("n_categories"),
        F.max("collected_at").alias("last_updated"),
    )


__all__ = [
    "best_posting_slot", "category_best_slot", "category_counts", "category_engagement", "category_kpis",
    "category_top_videos", "channel_leaderboard", "dataset_status", "day_ranking", "engagement_heatmap",
    "filter_domains", "hourly_views", "overview_insights", "overview_kpis", "rising_stars", "tier_distribution",
    "top_channels_by_views", "video_explorer",
]
