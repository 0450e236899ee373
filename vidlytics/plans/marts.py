"""Summary marts and BI measures over the analysis table, and the BI export.

The four marts are grouped aggregates; shares of a whole use a scalar
subquery for the table total (one extra aggregate, no join). The star join
relates every video to the four marts with plain equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlytics.functions import mean, pct, total
from vidlytics.operators import join_small, top_k
from vidlytics.schemas import VIDEOS_CLEANED
from vidlytics.sources.tables import written
from vidlytics.sources.csv import read_csv_typed, write_csv

CHANNEL_KEYS = ["channel_id", "channel_name", "subscriber_count", "total_video_count", "total_channel_views", "country"]


def _eng():
    return F.col("engagement_rate")


def _views():
    return F.col("view_count")


def channels_summary(vc: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Views and engagement per channel with its attributes; rows with a NULL attribute are left out."""
    df = vc
    if not keep_null_keys:
        cond = None
        for k in CHANNEL_KEYS:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.filter(cond)
    return df.groupBy(*CHANNEL_KEYS).agg(
        total(_views()).alias("total_views"), mean(_views()).alias("avg_views"),
        mean(_eng()).alias("avg_engagement_rate"), F.count(F.lit(1)).alias("videos_count"),
    ).orderBy(F.col("avg_engagement_rate").desc_nulls_last(), "channel_id")


def category_summary(vc: DataFrame) -> DataFrame:
    """Category KPIs with the unrounded share of all views (0 when the table has no views)."""
    whole = vc.select(total(_views())).scalar()
    g = vc.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("total_videos"), total(_views()).alias("total_views"),
        mean(_views()).alias("avg_views"), mean(_eng()).alias("avg_engagement_rate"),
        F.count_if(F.col("performance_tier") == "Viral").alias("viral_videos"))
    share = F.when(whole == 0, F.lit(0.0)).otherwise(F.col("total_views") * 100.0 / whole.cast("double"))
    return g.withColumn("pct_of_total_views", share).orderBy(F.col("total_views").desc(), "category")


def timing_analysis(vc: DataFrame) -> DataFrame:
    """Observed (weekday, hour) slots; weekdays sort alphabetically."""
    df = vc.filter(F.col("upload_day").isNotNull() & F.col("upload_hour").isNotNull())
    return df.groupBy("upload_day", "upload_hour").agg(
        F.count(F.lit(1)).alias("videos_count"), mean(_eng()).alias("avg_engagement_rate"),
        mean(_views()).alias("avg_views")).orderBy("upload_day", "upload_hour")


def performance_tiers(vc: DataFrame) -> DataFrame:
    """Tier counts per category in long form with each tier's share of its category.

    The category total is a window sum over the aggregated pairs (at most four
    rows per category), not over video rows.
    """
    df = vc.filter(F.col("category").isNotNull() & F.col("performance_tier").isNotNull())
    g = df.groupBy("category", "performance_tier").agg(F.count(F.lit(1)).alias("videos_count"))
    g = g.withColumn("category_total_videos", F.sum("videos_count").over(Window.partitionBy("category")))
    return g.withColumn("pct_of_category", F.col("videos_count") * 100.0 / F.col("category_total_videos")).orderBy(
        "category", "performance_tier")


def measure_avg_engagement(vc: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return vc.groupBy(*by).agg(mean(_eng()).alias("avg_engagement_rate"))


def measure_viral_pct(vc: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """100 * viral rows / rows: 0 with no viral rows, NULL on empty input."""
    return vc.groupBy(*by).agg(F.try_divide(F.count_if(F.col("performance_tier") == "Viral") * 100.0,
                                            F.count(F.lit(1))).alias("viral_pct"))


def measure_top_category(vc: DataFrame) -> DataFrame:
    """The category with the most total views; among ties the greatest name wins."""
    s = category_summary(vc)
    return top_k(s, [F.col("total_views").desc(), F.col("category").desc()], 1).select("category", "total_views")


def measure_mom_growth(vc: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Views of the latest publish month against the calendar month before, in percent.

    With ``by``, each group has its own latest month. The rows are summed per
    group and month first, so what is gathered per group is one number a month.
    """
    month = F.trunc(F.to_date("published_at"), "month")
    monthly = vc.filter(F.col("published_at").isNotNull()).groupBy(*by, month.alias("month")).agg(F.sum(_views()).alias("views"))
    g = monthly.groupBy(*by).agg(F.max("month").alias("month_start"), F.map_from_entries(F.collect_list(F.struct("month", "views"))).alias("views"))
    g = g.filter(F.col("month_start").isNotNull()).select(
        *by, "month_start", F.try_element_at("views", F.col("month_start")).alias("current_views"),
        F.try_element_at("views", F.add_months("month_start", -1)).alias("previous_views"))
    growth = pct(F.col("current_views") - F.col("previous_views"), F.col("previous_views"))
    return g.withColumn("mom_growth_pct", growth)


def star_join(vc: DataFrame) -> DataFrame:
    """Every analysis row with its channel, category, tier and slot figures from the four marts."""
    ch = channels_summary(vc).select(*CHANNEL_KEYS, F.col("avg_engagement_rate").alias("channel_avg_engagement_rate"),
                                     F.col("videos_count").alias("channel_videos_count"))
    cat = category_summary(vc).select("category", F.col("pct_of_total_views").alias("category_pct_of_total_views"))
    tier = performance_tiers(vc).select("category", "performance_tier",
                                        F.col("pct_of_category").alias("tier_pct_of_category"))
    slot = timing_analysis(vc).select("upload_day", "upload_hour",
                                      F.col("avg_engagement_rate").alias("slot_avg_engagement_rate"))
    base = vc.select("video_id", *CHANNEL_KEYS, "category", "performance_tier", "upload_day", "upload_hour")
    # The channel mart grows with the data and is a shuffle join. It is written first:
    # Spark splits a channel with many videos only where the join alone needs the
    # rows dealt by key, not an aggregate beside it. The other
    # three are bounded by categories, tiers and slots and are broadcast.
    out = base.join(written(ch, "channel-mart"), CHANNEL_KEYS, "left")
    out = join_small(out, cat, ["category"], "left")
    out = join_small(out, tier, ["category", "performance_tier"], "left")
    out = join_small(out, slot, ["upload_day", "upload_hour"], "left")
    return out.select("video_id", "channel_avg_engagement_rate", "channel_videos_count",
                      "category_pct_of_total_views", "tier_pct_of_category", "slot_avg_engagement_rate")


MART_BUILDERS = {
    "channels_summary": channels_summary,
    "category_summary": category_summary,
    "timing_analysis": timing_analysis,
    "performance_tiers": performance_tiers,
}

# Marts whose size is bounded by the number of categories, tiers and posting
# slots; they are exported as one CSV file each. The channel mart grows with
# the data and is written in parallel parts.
SINGLE_FILE_MARTS = frozenset({"category_summary", "timing_analysis", "performance_tiers"})


def bi_export(spark: SparkSession, vc: DataFrame, folder: str) -> DataFrame:
    """Write the analysis table and the four marts as CSV sets under ``folder``, replacing earlier ones.

    Returns one row per set with the number of data rows read back from it.
    """
    sets = {"videos_cleaned": vc.select(*VIDEOS_CLEANED.fieldNames())}
    for name, build in MART_BUILDERS.items():
        sets[name] = build(vc)
    counts = []
    for name, df in sets.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(df, path, single_file=name in SINGLE_FILE_MARTS)
        back = read_csv_typed(spark, path, df.schema)
        counts.append(back.select(F.lit(name).alias("export_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
