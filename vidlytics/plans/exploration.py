"""Exploratory statistics: the tables behind the notebook's charts and findings.

Distribution statistics (min, max, count, deviation, quartiles) are computed
in one aggregate and fetched as a single row; the histograms and densities
are then one more aggregate each. A density is a partial aggregate by grid
point, so only one partial sum per grid point and task is shuffled. The
engagement density first counts each distinct value (a bounded set for a
4-place ratio) and weights its kernel by the count; the view densities of the
violin plot, whose values are nearly all distinct, meet the grid row by row
inside each task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.functions import WEEKDAYS, corr, mean, total, weekday_order
from vidlytics.operators import (
    approx_quantile,
    approx_quantiles,
    equal_width_bin,
    exact_quantiles_by_rank,
    quantiles_by_value,
    gaussian_kernel_sum,
    join_on,
    join_small,
    kde_scale,
    top_k,
)
from vidlytics.plans.dashboard import best_posting_slot

CHANNEL = ["channel_id", "channel_name"]
KDE_POINTS = 200
VIOLIN_POINTS = 100
LOG_BINS = 30
CORRELATION_MEASURES = ["view_count", "like_count", "comment_count", "duration_seconds", "title_length", "tag_count",
                        "engagement_rate", "subscriber_count"]
STRONG_CORRELATION = 0.5

_HIST_SCHEMA = "bin int, lo double, hi double, count bigint"


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())


def _bins_frame(df_stats: DataFrame, bins: int, lo: float, hi: float) -> DataFrame:
    width = (hi - lo) / bins
    return df_stats.sparkSession.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("id") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(width)).alias("hi"),
    )


def _histogram(values: DataFrame, bins: int, lo: float, hi: float) -> DataFrame:
    counts = values.groupBy(equal_width_bin(F.col("x"), F.lit(lo), F.lit(hi), F.lit(bins)).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    frame = _bins_frame(values, bins, lo, hi)
    return frame.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("count", F.lit(0).cast("long")).alias("count")).orderBy("bin")


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bins of the smaller of the Sturges and Freedman-Diaconis widths (Sturges alone when IQR is 0)."""
    if n == 0 or hi == lo:
        return 1
    sturges = (hi - lo) / (math.log2(n) + 1.0)
    iqr = q3 - q1
    width = sturges if iqr == 0 else min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0))
    return max(1, math.ceil((hi - lo) / width))


def engagement_histogram(vc: DataFrame, col: str = "engagement_rate") -> DataFrame:
    """Equal-width histogram with an automatic bin count; empty bins included."""
    values = _values(vc, col)
    st = values.agg(F.count("x").alias("n"), F.min("x").alias("a"), F.max("x").alias("b")).first()
    if st["n"] == 0:
        return vc.sparkSession.createDataFrame([], _HIST_SCHEMA)
    bins = auto_bin_count(st["n"], st["a"], st["b"], *quantiles_by_value(values, "x", [0.25, 0.75]).first()["q"])
    return _histogram(values, bins, st["a"], st["b"])


def views_log_histogram(vc: DataFrame, col: str = "view_count", bins: int = LOG_BINS) -> DataFrame:
    """Histogram of log10(views > 0) with ``bins`` equal bins; lo and hi in log10 units."""
    values = vc.filter(F.col(col) > 0).select(F.log10(F.col(col).cast("double")).alias("x"))
    st = values.agg(F.count("x").alias("n"), F.min("x").alias("a"), F.max("x").alias("b")).first()
    if st["n"] == 0:
        return vc.sparkSession.createDataFrame([], _HIST_SCHEMA)
    return _histogram(values, bins, st["a"], st["b"])


def _kde(values: DataFrame, points: int, a: float, b: float, h: float, n: int) -> DataFrame:
    """Density on the grid. Each distinct value is counted first (4-place ratios
    have a bounded number of them) and meets the grid once, weighted by its count."""
    step = (b - a) / (points - 1)
    counts = values.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    grid = counts.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "x", "w")
    g = F.lit(a) + F.col("point") * F.lit(step)
    sums = grid.groupBy("point").agg(gaussian_kernel_sum(F.col("x"), g, F.lit(h), F.col("w")).alias("s"))
    return sums.select(
        F.col("point").cast("int"), (F.lit(a) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("s") * kde_scale(F.lit(float(n)), F.lit(h))).alias("density")).orderBy("point")


def engagement_kde(vc: DataFrame, col: str = "engagement_rate", points: int = KDE_POINTS) -> DataFrame:
    """Gaussian density on an even grid from min to max; bandwidth = sample sd * n^(-1/5)."""
    values = _values(vc, col)
    st = values.agg(F.count("x").alias("n"), F.min("x").alias("a"), F.max("x").alias("b"),
                    F.stddev_samp("x").alias("sd")).first()
    n = st["n"]
    empty = vc.sparkSession.createDataFrame([], "point int, x double, density double")
    if n < 2 or not st["sd"]:
        return empty
    h = st["sd"] * n ** (-0.2)
    if h == 0:
        return empty
    return _kde(values, points, st["a"], st["b"], h, n)


_MEDIAN_MEASURES = {"median_engagement": "engagement_rate", "median_views": "view_count",
                    "median_like_ratio": "like_to_view_ratio"}


def global_medians(vc: DataFrame) -> DataFrame:
    """Exact medians (mean of the two middle values for an even count).

    View counts have about as many distinct values as rows, so the medians
    are taken by rank (``exact_quantiles_by_rank``) rather than with
    ``median``, which holds every distinct value in one task. The three
    measures are stacked as groups of one pass and turned back into one row.
    """
    stacked = vc.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(col).cast("double").alias("x"))
        for name, col in _MEDIAN_MEASURES.items()])))
    q = exact_quantiles_by_rank(stacked, "x", [0.5], group=["measure"])
    return q.agg(*[F.max(F.when(F.col("measure") == name, F.col("q")[0])).alias(name) for name in _MEDIAN_MEASURES])


def approx_global_medians(vc: DataFrame) -> DataFrame:
    """Approximate medians with bounded memory: each is a value of its column within n / accuracy ranks."""
    return vc.agg(
        approx_quantile(F.col("engagement_rate"), 0.5).alias("median_engagement"),
        approx_quantile(F.col("view_count"), 0.5).alias("median_views"),
        approx_quantile(F.col("like_to_view_ratio"), 0.5).alias("median_like_ratio"),
    )


def approx_view_quartiles_by_tier(vc: DataFrame, col: str = "view_count", by: str = "performance_tier") -> DataFrame:
    """Approximate quartiles per group with bounded memory per group, and the exact value count."""
    rows = vc.filter(F.col(by).isNotNull() & F.col(col).isNotNull())
    g = rows.groupBy(by).agg(approx_quantiles(F.col(col), [0.25, 0.5, 0.75]).alias("__q"),
                             F.count(F.lit(1)).alias("n"))
    return g.select(by, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
                    "n").orderBy(by)


def engagement_box_stats(vc: DataFrame, col: str = "engagement_rate", by: str = "category") -> DataFrame:
    """Per group: quartiles, whiskers at the last values within 1.5 IQR, and the number of outliers."""
    rows = vc.filter(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("x"))
    q = quantiles_by_value(rows, "x", [0.25, 0.5, 0.75], group=[by]).select(
        by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("__lo", F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).withColumn(
        "__hi", F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5)
    j = join_small(rows, q, [by], null_safe=True)
    x = F.col("x")
    out = j.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("__lo"), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.col("__hi"), x)).alias("whisker_hi"),
        F.count_if((x < F.col("__lo")) | (x > F.col("__hi"))).alias("outliers"),
    )
    return out.select(by, "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers").orderBy(by)


def views_violin_by_tier(vc: DataFrame, col: str = "view_count", by: str = "performance_tier",
                         points: int = VIOLIN_POINTS) -> DataFrame:
    """Per group: quartiles and a Gaussian density on a grid extended two bandwidths past min and max."""
    rows = vc.filter(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("x"))
    st = rows.groupBy(by).agg(
        F.count("x").alias("__n"), F.min("x").alias("__a"), F.max("x").alias("__b"), F.stddev_samp("x").alias("__sd"))
    # View counts are nearly all distinct: quartiles by rank, not a per-group value map.
    st = join_on(st, exact_quantiles_by_rank(rows, "x", [0.25, 0.5, 0.75], group=[by], out_col="__q"), [by])
    st = st.withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    st = st.filter((F.col("__n") >= 2) & (F.col("__h") > 0)).withColumn(
        "__lo", F.col("__a") - F.col("__h") * 2).withColumn("__hi", F.col("__b") + F.col("__h") * 2)
    # Each view count of a tier meets the grid once, however many videos have it.
    counts = rows.groupBy(by, "x").agg(F.count(F.lit(1)).alias("w"))
    j = join_small(counts, st, [by], null_safe=True)
    step = (F.col("__hi") - F.col("__lo")) / (points - 1)
    grid = j.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    g = F.col("__lo") + F.col("point") * step
    sums = grid.groupBy(by, "point", "__n", "__h", "__lo", "__hi", "__q").agg(
        gaussian_kernel_sum(F.col("x"), g, F.col("__h"), F.col("w")).alias("s"))
    return sums.select(
        by, F.col("point").cast("int"), (F.col("__lo") + F.col("point") * step).alias("x"),
        (F.col("s") * kde_scale(F.col("__n").cast("double"), F.col("__h"))).alias("density"),
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
    ).orderBy(by, "point")


def most_viewed_videos(vc: DataFrame, k: int = 10) -> DataFrame:
    return top_k(vc, [F.col("view_count").desc_nulls_last(), F.col("video_id").asc()], k).select(
        "video_id", "title", "view_count")


def weekday_counts(vc: DataFrame) -> DataFrame:
    g = vc.filter(F.col("upload_day").isin(WEEKDAYS)).groupBy("upload_day").agg(F.count(F.lit(1)).alias("video_count"))
    return g.select(weekday_order(F.col("upload_day")).alias("day_order"), "upload_day", "video_count").orderBy(
        "day_order")


def viral_share_by_category(vc: DataFrame) -> DataFrame:
    """Each category's share of all viral videos (not its viral rate)."""
    viral = vc.filter((F.col("performance_tier") == "Viral") & F.col("category").isNotNull())
    whole = viral.select(F.count(F.lit(1))).scalar()
    g = viral.groupBy("category").agg(F.count(F.lit(1)).alias("viral_videos"))
    return g.withColumn("pct", F.try_divide(F.col("viral_videos") * 100.0, whole.cast("double"))).orderBy(
        F.col("viral_videos").desc(), "category")


def views_likes_correlation(vc: DataFrame) -> DataFrame:
    x, y = F.col("view_count"), F.col("like_count")
    return vc.agg(corr(x, y).alias("r"), F.count_if(x.isNotNull() & y.isNotNull()).alias("n_pairs"))


def views_likes_points(vc: DataFrame) -> DataFrame:
    """The scatter behind the correlation: one point per video, labelled by category."""
    return vc.select("category", "view_count", "like_count")


def subscribers_vs_avg_views(vc: DataFrame) -> DataFrame:
    """Mean views per (channel, subscriber count) group and the correlation across groups."""
    keys = [*CHANNEL, "subscriber_count"]
    cond = F.col("channel_id").isNotNull() & F.col("channel_name").isNotNull() & F.col("subscriber_count").isNotNull()
    g = vc.filter(cond).groupBy(*keys).agg(mean(F.col("view_count")).alias("avg_video_views"))
    r = g.select(corr(F.col("subscriber_count"), F.col("avg_video_views"))).scalar()
    return g.withColumn("r_across_channels", r)


def consistent_channels_sample(vc: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest sample deviations of views; one-video channels are NULL and sort last."""
    g = vc.groupBy(*CHANNEL).agg(
        F.stddev_samp(F.col("view_count").cast("double")).alias("stddev_view_count"),
        F.count("video_id").alias("video_count"))
    return top_k(g, [F.col("stddev_view_count").asc_nulls_last(), F.col("channel_id").asc_nulls_first(),
                     F.col("channel_name").asc_nulls_first()], k)


def correlation_matrix(vc: DataFrame, cols: Sequence[str] = tuple(CORRELATION_MEASURES),
                       threshold: float = STRONG_CORRELATION) -> DataFrame:
    """All ordered pairs, diagonal included, from one aggregate over the unordered pairs."""
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(corr(F.col(a), F.col(b)).alias(f"{a}__{b}"))
    one = vc.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("r")))
    out = one.select(F.inline(F.array(*pairs)))
    return out.withColumn("is_strong", F.coalesce(F.abs(F.col("r")) > threshold, F.lit(False)))


def top_view_concentration(vc: DataFrame, k: int = 10) -> DataFrame:
    """Percent of all views held by the k most viewed videos (0 when there are no views)."""
    views = vc.filter(F.col("view_count").isNotNull())
    top = top_k(views.select("view_count"), [F.col("view_count").desc()], k).select(total(F.col("view_count"))).scalar()
    return vc.agg(total(F.col("view_count")).alias("total_views")).select(
        top.alias("top_views"), "total_views",
        F.coalesce(F.try_divide(top * 100.0, F.col("total_views").cast("double")), F.lit(0.0)).alias("pct"))


def subscribers_views_correlation(vc: DataFrame) -> DataFrame:
    """r of subscribers and views across videos, so a channel weighs by its number of videos."""
    return vc.agg(corr(F.col("subscriber_count"), F.col("view_count")).alias("r"))


def _insight(no: int, metric: str, subject: Column, value: Column, text: Column) -> list[Column]:
    return [F.lit(no).cast("int").alias("insight_no"), F.lit(metric).alias("metric"),
            subject.cast("string").alias("subject"), value.cast("double").alias("value"), text.alias("text")]


def key_insights(vc: DataFrame) -> DataFrame:
    """Ten findings; each is a one-row aggregate, and the ten rows are unioned."""
    spark = vc.sparkSession
    one = spark.range(1)

    def best_group(key: str, metric: Column) -> DataFrame:
        g = vc.filter(F.col(key).isNotNull()).groupBy(key).agg(metric.alias("m"))
        return top_k(g, [F.col("m").desc_nulls_last(), F.col(key).asc()], 1)

    c1 = best_group("category", mean(F.col("engagement_rate")))
    c2 = best_group("category", mean(F.col("view_count")))
    viral = vc.select(F.try_divide(F.count_if(F.col("performance_tier") == "Viral") * 100.0,
                                   F.count(F.lit(1)))).scalar()
    slots = vc.filter(F.col("upload_day").isNotNull() & F.col("upload_hour").isNotNull())
    slot = best_posting_slot(slots)
    # Both ratios have 4 decimal places, so their distinct values are bounded.
    engagement, like_ratio = (quantiles_by_value(vc, c, [0.5]).select(F.col("q")[0].alias("median"))
                              for c in ("engagement_rate", "like_to_view_ratio"))
    c7 = best_group("duration_category", mean(F.col("engagement_rate")))
    steady = consistent_channels_sample(vc).limit(1)
    conc = top_view_concentration(vc)
    r = subscribers_views_correlation(vc)

    rows = [
        c1.select(*_insight(1, "best_category_by_engagement", F.col("category"), F.col("m"),
                            F.format_string("%s has the highest mean engagement rate, %.2f%%", "category", "m"))),
        c2.select(*_insight(2, "best_category_by_views", F.col("category"), F.col("m"),
                            F.format_string("%s has the highest mean views, %.0f", "category", "m"))),
        one.select(*_insight(3, "viral_pct", F.lit(None), viral,
                             F.format_string("%.2f%% of videos are viral", viral))),
        slot.select(*_insight(4, "best_posting_slot",
                              F.concat_ws(" ", F.col("upload_day"), F.col("upload_hour").cast("string")),
                              F.col("avg_engagement"),
                              F.format_string("%s at %d:00 has the best mean engagement, %.2f%%", "upload_day",
                                              "upload_hour", "avg_engagement"))),
        engagement.select(*_insight(5, "median_engagement", F.lit(None), F.col("median"),
                                    F.format_string("The median engagement rate is %.2f%%", "median"))),
        like_ratio.select(*_insight(6, "median_like_ratio", F.lit(None), F.col("median"),
                                    F.format_string("The median like-to-view ratio is %.2f%%", "median"))),
        c7.select(*_insight(7, "best_duration_by_engagement", F.col("duration_category"), F.col("m"),
                            F.format_string("%s videos engage best, %.2f%%", "duration_category", "m"))),
        steady.select(*_insight(8, "most_consistent_channel", F.col("channel_name"), F.col("stddev_view_count"),
                                F.format_string("%s has the steadiest views (sd %.0f)", "channel_name",
                                                "stddev_view_count"))),
        conc.select(*_insight(9, "top10_view_concentration", F.lit(None), F.col("pct"),
                              F.format_string("The ten most viewed videos hold %.2f%% of views", "pct"))),
        r.select(*_insight(10, "subscribers_views_correlation", F.lit(None), F.col("r"),
                           F.format_string("Subscribers and views correlate with r = %.3f", "r"))),
    ]
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return out.orderBy("insight_no")


__all__ = [
    "approx_global_medians", "approx_view_quartiles_by_tier", "auto_bin_count", "consistent_channels_sample", "correlation_matrix", "engagement_box_stats",
    "engagement_histogram", "engagement_kde", "global_medians", "key_insights", "most_viewed_videos",
    "subscribers_views_correlation", "subscribers_vs_avg_views", "top_view_concentration", "viral_share_by_category",
    "views_likes_correlation", "views_likes_points", "views_log_histogram", "views_violin_by_tier", "weekday_counts",
]
