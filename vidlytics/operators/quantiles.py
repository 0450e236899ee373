"""Quantiles and equal-count buckets.

``quantiles_by_value`` is exact with linear interpolation between closest ranks;
one task holds a group's distinct values with their counts, which are few for
capped 4-place ratios. ``exact_quantiles_by_rank`` gives the same values for columns
with many distinct values (view counts) by counting rows per value and
locating the ranks with a distributed running count. ``percentile_approx``
has a rank error of at most n / accuracy and a fixed memory footprint per
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the approximate quantiles: the rank error is at most
# n / APPROX_ACCURACY, well within 0.1 % of the rows.
APPROX_ACCURACY = 20_000


def quantiles_by_value(df: DataFrame, column: str, ps: Sequence[float], group: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles per group as the array ``q``, in the order of ``ps``.

    Rows are counted per distinct value first, so the task that takes a group's
    quantiles receives each value once, however many tasks have read it. NULLs are
    ignored; ``q`` is NULL where no value is left.
    """
    counts = df.groupBy(*group, F.col(column).cast("double").alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    shares = F.array(*[F.lit(float(p)) for p in ps])
    return counts.groupBy(*group).agg(F.percentile("__value", shares, F.col("__n")).alias("q"))


def approx_quantile(c: Column, p: float, accuracy: int = APPROX_ACCURACY) -> Column:
    return F.percentile_approx(c.cast("double"), F.lit(p), F.lit(accuracy))


def approx_quantiles(c: Column, ps: Sequence[float], accuracy: int = APPROX_ACCURACY) -> Column:
    return F.percentile_approx(c.cast("double"), F.array(*[F.lit(float(p)) for p in ps]), F.lit(accuracy))


def equal_count_buckets(df: DataFrame, value: str, n: int) -> DataFrame:
    """``ntile(n)`` over all rows ordered by ``value`` (NULLs first), summarised per bucket.

    A global ``ntile`` would sort every row in one task. Instead the rows are
    counted per distinct value (a map-side aggregate), each value gets its rank
    range from a distributed running count over the distinct values
    (``running_sum``), and that range is split across the buckets it overlaps. Rows tied on a value are interchangeable,
    so bucket sizes, minima and maxima are exactly those of ``ntile``.

    Returns bucket, min_value, max_value (non-NULL values only), count.
    """
    from vidlytics.operators.ranking import running_sum

    counts = df.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranged = running_sum(counts, [F.col("v").asc_nulls_first()], "c", "hi")
    ranged = ranged.withColumn("lo", F.col("hi") - F.col("c") + 1)
    total = df.select(F.count(F.lit(1))).scalar()
    q = F.floor(total / n).cast("long")
    r = (total % n).cast("long")
    big = r * (q + 1)

    def bucket_of(i: Column) -> Column:
        return F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1).otherwise(r + F.floor((i - big - 1) / q) + 1).cast("long")

    def first_row(b: Column) -> Column:
        return F.when(b <= r, (b - 1) * (q + 1) + 1).otherwise(big + (b - 1 - r) * q + 1)

    def last_row(b: Column) -> Column:
        return F.when(b <= r, b * (q + 1)).otherwise(big + (b - r) * q)

    spans = ranged.withColumn("b", F.explode(F.sequence(bucket_of(F.col("lo")), bucket_of(F.col("hi")))))
    spans = spans.withColumn(
        "rows", F.least(F.col("hi"), last_row(F.col("b"))) - F.greatest(F.col("lo"), first_row(F.col("b"))) + 1)
    return spans.groupBy(F.col("b").cast("int").alias("bucket")).agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.sum("rows").cast("long").alias("count"))


def exact_quantiles_by_rank(df: DataFrame, value: str, ps: Sequence[float], group: Sequence[str] = (),
                            out_col: str = "q") -> DataFrame:
    """Exact interpolated quantiles per group, without holding a group's values in one task.

    Gives what ``percentile`` gives over the non-NULL values: with n values and
    h = (n - 1) * p, the values at 0-based ranks floor(h) and ceil(h),
    linearly interpolated. ``percentile`` keeps every distinct value of a
    group in one task's memory, which fails for a column such as view counts
    whose distinct values grow with the rows. Here rows are counted per
    (group, value) with a map-side aggregate, a distributed running count
    (``running_sum``) gives each distinct value its rank range, and one more
    aggregate, partially combined per task, picks the values at the wanted
    ranks.

    Returns the group columns and ``out_col``, an array of doubles in the
    order of ``ps``. Groups without non-NULL values are absent.
    """
    from vidlytics.operators.merge import join_on
    from vidlytics.operators.ranking import running_sum

    keys = list(group) or ["__all"]
    vals = df.select(*([F.col(g) for g in group] or [F.lit(0).alias("__all")]),
                     F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    counts = vals.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    cum = running_sum(counts, [F.col("__v").asc()], "__c", "__hi", group=keys)
    sizes = counts.groupBy(*keys).agg(F.sum("__c").alias("__n"))
    j = join_on(cum, sizes, keys)
    first, last = F.col("__hi") - F.col("__c"), F.col("__hi") - 1

    def bounds(p: float) -> tuple[Column, Column, Column]:
        h = (F.col("__n") - 1).cast("double") * F.lit(float(p))
        return h, F.floor(h), F.ceil(h)

    aggs = []
    for i, p in enumerate(ps):
        _, lo, hi = bounds(p)
        aggs.append(F.max(F.when((first <= lo) & (lo <= last), F.col("__v"))).alias(f"__a{i}"))
        aggs.append(F.max(F.when((first <= hi) & (hi <= last), F.col("__v"))).alias(f"__b{i}"))
    picked = j.groupBy(*keys, "__n").agg(*aggs)
    qs = []
    for i, p in enumerate(ps):
        h, lo, hi = bounds(p)
        a, b = F.col(f"__a{i}"), F.col(f"__b{i}")
        qs.append(F.when(lo == hi, a).otherwise((hi - h) * a + (h - lo) * b))
    return picked.select(*group, F.array(*qs).alias(out_col))
