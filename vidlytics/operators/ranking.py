"""Ranking operators: global top-k, per-group top-k, arg-best per group, dense numbering.

Every ordering ends in a unique key so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows,
    so only k rows per task cross the network.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so each task sends at most k rows per group; a hot group
    never moves more than k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def best_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: Sequence[str]) -> DataFrame:
    """For each group, the ``value`` columns of the row that sorts first by ``order``.

    ``order`` must be ascending expressions (negate for descending). Expressed as
    ``min(struct(order..., value...))``, an ordinary aggregate with map-side
    partial aggregation, so no group is ever gathered into one task.
    """
    keys = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    vals = [F.col(v).alias(v) for v in value]
    best = F.min(F.struct(*keys, *vals)).alias("__best")
    out = df.groupBy(*group).agg(best)
    return out.select(*group, *[F.col(f"__best.{v}").alias(v) for v in value])


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column], method: str = "row_number",
                       rank_col: str = "rank", total_col: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """``row_number`` or ``rank`` within each group, without sorting a whole group in one task.

    A plain window sends every row of a group to one task, so a group holding
    a third of the rows would be sorted by a single task. Here the rows are
    range-partitioned on (group, order), which splits a large group across
    many partitions; each partition ranks its own rows per group, and the
    rows of the group in earlier partitions are added as an offset. Rows equal
    on the whole ordering share a partition, so ``rank`` ties stay intact.
    The range-partitioned rows are checkpointed so that the partition of
    every row is fixed before it is counted. ``total_col`` adds the group size.
    """
    if method not in ("row_number", "rank"):
        raise ValueError("method must be 'row_number' or 'rank'")
    from vidlytics.session import ensure_checkpoint_dir
    from vidlytics.operators.merge import join_on

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], *order)
    ranged = ranged.withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    if total_col:
        counts = counts.withColumn(total_col, F.sum("__cnt").over(Window.partitionBy(*group)))
    local = Window.partitionBy(*group, "__part").orderBy(*order)
    fn = F.row_number() if method == "row_number" else F.rank()
    ranked = ranged.withColumn("__local", fn.over(local))
    keep = ["__offset"] + ([total_col] if total_col else [])
    out = join_on(ranked, counts.select(*group, "__part", *keep), [*group, "__part"])
    out = out.withColumn(rank_col, (F.col("__local") + F.col("__offset")).cast("int"))
    return out.drop("__part", "__local", "__offset")


def running_sum(df: DataFrame, order: Sequence[Column], weight: str, out_col: str, group: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Running total of ``weight`` in ``order`` within each group (over all rows when no group).

    A window sends a whole group (or, with no group, every row) to one task.
    Here the rows are range-partitioned on (group, order), which splits a large
    group across many partitions; each partition sums its own rows in order,
    and the totals of the group's rows in earlier partitions (one row per group
    and partition) are added as an offset. ``order`` must be unique within a
    group for the running total to be deterministic. The range-partitioned
    rows are checkpointed so that every row's partition is fixed before it is
    counted.
    """
    from vidlytics.operators.merge import join_on
    from vidlytics.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group = list(group)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], *order)
    ranged = ranged.withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy(*group, "__part").agg(F.sum(weight).alias("__t"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__part", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy(*group, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    summed = ranged.withColumn("__local", F.sum(weight).over(local))
    if group:
        out = join_on(summed, offsets, [*group, "__part"])
    else:
        # One row per partition: a broadcast of known size.
        out = summed.join(F.broadcast(offsets), "__part")
    return out.withColumn(out_col, F.col("__local") + F.col("__offset")).drop("__part", "__local", "__offset")
