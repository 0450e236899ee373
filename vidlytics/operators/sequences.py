"""Looking back and ahead along a group's rows in order, however many rows the group has.

A window sends all rows of a group to one task. Here the rows are range-partitioned by
group and order, which splits a large group; each partition looks along its own
rows, and what it would have found in the partitions before is carried over,
one value for each group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.operators.merge import join_on
from vidlytics.session import ensure_checkpoint_dir

#: Holds each row's partition between the calls of ``last_before`` on the same rows.
PART = "__part"


def split_in_order(df: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` in ranges of ``group`` and ``order`` (ascending, NULLs first), with each row's range in ``PART``.

    The rows are checkpointed, so that a lost executor can't move them to other ranges.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *group, *order).withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)


def last_before(split: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, out_col: str,
                inclusive: bool = False, backwards: bool = False) -> DataFrame:
    """Add the last ``value`` that isn't NULL among the rows before each one in its group.

    ``split`` comes from ``split_in_order`` with the same ``group`` and ``order``, which must
    tell the rows of a group apart. ``inclusive`` looks at the row itself first. ``backwards``
    goes through the rows from the end, and so finds the next value. ``out_col`` is NULL where there is none.
    """
    rows = split.withColumn("__value", value)
    place = F.when(F.col("__value").isNotNull(), F.struct(*order))
    found = (F.min_by if backwards else F.max_by)("__value", place)
    ends = rows.groupBy(*group, PART).agg(found.alias("__end"))
    parts = Window.partitionBy(*group).orderBy(F.desc(PART) if backwards else F.asc(PART)).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*group, PART, F.last("__end", ignorenulls=True).over(parts).alias("__carried"))
    own = Window.partitionBy(*group, PART).orderBy(*[F.desc(c) if backwards else F.asc(c) for c in order])
    own = own.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = join_on(rows.withColumn("__here", F.last("__value", ignorenulls=True).over(own)), carried, [*group, PART])
    return out.withColumn(out_col, F.coalesce("__here", "__carried")).drop("__value", "__here", "__carried")
