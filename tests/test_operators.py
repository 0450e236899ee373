"""Operators against the plain Spark windows and aggregates they replace."""

from compare import rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from vidlytics.operators import rank_within_groups, running_sum


def _skewed(spark):
    # A hot group with a third of the rows, many ties, a NULL group and NULL values.
    rows = [("hot", i % 50 if i % 7 else None, f"k{i:04d}") for i in range(900)]
    rows += [(f"g{i % 40}", i % 13, f"k{i:04d}") for i in range(1800)]
    rows += [(None, i % 3, f"n{i}") for i in range(20)]
    return spark.createDataFrame(rows, "grp string, v int, key string")


def test_rank_within_groups_matches_window_rank(spark):
    df = _skewed(spark)
    order = [F.col("v").desc_nulls_last()]
    got = rank_within_groups(df, ["grp"], order, method="rank", partitions=7)
    expect = df.withColumn("rank", F.rank().over(Window.partitionBy("grp").orderBy(*order)).cast("int"))
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in expect.collect()])


def test_row_number_within_groups_matches_window(spark):
    df = _skewed(spark)
    order = [F.col("v").desc_nulls_last(), F.col("key").asc()]
    got = rank_within_groups(df, ["grp"], order, rank_col="rn", total_col="n", partitions=5)
    w = Window.partitionBy("grp").orderBy(*order)
    expect = df.withColumn("rn", F.row_number().over(w).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("grp")))
    cols = ["grp", "v", "key", "rn", "n"]
    assert rows_of([tuple(r) for r in got.select(*cols).collect()]) == rows_of(
        [tuple(r) for r in expect.select(*cols).collect()])


def test_running_sum_matches_global_window(spark):
    # Unique order values with a NULL first, negative weights and one heavy row.
    rows = [(None, 5)] + [(i * 3 % 1001, (i % 11) - 3) for i in range(1001)] + [(5000, 10 ** 9)]
    df = spark.createDataFrame(rows, "v int, w long")
    order = [F.col("v").asc_nulls_first()]
    got = running_sum(df, order, "w", "cum", partitions=6)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expect = df.withColumn("cum", F.sum("w").over(w))
    assert rows_of([tuple(r) for r in got.select("v", "w", "cum").collect()]) == rows_of(
        [tuple(r) for r in expect.collect()])


def test_exact_quantiles_by_rank_match_percentile(spark):
    from vidlytics.operators import exact_quantiles_by_rank
    # A hot group with many distinct values and ties, a one-value group, a
    # two-value group, an all-NULL group and a NULL group.
    rows = [("hot", float((i * 37) % 1999) if i % 9 else None) for i in range(3000)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("none", None)]
    rows += [(None, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, x double")
    ps = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = exact_quantiles_by_rank(df, "x", ps, group=["g"])
    expect = df.filter(F.col("x").isNotNull()).groupBy("g").agg(
        F.percentile("x", F.array(*[F.lit(p) for p in ps])).alias("q"))
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in expect.collect()])

    whole = exact_quantiles_by_rank(df, "x", [0.5]).first()["q"]
    assert whole == df.agg(F.percentile("x", F.array(F.lit(0.5)))).first()[0]


def test_grouped_running_sum_matches_window(spark):
    rows = [("hot", i, (i % 5) - 1) for i in range(700)] + [(f"g{i % 9}", i, 1) for i in range(90)] + [(None, 3, 4)]
    df = spark.createDataFrame(rows, "g string, v int, w long")
    got = running_sum(df, [F.col("v")], "w", "cum", group=["g"], partitions=5)
    win = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expect = df.withColumn("cum", F.sum("w").over(win))
    assert rows_of([tuple(r) for r in got.select("g", "v", "w", "cum").collect()]) == rows_of(
        [tuple(r) for r in expect.collect()])
