"""Physical plan checks: built-in expressions only, pruned scans, partial top-k, no row-level global windows."""

import pytest

from vidlytics import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = ["top_videos_per_category", "category_scorecard", "weekly_growth", "engagement_deciles", "star_join",
            "clean_videos_plan", "correlation_matrix", "engagement_kde", "top_tags", "channel_rank_in_category"]


@pytest.fixture(scope="module")
def plans(spark, sf01):
    from vidlytics.plans import cleaning
    from vidlytics.sources import read_table
    out = {}
    for name in ANALYSES:
        if name == "clean_videos_plan":
            df = cleaning.clean_videos(read_table(spark, sf01, "videos"), read_table(spark, sf01, "channels"))
        else:
            df = getattr(jobs, name)(spark, sf01)
        out[name] = plan(df)
    return out


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_udfs(plans, name):
    p = plans[name]
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_scan_reads_only_needed_columns(spark, sf01):
    p = plan(jobs.top_tags(spark, sf01))
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line]
    assert read_schema and all("struct<tags:string>" in line for line in read_schema)


def test_per_group_top_k_is_partial_before_shuffle(plans):
    assert "WindowGroupLimit" in plans["top_videos_per_category"]


def test_deciles_window_runs_over_distinct_values(spark, sf01):
    df = jobs.engagement_deciles(spark, sf01)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    # Buckets come from a distributed running count, not an ntile window over rows.
    assert "ntile" not in p.lower()


def test_filter_pushed_to_scan(spark, sf01):
    p = plan(jobs.category_top_videos(spark, sf01))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Gaming)]" in p


def test_run_level_join_is_broadcast(spark, sf01):
    from vidlytics.plans import ingest
    from vidlytics.sources import read_table
    p = plan(ingest.channel_growth(read_table(spark, sf01, "api_log")))
    assert "BroadcastHashJoin" in p
    # Rows are shuffled by run only as partial aggregates (one row per run and task).
    lines = p.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(run_id" in line:
            assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1]


def test_join_small_falls_back_beyond_bound(spark):
    from compare import rows_of
    from pyspark.sql import functions as F

    from vidlytics.operators import join_small
    big = spark.range(200).select((F.col("id") % 3).alias("k"), F.col("id"))
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string")
    wide = join_small(big, small, ["k"])
    narrow = join_small(big, small, ["k"], max_rows=1)
    assert rows_of([tuple(r) for r in wide.collect()]) == rows_of([tuple(r) for r in narrow.collect()])
    assert wide.count() == 134


@pytest.mark.parametrize("name", ["global_medians", "views_violin_by_tier"])
def test_view_count_quantiles_are_taken_by_rank(spark, sf01, name):
    p = plan(getattr(jobs, name)(spark, sf01)).lower()
    assert "percentile(" not in p and "median(" not in p
