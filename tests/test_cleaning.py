"""Cleaning against the plain-Python statement of its rules."""

import math

import pandas as pd
import pytest
from compare import rows_of
from pyspark.sql import functions as F

from vidlytics.plans import cleaning, storage
from vidlytics.schemas import CLEANED_COLUMNS
from vidlytics.sources import read_table

import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_clean_videos_matches_rules(spark, tables):
    got = cleaning.clean_videos(read_table(spark, tables, "videos"), read_table(spark, tables, "channels"))
    assert got.columns == CLEANED_COLUMNS
    rows, _ = brute.clean(pd.read_parquet(f"{tables}/videos.parquet"), pd.read_parquet(f"{tables}/channels.parquet"))
    expect = [tuple(r[c] for c in CLEANED_COLUMNS) for r in rows]
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(expect)


def test_cleaning_report_matches_rules(spark, tables):
    got = cleaning.cleaning_report(read_table(spark, tables, "videos"), read_table(spark, tables, "channels")).first()
    _, rep = brute.clean(pd.read_parquet(f"{tables}/videos.parquet"), pd.read_parquet(f"{tables}/channels.parquet"))
    for k, v in rep.items():
        if isinstance(v, float):
            assert math.isclose(got[k], v, rel_tol=1e-12), k
        else:
            assert got[k] == v, k


def test_cap_edge_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "e double").select(
        F.col("e").cast("decimal(10,4)").alias("engagement_rate"))
    p = cleaning.engagement_p99(df)
    out = cleaning.cap_engagement(df, p).collect()
    assert sorted(float(r.engagement_rate) for r in out if r.engagement_rate is not None) == [1.0, 2.0, 3.0, 9.79]
    assert sum(r.is_capped for r in out) == 1
    empty = df.filter(F.col("engagement_rate").isNull())
    assert cleaning.cap_engagement(empty, cleaning.engagement_p99(empty)).filter("is_capped").count() == 0


def test_approx_cap_is_within_rank_bound(spark, sf01):
    videos, channels = read_table(spark, sf01, "videos"), read_table(spark, sf01, "channels")
    approx = cleaning.approx_engagement_cap(videos, channels)
    capped = approx.filter("is_capped")
    cap = float(capped.agg(F.max("engagement_rate")).first()[0]) if capped.count() else None
    kept = cleaning.filter_valid(cleaning.join_videos_channels(videos, channels))
    vals = sorted(float(r[0]) for r in kept.select("engagement_rate").collect() if r[0] is not None)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == cap]
    assert any(abs(r - 0.99 * n) <= 0.001 * n + 1 for r in ranks)
    assert approx.count() == kept.count()


def test_upsert_cleaned_never_deletes_and_is_idempotent(spark, sf01):
    vc = read_table(spark, sf01, "videos_cleaned")
    cleaned = cleaning.clean_videos(read_table(spark, sf01, "videos"), read_table(spark, sf01, "channels"))
    merged = storage.upsert_cleaned(vc, cleaned)
    assert merged.select("video_id").distinct().count() == merged.count()
    assert vc.join(merged, "video_id", "left_anti").count() == 0
    again = storage.upsert_cleaned(merged, cleaned)
    assert rows_of([tuple(r) for r in again.collect()]) == rows_of([tuple(r) for r in merged.collect()])


def test_coerce_types_hour_and_day(spark, odd):
    out = cleaning.coerce_types(read_table(spark, odd, "videos_cleaned"))
    assert out.filter(F.col("upload_hour").isNull()).count() == 0
    assert out.filter(F.col("upload_day").isNull()).count() == 0
    assert dict(out.dtypes)["view_count"] == "double"
