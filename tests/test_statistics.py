"""Distribution statistics against numpy, and the approximate quantiles' rank bounds."""

import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vidlytics.plans import exploration
from vidlytics.sources import read_table


@pytest.fixture(scope="module")
def vc(spark, sf01):
    return read_table(spark, sf01, "videos_cleaned")


@pytest.fixture(scope="module")
def pdf(sf01):
    return pd.read_parquet(f"{sf01}/videos_cleaned.parquet")


def _vals(pdf, col):
    return np.array([float(x) for x in pdf[col] if x is not None and not (isinstance(x, float) and math.isnan(x))])


def test_engagement_histogram_matches_numpy(vc, pdf):
    x = _vals(pdf, "engagement_rate")
    q1, q3 = np.percentile(x, [25, 75])
    bins = exploration.auto_bin_count(len(x), x.min(), x.max(), q1, q3)
    counts, _ = np.histogram(x, bins=bins, range=(x.min(), x.max()))
    got = exploration.engagement_histogram(vc).orderBy("bin").collect()
    assert len(got) == bins
    assert [r["count"] for r in got] == counts.tolist()
    assert math.isclose(got[0]["lo"], x.min()) and math.isclose(got[-1]["hi"], x.max())


def test_views_log_histogram_matches_numpy(vc, pdf):
    v = _vals(pdf, "view_count")
    x = np.log10(v[v > 0])
    counts, _ = np.histogram(x, bins=30, range=(x.min(), x.max()))
    got = exploration.views_log_histogram(vc).orderBy("bin").collect()
    assert [r["count"] for r in got] == counts.tolist()


def _kde(x, grid):
    h = x.std(ddof=1) * len(x) ** (-0.2)
    return np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))


def test_engagement_kde_matches_numpy(vc, pdf):
    x = _vals(pdf, "engagement_rate")
    grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
    got = exploration.engagement_kde(vc).orderBy("point").collect()
    assert np.allclose([r.density for r in got], _kde(x, grid), rtol=1e-9, atol=1e-15)


def test_violin_matches_numpy(vc, pdf):
    got = exploration.views_violin_by_tier(vc).toPandas()
    for tier, g in got.groupby("performance_tier"):
        x = _vals(pdf[pdf.performance_tier == tier], "view_count")
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = (x.min() - 2 * h) + np.arange(100) * ((x.max() + 2 * h) - (x.min() - 2 * h)) / 99
        g = g.sort_values("point")
        assert np.allclose(g.density.values, _kde(x, grid), rtol=1e-9, atol=1e-18)
        assert np.allclose(g.q1.values[0], np.percentile(x, 25))
        assert np.allclose(g.q3.values[0], np.percentile(x, 75))


def _within_rank(values, v, p):
    vals = np.sort(values)
    n = len(vals)
    ranks = np.nonzero(vals == v)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - p * n)) <= 0.001 * n + 1


def test_approx_medians_rank_bound(vc, pdf):
    got = exploration.approx_global_medians(vc).first()
    assert _within_rank(_vals(pdf, "engagement_rate"), got.median_engagement, 0.5)
    assert _within_rank(_vals(pdf, "view_count"), got.median_views, 0.5)
    assert _within_rank(_vals(pdf, "like_to_view_ratio"), got.median_like_ratio, 0.5)


def test_approx_quartiles_by_tier_rank_bound(vc, pdf):
    for r in exploration.approx_view_quartiles_by_tier(vc).collect():
        x = _vals(pdf[pdf.performance_tier == r.performance_tier], "view_count")
        assert r.n == len(x)
        assert r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _within_rank(x, v, p)


def _best(groups):
    """The key with the greatest value, the smaller of equal ones, and that value."""
    return min(groups.items(), key=lambda item: (-item[1], item[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_insights(spark, data_root, folder):
    vc = read_table(spark, f"{data_root}/{folder}", "videos_cleaned")
    pdf = vc.toPandas()
    for c in ("engagement_rate", "like_to_view_ratio", "view_count", "subscriber_count"):
        pdf[c] = pdf[c].astype(float)
    slots = pdf.dropna(subset=["upload_day", "upload_hour"])
    slots = slots.assign(slot=slots.upload_day + " " + slots.upload_hour.astype(int).astype(str))
    deviations = pdf.groupby(["channel_id", "channel_name"]).view_count.std().dropna()
    steady = min(deviations.items(), key=lambda item: (item[1], item[0][0]))
    pair = pdf.dropna(subset=["subscriber_count", "view_count"])
    want = [
        _best(pdf.groupby("category").engagement_rate.mean()), _best(pdf.groupby("category").view_count.mean()),
        (None, 100 * (pdf.performance_tier == "Viral").mean()), _best(slots.groupby("slot").engagement_rate.mean()),
        (None, pdf.engagement_rate.median()), (None, pdf.like_to_view_ratio.median()),
        _best(pdf.groupby("duration_category").engagement_rate.mean()), (steady[0][1], steady[1]),
        (None, 100 * pdf.view_count.nlargest(10).sum() / pdf.view_count.sum()),
        (None, np.corrcoef(pair.subscriber_count, pair.view_count)[0, 1]),
    ]
    got = exploration.key_insights(vc).collect()
    assert [(r.insight_no, r.subject) for r in got] == [(i + 1, subject) for i, (subject, _) in enumerate(want)]
    assert [r.value for r in got] == pytest.approx([value for _, value in want], rel=1e-9)
    assert all(r.text for r in got)


def test_equal_count_buckets_like_ntile(spark):
    from vidlytics.plans.reports import engagement_deciles
    for n in (23, 4, 7, 1003):
        vals = [None, None] + [float(i % 5) for i in range(n - 2)]
        df = spark.createDataFrame([(v,) for v in vals], "engagement_rate double").select(
            F.col("engagement_rate").cast("decimal(10,4)").alias("engagement_rate"))
        got = [r.video_count for r in engagement_deciles(df).orderBy("engagement_bucket").collect()]
        q, r = divmod(n, 10)
        expect = [q + 1] * r + [q] * (10 - r) if n >= 10 else [1] * n
        assert got == expect


def test_recent_videos_do_not_depend_on_the_machine_zone(spark, sf01, monkeypatch):
    from vidlytics.plans import reports

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = read_table(spark, sf01, "videos_cleaned").limit(1).withColumn(
            "published_at", F.lit("2026-06-01 00:00:00").cast("timestamp_ntz"))
        assert [r["period_group"] for r in reports.recent_vs_older(row).collect()] == ["Last 30 days"]
    finally:
        monkeypatch.undo()
        time.tzset()
