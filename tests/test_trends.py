"""Change points against every possible segmentation; forecasts against the median and against changed views."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlytics import jobs
from vidlytics.plans import forecasts, trends
from vidlytics.sources import read_table


def _cheapest(y):
    """Of all ways to cut ``y``, the one with the least cost, then the fewest segments, then the earliest cuts."""
    n = len(y)
    noise = sum((a - b) ** 2 for a, b in zip(y, y[1:])) / (n - 1) / 2 if n > 1 else 0
    options = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            parts = [y[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 3 * math.log(n) * noise * len(parts)
            options.append((round(cost, 9), len(parts), cuts))
    return [0, *min(options)[2]]


def test_change_points_are_the_cheapest_segmentation():
    random = np.random.default_rng(4)
    series = [[3.0], [1.0, 5.0], [2.0] * 7, [1.0] * 5 + [9.0] * 5, [0.0, 0.0, 8.0, 8.0, 0.0, 0.0, 8.0, 8.0, 0.0, 0.0], [5.0, 5.0, 5.0, 1.0, 9.0, 9.0, 9.0]]
    series += [list(random.normal(0, 1, 10) + np.repeat(random.choice([0, 6, 12], 5), 2)) for _ in range(25)]
    series += [list(random.choice([0.0, 4.0, 10.0], 9)) for _ in range(25)]
    found = [trends.change_points(y) for y in series]
    assert found == [_cheapest(y) for y in series]
    assert sum(len(starts) > 1 for starts in found) > 10


def test_every_week_lies_in_one_segment(spark, odd):
    videos = read_table(spark, odd, "videos_cleaned").where("published_at IS NOT NULL AND view_count >= 0").toPandas()
    videos["week"] = videos.published_at.dt.to_period("W-SUN").dt.start_time.dt.date
    got = jobs.view_change_points(spark, odd).toPandas()
    for category, rows in videos.groupby("category", dropna=False):
        y = np.log1p(rows.groupby("week").view_count.sum().astype(float))
        parts = got[got.category == category].sort_values("segment_start")
        assert parts.weeks.sum() == len(y)
        for part in parts.itertuples():
            own = y[(y.index >= part.segment_start) & (y.index <= part.segment_end)]
            assert len(own) == part.weeks and math.isclose(own.mean(), part.level, rel_tol=1e-12)
            assert own.index[0] == part.segment_start and own.index[-1] == part.segment_end


@pytest.fixture(scope="module")
def forecast(spark, sf01, tmp_path_factory):
    videos = read_table(spark, sf01, "videos_cleaned").where("published_at IS NOT NULL AND view_count >= 0")
    path = f"{tmp_path_factory.mktemp('forecast')}/views"
    earlier = videos.where(F.col("published_at") < F.lit(jobs.FORECAST_FROM))
    forecasts.fit_view_forecast(earlier, path)
    return path, earlier, videos.where(F.col("published_at") >= F.lit(jobs.FORECAST_FROM))


def test_forecasts_beat_the_median(forecast):
    path, earlier, later = forecast
    got = forecasts.forecast_views(later, path).toPandas()
    median = np.median([r["view_count"] for r in earlier.select("view_count").collect()])

    def error(predicted):
        return np.abs(np.log1p(predicted) - np.log1p(got.view_count)).mean()

    assert len(got) == later.count() and (got.predicted_views >= 0).all()
    assert error(got.predicted_views) < 0.95 * error(median)


def test_forecasts_read_nothing_that_is_known_only_later(forecast):
    path, _, later = forecast
    changed = later.withColumns({c: F.lit(7).cast(later.schema[c].dataType) for c in (
        "view_count", "like_count", "comment_count", "engagement_rate", "like_to_view_ratio", "comment_to_view_ratio")})
    changed = changed.withColumn("performance_tier", F.lit("Viral")).withColumn("collected_at", F.lit(None).cast("timestamp_ntz"))
    first, second = ({r["video_id"]: r["predicted_views"] for r in forecasts.forecast_views(df, path).collect()} for df in (later, changed))
    assert first == second


def test_forecasts_of_rows_with_missing_values(forecast):
    path, _, later = forecast
    known = ["category", "upload_day", "upload_hour", "channel_id", "subscriber_count", "duration_seconds", "title", "tags"]
    bare = later.limit(5).withColumns({c: F.lit(None).cast(later.schema[c].dataType) for c in known})
    assert all(r["predicted_views"] >= 0 for r in forecasts.forecast_views(bare, path).collect())


def test_forecasts_learned_from_one_video(forecast, tmp_path):
    _, earlier, later = forecast
    forecasts.fit_view_forecast(earlier.limit(1), f"{tmp_path}/views")
    assert all(math.isfinite(r["predicted_views"]) for r in forecasts.forecast_views(later.limit(3), f"{tmp_path}/views").collect())
