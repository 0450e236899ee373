"""Lasting shifts in the level of views."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs whose difference is below this share of the series' whole spread count as equal.
_ROUNDING = 1e-10


def change_points(values: Sequence[float]) -> list[int]:
    """Where to begin the segments of a series so that their cost is least; the first place is 0.

    The cost is the squared distance of each value from its segment's mean, plus a penalty
    for each segment of 3 ln(n) times the noise, taken from the differences of
    neighbours. Equal costs go to fewer segments, then to earlier cuts. The best cuts from each
    place on follow from those of the later places.
    """
    y = np.asarray(values, dtype=float)
    n = len(y)
    y = y - y.mean()  # keeps the sums of squares small
    noise = (np.diff(y) ** 2).mean() / 2 if n > 1 else 0.0
    penalty, equal = 3 * np.log(n) * noise, _ROUNDING * (1 + (y**2).sum())
    sums, squares = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y**2))
    cost, segments, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        within = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(within, 0) + penalty + cost[ends]
        best = np.flatnonzero(total <= total.min() + equal)
        chosen = best[segments[ends[best]].argmin()]  # the first of those with the fewest segments
        cost[i], segments[i], following[i] = total[chosen], segments[ends[chosen]] + 1, ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def view_change_points(videos: DataFrame) -> DataFrame:
    """Periods of steady weekly views in each category, by the week in which videos were published.

    Weeks are summed by Spark, so a category's series has one value a week, however
    many videos it has. The series holds ln(1 + views).
    """
    weekly = (videos.where("published_at IS NOT NULL AND view_count >= 0")
              .groupBy("category", F.date_trunc("week", "published_at").cast("date").alias("week"))
              .agg(F.log1p(F.sum(F.col("view_count").cast("decimal(20,0)")).cast("double")).alias("y")))

    def segments(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        starts = change_points(weeks["y"].tolist())
        parts = [weeks.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(weeks)], strict=True)]
        return pd.DataFrame({
            "category": [part["category"].iloc[0] for part in parts], "segment_start": [part["week"].iloc[0] for part in parts],
            "segment_end": [part["week"].iloc[-1] for part in parts], "weeks": [len(part) for part in parts],
            "level": [part["y"].mean() for part in parts]})

    return weekly.groupBy("category").applyInPandas(
        segments, "category string, segment_start date, segment_end date, weeks long, level double")
