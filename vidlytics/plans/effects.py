"""What a posting slot adds to engagement, whoever publishes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.operators import join_on
from vidlytics.sources.tables import written

#: Videos of usual engagement that each slot is taken to have besides its own, so that few videos prove little.
USUAL_VIDEOS = 10


def posting_slot_effects(videos: DataFrame) -> DataFrame:
    """Each weekday and hour with its number of videos and its effect on engagement, in percentage points.

    A video's engagement rate is taken as its channel's level plus its slot's effect; levels
    and effects are those with the least squared error, plus ``USUAL_VIDEOS`` times the sum of the squared effects.
    A channel's best level follows from the effects, which leaves one linear equation per
    slot. Spark sums up their coefficients; the driver solves them, 168 at most.
    """
    slot = ["upload_day", "upload_hour"]
    counts = written(videos.where("upload_day IS NOT NULL AND upload_hour IS NOT NULL").groupBy("channel_id", *slot).agg(
        F.count(F.lit(1)).alias("videos"), F.count("engagement_rate").alias("n"),
        F.coalesce(F.sum(F.col("engagement_rate").cast("double")), F.lit(0.0)).alias("rates")), "videos-by-slot")
    levels = counts.groupBy("channel_id").agg(F.sum("n").alias("of_channel"), F.sum("rates").alias("channel_rates")).where("of_channel > 0")
    own = join_on(counts, levels, ["channel_id"])
    excess = F.sum(F.col("rates") - F.col("n") * F.col("channel_rates") / F.col("of_channel"))
    slots = counts.groupBy(*slot).agg(F.sum("videos").alias("videos"), F.sum("n").alias("n"))
    slots = join_on(slots, own.groupBy(*slot).agg(excess.alias("excess")), slot, "left").orderBy(*slot).collect()
    place = {(s["upload_day"], s["upload_hour"]): i for i, s in enumerate(slots)}

    # A channel has at most one row a slot here, so it meets itself in 168 * 168 rows at most, which are summed where they arise.
    other = counts.select("channel_id", F.col("upload_day").alias("other_day"), F.col("upload_hour").alias("other_hour"), F.col("n").alias("other_n"))
    shared = join_on(own, other, ["channel_id"]).groupBy(*slot, "other_day", "other_hour").agg(
        F.sum(F.col("n") * F.col("other_n") / F.col("of_channel")).alias("shared"))
    equations = np.diag([float(s["n"] + USUAL_VIDEOS) for s in slots])
    for day, hour, other_day, other_hour, weight in shared.collect():
        equations[place[day, hour], place[other_day, other_hour]] -= weight
    solved = np.linalg.solve(equations, [s["excess"] or 0.0 for s in slots]) if slots else []
    rows = [(s["upload_day"], s["upload_hour"], s["videos"], float(effect)) for s, effect in zip(slots, solved, strict=True)]
    return videos.sparkSession.createDataFrame(rows, "upload_day string, upload_hour int, videos long, effect double")
