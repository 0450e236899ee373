"""Channels over time: how their figures changed, what audience a video met, and when they upload a lot.

One channel may hold a large share of all rows, so nothing here gathers a channel's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions import mean
from vidlytics.operators import join_on, last_before, latest_per_key, rank_within_groups, split_in_order
from vidlytics.plans.ingest import extract_channels, extract_videos

#: What a channel is known by at a time.
STATE = ["channel_name", "subscriber_count", "total_video_count", "total_channel_views", "country"]
#: Videos of a channel that one task looks at together.
BLOCK_VIDEOS = 10_000


def channel_sightings(log: DataFrame, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Each channel's ``STATE`` at every time it was collected, once per time.

    Of several sightings at one time, the log's last one counts, then the last of
    ``batch``, then the ``stored`` row. Sightings without a time are left out.
    """
    sources = [stored, batch, extract_channels(log, dedupe=False)]
    seen = None
    for priority, rows in enumerate(sources):
        places = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c)
                  for c, kind in (("run_id", "string"), ("seq", "long"), ("pos", "int"))]
        part = rows.where("collected_at IS NOT NULL").select("channel_id", "collected_at", *STATE, *places, F.lit(priority).alias("source"))
        seen = part if seen is None else seen.unionByName(part)
    order = [F.col(c) for c in ("source", "run_id", "seq", "pos", *STATE)]
    return latest_per_key(seen, ["channel_id", "collected_at"], order, STATE)


def channel_history(sightings: DataFrame) -> DataFrame:
    """Periods in which a channel's ``STATE`` stayed the same, from ``channel_sightings``.

    A period lasts until the next begins; ``valid_to`` is NULL for a channel's last. NULLs
    count as equal. Values that return after a change begin a period of their own.
    """
    by, order = ["channel_id"], ["collected_at"]
    state = F.struct(*STATE)
    rows = last_before(split_in_order(sightings, by, order), by, order, state, "__before")
    changed = F.col("__before").isNull() | ~state.eqNullSafe(F.col("__before"))
    rows = rows.withColumn("__start", F.when(changed, F.col("collected_at"))).drop("__before")
    rows = last_before(rows, by, order, F.col("__start"), "valid_from", inclusive=True)
    rows = last_before(rows, by, order, F.col("__start"), "valid_to", backwards=True)
    return rows.groupBy("channel_id", "valid_from", "valid_to", *STATE).agg(F.count(F.lit(1)).alias("sightings"))


def subscribers_at_sighting(log: DataFrame, sightings: DataFrame) -> DataFrame:
    """Every video item of the log with its channel's latest subscriber count up to that time.

    ``sightings`` are ``channel_sightings``. A sighting without a count still replaces an
    earlier one with a count.
    """
    columns = ["run_id", "seq", "pos", "video_id", "channel_id", "collected_at", "view_count"]
    videos = extract_videos(log).select(*columns, F.lit(True).alias("is_video"))
    seen = F.struct("subscriber_count", F.col("collected_at").alias("at")).alias("seen")
    both = videos.unionByName(sightings.select("channel_id", "collected_at", seen, F.lit(False).alias("is_video")), allowMissingColumns=True)
    by, order = ["channel_id"], ["collected_at", "is_video", "run_id", "seq", "pos"]  # a sighting at the same time comes first
    out = last_before(split_in_order(both, by, order), by, order, F.col("seen"), "latest").where("is_video")
    subscribers = F.col("latest.subscriber_count")
    return out.select(*columns, subscribers.alias("subscriber_count"), F.col("latest.at").alias("subscribers_seen_at"),
                      F.try_divide(F.col("view_count").cast("double"), subscribers.cast("double")).alias("views_per_subscriber"))


def upload_bursts(videos: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Runs of a channel's uploads with at most ``gap_hours`` between neighbours, from two videos on.

    ``views_lift`` compares a burst's mean views with those of all the channel's videos
    that have a publish time.
    """
    by, order = ["channel_id"], ["published_at", "video_id"]
    dated = videos.where("published_at IS NOT NULL").select(*by, *order, "view_count")
    rows = last_before(split_in_order(dated, by, order), by, order, F.col("published_at"), "__before")
    goes_on = F.timestamp_diff("MICROSECOND", F.col("__before"), F.col("published_at")) <= gap_hours * 3_600_000_000
    start = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("published_at"))
    rows = last_before(rows, by, order, start, "burst_start", inclusive=True)
    bursts = rows.groupBy(*by, "burst_start").agg(
        F.max("published_at").alias("burst_end"), F.count(F.lit(1)).alias("videos"), mean(F.col("view_count")).alias("avg_views")).where("videos > 1")
    usual = dated.groupBy(*by).agg(mean(F.col("view_count")).alias("usual_views"))
    return join_on(bursts, usual, by).select(
        *by, "burst_start", "burst_end", "videos", "avg_views", F.try_divide("avg_views", "usual_views").alias("views_lift"))


def breakout_videos(videos: DataFrame, before: int = 10, times: int = 10) -> DataFrame:
    """Videos with at least ``times`` the views that were usual for their channel just before.

    Usual is the median of the ``before`` videos published before it; a channel's first ones are not
    judged. Videos without a publish time or a view count are left out. A channel's videos
    are numbered and dealt out in blocks, each with the last videos of the block before.
    """
    dated = videos.where("published_at IS NOT NULL AND view_count IS NOT NULL").select(
        "video_id", "channel_id", "category", "published_at", "view_count")
    placed = rank_within_groups(dated, ["channel_id"], [F.col("published_at"), F.col("video_id")], rank_col="place")
    block = F.floor(F.col("place") / BLOCK_VIDEOS)
    is_needed_next = F.col("place") % BLOCK_VIDEOS >= BLOCK_VIDEOS - before
    blocks = F.when(is_needed_next, F.array(block, block + 1)).otherwise(F.array(block))
    dealt = placed.select("*", block.alias("own_block"), F.explode(blocks).alias("block"))
    earlier = Window.partitionBy("channel_id", "block").orderBy("place").rowsBetween(-before, -1)
    judged = dealt.withColumn("earlier", F.array_sort(F.collect_list("view_count").over(earlier))).where(
        (F.col("block") == F.col("own_block")) & (F.size("earlier") == before))
    middle = [F.get("earlier", F.lit(i)).cast("double") for i in ((before - 1) // 2, before // 2)]
    usual = judged.withColumn("usual_views", (middle[0] + middle[1]) / 2).where("usual_views > 0")
    return usual.where(F.col("view_count") >= times * F.col("usual_views")).select(
        *dated.columns, "usual_views", (F.col("view_count") / F.col("usual_views")).alias("multiple"))
