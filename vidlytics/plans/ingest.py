"""Ingestion: from the raw API call log to the stored ``channels`` and ``videos`` tables.

The collector's per-item helpers become column expressions over exploded
response items. Run-scoped rules (first sighting wins, a video needs its
channel loaded in the same run) are joins and aggregates keyed by run, and
runs are applied in the order of their first call, so a later run replaces an
earlier one. Replayed envelopes (same ``run_id`` and ``seq``) count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.functions import (
    engagement_ratios,
    rounded_quotient,
    parse_count,
    parse_duration,
    parse_published,
    strip_ws,
    tag_features,
    title_features,
    upload_day,
    upload_hour,
)
from vidlytics.operators import best_per_group, join_small, latest_per_key, upsert
from vidlytics.schemas import CHANNEL_COLUMNS, VIDEO_COLUMNS
from vidlytics.sources.api_log import CHANNELS, SEARCH, VIDEOS, route_items
from vidlytics.sources.tables import written

EXTRACTED_VIDEO_COLUMNS = [
    "run_id", "seq", "pos", "video_id", "title", "channel_id", "channel_name", "category", "published_at",
    "upload_hour", "upload_day", "view_count", "like_count", "comment_count", "duration_seconds", "tags", "tag_count",
    "title_length", "title_word_count", "engagement_rate", "like_to_view_ratio", "comment_to_view_ratio",
    "collected_at",
]
EXTRACTED_CHANNEL_COLUMNS = ["run_id", "seq", "pos", *CHANNEL_COLUMNS]
DEFAULT_COLLECTION_TARGET = 500


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def extract_videos(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per valid video item: parsed counts, duration, publish time, tag and title features, ratios.

    Items without id, title or channel id, or without a valid ISO-8601
    publish time, are dropped; missing statistics give zero counts. Replayed
    envelopes yield identical rows; ``dedupe`` keeps one of each, and callers
    that reduce per key anyway pass ``dedupe=False``.
    """
    items = route_items(log).filter(F.col("endpoint") == VIDEOS)
    sn, st = F.col("item.snippet"), F.col("item.statistics")
    df = items.select(
        "run_id", "seq", F.col("pos").cast("int").alias("pos"), F.col("item.id").alias("video_id"),
        sn.getField("title").alias("title"), sn.getField("channelId").alias("channel_id"),
        strip_ws(F.coalesce(sn.getField("channelTitle"), F.lit(""))).alias("channel_name"),
        "category", parse_published(sn.getField("publishedAt")).alias("published_at"),
        parse_count(st.getField("viewCount")).alias("view_count"),
        parse_count(st.getField("likeCount")).alias("like_count"),
        parse_count(st.getField("commentCount")).alias("comment_count"),
        parse_duration(F.col("item.contentDetails.duration")).alias("duration_seconds"),
        sn.getField("tags").alias("__tags"), "collected_at",
    ).filter(_non_empty(F.col("video_id")) & _non_empty(F.col("title")) & _non_empty(F.col("channel_id"))
             & F.col("published_at").isNotNull())
    tags, tag_count = tag_features(F.col("__tags"))
    length, words = title_features(F.col("title"))
    eng, like_r, comment_r = engagement_ratios(F.col("view_count"), F.col("like_count"), F.col("comment_count"))
    df = df.select(
        "*", upload_hour(F.col("published_at")).alias("upload_hour"), upload_day(F.col("published_at")).alias("upload_day"),
        tags.alias("tags"), tag_count.alias("tag_count"), length.alias("title_length"),
        words.alias("title_word_count"), eng.alias("engagement_rate"), like_r.alias("like_to_view_ratio"),
        comment_r.alias("comment_to_view_ratio"))
    out = df.select(*EXTRACTED_VIDEO_COLUMNS)
    return out.distinct() if dedupe else out


def extract_channels(log: DataFrame, with_category: bool = False, dedupe: bool = True) -> DataFrame:
    """One typed row per channel item with an id: trimmed name ('' when missing), counts (0 when malformed).

    ``with_category`` adds the envelope's category, which reports group on;
    ``dedupe`` as in ``extract_videos``.
    """
    items = route_items(log).filter((F.col("endpoint") == CHANNELS) & _non_empty(F.col("item.id")))
    sn, st = F.col("item.snippet"), F.col("item.statistics")
    out = items.select(
        "run_id", "seq", F.col("pos").cast("int").alias("pos"), F.col("item.id").alias("channel_id"),
        strip_ws(F.coalesce(sn.getField("title"), F.lit(""))).alias("channel_name"),
        parse_count(st.getField("subscriberCount")).alias("subscriber_count"),
        F.coalesce(parse_count(st.getField("videoCount")).try_cast("int"), F.lit(0)).alias("total_video_count"),
        parse_count(st.getField("viewCount")).alias("total_channel_views"),
        sn.getField("country").alias("country"), "collected_at", *(["category"] if with_category else []),
    )
    return out.distinct() if dedupe else out


def dedup_search_hits(log: DataFrame) -> DataFrame:
    """First sighting of each video per run among search hits: run_id, video_id, category, seq, pos."""
    hits = route_items(log).filter((F.col("endpoint") == SEARCH) & _non_empty(F.col("item_id")))
    hits = hits.select("run_id", F.col("item_id").alias("video_id"), "category", "seq",
                       F.col("pos").cast("int").alias("pos"))
    return best_per_group(hits, ["run_id", "video_id"], [F.col("seq"), F.col("pos")], ["category", "seq", "pos"])


def run_starts(log: DataFrame) -> DataFrame:
    """Each run's earliest call time, which orders runs."""
    return log.groupBy("run_id").agg(F.min("collected_at").alias("run_start"))


def run_channel_ids(channels: DataFrame) -> DataFrame:
    return channels.select("run_id", "channel_id").distinct()


def loadable_videos(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Per run, the extracted videos whose channel was loaded in that run, first sighting (seq, pos) winning."""
    kept = videos.join(run_channel_ids(channels), ["run_id", "channel_id"], "left_semi")
    rest = [c for c in videos.columns if c not in ("run_id", "video_id")]
    return best_per_group(kept, ["run_id", "video_id"], [F.col("seq"), F.col("pos")], rest)


def skipped_for_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Extracted video rows set aside because their channel was not loaded in their run."""
    return videos.join(run_channel_ids(channels), ["run_id", "channel_id"], "left_anti")


def latest_run_rows(rows: DataFrame, starts: DataFrame, key: str, columns: list[str], within: list[str]) -> DataFrame:
    """One row per ``key``: from the latest run, then the greatest ``within`` order inside it."""
    j = join_small(rows, starts, ["run_id"])
    order = [F.col("run_start"), F.col("run_id"), *[F.col(c) for c in within]]
    return latest_per_key(j, [key], order, columns)


@dataclass
class IngestResult:
    """Tables a log load leaves, and the number of video rows skipped for a missing channel."""

    videos: DataFrame
    channels: DataFrame
    skipped: DataFrame


def ingest_log(log: DataFrame, stored_videos: DataFrame, stored_channels: DataFrame) -> IngestResult:
    """Load the log into both tables: channels by last sighting, videos by latest run and first sighting.

    Replayed envelopes give identical candidate rows, which the per-key
    reductions below collapse, so envelopes are never shuffled whole.
    """
    return ingest_items(extract_videos(log, dedupe=False), extract_channels(log, dedupe=False), run_starts(log),
                        stored_videos, stored_channels)


def ingest_items(vids: DataFrame, chans: DataFrame, starts: DataFrame, stored_videos: DataFrame,
                 stored_channels: DataFrame) -> IngestResult:
    """``ingest_log`` from already extracted video and channel items and the run starts.

    A job that writes several outputs extracts the items once, writes them,
    and passes the written tables here, so the nested log is parsed once.
    """
    ch_rows = latest_run_rows(chans, starts, "channel_id", CHANNEL_COLUMNS, ["seq", "pos"])
    new_channels = upsert(stored_channels, ch_rows, ["channel_id"], CHANNEL_COLUMNS)
    loadable = loadable_videos(vids, chans)
    # Within a run the winner is already unique per video; across runs the latest run wins.
    v_rows = latest_run_rows(loadable, starts, "video_id", VIDEO_COLUMNS, [])
    new_videos = upsert(stored_videos, v_rows, ["video_id"], VIDEO_COLUMNS)
    skipped = skipped_for_channel(vids, chans).distinct().agg(F.count(F.lit(1)).alias("videos_skipped"))
    return IngestResult(new_videos, new_channels, skipped)


def restore_items(vids: DataFrame, chans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``videos`` and ``channels`` tables from a backup's items: the last row of each id wins whole.

    A video counts only if its channel is anywhere in the backup.
    """
    order = [F.col("seq"), F.col("pos")]
    channels = latest_per_key(chans, ["channel_id"], order, CHANNEL_COLUMNS).select(*CHANNEL_COLUMNS)
    known = vids.join(chans.select("channel_id").distinct(), "channel_id", "left_semi")
    return latest_per_key(known, ["video_id"], order, VIDEO_COLUMNS).select(*VIDEO_COLUMNS), channels


def category_quota(log: DataFrame, categories: DataFrame, total: int = DEFAULT_COLLECTION_TARGET) -> DataFrame:
    """Admit whole result pages per (run, category) while the rows admitted so far are below the target.

    The target is ceil(total / number of categories). The running count is a
    window over envelopes (pages), not over video rows. The loadable videos are
    written once, then counted and filtered from there.
    """
    from pyspark.sql import Window

    target = categories.select(F.ceil(F.lit(total) / F.count(F.lit(1)))).scalar()
    cand = written(loadable_videos(extract_videos(log, dedupe=False), extract_channels(log, dedupe=False)).select(
        "run_id", "category", "seq", "video_id"), "loadable-videos")
    pages = log.filter(F.col("endpoint") == VIDEOS).select("run_id", "category", "seq").distinct()
    per_page = cand.groupBy("run_id", "seq").agg(F.count(F.lit(1)).alias("__c"))
    pages = pages.join(per_page, ["run_id", "seq"], "left").withColumn("__c", F.coalesce("__c", F.lit(0)))
    w = Window.partitionBy("run_id", "category").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))
    admitted = pages.filter(F.col("__before") < target).select("run_id", "seq")
    return cand.join(admitted, ["run_id", "seq"], "left_semi").select("run_id", "category", "seq", "video_id")


def collection_report(log: DataFrame) -> DataFrame:
    """Videos loaded and channels loaded per category, summed over runs, plus a total row (category NULL)."""
    chans = extract_channels(log, with_category=True, dedupe=False)
    loaded = loadable_videos(extract_videos(log, dedupe=False), chans)
    first_ch = best_per_group(chans, ["run_id", "channel_id"], [F.col("seq"), F.col("pos")], ["category"])
    return report_from(loaded, first_ch)


def report_from(loaded_videos: DataFrame, first_channels: DataFrame) -> DataFrame:
    v = loaded_videos.select("category", F.lit(1).alias("v"), F.lit(0).alias("c"))
    c = first_channels.select("category", F.lit(0).alias("v"), F.lit(1).alias("c"))
    out = v.unionByName(c).rollup("category").agg(
        F.sum("v").cast("long").alias("videos"), F.sum("c").cast("long").alias("channels"))
    return out.orderBy(F.col("category").asc_nulls_last())


def channel_growth(log: DataFrame) -> DataFrame:
    """Change of each channel's counts between its first and its latest collection run.

    Within a run a channel's last sighting (greatest seq, pos) stands, as in
    the log load; runs are ordered by their first call. Channels seen in only
    one run are left out. One aggregate per channel with map-side partial
    results: the first row is the minimum by (run_start, run_id, -seq, -pos),
    the latest the maximum by (run_start, run_id, seq, pos), so replayed
    envelopes collapse and no channel's sightings are gathered in one task.
    """
    chans = join_small(extract_channels(log, dedupe=False), run_starts(log), ["run_id"])
    row = F.struct("run_id", "collected_at", "subscriber_count", "total_channel_views", "total_video_count")
    first = F.min_by(row, F.struct("run_start", "run_id", -F.col("seq"), -F.col("pos")))
    last = F.max_by(row, F.struct("run_start", "run_id", "seq", "pos"))
    g = chans.groupBy("channel_id").agg(first.alias("f"), last.alias("l")).filter(
        F.col("f.run_id") != F.col("l.run_id"))
    subs = F.col("l.subscriber_count") - F.col("f.subscriber_count")
    return g.select(
        "channel_id", F.col("f.run_id").alias("first_run_id"), F.col("l.run_id").alias("last_run_id"),
        F.col("f.collected_at").alias("first_collected_at"), F.col("l.collected_at").alias("last_collected_at"),
        F.col("f.subscriber_count").alias("first_subscribers"), F.col("l.subscriber_count").alias("last_subscribers"),
        subs.alias("subscriber_change"),
        (F.col("l.total_channel_views") - F.col("f.total_channel_views")).alias("view_change"),
        (F.col("l.total_video_count") - F.col("f.total_video_count")).alias("video_count_change"),
        rounded_quotient(subs, F.col("f.subscriber_count"), 2, times=100).alias("subscriber_growth_pct"),
    )


def missing_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel ids referenced by videos but absent from channels, with how many videos refer to each.

    Videos are counted per channel before the join, so a channel with many of them sends one row per task.
    """
    refs = videos.filter(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(F.count(F.lit(1)).alias("videos_count"))
    return refs.join(channels.select("channel_id"), "channel_id", "left_anti")


@dataclass
class ForeignKeyResult:
    kept: DataFrame
    rejected: DataFrame
    skipped: DataFrame


def enforce_channel_fk(videos: DataFrame, channels: DataFrame) -> ForeignKeyResult:
    """Videos whose channel is loaded, the rejects (NULL or unknown channel) and their count."""
    keys = channels.select("channel_id")
    kept = videos.join(keys, "channel_id", "left_semi").select(*VIDEO_COLUMNS)
    rejected = videos.join(keys, "channel_id", "left_anti").select(*VIDEO_COLUMNS)
    return ForeignKeyResult(kept, rejected, rejected.agg(F.count(F.lit(1)).alias("videos_skipped")))
