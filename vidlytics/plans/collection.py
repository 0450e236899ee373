"""What the collector missed, refused or should watch: failed calls, rejected items, videos to request again, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.functions import parse_published, pct
from vidlytics.operators import best_per_group, join_on, last_before, split_in_order
from vidlytics.plans.cleaning import standardize_category
from vidlytics.plans.ingest import extract_channels, extract_videos, run_channel_ids
from vidlytics.sources.api_log import SEARCH, VIDEOS, route_items
from vidlytics.sources.tables import written

#: Views from which a video counts as viral.
VIRAL_VIEWS = 1_000_000
ALERT_COLUMNS = ["title", "channel_id", "category", "view_count", "viral_since"]


def call_error_rates(calls: DataFrame) -> DataFrame:
    """Calls, requests, retries and failures per run, category and endpoint.

    Calls with the same ``request_id`` are attempts at one request. A call
    without an answer has failed; a request is lost if none of its calls
    succeeded. Calls without a ``request_id`` count as calls only.
    """
    group = ["run_id", "category", "endpoint"]
    answered = F.coalesce(F.col("http_status") == 200, F.lit(False))
    requests = calls.groupBy(*group, "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~answered).alias("failed"))
    lost = F.col("request_id").isNotNull() & (F.col("failed") == F.col("n"))
    out = requests.groupBy(*group).agg(
        F.sum("n").alias("calls"), F.count("request_id").alias("requests"), F.sum("failed").alias("failed_calls"),
        F.count_if(lost).alias("lost_requests"))
    retries = F.col("calls") - F.col("requests")
    return out.select(*group, "calls", "requests", retries.alias("retries"), "failed_calls", "lost_requests",
                      pct(F.col("failed_calls"), F.col("calls")).alias("error_pct"), pct(retries, F.col("calls")).alias("retry_pct"))


def refetch_queue(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Videos among the search hits whose details never arrived in any run, and why.

    Each comes with the category and time of its earliest hit and the number of
    requests that asked for it.
    """
    items = route_items(log).filter(F.col("item_id").isNotNull() & (F.col("item_id") != ""))
    hits = items.filter(F.col("endpoint") == SEARCH).select(F.col("item_id").alias("video_id"), "category", "collected_at", "run_id", "seq")
    first = best_per_group(hits, ["video_id"], [F.col("collected_at"), F.col("run_id"), F.col("seq")], ["category", "collected_at"])
    arrived = items.filter(F.col("endpoint") == VIDEOS).select(F.col("item_id").alias("video_id"))
    asked = calls.filter(F.col("endpoint") == VIDEOS).select("request_id", "http_status", F.explode("requested_ids").alias("video_id"))
    asked = asked.groupBy("video_id").agg(F.count_distinct("request_id").alias("requests"),
                                          F.count_if(F.col("http_status") == 200).alias("answers"))
    requests = F.coalesce("requests", F.lit(0).cast("long"))
    reason = F.when(requests == 0, "not requested").when(F.col("answers") > 0, "not returned").otherwise("call failed")
    return first.join(arrived, "video_id", "left_anti").join(asked, "video_id", "left").select(
        "video_id", "category", F.col("collected_at").alias("first_found"), requests.alias("requests"), reason.alias("reason"))


def ingest_rejects(log: DataFrame) -> DataFrame:
    """Every video item that the log load leaves out in its run, with the first reason that applies.

    Replayed envelopes count once. A video that a later run replaces is no reject.
    """
    snippet = F.col("item.snippet")
    missing = [F.coalesce(c, F.lit("")) == "" for c in (
        F.col("item.id"), snippet["title"], snippet["channelId"], snippet["publishedAt"])]
    unreadable = F.when(missing[0] | missing[1] | missing[2] | missing[3], "missing field").when(
        parse_published(snippet["publishedAt"]).isNull(), "bad publish time")
    items = route_items(log).filter(F.col("endpoint") == VIDEOS).select(
        "run_id", "seq", F.col("pos").cast("int").alias("pos"), F.col("item.id").alias("video_id"),
        snippet["channelId"].alias("channel_id"), unreadable.alias("reason")).distinct()
    loaded = run_channel_ids(extract_channels(log, dedupe=False)).withColumn("is_loaded", F.lit(True))
    items = items.join(loaded, ["run_id", "channel_id"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("is_loaded").isNull(), "channel not loaded")))
    firsts = items.filter(F.col("reason").isNull()).groupBy("run_id", "video_id").agg(F.min(F.struct("seq", "pos")).alias("first"))
    repeated = F.when(F.struct("seq", "pos") != F.col("first"), "duplicate")
    return items.join(firsts, ["run_id", "video_id"], "left").select(
        "run_id", "seq", "pos", "video_id", F.coalesce("reason", repeated).alias("reason")).filter(F.col("reason").isNotNull())


def _counted_sightings(log: DataFrame, *tables: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every sighting of a video with an id, a time and any views, in the log and in ``tables``."""
    columns = ["video_id", "collected_at", "view_count", *more]
    seen = extract_videos(log, dedupe=False).select(*columns)
    for table in tables:
        seen = seen.unionByName(table.select(*columns))
    return seen.filter((F.col("view_count") > 0) & F.col("video_id").isNotNull() & F.col("collected_at").isNotNull())


def video_growth(log: DataFrame, *tables: DataFrame) -> DataFrame:
    """Views gained per day by each video between its first and its latest sighting in the log and in ``tables``.

    Sightings without an id, a time or any views are left out, as 0 also stands for
    an unreadable count. Of those at one time the largest count stands. Videos seen
    at only one time are left out.
    """
    seen, views = _counted_sightings(log, *tables), F.col("view_count")
    ends = seen.groupBy("video_id").agg(
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"),
        F.min_by(views, F.struct("collected_at", -views)).alias("first_views"),
        F.max_by(views, F.struct("collected_at", views)).alias("last_views")).filter("first_seen < last_seen")
    gained = F.col("last_views") - F.col("first_views")
    days = F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("last_seen")) / F.lit(86_400e6)
    return ends.select("*", gained.alias("views_gained"), (gained / days).alias("views_per_day"))


def views_gained_by_week(log: DataFrame, *tables: DataFrame) -> DataFrame:
    """Views that each category's videos gained in each ISO week, from what the log and ``tables`` saw of them.

    Sightings count as in ``video_growth``. The change between two sightings of a video is
    spread evenly over the time between them, and may be negative. A video belongs to the
    category of its latest sighting.
    """
    seen = standardize_category(_counted_sightings(log, *tables, more=("category",)))
    seen = seen.groupBy("video_id", "collected_at").agg(F.max("view_count").alias("view_count"), F.min_by("category", F.struct(-F.col("view_count"), "category")).alias("category"))
    seen = written(seen, "video-sightings")
    latest = seen.groupBy("video_id").agg(F.max_by("category", "collected_at").alias("category"))
    by, order = ["video_id"], ["collected_at"]
    rows = last_before(split_in_order(seen.drop("category"), by, order), by, order, F.struct("collected_at", "view_count"), "before")
    start, end = F.col("before.collected_at"), F.col("collected_at")
    monday = [F.date_sub(F.to_date(at), F.weekday(at)) for at in (start, end - F.expr("INTERVAL 1 MICROSECOND"))]
    parts = rows.where("before IS NOT NULL").select(
        "video_id", start.alias("start"), end.alias("end"), (F.col("view_count") - F.col("before.view_count")).alias("gained"),
        F.explode(F.sequence(*monday, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    week, following = F.col("week_start").cast("timestamp_ntz"), F.date_add("week_start", 7).cast("timestamp_ntz")
    inside = F.timestamp_diff("MICROSECOND", F.greatest(F.col("start"), week), F.least(F.col("end"), following))
    gained = F.col("gained") * (inside / F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")))
    weekly = parts.groupBy("video_id", "week_start").agg(F.sum(gained).alias("gained"))
    return weekly.join(latest, "video_id").groupBy("category", "week_start").agg(
        F.sum("gained").alias("views_gained"), F.count(F.lit(1)).alias("videos"))


def removed_videos(log: DataFrame, calls: DataFrame, videos: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Stored videos that the platform no longer returns: a successful call asked for them after they were last seen.

    The log holds whole seconds, so calls are compared by these. Failed calls prove nothing.
    """
    arrived = route_items(log).where(F.col("endpoint") == VIDEOS).select(F.col("item_id").alias("video_id"), "collected_at")
    stored = [t.select("video_id", "collected_at", F.lit(name).alias("held_by")) for name, t in (("videos", videos), ("cleaned", cleaned))]
    seen = arrived.withColumn("held_by", F.lit(None).cast("string")).unionByName(stored[0]).unionByName(stored[1])
    held = seen.groupBy("video_id").agg(
        F.max("collected_at").alias("last_seen"), F.coalesce(F.bool_or(F.col("held_by") == "videos"), F.lit(False)).alias("in_videos"),
        F.coalesce(F.bool_or(F.col("held_by") == "cleaned"), F.lit(False)).alias("in_videos_cleaned")).where("in_videos OR in_videos_cleaned")
    asked = calls.where((F.col("endpoint") == VIDEOS) & (F.col("http_status") == 200)).select(F.explode("requested_ids").alias("video_id"), "called_at")
    later = join_on(asked.where("video_id IS NOT NULL").distinct(), held, ["video_id"]).where(F.date_trunc("second", "called_at").cast("timestamp_ntz") > F.col("last_seen"))
    return later.groupBy("video_id", "last_seen", "in_videos", "in_videos_cleaned").agg(F.min("called_at").alias("missing_since")).select(
        "video_id", "last_seen", "missing_since", "in_videos", "in_videos_cleaned")


def first_viral_sightings(log: DataFrame) -> DataFrame:
    """Each video's earliest sighting with ``VIRAL_VIEWS`` views or more; ``log`` may be a stream.

    ``first`` holds what orders the sightings, then ``ALERT_COLUMNS``, so the least
    ``first`` of several results for a video is its overall one.
    """
    viral = extract_videos(log, dedupe=False).filter(F.col("view_count") >= VIRAL_VIEWS)
    row = F.struct("collected_at", "run_id", "seq", "pos", "title", "channel_id", "category", "view_count",
                   F.col("collected_at").alias("viral_since"))
    return viral.groupBy("video_id").agg(F.min(row).alias("first"))
