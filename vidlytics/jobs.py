"""Every analysis and pipeline as a job over a folder of stored tables.

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding
``<name>.parquet`` for each stored table, and returns a DataFrame. Jobs that
write (loads, upserts, exports) write under a fresh run folder inside the
shared ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.operators import join_small
from vidlytics.plans import channels as channel_plans
from vidlytics.plans import cleaning, collection, dashboard, effects, exploration, forecasts, ingest, marts, reports, search, similarity, storage, suggestions, tags, trends
from vidlytics.schemas import CHANNELS, VIDEOS, VIDEOS_CLEANED
from vidlytics.session import run_folder
from vidlytics.sources import TableStore, raw_log_append as _raw_log_append, raw_log_read as _raw_log_read
from vidlytics.sources import read_backup, read_csv_typed, read_table, write_backup, write_csv
from vidlytics.streaming import current_alerts, start_request_watch, start_viral_alerts, unanswered

#: Collection time given to rows restored from a backup, which has none.
RESTORED_AT = dt.datetime(2026, 7, 1)
#: Views of videos published from then on are forecast from the earlier ones.
FORECAST_FROM = dt.datetime(2026, 4, 1)


def _vc(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "videos_cleaned")


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


# Analyses of the analysis table -------------------------------------------------

def top_videos_per_category(spark, tables):
    return reports.top_videos_per_category(_vc(spark, tables))


def category_averages(spark, tables):
    return reports.category_averages(_vc(spark, tables))


def best_upload_hours(spark, tables):
    return reports.best_upload_hours(_vc(spark, tables))


def best_upload_days(spark, tables):
    return reports.best_upload_days(_vc(spark, tables))


def tier_counts_by_category(spark, tables):
    return reports.tier_counts_by_category(_vc(spark, tables))


def top_channels_by_engagement(spark, tables):
    return reports.top_channels_by_engagement(_vc(spark, tables))


def weekly_growth(spark, tables):
    return reports.weekly_growth(_vc(spark, tables))


def channel_rank_in_category(spark, tables):
    return reports.channel_rank_in_category(_vc(spark, tables))


def running_video_total(spark, tables):
    return reports.running_video_total(_vc(spark, tables))


def above_category_average(spark, tables):
    return reports.above_category_average(_vc(spark, tables))


def channels_above_category(spark, tables):
    return reports.channels_above_category(_vc(spark, tables))


def top_tags(spark, tables):
    return reports.top_tags(_vc(spark, tables))


def tag_performance(spark, tables):
    return reports.tag_performance(_vc(spark, tables))


def engagement_deciles(spark, tables):
    return reports.engagement_deciles(_vc(spark, tables))


def title_length_buckets(spark, tables):
    return reports.title_length_buckets(_vc(spark, tables))


def consistent_channels(spark, tables):
    return reports.consistent_channels(_vc(spark, tables))


def category_view_share(spark, tables):
    return reports.category_view_share(_vc(spark, tables))


def recent_vs_older(spark, tables):
    return reports.recent_vs_older(_vc(spark, tables))


def duration_performance(spark, tables):
    return reports.duration_performance(_vc(spark, tables))


def engagement_by_duration_and_tier(spark, tables):
    return reports.engagement_by_duration_and_tier(_vc(spark, tables))


def weekly_channel_rank(spark, tables):
    return reports.weekly_channel_rank(_vc(spark, tables))


def top_quintile_channels(spark, tables):
    return reports.top_quintile_channels(_vc(spark, tables))


def category_scorecard(spark, tables):
    return reports.category_scorecard(_vc(spark, tables))


# Dashboard pages -------------------------------------------------------------

def overview_kpis(spark, tables):
    return dashboard.overview_kpis(_vc(spark, tables))


def category_counts(spark, tables):
    return dashboard.category_counts(_vc(spark, tables))


def category_engagement(spark, tables):
    return dashboard.category_engagement(_vc(spark, tables))


def tier_distribution(spark, tables):
    return dashboard.tier_distribution(_vc(spark, tables))


def overview_insights(spark, tables):
    return dashboard.overview_insights(_vc(spark, tables))


def engagement_heatmap(spark, tables):
    return dashboard.engagement_heatmap(_vc(spark, tables))


def best_posting_slot(spark, tables):
    return dashboard.best_posting_slot(_vc(spark, tables))


def hourly_views(spark, tables):
    return dashboard.hourly_views(_vc(spark, tables))


def day_ranking(spark, tables):
    return dashboard.day_ranking(_vc(spark, tables))


def channel_leaderboard(spark, tables):
    return dashboard.channel_leaderboard(_vc(spark, tables))


def top_channels_by_views(spark, tables):
    return dashboard.top_channels_by_views(_vc(spark, tables))


def rising_stars(spark, tables):
    return dashboard.rising_stars(_vc(spark, tables))


def video_explorer(spark, tables):
    return dashboard.video_explorer(_vc(spark, tables))


def filter_domains(spark, tables):
    return dashboard.filter_domains(_vc(spark, tables))


def category_kpis(spark, tables):
    return dashboard.category_kpis(_vc(spark, tables))


def category_top_videos(spark, tables):
    return dashboard.category_top_videos(_vc(spark, tables))


def category_best_slot(spark, tables):
    return dashboard.category_best_slot(_vc(spark, tables))


def dataset_status(spark, tables):
    return dashboard.dataset_status(_vc(spark, tables))


def coerce_types(spark, tables):
    return cleaning.coerce_types(_vc(spark, tables))


# Exploratory statistics -------------------------------------------------------

def engagement_histogram(spark, tables):
    return exploration.engagement_histogram(_vc(spark, tables))


def engagement_kde(spark, tables):
    return exploration.engagement_kde(_vc(spark, tables))


def global_medians(spark, tables):
    return exploration.global_medians(_vc(spark, tables))


def approx_global_medians(spark, tables):
    return exploration.approx_global_medians(_vc(spark, tables))


def engagement_box_stats(spark, tables):
    return exploration.engagement_box_stats(_vc(spark, tables))


def views_log_histogram(spark, tables):
    return exploration.views_log_histogram(_vc(spark, tables))


def views_violin_by_tier(spark, tables):
    return exploration.views_violin_by_tier(_vc(spark, tables))


def approx_view_quartiles_by_tier(spark, tables):
    return exploration.approx_view_quartiles_by_tier(_vc(spark, tables))


def most_viewed_videos(spark, tables):
    return exploration.most_viewed_videos(_vc(spark, tables))


def weekday_counts(spark, tables):
    return exploration.weekday_counts(_vc(spark, tables))


def viral_share_by_category(spark, tables):
    return exploration.viral_share_by_category(_vc(spark, tables))


def views_likes_correlation(spark, tables):
    return exploration.views_likes_correlation(_vc(spark, tables))


def subscribers_vs_avg_views(spark, tables):
    return exploration.subscribers_vs_avg_views(_vc(spark, tables))


def consistent_channels_sample(spark, tables):
    return exploration.consistent_channels_sample(_vc(spark, tables))


def correlation_matrix(spark, tables):
    return exploration.correlation_matrix(_vc(spark, tables))


def top_view_concentration(spark, tables):
    return exploration.top_view_concentration(_vc(spark, tables))


def subscribers_views_correlation(spark, tables):
    return exploration.subscribers_views_correlation(_vc(spark, tables))


def key_insights(spark, tables):
    return exploration.key_insights(_vc(spark, tables))


# Marts and measures -----------------------------------------------------------

def channels_summary(spark, tables):
    return marts.channels_summary(_vc(spark, tables))


def category_summary(spark, tables):
    return marts.category_summary(_vc(spark, tables))


def timing_analysis(spark, tables):
    return marts.timing_analysis(_vc(spark, tables))


def performance_tiers(spark, tables):
    return marts.performance_tiers(_vc(spark, tables))


def measure_avg_engagement(spark, tables):
    return marts.measure_avg_engagement(_vc(spark, tables))


def measure_viral_pct(spark, tables):
    return marts.measure_viral_pct(_vc(spark, tables))


def measure_top_category(spark, tables):
    return marts.measure_top_category(_vc(spark, tables))


def measure_mom_growth(spark, tables):
    return marts.measure_mom_growth(_vc(spark, tables))


def mom_growth_by_category(spark, tables):
    return marts.measure_mom_growth(_vc(spark, tables), by=("category",))


def star_join(spark, tables):
    return marts.star_join(_vc(spark, tables))


def bi_export(spark, tables):
    return marts.bi_export(spark, _vc(spark, tables), run_folder(spark, "bi_export"))


def csv_roundtrip_typed(spark, tables):
    """Write the analysis table as CSV with a header and read it back with its schema."""
    path = run_folder(spark, "csv_roundtrip") + "/videos_cleaned"
    write_csv(_vc(spark, tables), path)
    return read_csv_typed(spark, path, VIDEOS_CLEANED)


# Cleaning ---------------------------------------------------------------------

def clean_videos(spark, tables):
    """Clean, write the cleaned rows, their CSV and the report, and merge into the analysis table."""
    store = TableStore(spark, run_folder(spark, "clean_videos"))
    videos, channels = _t(spark, tables, "videos"), _t(spark, tables, "channels")
    cleaned = store.write("cleaned", cleaning.clean_videos(videos, channels))
    store.write("cleaning_report", cleaning.cleaning_report(videos, channels))
    write_csv(cleaned, f"{store.root}/cleaned_csv")
    store.write("videos_cleaned", storage.upsert_cleaned(_vc(spark, tables), cleaned))
    return cleaned


def cleaning_report(spark, tables):
    return cleaning.cleaning_report(_t(spark, tables, "videos"), _t(spark, tables, "channels"))


def approx_engagement_cap(spark, tables):
    return cleaning.approx_engagement_cap(_t(spark, tables, "videos"), _t(spark, tables, "channels"))


def upsert_cleaned(spark, tables):
    store = TableStore(spark, run_folder(spark, "upsert_cleaned"))
    cleaned = store.write("cleaned", cleaning.clean_videos(_t(spark, tables, "videos"), _t(spark, tables, "channels")))
    return store.write("videos_cleaned", storage.upsert_cleaned(_vc(spark, tables), cleaned))


# Stored tables ----------------------------------------------------------------

def upsert_channels(spark, tables):
    store = TableStore(spark, run_folder(spark, "upsert_channels"))
    return store.write("channels", storage.upsert_channels(_t(spark, tables, "channels"),
                                                           _t(spark, tables, "channel_batch")))


def upsert_videos(spark, tables):
    store = TableStore(spark, run_folder(spark, "upsert_videos"))
    return store.write("videos", storage.upsert_videos(_t(spark, tables, "videos"), _t(spark, tables, "video_batch")))


def integrity_check(spark, tables):
    return storage.integrity_check(_t(spark, tables, "channels"), _t(spark, tables, "videos"))


def missing_channels(spark, tables):
    return ingest.missing_channels(_t(spark, tables, "videos"), _t(spark, tables, "channels"))


def enforce_channel_fk(spark, tables):
    """Keep videos with a loaded channel; quarantine the rest and record how many were skipped."""
    store = TableStore(spark, run_folder(spark, "enforce_channel_fk"))
    res = ingest.enforce_channel_fk(_t(spark, tables, "videos"), _t(spark, tables, "channels"))
    rejected = store.write("videos_rejected", res.rejected)
    store.write("fk_report", rejected.agg(F.count(F.lit(1)).alias("videos_skipped")))
    return store.write("videos", res.kept)


def reconcile_cleaned(spark, tables):
    """Rows of the analysis table that a fresh cleaning would drop, add or change."""
    store = TableStore(spark, run_folder(spark, "reconcile_cleaned"))
    fresh = store.write("cleaned", cleaning.clean_videos(_t(spark, tables, "videos"), _t(spark, tables, "channels")))
    return storage.reconcile_cleaned(_vc(spark, tables), fresh)


def set_up_store(store: TableStore, channel_batch: DataFrame, video_batch: DataFrame) -> DataFrame:
    """Create the three tables where absent, load both batches and clean them; returns the analysis table.

    Videos of channels that are not loaded are refused, and counted in ``refused_videos``.
    """
    for name in ("channels", "videos", "videos_cleaned"):
        store.create(name)
    batch = storage.conform(channel_batch, CHANNELS, "seq")
    channels = store.write("channels", storage.upsert_channels(store.read("channels"), batch))
    checked = storage.conform(video_batch, VIDEOS, "seq")
    known = checked.join(channels.select("channel_id"), "channel_id", "left_semi")
    refused = checked.join(channels.select("channel_id"), "channel_id", "left_anti")
    store.write("refused_videos", refused.agg(F.count(F.lit(1)).alias("videos_refused")))
    videos = store.write("videos", storage.upsert_videos(store.read("videos"), known))
    cleaned = store.write("cleaned", cleaning.clean_videos(videos, channels))
    return store.write("videos_cleaned", storage.upsert_cleaned(store.read("videos_cleaned"), cleaned))


def bootstrap_store(spark, tables):
    """A new store from the first channel and video batches."""
    store = TableStore(spark, run_folder(spark, "bootstrap_store"))
    return set_up_store(store, _t(spark, tables, "channel_batch"), _t(spark, tables, "video_batch"))


# Channels and views over time ---------------------------------------------------

def _channel_sightings(spark, tables):
    return channel_plans.channel_sightings(_t(spark, tables, "api_log"), _t(spark, tables, "channels"), _t(spark, tables, "channel_batch"))


def channel_history(spark, tables):
    return channel_plans.channel_history(_channel_sightings(spark, tables))


def subscribers_at_sighting(spark, tables):
    return channel_plans.subscribers_at_sighting(_t(spark, tables, "api_log"), _channel_sightings(spark, tables))


def upload_bursts(spark, tables):
    return channel_plans.upload_bursts(_t(spark, tables, "videos"))


def tag_combinations(spark, tables):
    return tags.tag_combinations(_vc(spark, tables))


def distinct_tags_by_period(spark, tables):
    """Store the weekly summaries, then answer from these alone."""
    store = TableStore(spark, run_folder(spark, "distinct_tags_by_period"))
    return tags.distinct_tags_by_period(store.write("weekly_tags", tags.weekly_tag_summaries(_vc(spark, tables))))


def title_search(spark, tables):
    """Index all titles, then search them for the phrases that the collection uses."""
    videos, store = _vc(spark, tables), TableStore(spark, run_folder(spark, "title_search"))
    search.write_title_index(videos, store)
    found = store.write("found", search.search_titles(store, _t(spark, tables, "categories")))
    titled = join_small(videos.select("video_id", "title"), found, ["video_id"])
    return titled.select("search_phrase", "rank", "video_id", "title", "score")


def breakout_videos(spark, tables):
    return channel_plans.breakout_videos(_vc(spark, tables))


def posting_slot_effects(spark, tables):
    return effects.posting_slot_effects(_vc(spark, tables))


def view_change_points(spark, tables):
    return trends.view_change_points(_vc(spark, tables))


def forecast_views(spark, tables):
    """Learn from videos published before ``FORECAST_FROM``, save the forecast, and apply it to the later ones."""
    videos = _vc(spark, tables).where("published_at IS NOT NULL AND view_count >= 0")
    is_later = F.col("published_at") >= F.lit(FORECAST_FROM)
    earlier, later = videos.where(~is_later), videos.where(is_later)
    if earlier.isEmpty():
        return later.limit(0).select("video_id", F.col("view_count").alias("actual_views"), F.lit(0.0).alias("predicted_views"))
    path = run_folder(spark, "view_forecast")
    forecasts.fit_view_forecast(earlier, path)
    return forecasts.forecast_views(later, path).select("video_id", F.col("view_count").alias("actual_views"), "predicted_views")


def similar_channels(spark, tables):
    return similarity.similar_channels(_vc(spark, tables))


def suggest_categories(spark, tables):
    """Learn from videos published before ``FORECAST_FROM``, save the model, and suggest categories for the later videos and those without one."""
    videos = _vc(spark, tables)
    is_missing = F.col("category") == "None"
    is_earlier = F.coalesce(F.col("published_at") < F.lit(FORECAST_FROM), F.lit(False))
    known, asked = videos.where(~is_missing & is_earlier), videos.where(is_missing | ~is_earlier)
    if known.isEmpty():
        return asked.limit(0).select("video_id", "category", F.lit("").alias("suggested_category"))
    path = run_folder(spark, "category_model")
    suggestions.fit_category_model(known, path)
    return suggestions.suggest_categories(asked, path).select("video_id", "category", "suggested_category")


# The API call log -------------------------------------------------------------

def raw_log_read(spark, tables):
    return _raw_log_read(_t(spark, tables, "api_log"))


def raw_log_append(spark, tables):
    folder = run_folder(spark, "raw_log_append") + "/log"
    return _raw_log_append(spark, _t(spark, tables, "api_log"), folder)


def dedup_search_hits(spark, tables):
    return ingest.dedup_search_hits(_t(spark, tables, "api_log"))


def extract_videos(spark, tables):
    return ingest.extract_videos(_t(spark, tables, "api_log"))


def extract_channels(spark, tables):
    return ingest.extract_channels(_t(spark, tables, "api_log"))


def category_quota(spark, tables):
    return ingest.category_quota(_t(spark, tables, "api_log"), _t(spark, tables, "categories"))


def collection_report(spark, tables):
    return ingest.collection_report(_t(spark, tables, "api_log"))


def _load_log(spark, tables, job: str) -> tuple[TableStore, DataFrame, DataFrame]:
    store = TableStore(spark, run_folder(spark, job))
    log = _t(spark, tables, "api_log")
    # The nested log is parsed once; the three outputs read the flat items.
    vids = store.write("video_items", ingest.extract_videos(log, dedupe=False))
    chans = store.write("channel_items", ingest.extract_channels(log, dedupe=False))
    starts = store.write("run_starts", ingest.run_starts(log))
    res = ingest.ingest_items(vids, chans, starts, _t(spark, tables, "videos"), _t(spark, tables, "channels"))
    # Channels are published before videos, so every loaded video's channel is present.
    channels = store.write("channels", res.channels)
    videos = store.write("videos", res.videos)
    store.write("ingest_report", res.skipped)
    return store, videos, channels


def ingest_log(spark, tables):
    return _load_log(spark, tables, "ingest_log")[1]


def channel_growth(spark, tables):
    return ingest.channel_growth(_t(spark, tables, "api_log"))


def ingest_log_channels(spark, tables):
    return _load_log(spark, tables, "ingest_log_channels")[2]


def call_error_rates(spark, tables):
    return collection.call_error_rates(_t(spark, tables, "api_calls"))


def refetch_queue(spark, tables):
    return collection.refetch_queue(_t(spark, tables, "api_log"), _t(spark, tables, "api_calls"))


def ingest_rejects(spark, tables):
    """Write the items that the log load leaves out to a quarantine and return them."""
    store = TableStore(spark, run_folder(spark, "ingest_rejects"))
    return store.write("rejected_items", collection.ingest_rejects(_t(spark, tables, "api_log")))


def video_growth(spark, tables):
    return collection.video_growth(_t(spark, tables, "api_log"), _t(spark, tables, "videos"), _t(spark, tables, "video_batch"))


def views_gained_by_week(spark, tables):
    return collection.views_gained_by_week(_t(spark, tables, "api_log"), _t(spark, tables, "videos"), _t(spark, tables, "video_batch"))


def purge_removed_videos(spark, tables):
    """Delete videos that the platform no longer returns from both tables, and return them."""
    store = TableStore(spark, run_folder(spark, "purge_removed_videos"))
    videos, cleaned = _t(spark, tables, "videos"), _vc(spark, tables)
    removed = store.write("removed_videos", collection.removed_videos(_t(spark, tables, "api_log"), _t(spark, tables, "api_calls"), videos, cleaned))
    for name, table in (("videos", videos), ("videos_cleaned", cleaned)):
        store.write(name, join_small(table, removed.select("video_id"), ["video_id"], "left_anti"))
    return removed


def unanswered_requests(spark, tables):
    """Read calls and log as streams, and list the requests without an answer once no more can come."""
    root = run_folder(spark, "unanswered_requests")
    calls, log = (f"{tables.rstrip('/')}/{name}.parque[t]" for name in ("api_calls", "api_log"))  # patterns, as Spark streams from folders and patterns only
    for query in start_request_watch(spark, calls, log, root):
        query.awaitTermination()
    return unanswered(spark, root)


def viral_alerts(spark, tables):
    """Read the log as a stream and list the videos that have gone viral."""
    root = run_folder(spark, "viral_alerts")
    log = f"{tables.rstrip('/')}/api_log.parque[t]"  # a pattern, as Spark streams from folders and patterns only
    start_viral_alerts(spark, log, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return current_alerts(spark, f"{root}/alerts")


def restore_from_backup(spark, tables):
    """Back up the log's responses, then restore both tables from the backup alone."""
    store = TableStore(spark, run_folder(spark, "restore_from_backup"))
    write_backup(_t(spark, tables, "api_log"), f"{store.root}/backup")
    log = read_backup(spark, f"{store.root}/backup", RESTORED_AT)
    vids = store.write("video_items", ingest.extract_videos(log, dedupe=False))
    chans = store.write("channel_items", ingest.extract_channels(log, dedupe=False))
    videos, channels = ingest.restore_items(vids, chans)
    store.write("channels", channels)
    return store.write("videos", videos)


def refresh_from_log(spark, tables):
    """Log load, re-clean, merge into the analysis table, then rebuild and export the marts."""
    store, videos, channels = _load_log(spark, tables, "refresh_from_log")
    cleaned = store.write("cleaned", cleaning.clean_videos(videos, channels))
    store.write("cleaning_report", cleaning.cleaning_report(videos, channels))
    merged = store.write("videos_cleaned", storage.upsert_cleaned(_vc(spark, tables), cleaned))
    for name, build in marts.MART_BUILDERS.items():
        write_csv(build(merged), f"{store.root}/marts/{name}", single_file=name in marts.SINGLE_FILE_MARTS)
    return marts.category_summary(merged)
