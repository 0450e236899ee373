"""Streaming: incremental log loading, a live collection report, and alerts."""

from vidlytics.streaming.alerts import current_alerts, start_viral_alerts
from vidlytics.streaming.incremental import (
    current_report,
    incremental_tables,
    publish_tables,
    read_landed_log,
    start_collection_report,
    start_incremental_ingest,
)
from vidlytics.streaming.requests import start_request_watch, unanswered

__all__ = [
    "current_alerts", "current_report", "incremental_tables", "publish_tables", "read_landed_log",
    "start_collection_report", "start_incremental_ingest", "start_request_watch", "start_viral_alerts", "unanswered",
]
