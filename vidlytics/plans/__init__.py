"""The named analyses and pipelines, each a function of DataFrames."""

from vidlytics.plans import cleaning, dashboard, exploration, ingest, marts, reports, storage

__all__ = ["cleaning", "dashboard", "exploration", "ingest", "marts", "reports", "storage"]
