"""Alerts for videos that have gone viral, raised as log files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidlytics.plans.collection import ALERT_COLUMNS, first_viral_sightings
from vidlytics.schemas import API_LOG


def start_viral_alerts(spark: SparkSession, landing: str, alerts: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Append an alert to the folder ``alerts`` when a video is first seen viral, or when an earlier such sighting lands late.

    Reads the log files in ``landing`` that are new since the last run with this
    ``checkpoint``, then stops. The state holds one row per viral video.
    """
    reader = spark.readStream.schema(API_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def append(changed: DataFrame, _batch: int) -> None:
        changed.write.mode("append").parquet(alerts)

    found = first_viral_sightings(reader.parquet(landing))
    return (found.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(append).start())


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per viral video, from its earliest viral sighting so far; a batch written twice changes nothing."""
    found = spark.read.parquet(alerts).groupBy("video_id").agg(F.min("first").alias("first"))
    return found.select("video_id", *[f"first.{c}" for c in ALERT_COLUMNS])
