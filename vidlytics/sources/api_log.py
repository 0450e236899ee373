"""The raw API call log: landing envelopes as JSON lines and routing them by endpoint.

An envelope is one successful API call: run id, call sequence number, call
time, endpoint, category, request details and the nested response. Replays of
a call are exact copies with the same ``(run_id, seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.schemas import API_LOG

SEARCH = "search.list"
VIDEOS = "videos.list"
CHANNELS = "channels.list"

_JSON_OPTIONS = {
    "encoding": "UTF-8",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_log_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON-lines envelopes with the explicit nested log schema."""
    return spark.read.schema(API_LOG).options(**_JSON_OPTIONS).json(path)


def append_log_json(log: DataFrame, path: str) -> None:
    """Append envelopes to a log folder as UTF-8 JSON lines, all nested fields included.

    Append mode only adds files, so earlier lines are never replaced.
    """
    log.select(*API_LOG.fieldNames()).write.mode("append").options(**_JSON_OPTIONS).json(path)


def distinct_envelopes(log: DataFrame) -> DataFrame:
    """One envelope per ``(run_id, seq)``; replays are exact copies, so any copy will do."""
    return log.dropDuplicates(["run_id", "seq"])


def search_video_id(item_id: Column) -> Column:
    """The ``videoId`` member of a search hit's id object (NULL when absent or not an object)."""
    return F.get_json_object(item_id, "$.videoId")


def route_items(log: DataFrame) -> DataFrame:
    """One row per response item, with its 0-based position.

    Replayed envelopes are exact copies, so their items repeat exactly; callers
    remove the copies on flat rows (``distinct``) or absorb them in the keyed
    aggregates that follow, instead of shuffling whole nested envelopes.

    Columns: run_id, seq, pos, endpoint, category, collected_at, item, item_id.
    """
    items = log.select(
        "run_id", "seq", "endpoint", "category", "collected_at",
        F.posexplode("response.items").alias("pos", "item"),
    )
    item_id = F.when(F.col("endpoint") == SEARCH, search_video_id(F.col("item.id"))).otherwise(F.col("item.id"))
    return items.withColumn("item_id", item_id)


def raw_log_read(log: DataFrame) -> DataFrame:
    """The routed log without item bodies: run_id, seq, pos, endpoint, category, collected_at, item_id.

    Replayed envelopes count once: their item rows are identical and ``distinct``
    (a map-side-combined aggregate on flat columns) keeps one.
    """
    return route_items(log).select(
        "run_id", "seq", F.col("pos").cast("int").alias("pos"), "endpoint", "category", "collected_at",
        "item_id").distinct()


def raw_log_append(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Append ``log`` to ``folder`` and return the folder read back as (run_id, seq, endpoint, item_count)."""
    append_log_json(log, folder)
    back = read_log_json(spark, folder)
    return back.select("run_id", "seq", "endpoint",
                       F.coalesce(F.size("response.items"), F.lit(0)).cast("int").alias("item_count"))
