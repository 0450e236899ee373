"""The collector's backup file: one response per line, in call order, without run, sequence number or time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlytics.schemas import API_LOG
from vidlytics.sources.api_log import SEARCH, distinct_envelopes

BACKUP = StructType([f for f in API_LOG.fields if f.name not in ("run_id", "seq", "collected_at")])


def write_backup(log: DataFrame, path: str) -> None:
    """Write the log's distinct responses as UTF-8 JSON lines, in call order over the folder's files by name.

    Ids of search hits are written as JSON objects, all others as text.
    """
    def with_typed_id(item):
        text = item["id"].cast("variant")
        typed = F.when(F.col("endpoint") == SEARCH, F.coalesce(F.try_parse_json(item["id"]), text)).otherwise(text)
        return item.withField("id", typed)

    response = F.col("response").withField("items", F.transform("response.items", with_typed_id))
    ordered = distinct_envelopes(log).orderBy("collected_at", "run_id", "seq")
    columns = [response.alias("response") if name == "response" else F.col(name) for name in BACKUP.fieldNames()]
    ordered.select(F.to_json(F.struct(*columns)).alias("value")).write.text(path)


def read_backup(spark: SparkSession, path: str, collected_at: dt.datetime) -> DataFrame:
    """The responses of a backup in the log's layout, as one run collected at ``collected_at``.

    ``seq`` is the place of the line: its file, the part of the file that a task
    reads, and the line's number there. It sorts in call order.
    """
    place = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    rows = spark.read.schema(BACKUP).json(path).select("*", place.alias("seq"))
    time = F.lit(collected_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return rows.withColumns({"run_id": F.lit("backup"), "collected_at": time}).select(*API_LOG.fieldNames())
