"""Requests of the collector whose answers never reached the log, found while calls and log files land.

Either stream may run ahead of the other, and files may land late or twice. So no
row is dropped as late: each batch adds what it says about its requests to the state
folder, under its own number, and a request is judged when the state is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidlytics.schemas import API_CALLS, API_LOG

#: How long a request may wait for its answer.
PATIENCE = dt.timedelta(hours=1)

_CALL = "call_id long, request_id long, run_id string, endpoint string, category string, called_at timestamp_ntz, http_status int"
_ANSWER = "run_id string, endpoint string, category string, collected_at timestamp_ntz"


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def start_request_watch(spark: SparkSession, calls: str, log: str, root: str, max_files: int | None = None) -> list[StreamingQuery]:
    """Take in the files of both folders that are new since the last start with this ``root``, then stop."""
    def start(folder: str, schema, name: str, columns: list[str]) -> StreamingQuery:
        def add(batch: DataFrame, number: int) -> None:
            batch.distinct().write.mode("overwrite").parquet(f"{root}/{name}/batch={number}")

        reader = spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return (reader.parquet(folder).select(*columns).writeStream.foreachBatch(add)
                .option("checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start())

    return [start(calls, API_CALLS, "calls", _columns(_CALL)), start(log, API_LOG, "answers", _columns(_ANSWER))]


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}").select(*_columns(schema)).distinct()


def unanswered(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Requests without an answer for longer than ``PATIENCE`` at the time ``now``; without ``now``, every wait is over.

    Calls with the same ``request_id`` are attempts at one request. A call is answered if it
    succeeded and the log has its envelope, which carries the call's time in whole seconds.
    """
    calls = _read(spark, root, "calls", _CALL).where("request_id IS NOT NULL")
    answers = _read(spark, root, "answers", _ANSWER).select(*[F.col(c).alias(f"answer_{c}") for c in _columns(_ANSWER)])
    second = F.date_trunc("second", "called_at").cast("timestamp_ntz")
    same = [F.col("http_status") == 200, second == F.col("answer_collected_at")]
    same += [F.col(c).eqNullSafe(F.col(f"answer_{c}")) for c in ("run_id", "endpoint", "category")]
    found = calls.join(answers, same, "left")
    requests = found.groupBy("request_id").agg(
        F.min(F.struct("call_id", "run_id", "endpoint", "category")).alias("first"), F.count(F.lit(1)).alias("calls"),
        F.max("called_at").alias("last_called_at"), F.count_if(F.col("http_status") == 200).alias("succeeded"),
        F.count("answer_collected_at").alias("answers")).where("answers = 0")
    if now is not None:
        requests = requests.where(F.col("last_called_at") < F.lit(now - PATIENCE).cast("timestamp_ntz"))
    reason = F.when(F.col("succeeded") > 0, "answer lost").otherwise("call failed")
    return requests.select("request_id", "first.run_id", "first.endpoint", "first.category", "calls", "last_called_at", reason.alias("reason"))
