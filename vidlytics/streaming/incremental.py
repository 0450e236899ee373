"""Incremental loading of landed API log files with Structured Streaming.

Each micro-batch is parsed once into flat items, which are added to the state
folder under the number of the batch: a batch costs what it holds, however much has been
loaded before, and a repeated one writes the same folders again. Nothing else is kept, so neither the order
in which files land nor a stop between them changes the result:

- ``run_starts``: the earliest call of each collection run in the batch.
- ``channel_items`` and ``video_items``: the extracted rows of the batch's responses.

The tables are merged when they are read. They follow from the items by the rules of the batch load: within a
run the first sighting of a video wins if its channel was loaded too, and a later run
replaces an earlier one. A row of the starting tables stays where it is newer than
the log's. ``publish_tables`` writes both tables as Parquet, for readers who come often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidlytics.operators import best_per_group
from vidlytics.plans.ingest import extract_channels, extract_videos, latest_run_rows, loadable_videos, report_from, run_starts
from vidlytics.schemas import API_LOG, CHANNEL_COLUMNS, VIDEO_COLUMNS
from vidlytics.sources.store import TableStore

#: What a batch leaves in the state folder, and how it is taken from the log.
#: Channels are written before the videos that refer to them.
ITEMS = {
    "run_starts": run_starts,
    "channel_items": lambda log: extract_channels(log, with_category=True, dedupe=False),
    "video_items": lambda log: extract_videos(log, dedupe=False),
}
#: The columns that a report needs of them.
_REPORT_ITEMS = {
    "channel_items": lambda log: extract_channels(log, with_category=True, dedupe=False).select("run_id", "seq", "pos", "channel_id", "category"),
    "video_items": lambda log: extract_videos(log, dedupe=False).select("run_id", "seq", "pos", "video_id", "channel_id", "category"),
}


def _add_items(batch: DataFrame, epoch_id: int, root: str, items: dict) -> None:
    # Landed files are read for each kind of item, but only what it needs of them; to keep whole responses takes longer.
    for name, extract in items.items():
        extract(batch).write.mode("overwrite").parquet(f"{root}/{name}/epoch={epoch_id}")


def _read_items(spark: SparkSession, root: str, items: dict) -> list[DataFrame]:
    """All items of each kind; none before the first batch."""
    empty = spark.createDataFrame([], API_LOG)
    out = []
    for name, extract in items.items():
        schema, path = extract(empty).schema, spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
        has_landed = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
        rows = spark.read.schema(schema).parquet(f"{root}/{name}") if has_landed else spark.createDataFrame([], schema)
        out.append(rows.select(*schema.names))
    return out


def read_landed_log(spark: SparkSession, landing: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of envelopes, with the explicit log schema."""
    reader = spark.readStream.schema(API_LOG).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(landing)


def _start(log: DataFrame, root: str, checkpoint: str, items: dict, available_now: bool) -> StreamingQuery:
    writer = log.writeStream.foreachBatch(lambda batch, epoch_id: _add_items(batch, epoch_id, root, items))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def start_incremental_ingest(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                             base_videos: DataFrame, base_channels: DataFrame, fmt: str = "parquet",
                             max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Apply landed log files to the channels and videos tables as they arrive.

    The starting tables are recorded when the state folder is first used; a restart keeps them.
    """
    store = TableStore(spark, f"{state_root.rstrip('/')}/starting")
    for name, df in (("channels", base_channels), ("videos", base_videos)):
        if not store.exists(name):
            store.write(name, df)
    return _start(read_landed_log(spark, landing, fmt, max_files), state_root.rstrip("/"), checkpoint, ITEMS, available_now)


def start_collection_report(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                            fmt: str = "parquet", max_files: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the per-category collection report current while log files land."""
    return _start(read_landed_log(spark, landing, fmt, max_files), state_root.rstrip("/"), checkpoint, _REPORT_ITEMS, available_now)


def _merge(starting: DataFrame, loaded: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key of either side: the loaded one, unless the starting one is strictly newer."""
    old = starting.select(F.col(key).alias("old_key"), F.struct(*columns).alias("old"))
    new = loaded.select(F.col(key).alias("new_key"), F.struct(*columns).alias("new"))
    both = old.join(new, F.col("old_key") == F.col("new_key"), "full")
    is_newer = F.col("old.collected_at").isNotNull() & (
        F.col("new.collected_at").isNull() | (F.col("new.collected_at") < F.col("old.collected_at")))
    row = F.when(F.col("new").isNull() | is_newer, F.col("old")).otherwise(F.col("new"))
    return both.select(row.alias("row")).select("row.*")


def incremental_tables(spark: SparkSession, state_root: str) -> tuple[DataFrame, DataFrame]:
    """The (videos, channels) tables, with every batch that has been loaded."""
    root = state_root.rstrip("/")
    starts, channels, videos = _read_items(spark, root, ITEMS)
    starts = starts.groupBy("run_id").agg(F.min("run_start").alias("run_start"))
    store = TableStore(spark, f"{root}/starting")
    new_channels = latest_run_rows(channels, starts, "channel_id", CHANNEL_COLUMNS, ["seq", "pos"])
    new_videos = latest_run_rows(loadable_videos(videos, channels), starts, "video_id", VIDEO_COLUMNS, [])
    return (_merge(store.read("videos"), new_videos, "video_id", VIDEO_COLUMNS),
            _merge(store.read("channels"), new_channels, "channel_id", CHANNEL_COLUMNS))


def publish_tables(spark: SparkSession, state_root: str, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Write the current tables as the next versions in ``store``, channels before videos, and return (videos, channels)."""
    videos, channels = incremental_tables(spark, state_root)
    channels = store.write("channels", channels)
    return store.write("videos", videos), channels


def current_report(spark: SparkSession, state_root: str) -> DataFrame:
    """Videos and channels loaded per category, with a total row, from every batch that has been loaded."""
    channels, videos = _read_items(spark, state_root.rstrip("/"), _REPORT_ITEMS)
    first = best_per_group(channels, ["run_id", "channel_id"], [F.col("seq"), F.col("pos")], ["category"])
    return report_from(loadable_videos(videos, channels), first)
