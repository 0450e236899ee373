"""Incremental loading from landed log files: batches, a restart and a replayed file."""

from pathlib import Path

import pandas as pd
from compare import rows_of
from pyspark.sql import functions as F

from vidlytics.plans import ingest
from vidlytics.sources import TableStore, read_table
from vidlytics.streaming import current_report, incremental_tables, publish_tables, start_collection_report, start_incremental_ingest

import brute


def _land(log, landing, lo, hi):
    """Append the calls with lo <= seq < hi as one landed file."""
    log.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(landing)


def _waves(spark, log, landing, run):
    top = log.agg(F.max("seq")).first()[0] + 1
    cuts = [0, top // 4, top // 2, 3 * top // 4, top]
    for lo, hi in zip(cuts[:2], cuts[1:3]):
        _land(log, landing, lo, hi)
    run().awaitTermination()
    for lo, hi in zip(cuts[2:4], cuts[3:5]):
        _land(log, landing, lo, hi)
    _land(log, landing, cuts[0], cuts[1])
    run().awaitTermination()


def test_incremental_ingest_equals_guarded_batch_load(spark, odd, scratch):
    log = read_table(spark, odd, "api_log")
    videos, channels = read_table(spark, odd, "videos"), read_table(spark, odd, "channels")
    state, ck, landing = f"{scratch}/state", f"{scratch}/ck", f"{scratch}/landing"
    _waves(spark, log, landing,
           lambda: start_incremental_ingest(spark, landing, state, ck, videos, channels, max_files=1))
    got_v, got_c = incremental_tables(spark, state)
    envs = brute.envelopes(pd.read_parquet(f"{odd}/api_log.parquet"))
    v_last, c_last = brute.last_rows(envs)
    exp_v = brute.merge(pd.read_parquet(f"{odd}/videos.parquet").to_dict("records"), v_last, "video_id",
                        brute.VIDEO_COLUMNS, guarded=True)
    exp_c = brute.merge(pd.read_parquet(f"{odd}/channels.parquet").to_dict("records"), c_last, "channel_id",
                        brute.CHANNEL_COLUMNS, guarded=True)
    assert rows_of([tuple(r) for r in got_v.select(*brute.VIDEO_COLUMNS).collect()]) == rows_of(exp_v)
    assert rows_of([tuple(r) for r in got_c.select(*brute.CHANNEL_COLUMNS).collect()]) == rows_of(exp_c)


def test_collection_report_stream_equals_batch_report(spark, odd, scratch):
    log = read_table(spark, odd, "api_log")
    state, ck, landing = f"{scratch}/state", f"{scratch}/ck", f"{scratch}/landing"
    _waves(spark, log, landing, lambda: start_collection_report(spark, landing, state, ck, max_files=1))
    got = rows_of([tuple(r) for r in current_report(spark, state).collect()])
    assert got == rows_of([tuple(r) for r in ingest.collection_report(log).collect()])


def test_streams_load_one_kind_of_call_at_a_time(spark, odd, scratch):
    """Searches land first, then video calls, then channel calls, with a restart after each."""
    log = read_table(spark, odd, "api_log")
    videos, channels = read_table(spark, odd, "videos"), read_table(spark, odd, "channels")
    whole, landing = f"{scratch}/whole", f"{scratch}/landing"
    log.coalesce(1).write.parquet(whole)
    start_incremental_ingest(spark, whole, f"{scratch}/state-whole", f"{scratch}/ck-whole", videos, channels).awaitTermination()
    for endpoint in ("search.list", "videos.list", "channels.list"):
        log.filter(F.col("endpoint") == endpoint).coalesce(1).write.mode("append").parquet(landing)
        start_incremental_ingest(spark, landing, f"{scratch}/state", f"{scratch}/ck", videos, channels).awaitTermination()
        start_collection_report(spark, landing, f"{scratch}/report", f"{scratch}/ck-report").awaitTermination()
    for got, want in zip(incremental_tables(spark, f"{scratch}/state"), incremental_tables(spark, f"{scratch}/state-whole")):
        assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in want.collect()])
    assert rows_of([tuple(r) for r in current_report(spark, f"{scratch}/report").collect()]) == rows_of(
        [tuple(r) for r in ingest.collection_report(log).collect()])


def test_a_batch_writes_only_what_it_holds(spark, odd, scratch):
    """Folders of earlier batches stay as they were; a batch that is applied again leaves the same rows."""
    log = read_table(spark, odd, "api_log")
    videos, channels = read_table(spark, odd, "videos"), read_table(spark, odd, "channels")
    landing, state = f"{scratch}/landing", Path(scratch) / "state"

    def load(checkpoint):
        start_incremental_ingest(spark, landing, str(state), f"{scratch}/{checkpoint}", videos, channels).awaitTermination()
        return {path: path.stat().st_mtime_ns for path in state.rglob("*.parquet")}

    _land(log, landing, 0, 5)
    first = load("ck")
    _land(log, landing, 5, 9)
    second = load("ck")
    assert first.items() < second.items()
    assert {path.parent.name for path in second.keys() - first.keys()} == {"epoch=1"}
    rows = [rows_of([tuple(r) for r in table.collect()]) for table in incremental_tables(spark, str(state))]
    load("ck-lost")  # without its checkpoint the stream begins anew, with all files in one batch
    assert [rows_of([tuple(r) for r in table.collect()]) for table in incremental_tables(spark, str(state))] == rows


def test_published_tables_are_the_current_ones(spark, odd, scratch):
    log = read_table(spark, odd, "api_log")
    _land(log, f"{scratch}/landing", 0, 6)
    start_incremental_ingest(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck",
                             read_table(spark, odd, "videos"), read_table(spark, odd, "channels")).awaitTermination()
    store = TableStore(spark, f"{scratch}/store")
    publish_tables(spark, f"{scratch}/state", store)
    for name, want in zip(("videos", "channels"), incremental_tables(spark, f"{scratch}/state")):
        assert rows_of([tuple(r) for r in store.read(name).collect()]) == rows_of([tuple(r) for r in want.collect()])
