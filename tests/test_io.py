"""Sources and sinks: CSV round trips, JSON-lines log appends, versioned tables, BI export."""

import datetime as dt
from decimal import Decimal

from compare import rows_of
from pyspark.sql import functions as F

from vidlytics.plans import marts
from vidlytics.schemas import VIDEOS_CLEANED
from vidlytics.sources import TableStore, raw_log_append, read_csv_typed, read_table, write_csv


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    schema = "k int, s string, t timestamp_ntz, d decimal(10,4)"
    # Made-up values for the test: separators, quotes, line breaks, emoji, padding, '' and NULL.
    rows = [(1, 'a, "quoted"\nnext line', dt.datetime(2026, 3, 1, 1, 2, 3, 456789), Decimal("1.2345")),
            (2, "", None, None), (3, None, dt.datetime(2026, 1, 1), Decimal("0.0001")),
            (4, "  padded \U0001F600 ", dt.datetime(2026, 1, 1), Decimal("-3.5000")), (5, "\0", None, None), (6, "\0\0 x", None, None)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/c")
    back = read_csv_typed(spark, f"{scratch}/c", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_round_trip_of_analysis_table(spark, odd, scratch):
    vc = read_table(spark, odd, "videos_cleaned")
    write_csv(vc, f"{scratch}/vc")
    back = read_csv_typed(spark, f"{scratch}/vc", VIDEOS_CLEANED)
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of([tuple(r) for r in vc.collect()])


def test_raw_log_append_adds_and_reads_back(spark, odd, scratch):
    log = read_table(spark, odd, "api_log")
    first = raw_log_append(spark, log, f"{scratch}/log")
    expect = [(r.run_id, r.seq, r.endpoint, len(r.response["items"] or []) if r.response else 0) for r in log.collect()]
    assert rows_of([tuple(r) for r in first.collect()]) == rows_of(expect)
    second = raw_log_append(spark, log, f"{scratch}/log")
    assert second.count() == 2 * log.count()


def test_json_log_keeps_text_bytes(spark, odd, scratch):
    from vidlytics.sources import append_log_json, read_log_json
    log = read_table(spark, odd, "api_log")
    append_log_json(log, f"{scratch}/j")
    back = read_log_json(spark, f"{scratch}/j")
    titles = lambda d: sorted(r[0] for r in d.select(F.explode("response.items.snippet.title")).collect() if r[0])
    assert titles(back) == titles(log)


def test_store_versions_and_reads_latest(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3))
    v2 = store.write("t", store.read("t", spark.range(1).schema).filter("id > 0"))
    assert sorted(r.id for r in v2.collect()) == [1, 2]
    assert store.current_path("t").endswith("v000002")


def test_bi_export_counts(spark, sf01, scratch):
    vc = read_table(spark, sf01, "videos_cleaned")
    got = {r.export_name: r.row_count for r in marts.bi_export(spark, vc, f"{scratch}/bi").collect()}
    assert got["videos_cleaned"] == vc.count()
    for name, build in marts.MART_BUILDERS.items():
        assert got[name] == build(vc).count()
    again = {r.export_name: r.row_count for r in marts.bi_export(spark, vc, f"{scratch}/bi").collect()}
    assert again == got
