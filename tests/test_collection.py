"""Rejected items, growth between sightings, viral alerts, backups and store set-up."""

import datetime as dt

import pandas as pd
import pytest
from compare import rows_of
from pyspark.sql import functions as F

from vidlytics import jobs
from vidlytics.plans import cleaning, collection, storage
from vidlytics.schemas import TABLES
from vidlytics.sources import TableStore, read_table
from vidlytics.streaming import current_alerts, start_request_watch, start_viral_alerts, unanswered

import brute


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def log(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "api_log")


@pytest.fixture(scope="module")
def envs(data_root):
    return brute.envelopes(pd.read_parquet(f"{data_root}/odd/api_log.parquet"))


def test_rejects_and_loaded_videos_make_up_all_items(log, envs):
    rejects = collection.ingest_rejects(log).collect()
    items = {(e["run_id"], e["seq"], i) for e in envs if e["endpoint"] == "videos.list" for i in range(len(brute._items(e)))}
    loaded = {(v["run_id"], v["seq"], v["pos"]) for v in brute.loadable(envs)}
    assert sorted((r.run_id, r.seq, r.pos) for r in rejects) == sorted(items - loaded)
    readable = {(v["run_id"], v["seq"], v["pos"]) for v in brute.extract_videos(envs)}
    channels = {(c["run_id"], c["channel_id"]) for c in brute.extract_channels(envs)}
    known = {(v["run_id"], v["seq"], v["pos"]) for v in brute.extract_videos(envs) if (v["run_id"], v["channel_id"]) in channels}
    for r in rejects:
        at = (r.run_id, r.seq, r.pos)
        kind = "duplicate" if at in known else "channel not loaded" if at in readable else None
        assert r.reason == kind or (kind is None and r.reason in ("missing field", "bad publish time"))


def test_growth_between_first_and_last_sighting(spark, log):
    day = dt.datetime(2030, 1, 1)
    rows = [("made-up-1", day, 100), ("made-up-1", day, 90), ("made-up-1", day + dt.timedelta(hours=36), 40),
            ("made-up-1", day + dt.timedelta(days=9), 0), ("made-up-2", day, 5), ("made-up-2", day, 5), (None, day, 5)]
    seen = spark.createDataFrame(rows, "video_id string, collected_at timestamp_ntz, view_count long")
    got = collection.video_growth(log.limit(0), seen).collect()
    assert [tuple(r) for r in got] == [("made-up-1", day, day + dt.timedelta(hours=36), 100, 40, -60, -40.0)]


def _gained_by_week(sightings):
    """``sightings`` are tuples of id, time, views and category; walks through each video's weeks one by one."""
    seen, week = {}, dt.timedelta(weeks=1)
    for key, at, views, category in sightings:
        if key is not None and at is not None and views is not None and views > 0:
            seen.setdefault(key, {}).setdefault(at, []).append((-views, (category or "None").title()))
    gained = {}
    for key, times in seen.items():
        times = {at: min(found) for at, found in sorted(times.items())}
        category = times[max(times)][1]
        for a, b in zip(list(times), list(times)[1:]):
            monday = dt.datetime.combine(a.date() - dt.timedelta(days=a.weekday()), dt.time())
            while monday < b:
                part = (times[a][0] - times[b][0]) * ((min(b, monday + week) - max(a, monday)) / (b - a))
                views, videos = gained.get((category, monday.date()), (0, frozenset()))
                gained[category, monday.date()] = views + part, videos | {key}
                monday += week
    return {at: (views, len(videos)) for at, (views, videos) in gained.items()}


def _assert_gained(df, want):
    got = {(r["category"], r["week_start"]): (r["views_gained"], r["videos"]) for r in df.collect()}
    assert got.keys() == want.keys()
    for key, (views, videos) in want.items():
        assert got[key] == (pytest.approx(views, rel=1e-9, abs=1e-6), videos)


def test_views_gained_across_weeks(spark, log):
    """From one Monday to another, within a week, over several, a loss, and categories that change or tie."""
    monday = dt.datetime(2030, 1, 7)
    rows = [("a", monday, 100, "TECH"), ("a", monday + dt.timedelta(days=7), 170, "tech"), ("b", monday + dt.timedelta(days=3), 50, "Tech"),
            ("b", monday + dt.timedelta(days=24, hours=5), 20, None), ("c", monday, 5, "Tech"), ("c", monday, 9, "Solo"),
            ("c", monday + dt.timedelta(hours=1), 9, "Solo"), ("c", monday + dt.timedelta(hours=1), 9, "Big"), ("d", monday, 7, "Tech"), ("a", monday, 0, "x")]
    seen = spark.createDataFrame(rows, "video_id string, collected_at timestamp_ntz, view_count long, category string")
    want = _gained_by_week(rows)
    assert want["Tech", monday.date()] == (70, 1) and want["Big", monday.date()] == (0, 1) and len(want) == 6
    _assert_gained(collection.views_gained_by_week(log.limit(0), seen, seen), want)


def test_stored_views_gained(spark, data_root, envs):
    tables = f"{data_root}/odd"
    columns = ["video_id", "collected_at", "view_count", "category"]
    rows = [tuple(v[c] for c in columns) for v in brute.extract_videos(envs)]
    for name in ("videos", "video_batch"):
        rows += [tuple(r) for r in read_table(spark, tables, name).select(*columns).collect()]
    got = jobs.views_gained_by_week(spark, tables)
    _assert_gained(got, _gained_by_week(rows))
    growth = jobs.video_growth(spark, tables).agg(F.sum("views_gained")).first()[0]
    assert got.agg(F.sum("views_gained")).first()[0] == pytest.approx(growth)


def _removed(envs, calls, videos, cleaned):
    """``videos`` and ``cleaned`` map ids to times."""
    out = []
    for key in videos.keys() | cleaned.keys():
        arrived = [e["collected_at"] for e in envs if e["endpoint"] == "videos.list" and any(i and i.get("id") == key for i in brute._items(e))]
        last = max([*arrived, *(t[key] for t in (videos, cleaned) if key in t)])
        asked = [c["called_at"] for c in calls if c["endpoint"] == "videos.list" and c["http_status"] == 200
                 and key in (c["requested_ids"] or ()) and c["called_at"].replace(microsecond=0) > last]
        if asked:
            out.append((key, last, min(asked), key in videos, key in cleaned))
    return rows_of(out)


def test_videos_that_no_longer_arrive(spark, log):
    """Made-up calls: one in the second of the last sighting, a failed one, and later ones that find nothing."""
    day = dt.datetime(2030, 1, 1)
    at = [day + dt.timedelta(seconds=s) for s in (0, 0.9, 1.5, 90)]
    calls = [("videos.list", 200, ["a", "b", "b", None], at[1]), ("videos.list", 500, ["a"], at[2]), ("videos.list", 200, ["B", "c", "b"], at[2]),
             ("search.list", 200, ["a"], at[3]), ("videos.list", 200, ["b"], at[3]), ("videos.list", 200, None, at[3]), ("videos.list", None, ["a"], at[3])]
    names = ["endpoint", "http_status", "requested_ids", "called_at"]
    videos, cleaned = {"a": day, "b": day}, {"b": day - dt.timedelta(days=1), "c": day}
    held = [spark.createDataFrame(list(t.items()), "video_id string, collected_at timestamp_ntz") for t in (videos, cleaned)]
    called = spark.createDataFrame(calls, "endpoint string, http_status int, requested_ids array<string>, called_at timestamp_ntz")
    want = _removed([], [dict(zip(names, c, strict=True)) for c in calls], videos, cleaned)
    assert [r[0] for r in want] == ["b", "c"]
    assert _rows(collection.removed_videos(log.limit(0), called, *held)) == want


def test_purged_tables_lack_only_removed_videos(spark, data_root, envs, monkeypatch, scratch):
    monkeypatch.setattr(jobs, "run_folder", lambda _spark, name: f"{scratch}/{name}")
    tables = f"{data_root}/odd"
    stored = {name: read_table(spark, tables, name) for name in ("videos", "videos_cleaned")}
    held = [{r["video_id"]: r["collected_at"] for r in t.collect()} for t in stored.values()]
    calls = [r.asDict() for r in read_table(spark, tables, "api_calls").collect()]
    removed = jobs.purge_removed_videos(spark, tables)
    assert _rows(removed) == _removed(envs, calls, *held)
    gone, store = {r["video_id"] for r in removed.collect()}, TableStore(spark, f"{scratch}/purge_removed_videos")
    assert gone
    for name, before in stored.items():
        assert _rows(store.read(name)) == _rows(before.where(~F.col("video_id").isin(*gone)))
    again = collection.removed_videos(read_table(spark, tables, "api_log"), read_table(spark, tables, "api_calls"), store.read("videos"), store.read("videos_cleaned"))
    assert again.count() == 0


def _unanswered(envs, calls):
    answers = {(e["run_id"], e["endpoint"], e["category"], e["collected_at"]) for e in envs}
    requests = {}
    for c in sorted(calls, key=lambda c: c["call_id"]):
        requests.setdefault(c["request_id"], []).append(c)
    out = []
    for key, own in requests.items():
        succeeded = [c for c in own if c["http_status"] == 200]
        if not any((c["run_id"], c["endpoint"], c["category"], c["called_at"].replace(microsecond=0)) in answers for c in succeeded):
            out.append((key, own[0]["run_id"], own[0]["endpoint"], own[0]["category"], len(own), max(c["called_at"] for c in own),
                        "answer lost" if succeeded else "call failed"))
    return rows_of(out)


def test_unanswered_requests_survive_order_replays_and_restarts(spark, data_root, log, envs, scratch):
    """Half of the log lands late, calls land twice, and a tenth of the answers never arrives."""
    lost = F.pmod(F.xxhash64("run_id", "seq"), F.lit(10)) == 0
    late = F.pmod(F.xxhash64("run_id", "seq"), F.lit(2)) == 0
    calls = read_table(spark, f"{data_root}/odd", "api_calls")
    kept = {(r["run_id"], r["seq"]) for r in log.where(~lost).select("run_id", "seq").collect()}
    log = log.where(~lost)
    for some_calls, some_log in ((calls.where("call_id % 2 = 0"), log.where(late)), (calls, log.where(~late)), (calls.limit(5), log.where(late))):
        some_calls.write.mode("append").parquet(f"{scratch}/calls")
        some_log.write.mode("append").parquet(f"{scratch}/log")
        for query in start_request_watch(spark, f"{scratch}/calls", f"{scratch}/log", f"{scratch}/state", max_files=1):
            query.awaitTermination()
    rows = [r.asDict() for r in calls.collect()]
    want = _unanswered([e for e in envs if (e["run_id"], e["seq"]) in kept], rows)
    assert {r[-1] for r in want} == {"answer lost", "call failed"}
    assert _rows(unanswered(spark, f"{scratch}/state")) == want
    # At an earlier time only those that have waited for an hour are reported.
    now = sorted(r["called_at"] for r in rows)[len(rows) // 2]
    limit = (now - dt.timedelta(hours=1)).isoformat()
    assert _rows(unanswered(spark, f"{scratch}/state", now)) == [r for r in want if r[5] < limit]


def test_stored_unanswered_requests(spark, data_root, envs):
    calls = [r.asDict() for r in read_table(spark, f"{data_root}/odd", "api_calls").collect()]
    assert _rows(jobs.unanswered_requests(spark, f"{data_root}/odd")) == _unanswered(envs, calls)


def test_alerts_survive_order_replays_and_restarts(spark, log, envs, scratch):
    landing, alerts, checkpoint = f"{scratch}/landing", f"{scratch}/alerts", f"{scratch}/checkpoint"
    late = F.col("collected_at") > log.agg(F.expr("percentile_approx(collected_at, 0.5)")).first()[0]
    for part in (log.where(late), log.where(~late), log.where(late)):
        part.write.mode("append").parquet(landing)
        start_viral_alerts(spark, landing, alerts, checkpoint, max_files=1).awaitTermination()
    first = {}
    for v in sorted(brute.extract_videos(envs), key=lambda v: (v["collected_at"], v["run_id"], v["seq"], v["pos"])):
        if v["view_count"] >= 1_000_000:
            first.setdefault(v["video_id"], v)
    expect = [(k, v["title"], v["channel_id"], v["category"], v["view_count"], v["collected_at"]) for k, v in first.items()]
    assert expect
    assert _rows(current_alerts(spark, alerts)) == rows_of(expect)


def test_restore_takes_the_last_line_of_each_video(spark, data_root, envs):
    got = jobs.restore_from_backup(spark, f"{data_root}/odd")
    envs = sorted(envs, key=lambda e: (e["collected_at"], e["run_id"], e["seq"]))
    place = {(e["run_id"], e["seq"]): i for i, e in enumerate(envs)}
    known = {c["channel_id"] for c in brute.extract_channels(envs)}
    last = {}
    for v in sorted(brute.extract_videos(envs), key=lambda v: (place[v["run_id"], v["seq"]], v["pos"])):
        if v["channel_id"] in known:
            last[v["video_id"]] = v | {"collected_at": jobs.RESTORED_AT}
    assert _rows(got) == rows_of([tuple(v[c] for c in got.columns) for v in last.values()])


def test_setting_up_a_store_twice_gives_the_same_tables(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    store = TableStore(spark, scratch)
    channel_batch, video_batch = read_table(spark, tables, "channel_batch"), read_table(spark, tables, "video_batch")
    once = jobs.set_up_store(store, channel_batch, video_batch)
    assert once.dtypes == [(f.name, f.dataType.simpleString()) for f in TABLES["videos_cleaned"].fields]
    videos = store.read("videos")
    refused = video_batch.join(store.read("channels"), "channel_id", "left_anti").count()
    assert store.read("refused_videos").first()[0] == refused > 0
    assert once.count() > 0 and videos.count() == videos.select("video_id").distinct().count()
    before = _rows(once), _rows(videos)
    assert (_rows(jobs.set_up_store(store, channel_batch, video_batch)), _rows(store.read("videos"))) == before


def test_reconcile_names_what_differs(spark, data_root):
    tables = f"{data_root}/sf0.01"
    fresh = cleaning.clean_videos(read_table(spark, tables, "videos"), read_table(spark, tables, "channels")).limit(4)
    fresh = spark.createDataFrame(fresh.collect(), TABLES["videos_cleaned"])
    ids = sorted(r.video_id for r in fresh.collect())
    changed = F.col("video_id") == ids[1]
    stored = fresh.where(F.col("video_id") != ids[0]).withColumns({
        "title": F.when(changed, F.concat("title", F.lit(" "))).otherwise(F.col("title")),
        "country": F.when(changed, F.lit("made up")).otherwise(F.col("country")),
        "video_id": F.when(F.col("video_id") == ids[2], "gone").otherwise(F.col("video_id"))})
    got = sorted(tuple(r) for r in storage.reconcile_cleaned(stored, fresh).collect())
    assert got == sorted([(ids[0], "missing", []), (ids[1], "changed", ["title", "country"]), (ids[2], "missing", []), ("gone", "obsolete", [])])
    assert storage.reconcile_cleaned(fresh, fresh).count() == 0


def test_upserted_analysis_rows_replace_stored_ones_whole(spark, data_root):
    stored = read_table(spark, f"{data_root}/sf0.01", "videos_cleaned").limit(3)
    stored = spark.createDataFrame(stored.collect(), TABLES["videos_cleaned"])
    first = stored.agg(F.min("video_id")).first()[0]
    incoming = stored.where(F.col("video_id") == first).withColumns({
        "title": F.lit("new"), "country": F.lit(None).cast("string"), "view_count": F.lit(None).cast("long")})
    merged = storage.upsert_cleaned(stored, incoming)
    assert _rows(merged) == _rows(stored.where(F.col("video_id") != first).unionByName(incoming))
