"""Log loading against the plain-Python statement of its rules."""

import pandas as pd
import pytest
from compare import rows_of

from vidlytics.plans import ingest
from vidlytics.sources import raw_log_read, read_table

import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def envs(tables):
    return brute.envelopes(pd.read_parquet(f"{tables}/api_log.parquet"))


def test_extract_videos_matches_rules(spark, tables, envs):
    got = ingest.extract_videos(read_table(spark, tables, "api_log"))
    expect = [tuple(r[c] for c in got.columns) for r in brute.extract_videos(envs)]
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(expect)


def test_extract_channels_matches_rules(spark, tables, envs):
    got = ingest.extract_channels(read_table(spark, tables, "api_log"))
    expect = [tuple(r[c] for c in got.columns) for r in brute.extract_channels(envs)]
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(expect)


def test_raw_log_read_one_row_per_item(spark, tables, envs):
    got = raw_log_read(read_table(spark, tables, "api_log"))
    assert got.count() == sum(len(brute._items(e)) for e in envs)
    assert got.select("run_id", "seq", "pos").distinct().count() == got.count()


def test_ingest_log_matches_rules(spark, tables, envs):
    log = read_table(spark, tables, "api_log")
    videos, channels = read_table(spark, tables, "videos"), read_table(spark, tables, "channels")
    res = ingest.ingest_log(log, videos, channels)
    v_last, c_last = brute.last_rows(envs)
    stored_v = pd.read_parquet(f"{tables}/videos.parquet").to_dict("records")
    stored_c = pd.read_parquet(f"{tables}/channels.parquet").to_dict("records")
    exp_v = brute.merge(stored_v, v_last, "video_id", brute.VIDEO_COLUMNS)
    exp_c = brute.merge(stored_c, c_last, "channel_id", brute.CHANNEL_COLUMNS)
    assert rows_of([tuple(r) for r in res.videos.collect()]) == rows_of(exp_v)
    assert rows_of([tuple(r) for r in res.channels.collect()]) == rows_of(exp_c)
    assert res.videos.select("video_id").distinct().count() == res.videos.count()


def test_ingest_log_is_idempotent(spark, tables):
    log = read_table(spark, tables, "api_log")
    videos, channels = read_table(spark, tables, "videos"), read_table(spark, tables, "channels")
    once = ingest.ingest_log(log, videos, channels)
    twice = ingest.ingest_log(log, once.videos, once.channels)
    assert rows_of([tuple(r) for r in twice.videos.collect()]) == rows_of([tuple(r) for r in once.videos.collect()])


def test_dedup_search_hits_first_sighting(spark):
    # Made-up envelopes for the test: one video seen under Tech, then Comedy, in one run.
    from vidlytics.schemas import API_LOG
    import datetime as dt
    hit = lambda vid: {"id": '{"kind": "youtube#video", "videoId": "%s"}' % vid, "snippet": None,
                       "statistics": None, "contentDetails": None}
    t = dt.datetime(2026, 3, 1)
    rows = [
        ("r1", 0, t, "search.list", "Tech", "q", None, None, None, {"nextPageToken": None, "items": [hit("v1"), hit("v2")]}),
        ("r1", 3, t, "search.list", "Comedy", "q", None, None, None, {"nextPageToken": None, "items": [hit("v1")]}),
        ("r1", 3, t, "search.list", "Comedy", "q", None, None, None, {"nextPageToken": None, "items": [hit("v1")]}),
        ("r2", 0, t, "search.list", "Comedy", "q", None, None, None,
         {"nextPageToken": None, "items": [hit("v1"), {"id": '{"kind": "youtube#channel", "channelId": "UCx"}',
                                                        "snippet": None, "statistics": None, "contentDetails": None}]}),
    ]
    df = spark.createDataFrame(rows, API_LOG)
    got = sorted(tuple(r) for r in ingest.dedup_search_hits(df).collect())
    assert got == [("r1", "v1", "Tech", 0, 0), ("r1", "v2", "Tech", 0, 1), ("r2", "v1", "Comedy", 0, 0)]


def test_category_quota_admits_whole_pages(spark, tables, envs):
    cats = read_table(spark, tables, "categories")
    got = ingest.category_quota(read_table(spark, tables, "api_log"), cats, total=500)
    target = -(-500 // cats.count())
    cand = brute.loadable(envs)
    per_page = {}
    for v in cand:
        per_page[(v["run_id"], v["seq"])] = per_page.get((v["run_id"], v["seq"]), 0) + 1
    admitted = set()
    groups = {}
    for e in envs:
        if e["endpoint"] == "videos.list":
            groups.setdefault((e["run_id"], e["category"]), []).append(e["seq"])
    for (run, _), seqs in groups.items():
        before = 0
        for s in sorted(seqs):
            if before < target:
                admitted.add((run, s))
            before += per_page.get((run, s), 0)
    expect = [(v["run_id"], v["category"], v["seq"], v["video_id"]) for v in cand if (v["run_id"], v["seq"]) in admitted]
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(expect)


def test_collection_report_totals(spark, tables, envs):
    got = {r["category"]: (r["videos"], r["channels"]) for r in
           ingest.collection_report(read_table(spark, tables, "api_log")).collect()}
    vids = {}
    for v in brute.loadable(envs):
        vids[v["category"]] = vids.get(v["category"], 0) + 1
    first = {}
    for c in brute.extract_channels(envs):
        k = (c["run_id"], c["channel_id"])
        if k not in first or (c["seq"], c["pos"]) < first[k][0]:
            first[k] = ((c["seq"], c["pos"]), c["category"])
    chans = {}
    for _, cat in first.values():
        chans[cat] = chans.get(cat, 0) + 1
    cats = set(vids) | set(chans)
    expect = {c: (vids.get(c, 0), chans.get(c, 0)) for c in cats}
    expect[None] = (sum(vids.values()), sum(chans.values()))
    assert got == expect


def test_enforce_channel_fk_partitions_rows(spark, odd):
    videos, channels = read_table(spark, odd, "videos"), read_table(spark, odd, "channels")
    res = ingest.enforce_channel_fk(videos, channels)
    assert res.kept.count() + res.skipped.first()[0] == videos.count()
    assert res.kept.join(channels, "channel_id", "left_anti").count() == 0


def _growth_by_rules(envs):
    """Channel growth by the rules: last sighting within a run, first and latest run by start time."""
    from decimal import ROUND_HALF_UP, Decimal

    starts = brute.run_starts(envs)
    in_run = {}
    for c in brute.extract_channels(envs):
        k = (c["channel_id"], c["run_id"])
        if k not in in_run or (c["seq"], c["pos"]) > (in_run[k]["seq"], in_run[k]["pos"]):
            in_run[k] = c
    by_channel = {}
    for (cid, _), c in in_run.items():
        by_channel.setdefault(cid, []).append(c)
    out = []
    for cid, rows in by_channel.items():
        if len(rows) < 2:
            continue
        rows.sort(key=lambda c: (starts[c["run_id"]], c["run_id"]))
        f, last = rows[0], rows[-1]
        subs = last["subscriber_count"] - f["subscriber_count"]
        pct = None
        if f["subscriber_count"]:
            q = Decimal(subs * 100) / Decimal(f["subscriber_count"])
            pct = float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        out.append((cid, f["run_id"], last["run_id"], f["collected_at"], last["collected_at"], f["subscriber_count"],
                    last["subscriber_count"], subs, last["total_channel_views"] - f["total_channel_views"],
                    last["total_video_count"] - f["total_video_count"], pct))
    return out


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_channel_growth_matches_rules(spark, data_root, name):
    path = f"{data_root}/{name}"
    got = ingest.channel_growth(read_table(spark, path, "api_log"))
    expect = _growth_by_rules(brute.envelopes(pd.read_parquet(f"{path}/api_log.parquet")))
    if name == "sf0.1":
        assert len(expect) > 100
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(expect)


def test_log_load_jobs_equal_the_plan(spark, tables):
    from vidlytics import jobs
    res = ingest.ingest_log(read_table(spark, tables, "api_log"), read_table(spark, tables, "videos"),
                            read_table(spark, tables, "channels"))
    for got, expect in ((jobs.ingest_log(spark, tables), res.videos),
                        (jobs.ingest_log_channels(spark, tables), res.channels)):
        assert rows_of([tuple(r) for r in got.select(*expect.columns).collect()]) == rows_of(
            [tuple(r) for r in expect.collect()])
