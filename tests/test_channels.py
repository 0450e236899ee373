"""Channels over time, against plain-Python restatements that walk through each channel's sightings."""

import datetime as dt
import statistics
from itertools import groupby

import pandas as pd
import pytest
from compare import rows_of
from pyspark.sql import functions as F

import brute
from vidlytics import jobs
from vidlytics.operators import last_before, split_in_order
from vidlytics.plans import channels
from vidlytics.sources import read_table

DAY = dt.datetime(2030, 1, 1)


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def envs(odd):
    return brute.envelopes(pd.read_parquet(f"{odd}/api_log.parquet"))


@pytest.fixture(scope="module")
def sightings(spark, odd, envs):
    """Per channel and time, what it was last known by there: {channel: [(time, state)]} in time order."""
    seen = {}
    for priority, name in enumerate(("channels", "channel_batch")):
        for r in read_table(spark, odd, name).collect():
            if r["collected_at"] is not None:
                place = (priority, "", r["seq"] if name == "channel_batch" else 0, 0)
                seen.setdefault((r["channel_id"], r["collected_at"]), []).append((place, tuple(r[c] for c in channels.STATE)))
    for r in brute.extract_channels(envs):
        if r["collected_at"] is not None:
            seen.setdefault((r["channel_id"], r["collected_at"]), []).append(((2, r["run_id"], r["seq"], r["pos"]), tuple(r[c] for c in channels.STATE)))
    out = {}
    for (channel, time), found in sorted(seen.items(), key=lambda item: (str(item[0][0]), item[0][1])):
        out.setdefault(channel, []).append((time, max(found, key=lambda f: (f[0], [(v is not None, v) for v in f[1]]))[1]))
    return out


def test_history_is_each_run_of_equal_sightings(spark, odd, sightings):
    want = []
    for channel, seen in sightings.items():
        periods = [list(part) for _, part in groupby(seen, key=lambda s: s[1])]
        for i, part in enumerate(periods):
            end = periods[i + 1][0][0] if i + 1 < len(periods) else None
            want.append((channel, part[0][0], end, *part[0][1], len(part)))
    assert any(row[-1] > 1 for row in want)
    assert _rows(jobs.channel_history(spark, odd)) == rows_of(want)


def test_values_that_return_start_a_new_period(spark):
    """Made-up sightings: a change and back, a NULL that stays, and a name in another case."""
    states = [("A", 5), ("A", 5), ("A", None), ("A", None), ("A", 5), ("a", 5)]
    rows = [("c", DAY + dt.timedelta(days=i), name, n, 1, 1, None) for i, (name, n) in enumerate(states)]
    seen = spark.createDataFrame(rows, "channel_id string, collected_at timestamp_ntz, channel_name string, subscriber_count long, "
                                       "total_video_count int, total_channel_views long, country string")
    got = [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["channel_name"], r["subscriber_count"], r["sightings"])
           for r in channels.channel_history(seen).orderBy("valid_from").collect()]
    assert got == [(1, 3, "A", 5, 2), (3, 5, "A", None, 2), (5, 6, "A", 5, 1), (6, None, "a", 5, 1)]


def test_each_video_meets_the_latest_earlier_audience(spark, odd, envs, sightings):
    want = []
    for v in {(v["run_id"], v["seq"], v["pos"]): v for v in brute.extract_videos(envs)}.values():
        earlier = [s for s in sightings.get(v["channel_id"], []) if s[0] <= v["collected_at"]]
        time, subscribers = (earlier[-1][0], earlier[-1][1][1]) if earlier else (None, None)
        want.append((v["run_id"], v["seq"], v["pos"], v["video_id"], v["channel_id"], v["collected_at"], v["view_count"], subscribers, time,
                     v["view_count"] / subscribers if subscribers else None))
    assert any(row[-1] is not None for row in want) and any(row[-2] is None for row in want)
    assert _rows(jobs.subscribers_at_sighting(spark, odd)) == rows_of(want)


def test_bursts_are_runs_of_short_gaps(spark, odd):
    videos = [r for r in read_table(spark, odd, "videos").collect() if r["published_at"] is not None]
    want = []
    for channel in {r["channel_id"] for r in videos}:
        own = sorted((r for r in videos if r["channel_id"] == channel), key=lambda r: r["published_at"])
        usual = [r["view_count"] for r in own if r["view_count"] is not None]
        runs = [[own[0]]]
        for before, r in zip(own, own[1:]):
            runs.append([r]) if r["published_at"] - before["published_at"] > dt.timedelta(hours=24) else runs[-1].append(r)
        for run in runs:
            views = [r["view_count"] for r in run if r["view_count"] is not None]
            mean = sum(views) / len(views) if views else None
            lift = mean / (sum(usual) / len(usual)) if views and sum(usual) else None
            if len(run) > 1:
                want.append((channel, run[0]["published_at"], run[-1]["published_at"], len(run), mean, lift))
    assert len(want) > 50
    assert _rows(jobs.upload_bursts(spark, odd)) == rows_of(want)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_looking_along_a_group_over_many_partitions(spark, backwards, inclusive):
    """One group holds nine tenths of the rows, with long stretches of NULL."""
    rows = [(None if i % 10 == 0 else "hot", i, i if i % 97 < 2 else None) for i in range(3000)]
    split = split_in_order(spark.createDataFrame(rows, "g string, i int, v int").orderBy(F.rand(1)), ["g"], ["i"], partitions=7)
    got = {r["i"]: r["found"] for r in last_before(split, ["g"], ["i"], F.col("v"), "found", inclusive, backwards).collect()}
    want, latest = {}, {}
    for g, i, v in reversed(rows) if backwards else rows:
        if inclusive and v is not None:
            latest[g] = v
        want[i] = latest.get(g)
        if v is not None:
            latest[g] = v
    assert got == want


def _breakouts(videos):
    own = {}
    for v in sorted((v for v in videos if v[3] is not None and v[4] is not None), key=lambda v: (v[3], v[0])):
        own.setdefault(v[1], []).append(v)
    out = []
    for listed in own.values():
        for i in range(10, len(listed)):
            usual = statistics.median(v[4] for v in listed[i - 10 : i])
            if usual > 0 and listed[i][4] >= 10 * usual:
                out.append((*listed[i], usual, listed[i][4] / usual))
    return rows_of(out)


@pytest.mark.parametrize("block", [10, 13, 10_000])
def test_breakout_videos(spark, monkeypatch, block):
    """Whatever the blocks: a strong channel, equal publish times, NULLs, and a channel with too few videos."""
    monkeypatch.setattr(channels, "BLOCK_VIDEOS", block)
    videos = [(f"v{i:03}", "big", "Tech", DAY + dt.timedelta(hours=i // 2), None if i % 17 == 3 else 1000 if i % 9 == 0 else 7 + i % 5) for i in range(120)]
    videos += [(f"w{i}", "few", None, DAY + dt.timedelta(hours=i), 10**i) for i in range(10)]
    videos += [(f"x{i}", "none", None, DAY + dt.timedelta(hours=i), 0) for i in range(12)] + [("y", "big", "Tech", None, 10**9)]
    df = spark.createDataFrame(videos, "video_id string, channel_id string, category string, published_at timestamp_ntz, view_count long")
    want = _breakouts(videos)
    assert len(want) > 8 and _rows(channels.breakout_videos(df)) == want


def test_stored_breakout_videos(spark, odd):
    columns = ["video_id", "channel_id", "category", "published_at", "view_count"]
    videos = [tuple(r) for r in read_table(spark, odd, "videos_cleaned").select(*columns).collect()]
    assert _rows(jobs.breakout_videos(spark, odd)) == _breakouts(videos)
