"""Effects of posting slots against a least-squares fit of every channel and slot at once."""

import numpy as np
import pytest

from vidlytics import jobs
from vidlytics.plans import effects
from vidlytics.sources import read_table

COLUMNS = "channel_id string, upload_day string, upload_hour int, engagement_rate double"


def _fit(videos):
    """Minimise over all levels and effects together; the penalty is one more row per slot."""
    videos = [v for v in videos if v[1] is not None and v[2] is not None]
    channels, slots = sorted({v[0] for v in videos}), sorted({v[1:3] for v in videos})
    a, b = np.zeros((len(videos) + len(slots), len(channels) + len(slots))), np.zeros(len(videos) + len(slots))
    for i, (channel, day, hour, rate) in enumerate(videos):
        a[i, channels.index(channel)] = a[i, len(channels) + slots.index((day, hour))] = 1
        b[i] = rate
    a[len(videos):, len(channels):] = np.eye(len(slots)) * 10**0.5
    solved = np.linalg.lstsq(a, b, rcond=None)[0][len(channels):]
    return {slot: (sum(v[1:3] == slot for v in videos), effect) for slot, effect in zip(slots, solved, strict=True)}


def _assert_same(rows, want):
    got = {(r["upload_day"], r["upload_hour"]): (r["videos"], r["effect"]) for r in rows}
    assert got.keys() == want.keys()
    for slot, (videos, effect) in want.items():
        assert got[slot] == (videos, pytest.approx(effect, abs=1e-6))
    assert sum(effect for _, effect in got.values()) == pytest.approx(0, abs=1e-6)


def test_made_up_slots(spark):
    """A strong channel that always posts at one time lends that slot nothing; nor does a channel with one video."""
    rows = [("strong", "Monday", 9, 50.0)] * 20 + [("usual", "Monday", 9, 2.0), ("usual", "Friday", 20, 4.0), ("usual", "Friday", 20, 5.0)]
    rows += [("single", "Sunday", 3, 99.0), ("usual", None, 3, 7.0), ("usual", "Friday", None, 7.0)]
    found = effects.posting_slot_effects(spark.createDataFrame(rows, COLUMNS)).collect()
    _assert_same(found, _fit(rows))
    effect = {r["upload_day"]: r["effect"] for r in found}
    assert effect["Friday"] > 0 > effect["Monday"] and effect["Sunday"] == 0


def test_stored_videos(spark, odd):
    videos = [(r["channel_id"], r["upload_day"], r["upload_hour"], float(r["engagement_rate"])) for r in read_table(spark, odd, "videos_cleaned").collect()]
    _assert_same(jobs.posting_slot_effects(spark, odd).collect(), _fit(videos))


def test_no_videos(spark):
    assert effects.posting_slot_effects(spark.createDataFrame([], COLUMNS)).count() == 0
