"""Tag combinations and distinct tags of a period, against counts over every video."""

import datetime as dt
from collections import Counter
from itertools import combinations
from math import prod

import pytest
from compare import rows_of

from vidlytics import jobs
from vidlytics.plans import tags
from vidlytics.sources import read_table


def _combinations(videos):
    """``videos`` are pairs of a category and a text of tags."""
    own = [(category, sorted({piece.strip().lower() for piece in (text or "").split(",")} - {""})) for category, text in videos]
    sizes = Counter(category for category, _ in own)
    single = Counter((category, tag) for category, found in own for tag in found)

    def enough(category, n):
        return n >= 10 and 100 * n >= 2 * sizes[category]

    counts = Counter()
    for category, found in own:
        usual = [tag for tag in found if enough(category, single[category, tag])]
        counts.update((category, some) for k in range(2, len(usual) + 1) for some in combinations(usual, k))
    out = []
    for (category, some), n in counts.items():
        lift = n / (sizes[category] * prod(single[category, tag] / sizes[category] for tag in some))
        if enough(category, n) and lift > 1:
            out.append((category, ",".join(some), n, lift))
    return rows_of(out)


def _assert_same(df, want):
    got = rows_of([tuple(r) for r in df.collect()])
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want], rel=1e-12)


def test_made_up_tags(spark):
    """Sets of up to five tags, a NULL category, an accent, and a set exactly at the limit."""
    videos = [("Tech", "a, B,c,b,,d ,e")] * 30 + [("Tech", "a,b")] * 20 + [("Tech", "x,é")] * 10 + [("Tech", "x,e")] * 9 + [("Tech", None)] * 40
    videos += [(None, "a,b,c")] * 12 + [(None, "a")] * 5 + [("Solo", "a,b")] * 9 + [("Big", "p,q")] * 14 + [("Big", "q,r")] * 13 + [("Big", "no_tags")] * 673
    df = spark.createDataFrame(videos, "category string, tags string").repartition(3)
    want = _combinations(videos)
    assert ("Tech", "a,b,c,d,e") in {row[:2] for row in want} and ("Big", "p,q") in {row[:2] for row in want} and ("Big", "q,r") not in {row[:2] for row in want}
    _assert_same(tags.tag_combinations(df), want)


def test_stored_videos(spark, odd):
    videos = [(r["category"], r["tags"]) for r in read_table(spark, odd, "videos_cleaned").collect()]
    want = _combinations(videos)
    assert want
    _assert_same(jobs.tag_combinations(spark, odd), want)


def test_no_videos(spark, odd):
    assert tags.tag_combinations(read_table(spark, odd, "videos_cleaned").limit(0)).count() == 0


def _yearly(videos):
    """Exact distinct tags of the 52 weeks up to each week, those also in the 52 before, and those of both years."""
    by_week = {}
    for category, text, at in videos:
        if at is not None:
            day = at.date()
            found = {piece.strip().lower() for piece in (text or "").split(",")} - {""}
            by_week.setdefault((category, day - dt.timedelta(days=day.weekday())), set()).update(found)

    def used(category, monday, first, last):
        return set().union(*(by_week.get((category, monday - dt.timedelta(weeks=w)), set()) for w in range(first, last)))

    return {(c, m): (now := used(c, m, 0, 52), used(c, m, 52, 104), len(now)) for c, m in by_week}


def _assert_near(df, want):
    got = {(r["category"], r["week_start"]): r for r in df.collect()}
    assert got.keys() == want.keys()
    for key, (now, before, n) in want.items():
        off = max(1, 0.05 * len(now | before))
        assert abs(got[key]["distinct_tags"] - n) <= off and abs(got[key]["returning_tags"] - len(now & before)) <= off


def test_tags_of_a_year(spark):
    """The 52nd week back counts as this year and the next one as last year; a week without tags has a row."""
    start = dt.datetime(2024, 1, 1)
    videos = [("Tech", "a,B", start), ("Tech", "b , c", start + dt.timedelta(weeks=51, days=6)), ("Tech", "A", start + dt.timedelta(weeks=52)),
              ("Tech", None, start + dt.timedelta(weeks=103)), (None, "é,e", start), ("Solo", "", start), ("Tech", "z", None)]
    df = spark.createDataFrame(videos, "category string, tags string, published_at timestamp_ntz")
    want = _yearly(videos)
    assert [(n, len(now & before)) for (c, _), (now, before, n) in sorted(want.items(), key=str) if c == "Tech"] == [(2, 0), (3, 0), (3, 2), (1, 1)]
    got = {(r["category"], r["week_start"]): (r["distinct_tags"], r["returning_tags"]) for r in tags.distinct_tags_by_period(tags.weekly_tag_summaries(df)).collect()}
    assert got == {key: (n, len(now & before)) for key, (now, before, n) in want.items()}


def test_estimated_tags(spark):
    """60,000 tags a year, a third of them returning, are more than a summary holds."""
    numbers = spark.range(120_000).selectExpr("'Tech' AS category", "concat('t', if(id < 60000, id, id - 20000)) AS tags",
                                              "if(id < 60000, timestamp_ntz'2023-01-02', timestamp_ntz'2024-01-01') AS published_at")
    last = tags.distinct_tags_by_period(tags.weekly_tag_summaries(numbers)).orderBy("week_start").collect()[-1]
    assert abs(last["distinct_tags"] - 60_000) <= 5_000 and abs(last["returning_tags"] - 20_000) <= 5_000


def test_stored_tags_of_a_year(spark, odd):
    videos = [(r["category"], r["tags"], r["published_at"]) for r in read_table(spark, odd, "videos_cleaned").collect()]
    _assert_near(jobs.distinct_tags_by_period(spark, odd), _yearly(videos))
