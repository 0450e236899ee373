"""Ranked title search against a score of every title."""

import math
import re
from collections import Counter

import pytest

from vidlytics import jobs
from vidlytics.plans import search
from vidlytics.sources import TableStore, read_table


def _words(text):
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


def _best(titles, phrases, k=20):
    """``titles`` are pairs of an id and a title."""
    split = {key: _words(title) for key, title in titles}
    n, mean = len(split), sum(map(len, split.values())) / max(len(split), 1)
    having = Counter(word for found in split.values() for word in set(found))
    out = []
    for phrase in phrases:
        scores = []
        for key, found in split.items():
            shared = set(_words(phrase)) & set(found)
            score = sum(math.log(1 + (n - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * found.count(w)
                        / (found.count(w) + 1.2 * (0.25 + 0.75 * len(found) / mean)) for w in shared)
            scores += [(-round(score, 6), key)] if shared else []
        out += [(phrase, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _assert_same(rows, want):
    rows = sorted(rows)
    assert [r[:3] for r in rows] == [r[:3] for r in want]
    assert [r[3] for r in rows] == pytest.approx([r[3] for r in want], abs=2e-6)


def test_made_up_titles(spark, scratch):
    """Repeated words, accents, other scripts, equal titles, and titles without words."""
    titles = [("a", "Go, go GO!"), ("b", "go_home"), ("c", "Café go"), ("d", "cafe"), ("e", "café CAFÉ und mehr"), ("f", ""), ("g", None), ("h", "!?"),
              ("i", "Москва 2024"), ("j", "МОСКВА"), ("C", "Café go")]
    store = TableStore(spark, scratch)
    search.write_title_index(spark.createDataFrame(titles, "video_id string, title string"), store)
    phrases = ["go café", "москва", "Home GO home", "nothing", "?"]
    found = search.search_titles(store, spark.createDataFrame([(p,) for p in phrases], "search_phrase string"), k=4)
    _assert_same([(r["search_phrase"], r["rank"], r["video_id"], r["score"]) for r in found.collect()], _best(titles, phrases, 4))


def test_no_titles(spark, odd, scratch):
    store = TableStore(spark, scratch)
    search.write_title_index(read_table(spark, odd, "videos_cleaned").limit(0), store)
    assert search.search_titles(store, read_table(spark, odd, "categories")).count() == 0


def test_stored_titles(spark, odd):
    titles = {r["video_id"]: r["title"] for r in read_table(spark, odd, "videos_cleaned").collect()}
    phrases = [r["search_phrase"] for r in read_table(spark, odd, "categories").collect()]
    found = jobs.title_search(spark, odd).collect()
    assert found and all(titles[r["video_id"]] == r["title"] for r in found)
    _assert_same([(r["search_phrase"], r["rank"], r["video_id"], r["score"]) for r in found], _best(titles.items(), phrases))
