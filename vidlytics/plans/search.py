"""Ranked search in video titles over a stored index of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.operators import join_small, top_k_per_group
from vidlytics.sources import TableStore

#: BM25: how soon repeated words stop to add to the score, and how much long titles are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """The runs of letters and digits in ``text``, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def write_title_index(videos: DataFrame, store: TableStore) -> None:
    """Write the index of all titles: ``postings``, ``words`` and ``titles``.

    ``postings`` has a row per title and word. It is sorted by word, so that a search skips the
    files and row groups without its words, and a frequent word is spread over several files.
    """
    titled = videos.select("video_id", words(F.coalesce("title", F.lit(""))).alias("words"))
    found = titled.select("video_id", F.size("words").alias("title_words"), "words", F.explode(F.array_distinct("words")).alias("word"))
    times = F.size(F.filter("words", lambda word: word == F.col("word")))
    postings = found.select("word", "video_id", times.alias("times"), "title_words")
    postings = store.write("postings", postings.repartitionByRange("word", "video_id").sortWithinPartitions("word", "video_id"))
    store.write("words", postings.groupBy("word").agg(F.count(F.lit(1)).alias("titles")))
    store.write("titles", titled.agg(F.count(F.lit(1)).alias("titles"), F.avg(F.size("words")).alias("mean_words")))


def search_titles(store: TableStore, phrases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best titles for each ``search_phrase``, by BM25 over the index in ``store``.

    Scores are rounded to 6 places; equal ones go by ``video_id``. A phrase whose words occur in no title has no rows.
    """
    totals = store.read("titles").first()
    asked = phrases.select("search_phrase").distinct().select("search_phrase", F.explode(F.array_distinct(words(F.col("search_phrase")))).alias("word"))
    rarity = F.log(1 + (totals["titles"] - F.col("titles") + 0.5) / (F.col("titles") + 0.5))
    terms = join_small(store.read("words"), asked, ["word"]).select("search_phrase", "word", rarity.alias("rarity"))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("title_words") / F.lit(totals["mean_words"])
    part = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scores = join_small(store.read("postings"), terms, ["word"]).groupBy("search_phrase", "video_id").agg(F.round(F.sum(part), 6).alias("score"))
    return top_k_per_group(scores, ["search_phrase"], [F.desc("score"), F.asc("video_id")], k, "rank")
