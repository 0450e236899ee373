"""Language of a text: known words first, character n-grams for the others.

The model is learned from labelled texts. A word that is frequent in them is
scored by its log frequency in each language. Any other word is scored by
character n-grams: from each of its characters on, by the longest n-gram that
the model knows, down to the single character. A text's scores sum over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.batches import text_slices, texts_of
from vidlytics.llm.bpe import unit_encoder

#: Labelled texts of each language that a model is learned from, on average; whole texts, picked by a hash of the key.
FIT_TEXTS = 1500
#: A word met this often in the labelled texts is familiar; rarer ones may stand in a single text that is in no language.
FAMILIAR_COUNT = 5
#: Longest n-gram.
NGRAM = 4
#: Words whose scores a task keeps, about 100 MB.
MAX_REMEMBERED = 400_000

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies by language (columns) of words and of n-grams; a word's n-grams include ``^`` and ``$`` at its ends.

    Words are numbered from the most frequent on; the first ``n_familiar`` are familiar.
    """

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    ngrams: dict[str, int]
    ngram_scores: np.ndarray
    n_familiar: int = 0

    def score(self, words: list[str]) -> np.ndarray:
        """Each word's log likelihood in each language, up to a constant."""
        scores = np.zeros((len(words), len(self.languages)))
        known = [self.words.get(word, -1) for word in words]
        whole = [i for i, row in enumerate(known) if row >= 0]
        scores[whole] = self.word_scores[[known[i] for i in whole]]
        rows: list[int] = []
        parts, starts = [], []
        for i, word in enumerate(words):
            if known[i] < 0 and (found := self._ngrams_of(word)):
                parts.append(i)
                starts.append(len(rows))
                rows += found
        if parts:
            scores[parts] = np.add.reduceat(self.ngram_scores[rows], starts) / NGRAM  # neighbouring n-grams share characters
        return scores

    def _ngrams_of(self, word: str) -> list[int]:
        """From each character on, the longest known n-gram."""
        marked, get, rows = f"^{word}$", self.ngrams.get, []
        for at in range(len(marked)):
            for n in range(NGRAM, 0, -1):
                if (row := get(marked[at : at + n])) is not None:
                    rows.append(row)
                    break
        return rows


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the texts of ``docs`` whose ``lang`` is not NULL.

    About ``FIT_TEXTS`` texts of each language are read, which bounds the model. Their words are
    counted by Spark; the driver receives each distinct one, and their n-grams.
    Without any labelled text the model knows no language.
    """
    labelled = docs.select(docs[key].alias("key"), docs[text].alias("text"), docs[lang].alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, FIT_TEXTS / sizes[name]).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    words = (picked.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
             .where("term != ''").groupBy("lang", "term").count())
    marked = F.concat(F.lit("^"), F.col("term"), F.lit("$"))
    ngrams = words.select("lang", "count", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length(marked)),
        lambda at: F.transform(F.sequence(F.lit(1), F.lit(NGRAM)), lambda n: F.substring(marked, at, n))))).alias("term"))
    known, word_scores, n_familiar = _log_frequencies(words, languages)
    return LanguageModel(languages, known, word_scores, *_log_frequencies(ngrams, languages)[:2], n_familiar)


def _log_frequencies(counted: DataFrame, languages: list[str]) -> tuple[dict[str, int], np.ndarray, int]:
    """Every term from the most frequent on, its smoothed log frequency in each language, and how many are familiar."""
    by_language = [F.sum(F.when(F.col("lang") == name, F.col("count")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    terms = counted.groupBy("term").agg(F.sum("count").alias("all"), *by_language).orderBy(F.desc("all"), "term").collect()
    counts = np.array([row[2:] for row in terms], dtype=float).reshape(-1, len(languages)) + 0.5
    return {row["term"]: i for i, row in enumerate(terms)}, np.log(counts / counts.sum(axis=0)), sum(row["all"] >= FAMILIAR_COUNT for row in terms)


class _TextScorer:
    """Scores texts, remembering the words that it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, 2 * len(self.model.languages) + 1))  # scores, shares, whether familiar

    def _learn(self, words: list[str]) -> None:
        if len(self.rows) + len(words) > MAX_REMEMBERED:
            self._forget()
        start, end = len(self.rows), len(self.rows) + len(words)
        if end > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((max(end - len(self.table), len(self.table) // 2), self.table.shape[1]))])
        scores = self.model.score(words)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        familiar = [[self.model.words.get(word, self.model.n_familiar) < self.model.n_familiar] for word in words]
        self.table[start:end] = np.concatenate([scores, odds / odds.sum(axis=1, keepdims=True), familiar], axis=1)
        self.rows.update(zip(words, range(start, end), strict=True))

    def predict(self, texts: list[str]) -> list[tuple[str, float, float]]:
        """Language, score and share of familiar words of each text."""
        if not self.model.languages:
            return [(UNDETERMINED, 0.0, 0.0)] * len(texts)
        split = [_WORD.findall(text.lower()) for text in texts]
        if fresh := list(set().union(*split).difference(self.rows)):
            self._learn(fresh)
            if forgotten := set().union(*split).difference(self.rows):
                self._learn(list(forgotten))
        return [self._sum(words) if any(map(str.isalpha, text)) else (UNDETERMINED, 0.0, 0.0) for text, words in zip(texts, split, strict=True)]

    def _sum(self, words: list[str]) -> tuple[str, float, float]:
        sums, n = self.table[list(map(self.rows.__getitem__, words))].sum(axis=0), len(self.model.languages)
        best = int(sums[:n].argmax())
        return self.model.languages[best], float(sums[n + best] / len(words)), float(sums[-1] / len(words))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiar_share`` to every row of ``docs``, from its whole text alone.

    ``score`` is the mean share of the predicted language in the likelihood of
    each word: near 1 for a text all in one language, less for mixtures.
    ``familiar_share`` is the share of its words that are familiar from the labelled
    texts. A NULL text or one without letters is ``und`` with 0 for both; ties go to
    the language first in the alphabet. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "familiar_share")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("familiar_share", "double")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_encoder.cache_clear()  # an earlier operator's, in a worker that Spark uses again
        scorer = _TextScorer(shared.value)
        for batch in text_slices(batches, text):
            found = zip(*scorer.predict(texts_of(batch, text)), strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*kept, "lang_pred", "score", "familiar_share"])

    return docs.select(*kept).mapInArrow(predict, schema)
