"""Quality measures of whole texts, and limits for them learned from the corpus.

Instead of fixed cutoffs, each measure's limit follows from its quantiles among
the texts of the same language and source. The quantiles come from KLL sketches,
which merge: each task sketches what it reads, a group's sketch is merged from
the tasks', and those of its language and of the corpus from the groups'.
Everything here is built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.stored import stored
from vidlytics.operators.merge import join_small

#: What a text is judged by: one measure's ratio to another. Each has an upper limit.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}
#: A limit is the upper quartile plus this many times its distance from the median...
SPREAD = 6.0
#: ...which counts as this much at least, so that a group of equal texts has some room.
LEAST_DISTANCE = {"symbol_share": 0.01, "repeat_share": 0.05, "dup_line_share": 0.1, "word_length": 0.5}
#: A group's limits count as much as those of its language once it has this many texts, and more with each further one; so do a language's against the corpus's.
PRIOR_TEXTS = 50

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SPACE = r"[ \t-\r]+"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of every row's whole text, all long; NULL counts as empty.

    Words are runs of characters other than space and the controls from tab to
    carriage return. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the lines that hold a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words
    that stand in a run of three words found at least twice in the text.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    # Each of these columns is read several times below, so Spark computes it once, in a projection of its own.
    split = docs.withColumns({
        "__words": F.array_remove(F.split(whole, _SPACE), ""),
        "__lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
    })
    words, lines = F.col("__words"), F.col("__lines")
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    runs = F.transform(starts, lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))
    ordered = F.col("__runs")

    def is_repeated(run: Column, i: Column) -> Column:
        return (F.coalesce(F.get(ordered, i - 1)["run"] == run["run"], F.lit(False))
                | F.coalesce(F.get(ordered, i + 1)["run"] == run["run"], F.lit(False)))

    repeated = F.filter(ordered, is_repeated)["at"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda at: F.array(at, at + 1, at + 2))))),
    }
    out = split.withColumn("__runs", F.sort_array(runs)).withColumns({name: count.cast("long") for name, count in counts.items()})
    return out.drop("__words", "__lines", "__runs")


def fails_base_rules(measured: DataFrame) -> Column:
    """Too short, or mostly repetition, whatever the rest of the corpus is like."""
    return (measured["n_words"] < 50) | (100 * measured["n_repeat_words"] > 50 * measured["n_words"])


def learn_limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source with a limit for each of ``SHARES``, from the texts that pass the base rules."""
    shares = measured.where(~fails_base_rules(measured)).select(
        measured[lang].alias("lang"), measured[source].alias("source"), *[F.try_divide(*share).alias(name) for name, share in SHARES.items()])
    groups = stored(shares.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in SHARES]), "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SHARES])

    def limits(sketches: DataFrame, level: str, *keys: str) -> DataFrame:
        def limit(name: str) -> Column:
            median, quartile = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
            return quartile + SPREAD * F.greatest(quartile - median, F.lit(LEAST_DISTANCE[name]))
        return sketches.select(*keys, F.struct("n", *[limit(name).alias(name) for name in SHARES]).alias(level))

    out = limits(groups, "own", "lang", "source")
    by_lang = limits(merged("lang"), "of_lang", "lang").withColumnRenamed("lang", "__lang")
    out = out.join(by_lang, out["lang"].eqNullSafe(by_lang["__lang"])).crossJoin(limits(merged().where("n > 0"), "of_all"))  # one row, or none without texts

    def blended(level: str, name: str, wider: Column) -> Column:
        n = F.col(f"{level}.n")
        return (n * F.col(f"{level}.{name}") + PRIOR_TEXTS * wider) / (n + PRIOR_TEXTS)

    chosen = [blended("own", name, blended("of_lang", name, F.col(f"of_all.{name}"))).alias(name) for name in SHARES]
    return out.select("lang", "source", F.struct(*chosen).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to every measured row.

    A text is kept if it passes the base rules and none of its shares exceeds the
    limit of its language and source (NULL is a group like any other).
    """
    keyed = limits.select(F.col("lang").alias(lang), F.col("source").alias(source), "limits")
    joined = join_small(measured, keyed, [lang, source], "left", null_safe=True)
    within = reduce(lambda a, b: a & b, [F.coalesce(F.try_divide(*share) <= F.col("limits")[name], F.lit(True)) for name, share in SHARES.items()])
    return (joined.withColumn("base_failed", fails_base_rules(joined))
            .withColumn("kept", ~F.col("base_failed") & within).drop("limits"))
