"""Stages from raw documents to training sequences: what each must drop and what must stay."""

import base64

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Sentences in languages that the stored documents don't have.
FOREIGN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах.",
]


@pytest.mark.parametrize("languages", [["de", "en", "es", "fr"], ["en"]])
def test_texts_in_no_known_language_are_dropped(spark, sf01, languages):
    """Noise is made up for the test: random letters and base64, some of it labelled as a known language."""
    random = np.random.default_rng(2)
    letters = " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), random.integers(2, 10))) for _ in range(300))
    noise = [letters, base64.b64encode(random.bytes(1500)).decode()]
    clean = spark.read.parquet(f"{sf01}/documents.parquet").where("size(split(text, ' ')) >= 20")
    clean = clean.where(clean["lang"].isin(languages))
    rows = [(10**6 + i, text, None, "src0", len(text)) for i, text in enumerate(FOREIGN + noise)]
    rows += [(2 * 10**6 + i, text, "en", "src0", len(text)) for i, text in enumerate(noise)]
    docs = clean.unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf01)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {r["doc_id"] for r in clean.select("doc_id").collect()}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    """Made-up texts: copies with equal and NULL ids, and an id with two texts."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(3, a), (7, a), (7, b), (9, b), (5, c), (5, c), (None, d), (None, d)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["text"] for r in kept.collect()) == [a, b, c, d]


def test_columns_named_like_measures_stay(spark, sf01):
    """Documents keep their own columns, whatever the stages call theirs; NULL texts and an empty table are no exception."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id < 300")
    extra = {name: F.concat(F.lit(name), "doc_id") for name in ("score", "lang_pred", "n_words", "kept", "limits", "familiar_share", "component_id")}
    docs = docs.withColumns(extra).unionByName(docs.limit(1).withColumns({"text": F.lit(None).cast("string"), **extra}))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.schema.names == docs.schema.names
        rows = kept.collect()
        assert rows and all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in extra)
        assert stage(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_tasks_hold_few_long_texts_at_once(spark, stage):
    """Batches are bounded by their bytes, not only by their rows; a session's own bound stays."""
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    def largest(session):
        texts = session.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 1000).alias("text"))
        docs = texts.withColumns({"lang": F.lit("en"), "source": F.lit("a")})
        stage(session, docs.limit(3), "")
        return max(r["size"] for r in docs.mapInArrow(measure, "size long").collect())

    assert largest(spark.newSession()) < 5_000_000
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000000")
    assert largest(own) < 1_100_000
