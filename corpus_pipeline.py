"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the stage before it kept and returns those it
keeps, with the columns of ``documents``; the last returns the packed pieces. What a
stage returns is written as Parquet and read again as the next one's input. Stages
set the session to small batches of texts, also for writing what they return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.llm import language, near_duplicates, packing, quality
from vidlytics.llm.stored import stored
from vidlytics.operators import join_small
from vidlytics.session import hold_few_texts
from vidlytics.sources.tables import table_path

#: Least share of familiar words in a text, as a part of the median among the texts labelled with its language.
LEAST_FAMILIAR = 0.4
#: Numbers of dropped rows that are broadcast, 8 MB; more of them are joined by a shuffle of the documents.
MAX_BROADCAST_ROWS = 1_000_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language.

    A text is in its predicted language if enough of its words are familiar, or if
    its score is nearer to 1 than to that of a text which fits all languages alike.
    """
    hold_few_texts(spark)
    own = _own_names(docs)
    model = language.fit_languages(docs)
    found = stored(language.predict_languages(own, model, text="own_text"), "document-languages")
    usual = (found.where("own_lang = lang_pred").groupBy("lang_pred").agg(F.percentile_approx("familiar_share", 0.5).alias("share"))
             .collect())  # one row a language
    least = F.lit(0.0)
    for row in usual:
        least = F.when(F.col("lang_pred") == row["lang_pred"], LEAST_FAMILIAR * row["share"]).otherwise(least)
    clear = F.col("score") > (1 + 1 / max(len(model.languages), 1)) / 2
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & ((F.col("familiar_share") >= least) | clear))
    return known.select(*own.columns).toDF(*docs.columns)


def _own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with ``own_`` before each column's name, so that what a stage adds replaces none of them."""
    return docs.toDF(*[f"own_{name}" for name in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the limits of their language and source."""
    hold_few_texts(spark)
    own = _own_names(docs)
    measured = stored(quality.measure(own, text="own_text"), "measured-documents")
    judged = quality.judge(measured, quality.learn_limits(measured, "own_lang", "own_source"), "own_lang", "own_source")
    return judged.where("kept").select(*own.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the first as stored, of each group of near-identical texts, whatever their ids."""
    hold_few_texts(spark)
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    dropped = near_duplicates.near_duplicate_groups(numbered, key="__row").where("NOT kept").select("__row")
    return join_small(numbered, dropped, ["__row"], "left_anti", max_rows=MAX_BROADCAST_ROWS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    hold_few_texts(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
