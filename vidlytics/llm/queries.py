"""The operators applied to the stored tables, each a ``(spark, tables folder)`` function.

The tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.llm import (
    chunk_encoding,
    fill_in_middle,
    language,
    near_duplicates,
    nearest,
    packing,
    quality,
    token_alignment,
    token_files,
    url_rules,
    web_archives,
)
from vidlytics.llm.stored import stored
from vidlytics.sources.tables import table_path

#: Sites that pages are taken from: none under .net but English pages of example.net, none in German from example.com.
SITE_RULES = [
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name)).select(*columns)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL under ``SITE_RULES``."""
    judged = url_rules.judge_urls(_table(spark, root, "pages", "page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def encode_and_decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    encoded = chunk_encoding.encode_texts(_table(spark, root, "documents", "doc_id", "text"), tokenizer)
    return chunk_encoding.round_trip_digests(encoded, tokenizer)


def pack_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048."""
    return packing.pack_documents(_table(spark, root, "documents", "doc_id", "text"), _tokenizer("word_bpe_49k.json"))


def write_and_read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to binary files and list what the files hold."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    files = token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end_id=0)
    ids = F.col("ids")
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))


def predict_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the others are marked as held out."""
    docs = _table(spark, root, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    docs = _table(spark, root, "documents", "doc_id", "text", "lang", "source")
    measured = stored(quality.measure(docs).drop("text"), "quality-measures")
    judged = quality.judge(measured, quality.learn_limits(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def group_near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-identical texts: three-word shingles, similarity 0.85 or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents", "doc_id", "text"), width=3, percent=85)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    vectors = _table(spark, root, "embeddings", "vec_id", "embedding")
    return nearest.nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def write_and_read_web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and list the records that these hold."""
    archives = web_archives.write_archives(_table(spark, root, "pages", "page_id", "url", "html"))
    return web_archives.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def move_document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Cut every document for fill-in-middle training; digests of the new text and of the one rebuilt from it."""
    compressed = stored(fill_in_middle.compress_texts(_table(spark, root, "documents", "doc_id", "text")), "compressed-texts")
    return fill_in_middle.digest_texts(fill_in_middle.move_middles(fill_in_middle.choose_cuts(compressed)))


def align_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Links between the tokens of two tokenizers in every document, scored by how often their pairs are linked."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    index = token_alignment.align_texts(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return token_alignment.score_documents(index).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
