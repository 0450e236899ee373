"""Which tokens of two tokenizers stand for the same text, and how often in the whole corpus.

Both tokenizers cut the same bytes. Wherever a token of each ends, the two are
linked, and the tokens since the last such place form a group. For every pair of
linked ids an inverted index holds the documents that link them, as compressed
bitmaps over blocks of documents: one of the documents with the pair, and one for each
binary digit of how many more links than one they have. Counted bits give a pair's
documents and links in the corpus; the bitmaps then lead its score back to the documents.

The texts are read as if a space stood before them. The first tokenizer is byte-level
BPE from the tokenizers library, the second a sentencepiece model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vidlytics.llm.batches import row_groups, text_slices, texts_of
from vidlytics.llm.stored import stored
from vidlytics.operators import join_small

#: A block of documents ends once it has this many links, or documents.
BLOCK_LINKS, BLOCK_DOCUMENTS = 1 << 22, 1 << 16
#: Bytes of a bitmap with a bit for each document of a block; shorter ones list 16-bit places instead.
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
#: Units whose alignment a task keeps, about 100 MB, and the longest of them.
MAX_UNITS, MAX_UNIT_CHARS = 250_000, 100

#: A space alone between two other characters. No token of either tokenizer reaches over one from the left.
_CUT = re.compile(r" (?<=\S )(?=\S)")


@lru_cache(maxsize=2)
def _byte_level(path: str) -> tuple[Tokenizer, list[bytes]]:
    """The tokenizer at ``path``, and the bytes of each of its tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # their strings in a text are then ordinary text
    # Byte-level tokens show printable bytes as themselves and the others as characters from 256 on.
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return tokenizer, [bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode() for token in tokens]


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The model at ``path``, and the bytes of each of its pieces."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return model, [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]


class Aligner:
    """Aligns texts, keeping the alignment of the units between single spaces for the next texts.

    A unit's alignment is its numbers of tokens, its links and its groups; a
    link's first id is in the upper 24 bits of 64, its second in the next 24. None stands for
    a unit that a tokenizer changes.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.first, self.first_bytes = _byte_level(byte_level)
        self.second, self.second_bytes = _pieces(pieces)
        self.known: dict[str, tuple[int, int, bytes, str] | None] = {}

    def align(self, texts: list[str]) -> list[tuple[int, int, bytes, str]]:
        """Numbers of tokens, links, and groups in writing (``a1,a2|b1;a3|b2``) of each text."""
        split = [_CUT.split(text) if text else [] for text in texts]
        if len(self.known) > MAX_UNITS:
            self.known = {}
        fresh = list(set().union(*split).difference(self.known))
        self.known.update(zip(fresh, self._align_units(fresh), strict=True))
        out = []
        for units in split:
            found = [self.known[unit] for unit in units]
            if not found or None in found:
                out.append((0, 0, b"", ""))
                continue
            first, second, links, groups = zip(*found, strict=True)
            out.append((sum(first), sum(second), b"".join(links), ";".join(groups)))
        for unit in fresh:
            if len(unit) > MAX_UNIT_CHARS:
                del self.known[unit]
        return out

    def _align_units(self, units: list[str]) -> Iterator[tuple[int, int, bytes, str] | None]:
        first = self.first.encode_batch_fast([f" {unit}" for unit in units], add_special_tokens=False)
        second = self.second.encode(units, num_threads=1)
        for unit, a, b in zip(units, first, second, strict=True):
            yield self._align_unit(f" {unit}".encode(), a.ids, b)

    def _align_unit(self, text: bytes, first: list[int], second: list[int]) -> tuple[int, int, bytes, str] | None:
        a, b = [self.first_bytes[i] for i in first], [self.second_bytes[i] for i in second]
        if b"".join(a) != text or b"".join(b) != text:
            return None
        ends = {end: j for j, end in enumerate(accumulate(map(len, b)))}
        links, groups, i, j = [], [], 0, 0
        for at, end in enumerate(accumulate(map(len, a))):
            if (to := ends.get(end)) is not None:
                links.append(first[at] << 40 | second[to] << 16)
                groups.append(f"{','.join(map(str, first[i : at + 1]))}|{','.join(map(str, second[j : to + 1]))}")
                i, j = at + 1, to + 1
        return len(first), len(second), np.array(links, dtype="<u8").tobytes(), ";".join(groups)


def bitmaps(codes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The distinct pairs in ``codes`` (ascending; a document's place in the lowest 16 bits) and each one's bitmap."""
    pairs, starts, counts = np.unique(codes >> np.uint64(16), return_index=True, return_counts=True)
    places = (codes & np.uint64(0xFFFF)).astype("<u2")
    raw = places.tobytes()
    listed = [raw[2 * start : 2 * (start + n)] for start, n in zip(starts.tolist(), counts.tolist(), strict=True)]
    for i in np.flatnonzero(2 * counts >= BITMAP_BYTES).tolist():
        bits = np.zeros(BLOCK_DOCUMENTS, dtype=bool)
        bits[places[starts[i] : starts[i] + counts[i]]] = True
        listed[i] = np.packbits(bits).tobytes()
    return pairs, listed


def places_of(bitmap: bytes) -> np.ndarray:
    """The places of documents in ``bitmap``."""
    if len(bitmap) == BITMAP_BYTES:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8)))
    return np.frombuffer(bitmap, dtype="<u2")


class _Block:
    """Documents that share their bitmaps, as Arrow batches of documents and of postings."""

    def __init__(self, number: int):
        self.number = number
        self.documents: list[tuple] = []
        self.links: list[bytes] = []
        self.held = 0

    def add(self, key: object, first: int, second: int, links: bytes, groups: str) -> None:
        self.documents.append((key, first, second, len(links) // 8, sha256(groups.encode()).hexdigest() if groups else ""))
        self.links.append(links)
        self.held += len(links) // 8

    def full(self) -> bool:
        return self.held >= BLOCK_LINKS or len(self.documents) == BLOCK_DOCUMENTS

    def batches(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        def batch(n: int, **columns: Iterable) -> pa.RecordBatch:
            columns["block"] = np.full(n, self.number)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        key, first, second, links, digest = zip(*self.documents, strict=True)
        yield batch(len(key), place=range(len(key)), key=key, n_a=first, n_b=second, n_links=links, groups_sha256=digest)
        codes = np.frombuffer(b"".join(self.links), dtype="<u8")
        codes, times = np.unique(codes | np.repeat(np.arange(len(links), dtype="<u8"), links), return_counts=True)
        more, digit = times - 1, 0
        while len(codes):
            pairs, found = bitmaps(codes if digit == 0 else codes[more >> digit - 1 & 1 == 1])
            yield batch(len(pairs), a=(pairs >> np.uint64(24)).astype("i4"), b=(pairs & np.uint64(0xFFFFFF)).astype("i4"),
                        links_each=np.full(len(pairs), max(1, 1 << digit >> 1)), is_first=np.full(len(pairs), digit == 0), documents=found)
            codes, more = codes[more >> digit > 0], more[more >> digit > 0]
            digit += 1


def align_texts(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index of ``docs`` and the documents' own numbers, stored.

    Rows with a ``place`` are documents: ``block``, ``place``, ``key``, ``n_a``, ``n_b``, ``n_links``
    and ``groups_sha256``. The others are postings: the pair ``a`` and ``b``, the ``block``, the bitmap
    of ``documents``, and how many links each of them has by it (``links_each``). The bitmap with
    ``is_first`` holds all the block's documents with the pair. Texts that are NULL, empty or changed by a tokenizer have
    no tokens. Repeated rows and keys are documents of their own.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = (f"block long, place int, key {kind}, n_a long, n_b long, n_links long, groups_sha256 string, "
              "a int, b int, links_each long, is_first boolean, documents binary")
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, arrow = Aligner(byte_level, pieces), _Block(TaskContext.get().partitionId() << 32), None
        for batch in text_slices(batches):
            arrow = arrow or _index_schema(batch["key"].type)
            for row_key, found in zip(batch["key"].to_pylist(), aligner.align(texts_of(batch)), strict=True):
                block.add(row_key, *found)
                if block.full():
                    yield from block.batches(arrow)
                    block = _Block(block.number + 1)
        if block.documents:
            yield from block.batches(arrow)

    return stored(rows.mapInArrow(index, schema), "token-alignment")


def _index_schema(key: pa.DataType) -> pa.Schema:
    return pa.schema([("block", pa.int64()), ("place", pa.int32()), ("key", key), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
                      ("links_each", pa.int64()), ("is_first", pa.bool_()), ("documents", pa.binary())])


def count_pairs(index: DataFrame) -> DataFrame:
    """Per linked pair ``a`` and ``b``: the ``n_documents`` that link it and its ``links`` in all of them."""
    size = F.length("documents")
    held = F.when(size == BITMAP_BYTES, F.bitmap_count("documents")).otherwise((size / 2).cast("long"))
    return index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.when(F.col("is_first"), held).otherwise(0)).alias("n_documents"), F.sum(held * F.col("links_each")).alias("links"))


def score_documents(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of ``align_texts`` its own numbers, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over the document's links, how often their pair is linked in the
    corpus; ``n_best`` counts the links whose pair is the most frequent of all with its ``b``, ties included.
    """
    pairs = count_pairs(index).select(
        "a", "b", F.col("links").alias("count"), (F.col("links") == F.max("links").over(Window.partitionBy("b"))).alias("is_best"))
    postings = join_small(index.where("a IS NOT NULL").select("a", "b", "block", "links_each", "documents"), pairs, ["a", "b"])
    own = ["block", "place", "key", "n_a", "n_b", "n_links", "groups_sha256"]
    rows = index.where("place IS NOT NULL").select(*own).unionByName(
        postings.select("block", "documents", (F.col("count") * F.col("links_each")).alias("count"),
                        F.when(F.col("is_best"), F.col("links_each")).otherwise(0).alias("best")), allowMissingColumns=True)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_groups(batches, ["block"]):
            documents = block.filter(block["place"].is_valid()).sort_by("place")
            postings = block.filter(block["place"].is_null())
            places = [places_of(bitmap) for bitmap in postings["documents"].to_pylist()]
            lengths = list(map(len, places))
            at = np.concatenate([np.zeros(0, dtype=np.int64), *places]).astype(np.int64)
            sums = []
            for name in ("best", "count"):
                total = np.zeros(len(documents), dtype=np.int64)
                np.add.at(total, at, np.repeat(postings[name].to_numpy(zero_copy_only=False), lengths))
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays([*(documents[name] for name in own[2:]), *sums], [*own[2:], "n_best", "count_sum"])

    kind = index.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(score, schema).withColumnRenamed("key", key)
