"""BPE ids of whole texts, with content-defined chunks that recur encoded once.

A rolling hash over the last 16 bytes decides where a text is cut, so a passage
is cut alike wherever it stands, and documents that share it share its chunks.
Each worker process keeps the ids of the chunks it has met. Where two chunks
join, a word may be cut in two; the text around the join is encoded again, with
more context on both sides until the ids at its rims are those the two chunks
have there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vidlytics.llm.batches import text_slices, texts_of
from vidlytics.llm.bpe import UnitEncoder, unit_encoder
from vidlytics.llm.shingles import mix

#: A cut falls after one byte in this many, on average.
CHUNK_BYTES = 1024
#: Longest chunk, for texts whose bytes repeat and so never meet a cut.
MAX_CHUNK_BYTES = 16 * CHUNK_BYTES
#: Chunks whose ids a worker keeps, about 60 MB.
MAX_CHUNKS = 20_000

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def cut(text: str) -> list[str]:
    """Cut ``text`` into its content-defined chunks."""
    if not text:
        return []
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    rolling = _BYTE_VALUES[data]
    for step in (1, 2, 4, 8):  # each doubles the bytes that the hash covers
        wider = rolling.copy()
        wider[step:] += rolling[:-step] * np.uint64(pow(_BASE, step, 1 << 64))
        rolling = wider
    ends = np.flatnonzero(mix(rolling) % np.uint64(CHUNK_BYTES) == 0) + 1
    long = np.arange(MAX_CHUNK_BYTES, len(data), MAX_CHUNK_BYTES)
    if len(long):
        since = np.append(0, ends)[np.searchsorted(ends, long, side="right")]
        ends = np.union1d(ends, long[long - since >= MAX_CHUNK_BYTES])
    bounds = np.unique(np.concatenate([[0], ends, [len(data)]]))
    is_start = np.append((data & 0xC0) != 0x80, True)  # never within a character
    bounds = bounds[is_start[bounds]]
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


class ChunkEncoder:
    """Encodes texts by chunks, keeping up to ``MAX_CHUNKS`` chunks' ids for later texts."""

    def __init__(self, encoder: UnitEncoder):
        self.encoder = encoder
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = [cut(text) for text in texts]
        fresh = list(dict.fromkeys(chunk for own in chunks for chunk in own if chunk not in self.known))
        self.known.update(zip(fresh, self.encoder.encode(fresh), strict=True))
        joins = {pair for own in chunks for pair in zip(own[:-1], own[1:], strict=True)}
        windows = [window[2:] for pair in joins if (window := _window(*pair, len(pair[0]), 0))]
        parts = self.encoder.encode([part for window in windows for part in window])
        nearest = {window: parts[5 * i : 5 * i + 5] for i, window in enumerate(windows)}
        out = [self._join(own, nearest) for own in chunks]
        while len(self.known) > MAX_CHUNKS:
            self.known.pop(next(iter(self.known)))  # the oldest
        return out

    def _join(self, chunks: list[str], nearest: dict[tuple[str, ...], list[bytes]]) -> bytes:
        done: list[bytes] = []  # ids that no later join changes
        text, ids = "", b""
        for chunk in chunks:
            own = self.known[chunk]
            found = self._repair(text, ids, chunk, own, nearest) if text else (b"", chunk, own)
            if found:
                done.append(found[0])
                _, text, ids = found
            else:  # no agreement within the two: they go on as one chunk
                text += chunk
                ids = self.encoder.encode([text])[0]
        return b"".join([*done, ids])

    def _repair(self, left: str, left_ids: bytes, right: str, right_ids: bytes,
                nearest: dict[tuple[str, ...], list[bytes]]) -> tuple[bytes, str, bytes] | None:
        """Ids up to the join's right rim, then the rest of ``right`` and its ids; None if no window agrees."""
        a, b = len(left), 0
        while window := _window(left, right, a, b):
            a, b, *parts = window
            rim_a, tail, head, rim_b, across = nearest.get(tuple(parts)) or self.encoder.encode(parts)
            if (left_ids.endswith(tail) and right_ids.startswith(head) and tail.startswith(rim_a)
                    and head.endswith(rim_b) and across.startswith(rim_a) and across.endswith(rim_b)):
                return left_ids[: len(left_ids) - len(tail)] + across, right[b:], right_ids[len(head) :]
        return None


def _window(left: str, right: str, a: int, b: int) -> tuple[int, int, str, str, str, str, str] | None:
    """The next wider window around a join: from ``left[a:]`` to ``right[:b]``.

    Returns its bounds, then the texts of its left rim (one word), all of its left
    side, all of its right side, its right rim, and the whole; None if a side is
    too short.
    """
    inner_a, inner_b = left.rfind(" ", 0, a), right.find(" ", b)
    a, b = left.rfind(" ", 0, max(inner_a, 0)), right.find(" ", inner_b + 1)
    if min(inner_a, a, inner_b, b) < 0:
        return None
    return a, b, left[a:inner_a], left[a:], right[:b], right[inner_b:b], left[a:] + right[:b]


@lru_cache(maxsize=2)
def _chunk_encoder(tokenizer: str) -> ChunkEncoder:
    return ChunkEncoder(unit_encoder(tokenizer))


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row of ``docs``, as the tokenizers library encodes its text.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    NULL and empty texts have no ids. Repeated rows and keys stay as they are.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _chunk_encoder(tokenizer)
        for batch in text_slices(batches):
            ids = encoder.encode(texts_of(batch))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("i4")
            flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.ListArray.from_arrays(ends, flat)], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


@lru_cache(maxsize=2)
def _id_texts(tokenizer: str) -> tuple[list[str], list[str] | None]:
    """Every id of the tokenizer as decimal text, and as the token it stands for if decoding only joins tokens by a space."""
    loaded = unit_encoder(tokenizer).tokenizer
    vocabulary = loaded.get_vocab(with_added_tokens=True)
    tokens = [""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        tokens[i] = token
    return [str(i) for i in range(len(tokens))], tokens if loaded.decoder is None else None


def round_trip_digests(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Per row of ``encode_texts``: its number of ids, and digests of the ids and of the text they decode to.

    ``ids_sha256`` is over the decimal ids joined by a space, ``decoded_sha256``
    over the decoded text in UTF-8, special tokens included.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = unit_encoder(tokenizer).tokenizer.decode
        decimals, tokens = _id_texts(tokenizer)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for row in batch["ids"]:
                ids = row.values.to_numpy().tolist()
                counts.append(len(ids))
                text = " ".join([tokens[i] for i in ids]) if tokens else decode(ids, skip_special_tokens=False)
                of_ids.append(sha256(" ".join([decimals[i] for i in ids]).encode()).hexdigest())
                of_texts.append(sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(encoded[key].alias("key"), "ids")
    out = rows.mapInArrow(digest, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)
