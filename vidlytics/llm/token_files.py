"""Token ids of documents in binary files of 64-bit words, in ascending key order.

Each word's lowest 4 bits select a width from ``WIDTHS``; its other 60 bits hold as
many ids of that width as fit. An id too wide for the widest slot stands there as
all ones, and in full among its block's escapes. The selectors give each word's
number of ids, so a block is decoded slot by slot over all its words at once.

A file is a run of blocks, then the byte offset of each block, then the number of
blocks (little-endian 64-bit numbers, like all that follow). A block is: how many
documents end in it, ids, words and escapes; the words; the escapes' places and
values; the keys of the documents that end in it and the places after their last
ids. A NULL key is stored as ``NULL_KEY``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.batches import text_slices, texts_of
from vidlytics.llm.bpe import unit_encoder
from vidlytics.llm.stored import stored
from vidlytics.session import run_folder

#: Bits of an id by selector, widest first.
WIDTHS = np.array([20, 15, 12, 10, 8, 7, 6, 5], dtype=np.uint64)
COUNTS = (np.uint64(60) // WIDTHS).astype(np.int64)
ESCAPE = (1 << 20) - 1
#: Ids in a block, at least, but for a file's last.
BLOCK_IDS = 1 << 16
NULL_KEY = -(1 << 63)
#: Bytes of text encoded together: the more, the fewer units are looked up again.
SLICE_BYTES = 4 << 20


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids``, and the places of those that are escaped."""
    n = len(ids)
    escapes = np.flatnonzero(ids >= ESCAPE)
    slots = np.zeros(n + int(COUNTS.max()), dtype=np.uint64)
    slots[:n] = np.minimum(ids, ESCAPE)
    selector = np.zeros(n, dtype=np.int64)
    for k in range(1, len(WIDTHS)):
        wide = np.append(0, np.cumsum(slots >= np.uint64(1) << WIDTHS[k]))
        selector[wide[COUNTS[k] : COUNTS[k] + n] == wide[:n]] = k
    steps, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, dtype=np.int64)
    selector = selector[first]
    words = selector.astype(np.uint64)
    for j in range(int(COUNTS.max())):
        has = np.flatnonzero(COUNTS[selector] > j)
        words[has] |= slots[first[has] + j] << (np.uint64(4) + np.uint64(j) * WIDTHS[selector[has]])
    return words, escapes


def unpack_ids(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids in ``words``, escaped ones as ``ESCAPE``."""
    selector = (words & np.uint64(15)).astype(np.int64)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    ids = np.zeros(n + int(COUNTS.max()), dtype="<u4")
    for j in range(int(COUNTS.max())):
        has = np.flatnonzero(counts > j)
        width = WIDTHS[selector[has]]
        ids[first[has] + j] = words[has] >> (np.uint64(4) + np.uint64(j) * width) & ((np.uint64(1) << width) - np.uint64(1))
    return ids[:n]


class TokenFileWriter:
    """Writes documents' ids to an open binary stream, a block at a time."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.offsets: list[int] = []
        self.waiting: list[bytes] = []
        self.ended: list[tuple[int, int]] = []
        self.held = self.documents = self.ids = 0

    def add(self, key: int | None, ids: bytes) -> None:
        """Append one document; ``ids`` has four little-endian bytes an id."""
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.ended.append((NULL_KEY if key is None else key, self.held))
        self.documents += 1
        if self.held >= BLOCK_IDS:
            self._flush()

    def _flush(self) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        words, escapes = pack_ids(ids)
        self.offsets.append(self.stream.tell())
        for part in ([len(self.ended), len(ids), len(words), len(escapes)], words, escapes, ids[escapes], *zip(*self.ended, strict=True)):
            self.stream.write(np.asarray(part).astype("<u8" if part is words else "<i8").tobytes())
        self.ids += self.held
        self.waiting, self.ended, self.held = [], [], 0

    def close(self) -> None:
        if self.ended:
            self._flush()
        self.stream.write(np.array([*self.offsets, len(self.offsets)], dtype="<i8").tobytes())


def read_blocks(stream: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: the keys of its documents, the places after their last ids, and all its ids."""
    def take(n: int, kind: str = "<i8") -> np.ndarray:
        return np.frombuffer(stream.read(8 * n), dtype=kind)

    size = stream.size()
    stream.seek(size - 8)
    blocks = int(take(1)[0])
    stream.seek(size - 8 * (blocks + 1))
    for offset in take(blocks).tolist():
        stream.seek(offset)
        documents, n, words, escapes = take(4).tolist()
        ids = unpack_ids(take(words, "<u8"), n)
        places = take(escapes)
        ids[places] = take(escapes)
        yield take(documents), take(documents), ids


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every row's text, append ``end_id``, and write all rows' ids to files in ascending order of ``key``.

    Returns the list of files: ``part`` (their order), ``path``, ``documents`` and
    ``ids``. The files lie in the shared checkpoint folder, one or more megabytes
    of ids for each shuffle partition. ``key`` is an integer; NULL keys come
    first, and rows with equal keys stand together in any order. NULL and empty
    texts have only the end id. An attempt that fails may leave a file behind that
    the list doesn't name. An empty table gives an empty list.
    """
    folder = run_folder(docs.sparkSession, "token-files")
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = unit_encoder(tokenizer), None
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid4().hex}.ids"
        for batch in text_slices(batches, size=SLICE_BYTES):
            if writer is None:
                store.create_dir(root, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(f"{root}/{name}"))
            for row_key, ids in zip(batch["key"].to_pylist(), encoder.encode_many(texts_of(batch)), strict=True):
                writer.add(row_key, ids + end)
        if writer:
            writer.close()
            writer.stream.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": f"{folder}/{name}", "documents": writer.documents, "ids": writer.ids}])

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(write, "part long, path string, documents long, ids long"), "token-file-list")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in ``files`` (as ``write_token_files`` lists them): ``key``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` is binary,
    four little-endian bytes an id.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(file["path"])
            start = file["start"]
            with store.open_input_file(path) as stream:
                for keys, ends, ids in read_blocks(stream):
                    starts = np.append(0, ends[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NULL_KEY), pa.array(starts + start),
                         pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [
                             None, pa.py_buffer(np.append(0, 4 * ends).astype("<i8")), pa.py_buffer(ids)]).cast(pa.binary())],
                        ["key", "start", "ids"])
                    start += len(ids)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = placed.repartitionByRange(parts, "part").select("path", "start")
    return spread.mapInArrow(read, "key long, start long, ids binary").withColumnRenamed("key", key)
