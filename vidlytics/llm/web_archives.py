"""Web pages as WARC records in seekable Zstandard archives.

An archive is a run of Zstandard frames, each of which holds whole records and is
decompressed on its own. Two skippable frames end it: an index that maps record
ids to a frame and a place within it, and the seek table of Zstandard's seekable
format, which gives every frame's size. A program that knows neither still reads
the file as one stream of records.

A page whose payload another page has too is written once, as ``response``; the
other pages refer to it as ``revisit``.
"""

from __future__ import annotations

from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1, sha256
from struct import pack, unpack
from urllib.parse import quote
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from vidlytics.llm.batches import text_slices
from vidlytics.llm.stored import stored
from vidlytics.operators import join_small
from vidlytics.session import run_folder

#: Bytes of records in a frame, at least, but for a file's last.
FRAME_BYTES = 1 << 20
#: A file that has reached this size is closed and the next one begun.
FILE_BYTES = 1 << 28
#: Shorter payloads are written in full each time, as a reference would hardly be smaller.
LEAST_SHARED_BYTES = 1000

_INDEX, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_PLACE = np.dtype([("high", "<u8"), ("low", "<u8"), ("frame", "<u4"), ("at", "<u4")])
_LOW_BITS = (1 << 62) - 1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_MARKS = "%/:?#[]@!$&'()*+,;=~"


def record_id(key: int | None, space: int = 0) -> UUID:
    """The id of a page's record: ``key`` (a 64-bit integer or None) within the 48-bit ``space`` of its archives."""
    bits = 4 << 62 if key is None else key & (1 << 64) - 1
    return UUID(int=space << 80 | 8 << 76 | bits >> 62 << 64 | 2 << 62 | bits & _LOW_BITS)


def page_key(record: UUID) -> int | None:
    """The key that ``record_id`` was given."""
    high = record.int >> 64 & 7
    bits = (high & 3) << 62 | record.int & _LOW_BITS
    return None if high & 4 else bits - (bits >> 63 << 64)


def write_record(record: UUID, url: str | None, payload: bytes, digest: str, refers_to: UUID | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` without its payload if the page ``refers_to`` another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URL_MARKS) if url else record.urn,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to.urn}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def read_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record at ``at``: its named fields, its block, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    start, length = end + 4, int(fields["Content-Length"])
    return fields, data[start : start + length], start + length + 4


class ArchiveWriter:
    """Writes records to an open binary stream, a frame at a time."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.compressor = ZstdCompressor()
        self.waiting: list[bytes] = []
        self.places: list[tuple[int, int, int, int]] = []
        self.index: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.held = self.records = 0

    def add(self, record: UUID, data: bytes) -> None:
        self.places.append((record.int >> 64, record.int & (1 << 64) - 1, len(self.sizes), self.held))
        self.waiting.append(data)
        self.held += len(data)
        self.records += 1
        if self.held >= FRAME_BYTES:
            self._flush()

    def _flush(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.stream.write(frame)
        self.sizes.append((len(frame), self.held))
        self.index.append(np.array(self.places, dtype=_PLACE).tobytes())
        self.waiting, self.places, self.held = [], [], 0

    def _skippable(self, magic: int, data: bytes) -> None:
        self.stream.write(pack("<II", magic, len(data)) + data)

    def close(self) -> None:
        if self.waiting:
            self._flush()
        index = b"".join(self.index)
        self._skippable(_INDEX, index)
        self.sizes.append((8 + len(index), 0))
        self._skippable(_SEEK_TABLE, np.array(self.sizes, dtype="<u4").tobytes() + pack("<IBI", len(self.sizes), 0, _SEEKABLE))


class ArchiveReader:
    """Reads an archive's frames in order, or a single record by its id."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        size = stream.size()
        frames, _, magic = unpack("<IBI", self._bytes(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("not a seekable archive, or one that was not closed")
        self.sizes = np.frombuffer(self._bytes(size - 9 - 8 * frames, 8 * frames), dtype="<u4")[::2].astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _bytes(self, start: int, length: int) -> bytes:
        self.stream.seek(start)
        return self.stream.read(length)

    def frame(self, i: int) -> bytes:
        return ZstdDecompressor().decompress(self._bytes(int(self.starts[i]), int(self.sizes[i])))

    def frames(self) -> Iterator[bytes]:
        return map(self.frame, range(len(self.sizes) - 1))  # the last one listed is the index

    def find(self, record: UUID) -> tuple[dict[str, str], bytes] | None:
        """Fields and block of the first record with this id, from its frame alone; None if there is none."""
        index = np.frombuffer(self._bytes(int(self.starts[-1]) + 8, int(self.sizes[-1]) - 8), dtype=_PLACE)
        found = index[(index["high"] == record.int >> 64) & (index["low"] == record.int & (1 << 64) - 1)]
        return read_record(self.frame(int(found[0]["frame"])), int(found[0]["at"]))[:2] if len(found) else None


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a record and return the list of archives: ``path`` and ``records``.

    Of the pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with
    the largest ``key`` is a response and the others revisit it. Rows that repeat that
    key are responses too, as are all of them where every key is NULL. A NULL
    payload is an empty one; a NULL or empty URL is replaced by the record's id. ``key``
    is an integer. Pages are written where they are read: only digests are
    shuffled, unless more payloads repeat than may be broadcast. The archives lie in
    the shared checkpoint folder; a failed attempt may leave one that the list
    doesn't name. An empty table gives an empty list.
    """
    folder = run_folder(pages.sparkSession, "web-archives")
    space = int(sha256(folder.encode()).hexdigest()[:12], 16)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[html].cast("string"), F.lit(""))
    rows = pages.select(pages[key].cast("long").alias("key"), pages[url].cast("string").alias("url"),
                        payload.cast("binary").alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    shared = (rows.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    placed = join_small(rows, shared, ["digest"], "left")
    placed = placed.withColumn("revisits", F.coalesce(~F.col("key").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        writer, name = None, ""

        def finish() -> pa.RecordBatch:
            writer.close()
            writer.stream.close()
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": writer.records}])

        for batch in text_slices(batches, "payload"):
            for row in batch.to_pylist():
                if writer is None:
                    store.create_dir(root, recursive=True)
                    name = f"{uuid4().hex}.warc.zst"
                    writer = ArchiveWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                own = record_id(row["key"], space)
                refers_to = record_id(row["first"], space) if row["revisits"] else None
                writer.add(own, write_record(own, row["url"], row["payload"], row["digest"], refers_to, date))
                if writer.held == 0 and writer.stream.tell() >= FILE_BYTES:
                    yield finish()
                    writer = None
        if writer:
            yield finish()

    columns = placed.select("key", "url", "payload", "digest", "first", "revisits")
    return stored(columns.mapInArrow(write, "path string, records long"), "web-archive-list")


def read_archives(archives: DataFrame, key: str = "page_id") -> DataFrame:
    """Every record in ``archives`` (as ``write_archives`` lists them).

    Columns: ``key``, ``url`` (NULL if it had none), ``record_type``, ``payload``
    (binary, NULL for a revisit), ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    hex) of the full payload, and ``refers_to``, the key of the page that a revisit refers
    to. A payload that doesn't have its digest is an error.
    """
    names = [key, "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kinds = ["long", "string", "string", "binary", "long", "string", "long"]
    arrow = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]

    def rows(frame: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(frame):
            fields, block, at = read_record(frame, at)
            head, payload = block.split(b"\r\n\r\n", 1)
            own, url, first = fields["WARC-Record-ID"], fields["WARC-Target-URI"], fields.get("WARC-Refers-To")
            digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            if not first and sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged record {own}")
            yield (page_key(UUID(own[1:-1])), None if url == own[1:-1] else url, fields["WARC-Type"], None if first else payload,
                   int(head.rpartition(b"Content-Length: ")[2]), digest, page_key(UUID(first[1:-1])) if first else None)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as stream:
                for frame in ArchiveReader(stream).frames():
                    columns = zip(*rows(frame), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow, strict=True)], names)

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds, strict=True))
    return archives.select("path").repartition(parts, "path").mapInArrow(read, schema)
