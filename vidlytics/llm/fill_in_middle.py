"""Fill-in-middle training texts, cut and put together as compressed frames.

A text is stored as Zstandard frames that are decompressed on their own, with the
number of characters up to the end of each. To move its middle to the end, only
the frames in which a cut falls are decompressed; the others are passed on as they
are. The result is again a list of frames, which joined are one Zstandard stream of
the new text, and whose digest is taken frame by frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from vidlytics.llm.batches import text_slices, texts_of

#: Characters in a frame.
FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts in a hundred that are cut, and how many in a hundred of these begin with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20


@lru_cache(maxsize=1)
def _codec() -> tuple[ZstdCompressor, ZstdDecompressor]:
    return ZstdCompressor(), ZstdDecompressor()


def compress(text: str) -> bytes:
    """``text`` as one frame."""
    return _codec()[0].compress(text.encode())


def decompress(frame: bytes) -> bytes:
    return _codec()[1].decompress(frame)


def text_of(frames: Iterable[bytes]) -> str:
    """The text that ``frames`` hold together."""
    return b"".join(map(decompress, frames)).decode()


def split_frames(frames: Sequence[bytes], ends: Sequence[int], cuts: Sequence[int]) -> list[list[bytes]]:
    """The frames before, between and after ``cuts`` (ascending places, in characters).

    ``ends`` are the characters up to the end of each frame.
    """
    parts: list[list[bytes]] = [[] for _ in range(len(cuts) + 1)]
    start = 0
    for frame, end in zip(frames, ends, strict=True):
        inner = sorted({cut for cut in cuts if start < cut < end})
        text = decompress(frame).decode() if inner else ""
        for a, b in pairwise([start, *inner, end]):
            parts[sum(cut <= a for cut in cuts)].append(compress(text[a - start : b - start]) if inner else frame)
        start = end
    return parts


def compress_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``frames``, their ``ends`` and ``has_marks`` for every row of ``docs``.

    ``has_marks`` tells whether the text holds one of the three marks already. NULL and
    empty texts have no frames. Repeated rows and keys stay as they are.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            cut = [[text[at : at + FRAME_CHARS] for at in range(0, len(text), FRAME_CHARS)] for text in texts_of(batch)]
            frames = [list(map(compress, own)) for own in cut]
            ends = [list(accumulate(map(len, own))) for own in cut]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(frames, pa.list_(pa.binary())), pa.array(ends, pa.list_(pa.int64())), batch["has_marks"]],
                ["key", "frames", "ends", "has_marks"])

    kind = docs.schema[key].dataType.simpleString()
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    rows = docs.select(docs[key].alias("key"), whole.alias("text"), marked.alias("has_marks"))
    return rows.mapInArrow(pack, f"key {kind}, frames array<binary>, ends array<long>, has_marks boolean").withColumnRenamed("key", key)


def choose_cuts(compressed: DataFrame, seed: str = "1", key: str = "doc_id") -> DataFrame:
    """Add ``n`` (characters), ``form``, ``prefix_chars`` and ``middle_chars`` to each row of ``compressed``.

    ``form`` is ``plain`` (the text stays as it is), ``psm`` (prefix, suffix, middle) or
    ``spm`` (suffix first). All follow from a hash of ``seed`` and the row's key, a NULL
    key as an empty one, so a repeated run gives the same texts. Empty texts
    and those with marks are plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    n = F.coalesce(F.array_max("ends"), F.lit(0))
    first, second = number(0) % (n + 1), number(1) % (n + 1)
    plain = (n == 0) | F.col("has_marks") | (number(2) % 100 >= CUT_PERCENT)
    form = F.when(plain, "plain").when(number(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    return compressed.select(
        "*", n.alias("n"), form.alias("form"), F.when(~plain, F.least(first, second)).alias("prefix_chars"),
        F.when(~plain, F.abs(first - second)).alias("middle_chars"))


def move_middles(chosen: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the frames of each new text."""
    marks = {mark: compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}

    def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["form"] == "plain":
                    out.append(row["frames"])
                    continue
                cuts = [row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]]
                prefix, middle, suffix = split_frames(row["frames"], row["ends"], cuts)
                prefix, suffix = [marks[PREFIX], *prefix], [marks[SUFFIX], *suffix]
                first = [*prefix, *suffix] if row["form"] == "psm" else [*suffix, *prefix]
                out.append([*first, marks[MIDDLE], *middle])
            kept = [batch[name] for name in ("key", "n", "form", "prefix_chars", "middle_chars")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(out, pa.list_(pa.binary()))],
                                             ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = chosen.schema[key].dataType.simpleString()
    rows = chosen.select(chosen[key].alias("key"), "n", "form", "prefix_chars", "middle_chars", "frames", "ends")
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    return rows.mapInArrow(move, schema).withColumnRenamed("key", key)


def restored_frames(output: Sequence[bytes], form: str) -> list[bytes]:
    """The frames of the text that ``output`` was made from, in its order and without marks."""
    if form == "plain":
        return list(output)
    # A mark is a frame of its own, and no other frame of a cut text can hold one.
    marks = [PREFIX, SUFFIX, MIDDLE] if form == "psm" else [SUFFIX, PREFIX, MIDDLE]
    short = {i: decompress(frame) for i, frame in enumerate(output) if len(frame) < 32}
    places = [next(i for i, data in short.items() if data == mark.encode()) for mark in marks]
    parts = {mark: output[a + 1 : b] for mark, (a, b) in zip(marks, pairwise([*places, len(output)]), strict=True)}
    return [*parts[PREFIX], *parts[MIDDLE], *parts[SUFFIX]]


def digest_texts(moved: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace ``output`` by ``output_sha256``, and add ``restored_sha256`` of the text rebuilt from it."""
    def digest_of(frames: Iterable[bytes]) -> str:
        digest = sha256()
        for frame in frames:
            digest.update(decompress(frame))
        return digest.hexdigest()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch["output"].to_pylist(), batch["form"].to_pylist()
            restored = [restored_frames(output, form) for output, form in zip(outputs, forms, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(map(digest_of, outputs), pa.string()), pa.array(map(digest_of, restored), pa.string())],
                [*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    rows = moved.select(key, "n", "form", "prefix_chars", "middle_chars", "output")
    return rows.mapInArrow(digest, rows.drop("output").schema.add("output_sha256", "string").add("restored_sha256", "string"))
