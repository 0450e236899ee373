"""Documents' tokens packed into as few sequences of a fixed length as possible.

Whether pieces fit together depends only on their lengths, and there are no more
lengths than the sequence has tokens. So the packing is planned on the number of
pieces of each length, in bulk, and the plan is as small for any corpus; each
piece then looks up its place by its length and its number among the pieces of
that length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.batches import text_slices, texts_of
from vidlytics.llm.bpe import unit_encoder
from vidlytics.llm.stored import stored


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than ``capacity``.

    One row per piece: ``key``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids_crc32`` (over its ids as little-endian
    unsigned 32-bit numbers). NULL and empty texts have the end id alone.
    ``task`` and ``number`` count the pieces of each length within a task, from 0.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = unit_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in text_slices(batches):
            rows = []
            for i, ids in enumerate(encoder.encode(texts_of(batch))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((i, piece, at // 4, length, crc32(part), int(seen[length])))
                    seen[length] += 1
            row, piece, start, length, crc, number = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(row), piece.cast(pa.int32()), start, length, crc, pa.array([task] * len(rows), pa.int64()), number],
                ["key", "piece", "start", "length", "ids_crc32", "task", "number"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    out = rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, task long, number long")
    return out.withColumnRenamed("key", key)


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Pack ``counts[n]`` pieces of each length ``n`` into sequences of ``len(counts) - 1`` tokens.

    Returns rows of (length, number, sequence, offset, times): the pieces of that
    length from ``number`` on, ``times`` of them, go one by one into the sequences
    from ``sequence`` on, each at ``offset``.

    From the longest piece down, a set of pieces that dominates every other way to
    fill the rest of its sequence is fixed for good: one that fills it exactly, or
    the longest that fits where no two pieces would. What remains is packed best
    fit, longest first: into the fullest sequences that still have room.
    """
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    used = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, sequence: int, offset: int, times: int) -> None:
        plan.append((length, int(used[length]), sequence, offset, times))
        used[length] += times
        left[length] -= times

    def fitting(room: int) -> int:
        """The longest length left that fits in ``room``, 0 if none does."""
        there = np.flatnonzero(left[1 : room + 1])
        return int(there[-1]) + 1 if len(there) else 0

    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1  # what could stand beside it
            partner = fitting(capacity - length)
            shortest = np.flatnonzero(left)[:2]
            left[length] += 1
            if partner and partner < capacity - length:
                pair = 2 * shortest[0] if left[shortest[0]] > 1 else shortest.sum()
                if pair <= capacity - length and left.sum() > 2:
                    break  # not dominated: left for the second pass
            times = int(left[length]) // 2 if partner == length else int(min(left[length], left[partner] or left[length]))
            put(length, sequences, 0, times)
            if partner:
                put(partner, sequences, length, times)
            sequences += times

    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
    for length in range(capacity, 0, -1):
        room = length
        while left[length]:
            while room <= capacity and not open_runs[room]:
                room += 1
            if room > capacity:
                first, many = sequences, int(-(-left[length] // (capacity // length)))
                sequences += many
                open_runs[capacity].append((first, many))
                room = capacity
            first, many = open_runs[room].pop()
            times = min(many, int(left[length]))
            put(length, first, capacity - room, times)
            if many > times:
                open_runs[room].append((first + times, many - times))
            open_runs[room - length].append((first, times))
            room = length
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of ``cut_pieces``, each with its ``sequence_id`` and its ``offset`` there.

    Every sequence is filled from 0 without gaps. Repeated rows are packed like
    any others; an empty table gives no pieces.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id, key, text), "pieces")
    by_task = pieces.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers, sequences, offsets, _ = shared.value.T
        big = np.int64(1) << np.int64(44)
        run = np.searchsorted(lengths * big + numbers, length.to_numpy() * big + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + number.to_numpy() - numbers[run], "offset": offsets[run]})

    numbered = pieces.join(firsts, ["task", "length"]).withColumn("__place", place("length", F.col("first") + F.col("number")))
    return numbered.select(key, "piece", "start", "length", "ids_crc32", "__place.sequence_id", "__place.offset")
