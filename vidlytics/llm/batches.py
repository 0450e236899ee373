"""Slices of Arrow batches small enough to work on as Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in a slice; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices holding about ``size`` bytes of ``column`` each, in order."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, NULL as an empty one."""
    return pc.fill_null(batch[column], "").to_pylist()


def row_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The groups of a partition whose rows are sorted by ``keys`` (integer columns), one by one."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        names = np.stack([batch[key].to_numpy(zero_copy_only=False) for key in keys])
        cuts = [0, *(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and names[:, a].tolist() != last:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            last = names[:, a].tolist()
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held) if len(held) > 1 else held[0]
