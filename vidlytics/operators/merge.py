"""Keyed merges on plain files: latest row per key, and insert-or-replace.

Both are joins and aggregates, so they scale with the data: the batch is
reduced to one row per key with a map-side aggregate, and the stored table
keeps every row whose key the batch does not carry (an anti join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.sources.tables import written


def latest_per_key(batch: DataFrame, key: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` struct is greatest.

    ``order`` must identify a row within its key (for example a sequence
    number), so the winner is deterministic. A hot key is reduced map-side.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order)).alias("__row")
    out = batch.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"__row.{c}").alias(c) for c in columns if c not in key])


def upsert(target: DataFrame, incoming: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` wholly replace target rows with the same key; the rest of target stays.

    ``incoming`` must hold one row per key. NULLs in incoming rows overwrite.
    An empty ``incoming`` leaves ``target`` unchanged, and applying the same
    incoming rows twice gives the same table. A batch of keys within
    ``BROADCAST_MAX_ROWS`` is broadcast, so the stored table is filtered where
    it lies instead of being shuffled by key. The incoming rows are written
    once, then counted, joined and merged from there.
    """
    incoming = written(incoming.select(*columns), "incoming-rows")
    keys = incoming.select(*key)
    kept = target.join(F.broadcast(keys) if incoming.count() <= BROADCAST_MAX_ROWS else keys, list(key), "left_anti")
    return kept.select(*columns).unionByName(incoming.select(*columns))


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
            null_safe: bool = True, broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` that keeps one copy of each key column.

    With ``null_safe`` a NULL key matches a NULL key, as a group of its own.
    The right side's keys are renamed first, so both sides may derive from the
    same table without ambiguous references. ``broadcast_right`` is for a
    right side whose size the caller has checked.
    """
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__rk{i}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for i, k in enumerate(keys):
        c = left[k].eqNullSafe(renamed[f"__rk{i}"]) if null_safe else (left[k] == renamed[f"__rk{i}"])
        cond = c if cond is None else (cond & c)
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__rk{i}" for i in range(len(keys))])


# Largest row count of a narrow side (a key and a few columns) that
# ``join_small`` broadcasts; about 10 MB at 100 bytes a row.
BROADCAST_MAX_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, null_safe: bool = False) -> DataFrame:
    """Join ``big`` with a side that is usually small: one row per collection run, category or tier.

    The small side is written and counted first. Within ``max_rows`` it is broadcast, so
    ``big`` is joined where it lies and never shuffled on a key, such as a
    run id or a category, that may hold a third of its rows. Beyond the bound
    the join is a plain shuffle join, whose skewed partitions adaptive
    execution splits. ``null_safe`` joins as ``join_on`` does.
    """
    small = written(small, "small-side")
    fits = small.count() <= max_rows
    if null_safe:
        return join_on(big, small, keys, how, null_safe=True, broadcast_right=fits)
    return big.join(F.broadcast(small) if fits else small, list(keys), how)
