"""Groups of near-identical texts, by tensored MinHash banding and exact verification.

Two texts are linked if the Jaccard similarity of their shingle sets reaches a
threshold. Each set gets two collections of band keys, each key from
``BAND_HASHES`` minhashes. A table key is a pair of one key from each collection,
so m + m keys give m * m tables, and the minhashes needed fall to about the square
root. Texts that share a table key become candidates.

The steps, each a join or an aggregate over all rows:

1. Hash every text once; texts with equal sets become one class.
2. Classes that share a key of the first collection meet in a task, which pairs
   those that also share one of the second and whose minhashes agree well enough.
3. Classes connected by candidate pairs meet with their full sets, and the exact
   similarity decides about each link.

A group that is too large for one task is dealt out in blocks. By minhashes, any two
blocks meet. Full sets are first compared within blocks only, then one member of
each part that this connects, and so on while parts merge. Only what is still apart
then meets in pairs of blocks. So a group of texts that are all alike sends
each of them a few times, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.batches import row_groups, text_slices
from vidlytics.llm.components import connected_components
from vidlytics.llm.shingles import mix, shingle_sets
from vidlytics.llm.stored import stored
from vidlytics.operators import join_small

#: Minhashes in a band key.
BAND_HASHES = 3
#: Chance that one collection misses a pair just at the threshold.
MISS = 1e-5
#: Candidates may fall this many standard deviations below the threshold by their minhashes.
DEVIATIONS = 5.0
#: Members of a block that are compared by minhashes, on average; two blocks meet in a task.
BAND_ROWS = 1024
#: Members and shingles of a block that are compared by their full sets.
SET_ROWS = 128
SET_SHINGLES = 1 << 19
#: Members whose places are broadcast to their texts, about 30 MB; more of them are joined by a shuffle of the texts.
MAX_BROADCAST_ROWS = 500_000

_SIGNATURE = "key long, n_shingles long, set_high long, set_low long, first array<long>, second binary, hashes binary"


def keys_per_collection(similarity: float) -> int:
    """Band keys in each collection so that a pair at ``similarity`` shares one with a chance of 1 - ``MISS``."""
    return ceil(log(MISS) / log(1 - similarity**BAND_HASHES))


def _signatures(docs: DataFrame, width: int, keys: int) -> DataFrame:
    """Each row's set size, set fingerprint, band keys and minhashes (lowest byte of each)."""
    factors = mix(np.arange(1, 2 * keys * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, bounds = shingle_sets(batch["text"], width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            lows = np.zeros((len(factors), len(sizes)), dtype=np.uint64)
            prints = np.zeros((2, len(sizes)), dtype=np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                for i, factor in enumerate(factors):
                    lows[i, full] = np.minimum.reduceat(sets * factor, starts)
                prints[0, full] = np.add.reduceat(mix(sets), starts)
                prints[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts)
            lows = mix(lows)
            bands = np.zeros((2 * keys, len(sizes)), dtype=np.uint64)
            for j in range(BAND_HASHES):
                bands = mix(bands + lows[j::BAND_HASHES])
            first = pa.array(np.ascontiguousarray(bands[:keys].T).reshape(-1).view("i8"))
            ends = np.arange(0, keys * len(sizes) + 1, keys, dtype="i4")
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(sizes.astype("i8")), *map(pa.array, prints.view("i8")),
                 pa.ListArray.from_arrays(ends, first),
                 _binary(bands[keys:].T.astype("<u4")), _binary(lows.T.astype("u1"))],
                ["key", "n_shingles", "set_high", "set_low", "first", "second", "hashes"])

    return docs.mapInArrow(sign, _SIGNATURE)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(np.arange(0, width * (len(rows) + 1), max(width, 1), dtype="<i4")), pa.py_buffer(rows)])


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _block(blocks: Column) -> Column:
    """A member's block, one of ``blocks`` by its id."""
    return F.pmod(F.xxhash64("id", F.lit(1)), blocks).cast("int")


def _within_blocks(members: DataFrame) -> DataFrame:
    """Let members meet those of their own block only, one of ``blocks``."""
    block = _block(F.col("blocks"))
    return members.withColumns({"block": block, "first": block, "last": block})


def _meet(members: DataFrame, group: str) -> DataFrame:
    """Deal out groups so that members of blocks that meet are in a partition, in rows next to each other.

    A group becomes one lot for each pair of blocks that meet; ``block`` is the
    member's own, ``p`` and ``q`` are the lot's.
    """
    lots = members.withColumn("other", F.explode(F.sequence("first", "last")))
    lots = lots.withColumns({"p": F.least("block", "other"), "q": F.greatest("block", "other")}).drop("first", "last", "other")
    return lots.repartition(group, "p", "q").sortWithinPartitions(group, "p", "q")


def _stars(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what the pairs (left, right) connect: each member to one of its component."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    for i in range(len(ids)):
        if (top := find(i)) != i:
            yield int(ids[i]), int(ids[top])


def _pairs_to_compare(lot: pa.RecordBatch) -> np.ndarray:
    """Which members of a lot to compare: those of different blocks, or all if it has but one."""
    block = lot["block"].to_numpy()
    if lot["p"][0] == lot["q"][0]:
        return np.triu(np.ones((len(lot), len(lot)), dtype=bool), 1)
    return block[:, None] < block[None, :]


def _candidate_links(lot: pa.RecordBatch, similarity: float, least: float) -> Iterator[tuple[int, int]]:
    sizes = lot["n_shingles"].to_numpy().astype(float)
    wanted = _pairs_to_compare(lot) & (np.minimum.outer(sizes, sizes) >= similarity * np.maximum.outer(sizes, sizes) - 1e-9)
    left, right = np.nonzero(wanted)
    second, hashes = _matrix(lot["second"], "<u4"), _matrix(lot["hashes"], "u1")
    for at in range(0, len(left), 1 << 14):
        a, b = left[at : at + (1 << 14)], right[at : at + (1 << 14)]
        near = (second[a] == second[b]).any(axis=1) & ((hashes[a] == hashes[b]).mean(axis=1) >= least)
        left[at : at + (1 << 14)][~near] = -1
    yield from _stars(lot["id"].to_numpy(), left[left >= 0], right[left >= 0])


def _exact_links(lot: pa.RecordBatch, percent: int) -> Iterator[tuple[int, int]]:
    sets = [np.frombuffer(x, dtype="<u8") for x in lot["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, term, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts > 1)  # others are in no intersection
    place = np.full(len(counts), -1)
    place[shared] = np.arange(len(shared))
    column, row = place[term], np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for at in range(0, len(shared), 4096):
        here = (column >= at) & (column < at + 4096)
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[row[here], column[here] - at] = 1
        common += (has @ has.T).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    yield from _stars(lot["id"].to_numpy(), *np.nonzero(_pairs_to_compare(lot) & (100 * common >= percent * union)))


def _in_lots(members: DataFrame, group: str, compare, *arguments: float) -> DataFrame:
    """Links ``a``, ``b`` that ``compare`` finds in each lot of ``members``."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in row_groups(batches, (group, "p", "q")):
            if len(lot) > 1 and (links := list(compare(lot, *arguments))):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    return members.mapInArrow(find, "a long, b long")


def _blocks() -> Column:
    """Blocks for the full sets of a group's rows."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / SET_ROWS), F.ceil(F.sum("n_shingles") / SET_SHINGLES), F.lit(1)).cast("int")


def _linked(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Components of the exact links between ``members``: ``id``, their candidate ``component`` and ``n_shingles``."""
    def links_of(dealt: DataFrame) -> DataFrame:
        placed = dealt.select(F.col("id").alias("key"), "component", "block", "first", "last")
        full = _shingles_of(join_small(texts, placed, ["key"], max_rows=MAX_BROADCAST_ROWS), width)
        return stored(_in_lots(_meet(full, "component"), "component", _exact_links, percent), "exact-links")

    sizes = stored(members.groupBy("component").agg(_blocks().alias("blocks")), "group-blocks")
    links = links_of(_within_blocks(join_small(members, sizes, ["component"])))
    linked = connected_components(links)
    large = stored(join_small(members, sizes.where("blocks > 1").select("component"), ["component"]), "large-groups")
    before = large.count()
    while before:
        parts = stored(large.join(linked.withColumnRenamed("component", "part"), "id", "left").withColumn("part", F.coalesce("part", "id")), "parts")
        heads = parts.where("id = part")
        split = stored(heads.groupBy("component").agg(F.count(F.lit(1)).alias("parts"), _blocks().alias("blocks")).where("parts > 1"), "split-groups")
        heads = stored(join_small(heads, split, ["component"]), "heads")
        n = heads.count()
        if not n:
            break
        if merging := 2 * n <= before:
            dealt = _within_blocks(heads)
        else:
            dealt = _apart(join_small(parts, split.select("component"), ["component"]))
        links = stored(links.unionByName(links_of(dealt)), "exact-links")
        linked = connected_components(links)
        before = n if merging else 0
    return linked


def _apart(parts: DataFrame) -> DataFrame:
    """Let any two members of a group meet, unless both are in its largest ``part``."""
    sizes = parts.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    sided = stored(join_small(parts, largest, ["component"]).withColumn("is_rest", F.col("part") != F.col("largest")), "apart")
    blocks = sided.groupBy("component").pivot("is_rest", [False, True]).agg(_blocks()).toDF("component", "main", "rest")
    dealt = join_small(sided, blocks, ["component"])
    return dealt.withColumns({
        "block": F.when(F.col("is_rest"), F.col("main") + _block(F.col("rest"))).otherwise(_block(F.col("main"))),
        "first": F.when(F.col("is_rest"), 0).otherwise(F.col("main")), "last": F.col("main") + F.col("rest") - 1})


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Two texts are linked if their sets of ``width``-word shingles have at least
    ``percent`` hundredths of their union in common. ``component_id`` is the smallest
    key reachable over links, and the row that has it as its key is ``kept``. A text
    without words, or NULL, is linked with nothing. Rows with equal keys count as
    one document; a row whose key is NULL is kept, without a component.
    """
    similarity = percent / 100
    keys = keys_per_collection(similarity)
    texts = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    signed = stored(_signatures(texts, width, keys), "minhashes")

    same_set = ["n_shingles", "set_high", "set_low"]
    classes = stored(signed.where("n_shingles > 0 AND key IS NOT NULL").groupBy(*same_set).agg(
        F.min("key").alias("id"), *[F.first(c).alias(c) for c in ("first", "second", "hashes")]), "text-classes")

    banded = classes.select("id", F.posexplode("first").alias("i", "band")).select("id", F.xxhash64("i", "band").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = banded.join(sizes, "band").join(classes.select("id", "n_shingles", "second", "hashes"), "id")
    least = similarity - DEVIATIONS * sqrt(similarity * (1 - similarity) / (2 * keys * BAND_HASHES))
    blocks = F.ceil(F.col("members") / BAND_ROWS).cast("int")
    met = met.withColumns({"block": _block(blocks), "first": F.lit(0), "last": blocks - 1})
    near = _in_lots(_meet(met, "band"), "band", _candidate_links, similarity, least)
    groups = connected_components(near)

    members = stored(groups.join(classes.select("id", "n_shingles"), "id"), "candidate-groups")
    linked = _linked(texts, members, width, percent)
    found = classes.select(*same_set, "id").join(linked, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    out = signed.select("key", *same_set).join(found, same_set, "left")
    component = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def _shingles_of(members: DataFrame, width: int) -> DataFrame:
    """Replace each member's text by its sorted distinct shingle hashes, as binary."""
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, bounds = shingle_sets(batch["text"], width)
            raw, bounds = sets.tobytes(), (8 * bounds).tolist()
            shingles = pa.array([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in placed], shingles], ["id", *placed[1:], "shingles"])

    placed = ["key", "component", "block", "first", "last"]
    return members.select(*placed, "text").mapInArrow(hash_texts, "id long, component long, block int, first int, last int, shingles binary")
