"""Channels with similar tags, where rare tags count more than common ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.operators import join_small, rank_within_groups, top_k_per_group
from vidlytics.plans.reports import distinct_tags
from vidlytics.sources.tables import written

#: Similar channels reported for each channel.
SIMILAR = 10
#: Tags of more than this share of the channels are columns of a matrix; the others are looked up.
FREQUENT = 0.02
#: Sets compared at once.
TILE = 2048
#: A tag's code is its number, from the rarest on, times this, plus its weight in thousandths.
_CODE = 1 << 20


def _weight(codes: Column) -> Column:
    return F.aggregate(codes, F.lit(0).cast("long"), lambda total, code: total + code % _CODE)


def similar_channels(videos: DataFrame) -> DataFrame:
    """For each channel the ten channels whose tags are most like its own.

    A tag weighs ln(channels with tags / channels with the tag), to 3 places. The
    similarity of two channels is the weight of their common tags over that of all
    their tags, and 1 for equal tags; equal similarities go by channel id. Channels
    that share no tag with a weight have no row together.

    Channels with equal tags are compared once, as a tag set. Most sets share some
    frequent tag, so a join on tags would make more rows than there are pairs of sets; instead,
    each task compares its part of the sets with all sets, a matrix product at a time.
    """
    tagged = videos.select("channel_id", F.explode(distinct_tags()).alias("tag")).where("tag != 'no_tags'").distinct()
    tagged = written(tagged, "channel-tags")
    n = tagged.agg(F.count_distinct("channel_id")).first()[0]
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("channels"))
    weighed = counts.withColumn("weight", F.round(1000 * F.round(F.log(F.lit(float(n)) / F.col("channels")), 3)).cast("long"))
    numbered = rank_within_groups(weighed, [], [F.desc("weight"), F.asc("tag")], rank_col="number")
    codes = numbered.select("tag", "channels", (F.col("number").cast("long") * _CODE + F.col("weight")).alias("code"))
    # No more than 1 / FREQUENT times the mean number of tags a channel.
    frequent = sorted(row["code"] for row in codes.where((F.col("channels") > FREQUENT * n) & (F.col("code") % _CODE > 0)).select("code").collect())
    channels = written(join_small(tagged, codes.drop("channels"), ["tag"]).groupBy("channel_id").agg(F.array_sort(F.collect_list("code")).alias("tags")), "channel-tag-sets")

    # Of channels with equal tags, only the first few by id can be among anyone's most similar.
    first = top_k_per_group(channels, ["tags"], [F.asc("channel_id")], SIMILAR + 1)
    sets = first.groupBy("tags").agg(F.array_sort(F.collect_list("channel_id")).alias("ids"))
    sets = rank_within_groups(sets.select("ids", "tags", _weight(F.col("tags")).alias("weight")), [], [F.col("ids")[0]], rank_col="id")
    sets = written(sets, "tag-sets")

    near = top_k_per_group(_most_similar_sets(sets.where("weight > 0"), frequent).where("id != other"), ["id"], [F.desc("similarity"), F.asc("other")], SIMILAR)
    own = sets.select("id", F.lit(1.0).alias("similarity"), F.size("tags").alias("common_tags"), F.explode("ids").alias("similar_channel_id"))
    found = near.join(sets.select(F.col("id").alias("other"), "ids", F.col("tags").alias("other_tags")), "other").join(sets.select("id", "tags"), "id")
    common = F.size(F.array_intersect("tags", "other_tags")).alias("common_tags")
    others = found.select("id", "similarity", common, F.explode("ids").alias("similar_channel_id"))
    best = top_k_per_group(own.unionByName(others), ["id"], [F.desc("similarity"), F.asc("similar_channel_id")], SIMILAR + 1)
    found = best.groupBy("id").agg(F.collect_list(F.struct((-F.col("similarity")).alias("order"), "similar_channel_id", "similarity", "common_tags")).alias("found"))
    of_sets = found.join(sets.select("id", "tags"), "id").select("tags", "found")
    rows = channels.join(of_sets, "tags")
    kept = F.slice(F.filter(F.array_sort("found"), lambda row: row["similar_channel_id"] != F.col("channel_id")), 1, SIMILAR)
    ranked = rows.select("channel_id", F.posexplode(kept).alias("at", "row"))
    return ranked.select("channel_id", (F.col("at") + 1).alias("rank"), "row.similar_channel_id", "row.similarity", F.col("row.common_tags").cast("long").alias("common_tags"))


def _most_similar_sets(sets: DataFrame, frequent: list[int]) -> DataFrame:
    """``id``, ``other`` and ``similarity`` of each set's most similar sets, itself among them.

    A task keeps its own part of the sets and the best found for them, while all sets
    pass by in batches. There are two tasks a core, so the sets are copied as often, however many there are.
    """
    tasks = 2 * sets.sparkSession.sparkContext.defaultParallelism
    columns = ["id", "weight", "tags"]
    own = sets.select(F.pmod(F.xxhash64("id"), F.lit(tasks)).cast("int").alias("task"), F.lit(True).alias("own"), *columns)
    passing = sets.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), F.lit(False).alias("own"), *columns)
    dealt = own.unionByName(passing).repartitionById(tasks, "task").sortWithinPartitions(F.desc("own"), F.xxhash64("id"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        best: list[_Best] | None = None
        for batch in batches:
            first = pc.sum(batch["own"]).as_py() or 0
            if first:
                held.append(batch.slice(0, first))
            if first == len(batch):
                continue
            if best is None:
                mine = pa.Table.from_batches(held, batch.schema).sort_by("weight")
                best = [_Best(_TagSets(mine.slice(at, TILE), frequent)) for at in range(0, len(mine), TILE)]
            others = pa.Table.from_batches([batch.slice(first)]).sort_by("weight")
            for at in range(0, len(others), TILE):
                tile = _TagSets(others.slice(at, TILE), frequent)
                for some in best:
                    some.compare(tile)
        for some in best or []:
            yield some.found()

    return dealt.select("own", *columns).mapInArrow(compare, "id int, other int, similarity double")


class _TagSets:
    """Some tag sets: which of the frequent tags they have, as a matrix, and their other tags in order."""

    def __init__(self, sets: pa.Table, frequent: list[int]):
        self.ids = sets["id"].to_numpy()
        self.weight = sets["weight"].to_numpy().astype(np.float64)
        codes = np.concatenate([chunk.flatten().to_numpy() for chunk in sets["tags"].chunks])
        rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets["tags"]).to_numpy())
        # Weights are whole numbers, and so are their sums: exact in 24 bits.
        kind = np.float32 if self.weight.max() < 1 << 24 else np.float64
        self.frequent = np.array(frequent, dtype=np.int64)
        at = np.searchsorted(self.frequent, codes)
        is_frequent = np.append(self.frequent, -1)[at] == codes
        self.has = np.zeros((len(sets), len(frequent)), dtype=kind)
        self.has[rows[is_frequent], at[is_frequent]] = 1
        rare = np.flatnonzero(~is_frequent & (codes % _CODE > 0))
        rare = rare[np.argsort(codes[rare], kind="stable")]
        self.codes, self.rows = codes[rare], rows[rare]


class _Best:
    """The most similar sets found so far for each of ``sets``, which may be among them."""

    def __init__(self, sets: _TagSets):
        self.sets = sets
        self.floor = np.zeros(len(sets.ids))
        self.rows, self.similarity, self.others = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int32)

    def compare(self, tile: _TagSets) -> None:
        mine = self.sets
        # No more can be common than the lighter set weighs.
        most = np.minimum(mine.weight, tile.weight[-1]) / np.maximum(mine.weight, tile.weight[0])
        rows = np.flatnonzero(most >= self.floor)
        if not len(rows):
            return
        common = (mine.has[rows] * (mine.frequent % _CODE).astype(mine.has.dtype)) @ tile.has.T
        first, last = (np.searchsorted(tile.codes, mine.codes, side) for side in ("left", "right"))
        times = last - first
        theirs = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = np.full(len(mine.ids), -1)
        place[rows] = np.arange(len(rows))
        at = place[np.repeat(mine.rows, times)]
        np.add.at(common, (at[at >= 0], tile.rows[theirs][at >= 0]), (tile.codes[theirs][at >= 0] % _CODE).astype(common.dtype))

        weight, floor = mine.weight[rows], self.floor[rows]
        if not floor.any() and len(tile.ids) > SIMILAR:
            floor = -np.partition(-common / (weight[:, None] + tile.weight - common), SIMILAR, axis=1)[:, SIMILAR]
        share = (floor / (1 + floor) * (1 - 1e-5)).astype(common.dtype)[:, None]  # a little less, for rounding
        least = share * tile.weight.astype(common.dtype)
        least += share * weight.astype(common.dtype)[:, None]
        near, other = np.nonzero(common >= np.maximum(least, 0.5, out=least))
        shared = common[near, other].astype(np.float64)
        self._add(rows[near], shared / (weight[near] + tile.weight[other] - shared), tile.ids[other])

    def _add(self, rows: np.ndarray, similarity: np.ndarray, others: np.ndarray) -> None:
        """Keep the best for each row, one more than asked for, as a set is most similar to itself."""
        rows, similarity, others = (np.concatenate(both) for both in ((self.rows, rows), (self.similarity, similarity), (self.others, others)))
        order = np.lexsort((others, -similarity, rows))
        rows, similarity, others = rows[order], similarity[order], others[order]
        starts = np.searchsorted(rows, np.arange(len(self.floor) + 1))
        full = np.flatnonzero(np.diff(starts) > SIMILAR)
        self.floor[full] = similarity[starts[full] + SIMILAR]
        kept = np.arange(len(rows)) - starts[rows] <= SIMILAR
        self.rows, self.similarity, self.others = rows[kept], similarity[kept], others[kept]

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.sets.ids[self.rows], self.others, self.similarity)], ["id", "other", "similarity"])
