"""Nearest vectors by cosine, exactly: every query is compared with every candidate.

Vectors are dealt out by a hash of their ids, and every block of queries meets
every part of the table, so neither many queries nor many equal vectors are a
task of their own. A part's best for a query are merged with those of the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.batches import row_groups

#: Most vectors of a part and queries of a block, on average.
PART_ROWS = 20_000
BLOCK_QUERIES = 5_000
#: Cosines of equal vectors differ by less than this, whatever stands beside them.
ROUNDING = 1e-12


def _best(lot: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Each query's ``k`` best among the vectors of a lot."""
    vectors = np.stack(lot["vector"].to_numpy(zero_copy_only=False))
    ids, is_query = lot["id"].to_numpy(), lot["is_query"].to_numpy(zero_copy_only=False)
    order = np.lexsort((vectors[:, 0], ids, is_query))
    fresh = np.append(True, (np.diff(ids[order]) != 0) | np.diff(is_query[order]))  # copies of a row count once
    rows, asked = (order[fresh & (is_query[order] == kind)] for kind in (False, True))
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors / lengths[:, None]
    for queries in np.split(asked, range(256, len(asked), 256)):
        if not len(queries) or not len(rows):
            continue
        near = units[queries] @ units[rows].T
        own = np.minimum(np.searchsorted(ids[rows], ids[queries]), len(rows) - 1)
        itself = np.flatnonzero(ids[rows][own] == ids[queries])
        near[itself, own[itself]] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if k < len(rows) else np.full(len(queries), -np.inf)
        query, place = np.nonzero(near >= np.maximum(least - 2 * ROUNDING, -2)[:, None])
        order = np.lexsort((place, -np.round(near[query, place] / ROUNDING), query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        query, place = query[order], place[order]
        a, b = queries[query], rows[place]
        scores = (vectors[a] * vectors[b]).sum(axis=1) / (lengths[a] * lengths[b])
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(scores)], ["query_id", "id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` rows nearest by cosine: ``query_id``, ``rank``, ``key``, ``score``.

    Candidates are all rows but those with the query's own id; ties go to the
    smaller id. Rows without an id, and vectors that are NULL, empty or zero or hold
    NULL or non-finite components, take no part; vectors of different dimensions
    never meet. Rows with equal ids count as one, with the smallest first component.
    """
    spark = vectors.sparkSession
    whole = vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = whole.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    count, queries = valid.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts, blocks = max(partitions, -(-count // PART_ROWS)), max(1, -(-queries // BLOCK_QUERIES))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = valid.withColumns({"is_query": F.lit(False), "part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")}).withColumn("block", all_of(blocks))
    asked = valid.where("is_query").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", all_of(parts))
    lots = candidates.unionByName(asked).withColumn("size", F.size("vector"))
    lots = lots.repartition(parts * blocks, "part", "block").sortWithinPartitions("part", "block", "size")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in row_groups(batches, ("part", "block", "size")):
            yield from _best(lot, k)

    found = lots.mapInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
