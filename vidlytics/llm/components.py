"""Connected components of links between integer ids, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.stored import stored
from vidlytics.operators import join_small

#: An id with more links than this is joined where its links lie, so that no task gets them all.
MANY_LINKS = 5000


def _with_least(links: DataFrame, least: DataFrame, n_links: int) -> DataFrame:
    """Add each link's ``least``, which ``least`` holds for its ``a``."""
    if n_links <= MANY_LINKS:
        return links.join(least, "a")
    many = stored(links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_LINKS).select("a"), "frequent-ids")
    if many.isEmpty():
        return links.join(least, "a")
    usual = join_small(links, many, ["a"], "left_anti").join(least, "a")
    return usual.unionByName(join_small(links, join_small(least, many, ["a"], "left_semi"), ["a"]))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links``, which has long columns ``a`` and ``b``.

    Each step ties an id's larger neighbours to its smallest one, then its smaller
    ones likewise, until every component is a star around its smallest id; the
    number of steps grows with the logarithm of a component's size. Each step is
    written to the shared checkpoint folder. Links from an id to itself are
    allowed.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.where("a != b")
        both = both.unionByName(both.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        down = _with_least(both, least, 2 * state[0]).where("b > a").select(b.alias("a"), F.col("least").alias("b"))
        down = down.unionByName(links.where("a = b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        star = _with_least(down, least, 2 * state[0]).select(b.alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        links = stored(star.distinct(), "links")
    return links.groupBy(a.alias("id")).agg(F.min("b").alias("component"))
