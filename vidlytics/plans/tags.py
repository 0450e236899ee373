"""Which tags go together, and how many different ones a period has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.operators import join_on, join_small
from vidlytics.plans.reports import distinct_tags
from vidlytics.sources.tables import written

#: A combination counts from this many videos on, and from this many in a hundred of its category's.
LEAST_VIDEOS, LEAST_PERCENT = 10, 2
#: Values that a summary of tags holds before it starts to estimate, as a power of two; the usual error is then 0.8 %.
SUMMARY_SIZE = 14


def tag_combinations(videos: DataFrame) -> DataFrame:
    """Sets of two or more tags that videos of a category have together more often than chance would have it.

    Sets grow by a tag at a time: a set can only be frequent if it is so without its last
    tag, so each step extends the frequent sets that a video has by its later frequent tags, and
    counts the results. Videos of a category with the same frequent tags are one row with
    a weight. All counts are partly summed before they are shuffled; no task holds a category or a tag.
    """
    tagged = videos.select("category", distinct_tags().alias("tags"))
    sizes = tagged.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    tagged = join_small(tagged, sizes, ["category"], null_safe=True)
    enough = (F.col("videos") >= LEAST_VIDEOS) & (100 * F.col("videos") >= LEAST_PERCENT * F.col("n"))
    group = ["category", "n"]

    def extended(sets: DataFrame) -> DataFrame:
        """Each set with each of the tags after its last one, which ``rest`` holds."""
        rows = sets.select(*group, "weight", "tags", "rest", F.posexplode("rest").alias("at", "tag"))
        return rows.select(*group, "weight", F.array_append("tags", F.col("tag")).alias("tags"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"))

    counted = tagged.select(*group, F.explode("tags").alias("tag")).groupBy(*group, "tag").agg(F.count(F.lit(1)).alias("videos"))
    single = written(counted.where(enough), "frequent-tags")
    # A category has no more frequent tags than its mean number of tags a video times 100 / LEAST_PERCENT.
    lists = single.groupBy("category").agg(F.collect_list("tag").alias("frequent"))
    kept = join_small(tagged, lists, ["category"], null_safe=True).select(*group, F.array_sort(F.array_intersect("tags", "frequent")).alias("rest"))
    sets = extended(kept.groupBy(*group, "rest").agg(F.count(F.lit(1)).alias("weight")).withColumn("tags", F.array().cast("array<string>")))
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        longer = extended(written(sets.where(F.size("rest") > 0), "tag-sets"))
        levels.append(written(longer.groupBy(*group, "tags").agg(F.sum("weight").alias("videos")).where(enough), "tag-combinations"))
        sets = join_on(longer, levels[-1].select("category", "tags"), ["category", "tags"])
    found = reduce(DataFrame.unionByName, levels)
    shares = single.select("category", "tag", (F.col("videos") / F.col("n")).alias("share"))
    parts = join_on(found.select("*", F.explode("tags").alias("tag")), shares, ["category", "tag"])
    chance = parts.groupBy(*group, "tags", "videos").agg(F.collect_list("share").alias("shares"))  # one for each tag of the set
    expected = F.col("n") * F.aggregate(F.array_sort("shares"), F.lit(1.0), lambda product, share: product * share)
    return chance.select("category", F.array_join("tags", ",").alias("tags"), "videos", (F.col("videos") / expected).alias("lift")).where("lift > 1")


def weekly_tag_summaries(videos: DataFrame) -> DataFrame:
    """A summary (theta sketch) of the distinct tags of each category's videos by ISO week of publishing.

    Summaries of several weeks or categories can be merged and intersected without the videos.
    """
    tag = F.explode_outer(distinct_tags()).alias("tag")
    week = F.to_date(F.date_trunc("week", F.col("published_at"))).alias("week_start")
    tagged = videos.where("published_at IS NOT NULL").select("category", week, tag)
    return tagged.groupBy("category", "week_start").agg(F.theta_sketch_agg("tag", SUMMARY_SIZE).alias("tags"))


def distinct_tags_by_period(summaries: DataFrame, weeks: int = 52) -> DataFrame:
    """Distinct tags in the ``weeks`` up to each week, and how many of them return from as many weeks before.

    ``summaries`` are ``weekly_tag_summaries``: a window holds one row per calendar week, however many videos there are.
    """
    number = F.date_diff("week_start", F.lit("1970-01-05").cast("date")) / 7
    by_week = Window.partitionBy("category").orderBy(number.cast("int"))

    def merged(first: int, last: int) -> Column:
        return F.theta_union_agg("tags", SUMMARY_SIZE).over(by_week.rangeBetween(first, last))

    periods = summaries.select("category", "week_start", merged(1 - weeks, 0).alias("now"), merged(1 - 2 * weeks, -weeks).alias("before"))
    returning = F.theta_sketch_estimate(F.theta_intersection("now", "before"))
    return periods.select("category", "week_start", F.theta_sketch_estimate("now").alias("distinct_tags"),
                          F.coalesce(returning, F.lit(0).cast("long")).alias("returning_tags"))
