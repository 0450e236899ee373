"""Similar channels against all pairs; suggested categories against the most frequent one and against changed categories."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlytics import jobs
from vidlytics.plans import similarity, suggestions
from vidlytics.sources import read_table


def _all_pairs(videos):
    """``videos`` are pairs of a channel and a text of tags."""
    tags = {}
    for channel, text in videos:
        tags.setdefault(channel, set()).update({piece.strip().lower() for piece in (text or "").split(",")} - {"", "no_tags"})
    tags = {channel: own for channel, own in tags.items() if own}
    met = Counter(tag for own in tags.values() for tag in own)
    weight = {tag: math.floor(1000 * math.log(len(tags) / n) + 0.5) for tag, n in met.items()}
    out = {}
    for one, own in tags.items():
        found = []
        for other, theirs in tags.items():
            common, either = (sum(weight[tag] for tag in some) for some in (own & theirs, own | theirs))
            if one != other and (common or own == theirs):
                found.append((-1.0 if own == theirs else -common / either, other, len(own & theirs)))
        for rank, (score, other, n) in enumerate(sorted(found)[:10], 1):
            out[one, rank] = (other, -score, n)
    return out


def _found(df):
    rows = df.collect()
    found = {(r["channel_id"], r["rank"]): (r["similar_channel_id"], r["similarity"], r["common_tags"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_stored_channels(spark, odd, sf01):
    for root in (odd, sf01):
        want = _all_pairs([(r["channel_id"], r["tags"]) for r in read_table(spark, root, "videos_cleaned").select("channel_id", "tags").collect()])
        assert want and _found(jobs.similar_channels(spark, root)) == want


def test_equal_tags_and_frequent_tags(spark):
    """A tag of every channel, forty channels with equal tags, ids that differ in case, and one without a match."""
    random = np.random.default_rng(5)
    videos = [(f"c{i:02}", "all,Same, pair") for i in range(40)] + [("C01", "ALL,same,pair"), ("lone", "all"), ("none", "no_tags"), ("null", None)]
    videos += [(f"r{i}", "all," + ",".join(f"t{int(t)}" for t in random.zipf(1.4, 8) % 50)) for i in range(150)]
    got = _found(similarity.similar_channels(spark.createDataFrame(videos, "channel_id string, tags string").repartition(3)))
    assert got == _all_pairs(videos)
    assert got["c00", 1] == ("C01", 1.0, 3) and not any(channel in ("lone", "none", "null") for channel, _ in got)


def test_sets_pass_by_in_batches(spark):
    """Many batches of sets, with frequent, rare and equally similar ones, are compared without a join on tags."""
    random = np.random.default_rng(8)
    videos = [(f"c{i}", ",".join(f"t{int(t)}" for t in random.zipf(1.3, 1 + i % 9) % 400)) for i in range(700)]
    videos += [(f"tie{i}", f"t1,own{i}") for i in range(60)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, "40")
    try:
        assert _found(similarity.similar_channels(spark.createDataFrame(videos, "channel_id string, tags string"))) == _all_pairs(videos)
    finally:
        spark.conf.set(size, usual)
    sets = spark.createDataFrame([], "id int, weight long, tags array<long>")
    assert "Join" not in similarity._most_similar_sets(sets, [])._jdf.queryExecution().toString()


def test_few_channels(spark):
    def similar(*videos):
        return _found(similarity.similar_channels(spark.createDataFrame(videos, "channel_id string, tags string")))

    assert similar(("a", "x"), ("b", "X")) == {("a", 1): ("b", 1.0, 1), ("b", 1): ("a", 1.0, 1)}
    assert similar(("a", "x")) == similar(("a", None)) == {}


def test_suggestions_beat_the_most_frequent_category(spark, sf01):
    got = jobs.suggest_categories(spark, sf01).collect()
    videos = read_table(spark, sf01, "videos_cleaned").select("video_id", "category", "published_at").collect()
    earlier = [r for r in videos if r["category"] != "None" and r["published_at"] and r["published_at"] < jobs.FORECAST_FROM]
    known = Counter(r["category"] for r in earlier)
    assert sorted(r["video_id"] for r in got) == sorted({r["video_id"] for r in videos} - {r["video_id"] for r in earlier})
    assert {r["suggested_category"] for r in got} <= known.keys()
    judged = [r for r in got if r["category"] != "None"]
    usual = known.most_common(1)[0][0]
    wrong = sum(r["suggested_category"] != r["category"] for r in judged)
    print("wrong suggestions:", wrong, "of", len(judged))
    assert wrong <= 0.2 * sum(r["category"] != usual for r in judged)


def test_saved_suggestions_ignore_own_categories(spark, odd, scratch):
    """NULL titles, tags and channels get a suggestion too; a model of one category suggests it."""
    videos = read_table(spark, odd, "videos_cleaned").where("category != 'None'")
    suggestions.fit_category_model(videos, f"{scratch}/model")
    bare = videos.limit(1).withColumns({c: F.lit(None).cast("string") for c in ("title", "tags", "channel_id")})
    asked = videos.unionByName(bare)

    def suggested(df):
        return sorted((r["video_id"], r["suggested_category"]) for r in suggestions.suggest_categories(df, f"{scratch}/model").collect())

    assert suggested(asked) == suggested(asked.withColumn("category", F.lit("changed")))
    only = videos.where(F.col("category") == videos.first()["category"])
    suggestions.fit_category_model(only, f"{scratch}/single")
    assert suggestions.suggest_categories(asked, f"{scratch}/single").select("suggested_category").distinct().count() == 1


@pytest.mark.parametrize("job", [jobs.similar_channels, jobs.suggest_categories])
def test_no_videos(spark, odd, scratch, job):
    read_table(spark, odd, "videos_cleaned").limit(0).write.parquet(f"{scratch}/videos_cleaned.parquet")
    assert job(spark, scratch).count() == 0
