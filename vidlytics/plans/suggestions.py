"""Suggested categories for videos, learned from titles, tags and channels.

A fitted model is a folder with a Spark ML pipeline: a video's words, tags and channel
are counted in a hashed vector, and naive Bayes picks the most likely category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.plans.reports import distinct_tags
from vidlytics.plans.search import words

#: Places of the hashed vector; the model holds one number for each place and category.
N_FEATURES = 1 << 18


def _clues(videos: DataFrame) -> DataFrame:
    """Add ``__clues``: the title's distinct words, the tags and the channel, each marked with its kind."""
    def marked(kind, values):
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda value: F.concat(F.lit(kind), value))

    channel = F.array_compact(F.array("channel_id"))
    return videos.withColumn("__clues", F.concat(marked("word ", F.array_distinct(words(F.col("title")))), marked("tag ", distinct_tags()), marked("channel ", channel)))


def fit_category_model(videos: DataFrame, path: str) -> None:
    """Learn from the categories of ``videos``, which has at least one row and no NULL category, and save the model in the new folder ``path``."""
    index = StringIndexer(inputCol="category", outputCol="__label", stringOrderType="frequencyDesc").fit(videos)
    known = index.transform(_clues(videos)).select("__clues", "__label")
    stages = [
        HashingTF(inputCol="__clues", outputCol="__counts", numFeatures=N_FEATURES),
        NaiveBayes(featuresCol="__counts", labelCol="__label", predictionCol="__found", probabilityCol="__odds", rawPredictionCol="__raw", smoothing=0.1),
        IndexToString(inputCol="__found", outputCol="suggested_category", labels=index.labels),
    ]
    Pipeline(stages=stages).fit(known).save(path)


def suggest_categories(videos: DataFrame, path: str) -> DataFrame:
    """Add ``suggested_category`` to every row of ``videos``, by the model saved in ``path``; the rows' own categories are not read."""
    found = PipelineModel.load(path).transform(_clues(videos))
    return found.select(*[F.col(c) for c in videos.columns if c != "suggested_category"], "suggested_category")
