"""Topics learned from the collected texts.

Keyword rules miss related terms.  Here a naive Bayes model learns from the
texts and ingested topics of repositories which words speak for which topic.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usual_topics(sightings: DataFrame) -> DataFrame:
    """The topic that most sightings of a repository carry (ties: the first in binary order)."""
    counts = sightings.groupBy("repo_id", "topic").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("repo_id").agg(F.min(F.struct(-F.col("n"), "topic"))["topic"].alias("topic"))


def _words(text: Column) -> Column:
    apart = F.regexp_replace(text, r"(\p{Ll})(\p{Lu})", "$1 $2")
    return F.array_remove(F.split(F.lower(apart), r"[^\p{L}]+"), "")


def topic_terms(name: Column, description: Column) -> Column:
    """The distinct words of name and description, and the name's first word once
    more, as it says most.  Names written in one (``LlmDemo``, ``dot_tools4``) are cut into words."""
    first = F.transform(F.slice(_words(F.coalesce(name, F.lit(""))), 1, 1), lambda w: F.concat(F.lit("name:"), w))
    return F.array_distinct(F.concat(_words(F.concat_ws(" ", name, description)), first))


def detect_topics(repos: DataFrame, folds: int = 4, features: int = 1 << 16, smoothing: float = 0.01) -> DataFrame:
    """Add ``detected_topic`` to ``repos`` (repo_id, name, description, topic).

    Repositories are dealt into ``folds`` by their id, and each fold's topics are
    predicted by a model of the other folds, so a repository's own topic never
    plays a part.  ``repos`` is read once per fold and should be a stored table.
    A model has ``features`` hashed words for each topic, whatever the data's size.
    Most of these never occur, so ``smoothing`` is far below one count each.

    Without any text the most common topic is predicted.  A fold without others
    to learn from gets the first topic in binary order.
    """
    fold = F.pmod(F.xxhash64("repo_id"), F.lit(folds)).cast("int")
    rows = HashingTF(numFeatures=features, binary=True, inputCol="_terms", outputCol="_features").transform(
        repos.select("*", fold.alias("_fold"), topic_terms(F.col("name"), F.col("description")).alias("_terms")))
    # One row per fold and topic.
    seen = rows.select("_fold", "topic").distinct().collect()
    every = sorted({r.topic for r in seen})
    out = None
    for n in sorted({r["_fold"] for r in seen}):
        topics = sorted({r.topic for r in seen if r["_fold"] != n})
        part = rows.where(F.col("_fold") == n)
        if len(topics) > 1:
            place = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
            bayes = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_place", smoothing=smoothing)
            model = bayes.fit(rows.where(F.col("_fold") != n).select("_features", place.cast("double").alias("_label")))
            found = F.element_at(F.array(*map(F.lit, topics)), F.col("_place").cast("int") + 1)
            part = model.transform(part).select(*repos.columns, found.alias("detected_topic"))
        else:
            part = part.select(*repos.columns, F.lit((topics or every)[0]).alias("detected_topic"))
        out = part if out is None else out.unionByName(part)
    return out if out is not None else repos.withColumn("detected_topic", F.col("topic"))
