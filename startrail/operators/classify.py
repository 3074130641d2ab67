"""Keyword classification: flags, weighted scores and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from startrail.functions.keywords import (
    FLAG_COLUMNS,
    KEYWORD_RULES,
    SCORE_WEIGHTS,
    KeywordRule,
    classify_label,
    flag_columns,
    keywords_found,
    score_columns,
    search_text,
)

FEATURE_KEYS = ["repo_id", "name", "description", "language", "topic"]


def extract_features(staged: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES,
                     keep: Sequence[str] = FEATURE_KEYS) -> DataFrame:
    """The keyword flags of every row, next to the ``keep`` columns.

    The search text is projected once and every keyword tests that column.
    """
    with_text = staged.select(*keep, search_text(F.col("name"), F.col("description")).alias("_text"))
    return with_text.select(*keep, *flag_columns(F.col("_text"), F.col("name"),
                                                 F.col("language"), rules))


def score(features: DataFrame,
          weights: Mapping[str, Mapping[str, int]] = SCORE_WEIGHTS,
          keep: Sequence[str] = ("repo_id", "name")) -> DataFrame:
    """Weighted data-engineering and AI scores."""
    return features.select(*keep, *score_columns(weights))


def classify(scores: DataFrame) -> DataFrame:
    """Add ``topic_reclassified``: DE, AI or OTHER, ties going to DE."""
    return scores.withColumn("topic_reclassified",
                             classify_label(F.col("de_score"), F.col("ai_score")))


def label_repos(df: DataFrame, keep: Sequence[str] = ("repo_id", "name")) -> DataFrame:
    """Flags, scores and label in one pass: ``keep`` columns, scores, label."""
    keep = list(keep)
    feats = extract_features(df, keep=list(dict.fromkeys(keep + ["name", "language"])))
    scored = feats.select(*keep, *score_columns())
    return classify(scored)


def classify_current(history: DataFrame) -> DataFrame:
    """Label every distinct current history row, including repositories that
    the latest staging run no longer returns."""
    current = history.where(F.col("is_current")).distinct()
    return label_repos(current.select("repo_id", "start_date", "name", "description",
                                      "language"),
                       keep=["repo_id", "start_date", "name"])


def label_agreement(labels: DataFrame) -> DataFrame:
    """Ingested topic against keyword label: row count and share of all rows."""
    pairs = labels.groupBy("topic", "topic_reclassified").agg(F.count(F.lit(1)).alias("repos"))
    # At most (topics x labels) rows, so one window over all of them is tiny.
    total = F.sum("repos").over(Window.partitionBy())
    return pairs.withColumn("share", (F.col("repos") / total).cast("double"))


def keyword_impact(repos: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES,
                   weights: Mapping[str, Mapping[str, int]] = SCORE_WEIGHTS) -> DataFrame:
    """For every keyword of ``rules``, what would happen without it.

    ``repos`` hold one row per repository with its ingested ``topic``.  Returns
    the repositories in which the keyword is found, those whose label it
    decides (``decided``: another label if this one text were struck from the
    rules), and how many of these agree with their topic with and without it.

    A flag stays set while another keyword or the language still sets it.  So
    each row is labelled again only for the few keywords found in it, and
    counts are merged per task before the shuffle.
    """
    found = {r.flag: f"_found_{r.flag}" for r in rules}
    by_language = {r.flag: f"_language_{r.flag}" for r in rules}

    def labelled(df: DataFrame, left, label: str, keep: Sequence[str]) -> DataFrame:
        flags = [F.when((F.size(left(found[f])) > 0) | F.col(by_language[f]), 1).otherwise(0).alias(f) for f in found]
        scored = df.select(*keep, *flags).select(*keep, *score_columns(weights))
        return scored.select(*keep, classify_label(F.col("de_score"), F.col("ai_score")).alias(label))

    texts = repos.select("name", "language", "topic", search_text(F.col("name"), F.col("description")).alias("_text"))
    matched = texts.select(
        "topic", *[keywords_found(F.col("_text"), F.col("name"), [r]).alias(found[r.flag]) for r in rules],
        *[F.coalesce(F.col("language").isin(*r.languages), F.lit(False)).alias(by_language[r.flag]) for r in rules])
    now = labelled(matched, F.col, "_with", matched.columns)
    struck = now.withColumn("keyword", F.explode(F.array_distinct(F.concat(*found.values()))))
    both = labelled(struck, lambda c: F.array_remove(c, F.col("keyword")), "_without", ["keyword", "topic", "_with"])
    decided = F.col("_with") != F.col("_without")
    counts = both.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("repos"), F.count_if(decided).alias("decided"),
        F.count_if(decided & (F.col("_with") == F.col("topic"))).alias("right_with"),
        F.count_if(decided & (F.col("_without") == F.col("topic"))).alias("right_without"))
    keywords = list(dict.fromkeys(k for r in rules for k in r.text + r.name_only))
    every = repos.sparkSession.createDataFrame([(k,) for k in keywords], "keyword string")
    # Both sides have one row per keyword.
    return every.join(counts, "keyword", "left").fillna(0)


__all__ = ["FLAG_COLUMNS", "classify", "classify_current", "extract_features",
           "keyword_impact", "label_agreement", "label_repos", "score"]
