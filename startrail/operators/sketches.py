"""Distinct repositories over any span of runs, from stored sketches.

Each run leaves one mergeable sketch per topic.  Counts over a week or a
month merge these and never read the hits again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A union of sketches of this size is off by about 0.4 percent (one standard error).
LG_CONFIG_K = 16


def run_sketches(hits: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """One row per run and topic with a sketch of its distinct repositories.

    Sketches are built where the rows lie, so no repository id is shuffled.
    """
    return hits.groupBy("loaded_at", "topic").agg(F.hll_sketch_agg("repo_id", lg_config_k).alias("sketch"))


def _merge(a: Column, b: Column) -> Column:
    """The union of two sketches, either of which may be missing."""
    return F.coalesce(F.hll_union(a, b), a, b)


def _merge_topics(a: Column, b: Column) -> Column:
    """The union per topic of two maps from topic to sketch; ``b`` may be missing."""
    return F.when(b.isNull(), a).otherwise(F.map_zip_with(a, b, lambda _, x, y: _merge(x, y)))


def span_estimates(sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For every run and span: the distinct repositories of each topic, and of
    all topics, in the ``span_runs`` latest runs up to and including it.

    Spans of 2, 4, 8, ... runs are each the union of two spans half as long.
    Any other span is the union of two overlapping ones, since a repository
    counts once however often it is merged.  So a span of n runs costs about
    log2(n) unions for a run instead of n.  There is one row per run here,
    with one sketch per topic, so the ordered window stays small.
    """
    if min(spans) < 1:
        raise ValueError("a span holds at least one run")
    runs = sketches.groupBy("loaded_at").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "sketch"))).alias("span_1"))
    order = Window.orderBy("loaded_at")
    length = 1
    while length * 2 <= max(spans):
        half = F.col(f"span_{length}")
        runs = runs.withColumn(f"span_{length * 2}", _merge_topics(half, F.lag(half, length).over(order)))
        length *= 2
    for span in sorted(set(spans)):
        longest = 1 << (span.bit_length() - 1)
        if span != longest:
            part = F.col(f"span_{longest}")
            runs = runs.withColumn(f"span_{span}", _merge_topics(part, F.lag(part, span - longest).over(order)))
    each = runs.select("loaded_at", F.explode(F.array(*[
        F.struct(F.lit(span).alias("span_runs"), F.col(f"span_{span}").alias("topics"))
        for span in sorted(set(spans))])).alias("_s")).select("loaded_at", "_s.*")
    all_topics = F.aggregate(F.map_values("topics"), F.lit(None).cast("binary"), _merge)
    counted = each.withColumn("all_repos_estimate", F.hll_sketch_estimate(all_topics).cast("double"))
    return counted.select("loaded_at", "span_runs", F.explode("topics").alias("topic", "_sketch"),
                          "all_repos_estimate").select(
        "loaded_at", "span_runs", "topic", F.hll_sketch_estimate("_sketch").cast("double").alias("repos_estimate"),
        "all_repos_estimate")
