"""Operators over search hits: one row per repository and run, fingerprints,
staging, and run-level monitoring of what the collector delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from startrail.functions.fingerprint import fingerprint
from startrail.functions.timestamps import ntz
from startrail.schemas import STAGING_COLUMNS, TRACKED_COLUMNS


def union_hits(*results: DataFrame) -> DataFrame:
    """Combine the results of several searches, each tagged with its query_id."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first row in ``order_by`` order (ascending).

    The remaining columns break ties, so the winner is deterministic even
    between rows that differ elsewhere.  Catalyst plans this as a group limit
    that already keeps one row per key before the shuffle, so exact repeats
    and losing rows never cross the network.
    """
    rest = [c for c in df.columns if c not in key and c not in order_by]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order_by],
                                         *[F.col(c).asc_nulls_first() for c in rest])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def dedupe_hits(hits: DataFrame, key: Sequence[str] = ("repo_id", "loaded_at"),
                order_by: Sequence[str] = ("query_id",)) -> DataFrame:
    """One hit per repository per run: the hit of the lowest query id."""
    out = first_per_key(hits, list(key), list(order_by))
    cols = ["repo_id", "loaded_at", "query_id", "name", "description", "language", "stars",
            "topic", "landed_at"]
    return out.select(*[c for c in cols if c in out.columns],
                      *[c for c in out.columns if c not in cols])


def combine_sightings(hits: DataFrame, payload_hits: DataFrame) -> DataFrame:
    """One sighting per repository and run from typed hits and parsed payloads.

    The lowest query id wins, then a typed hit before a payload, then the
    lowest payload id.  A run found in both sources is one run.
    """
    typed = hits.withColumns({"payload_id": F.lit(None).cast("bigint"), "source_order": F.lit(0)})
    both = union_hits(typed, payload_hits.withColumn("source_order", F.lit(1)))
    return dedupe_hits(both, order_by=("query_id", "source_order", "payload_id")).drop(
        "source_order", "payload_id")


def last_sightings(sightings: DataFrame) -> DataFrame:
    """Each repository's last sighting; ``sightings`` hold one row per repository and run."""
    rest = [c for c in sightings.columns if c != "repo_id"]
    last = F.max_by(F.struct(*rest), "loaded_at").alias("_last")
    return sightings.groupBy("repo_id").agg(last).select("repo_id", "_last.*")


def fingerprint_hits(hits: DataFrame) -> DataFrame:
    """The change fingerprint of every deduplicated hit."""
    return dedupe_hits(hits).select("repo_id", "loaded_at",
                                    fingerprint(TRACKED_COLUMNS).alias("fingerprint"))


def latest_run(hits: DataFrame):
    """The greatest ``loaded_at`` (one scalar, read from one column)."""
    return hits.agg(F.max("loaded_at")).first()[0]


def stage_run(hits: DataFrame, run_ts) -> DataFrame:
    """The staging rows of one run: one fingerprinted row per repository,
    taken from its lowest query id."""
    run = hits.where(F.col("loaded_at") == ntz(run_ts))
    return (dedupe_hits(run)
            .withColumn("fingerprint", fingerprint(TRACKED_COLUMNS))
            .select(*STAGING_COLUMNS))


def stage_repos(staging: DataFrame) -> DataFrame:
    """The staging projection: the eight staging columns, no casts or cleaning."""
    return staging.select(*STAGING_COLUMNS)


def change_counts_per_run(hits: DataFrame) -> DataFrame:
    """New, changed and unchanged repositories of every run, each compared with
    its latest earlier row."""
    d = dedupe_hits(hits)
    w = Window.partitionBy("repo_id").orderBy("loaded_at")
    prev = [F.lag(c).over(w) for c in TRACKED_COLUMNS]
    first = F.row_number().over(w) == 1
    same = None
    for c, p in zip(TRACKED_COLUMNS, prev):
        t = F.col(c).eqNullSafe(p)
        same = t if same is None else same & t
    kind = F.when(first, "new").when(same, "unchanged").otherwise("changed")
    marked = d.select("loaded_at", kind.alias("change"))
    return (marked.groupBy("loaded_at").agg(
        F.count(F.when(F.col("change") == "new", 1)).alias("new_repos"),
        F.count(F.when(F.col("change") == "changed", 1)).alias("changed_repos"),
        F.count(F.when(F.col("change") == "unchanged", 1)).alias("unchanged_repos"),
    ))


def run_arrivals(rows: DataFrame) -> DataFrame:
    """Per run: when its first row landed, and the earliest landing of any
    later run (``later_first``).  A row is late when it landed after
    ``later_first``.  One row per run, so the global window is tiny."""
    firsts = rows.groupBy("loaded_at").agg(F.min("landed_at").alias("first_landed"))
    later = Window.orderBy(F.col("loaded_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return firsts.withColumn("later_first", F.min("first_landed").over(later))


def mark_late(rows: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """Add ``is_late``: some row of a later run landed strictly before this one."""
    arrivals = arrivals if arrivals is not None else run_arrivals(rows)
    # One row per run, so the lookup stays small however many rows a run has.
    joined = rows.join(F.broadcast(arrivals.select("loaded_at", "later_first")), "loaded_at", "left")
    return joined.withColumn(
        "is_late", F.coalesce(F.col("later_first") < F.col("landed_at"), F.lit(False))
    ).drop("later_first")


def late_runs(hits: DataFrame) -> DataFrame:
    """Runs with late deliveries: late rows, all rows and the first late landing."""
    marked = mark_late(hits.select("loaded_at", "landed_at"))
    return (marked.groupBy("loaded_at").agg(
        F.count(F.when(F.col("is_late"), 1)).alias("late_rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.min(F.when(F.col("is_late"), F.col("landed_at"))).alias("first_late"),
    ).where(F.col("late_rows") > 0))


def query_yield(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Per query and run: rows returned, distinct repositories, and the
    repositories the query wins in deduplication (lowest query id)."""
    per_repo = hits.groupBy("query_id", "loaded_at", "repo_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("repo_id", "loaded_at")
    won = per_repo.withColumn("win", (F.col("query_id") == F.min("query_id").over(w)).cast("int"))
    agg = won.groupBy("query_id", "loaded_at").agg(
        F.sum("n").alias("hit_rows"), F.count(F.lit(1)).alias("repos"),
        F.sum("win").cast("bigint").alias("wins"))
    texts = queries.select("query_id", "query_text").dropDuplicates(["query_id"])
    return (agg.join(texts, "query_id", "left")
            .select("query_id", "loaded_at", "query_text", "hit_rows", "repos", "wins"))


def approx_repos_per_run(hits: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct repositories per run and topic.

    One HLL sketch per group is built and merged map-side, so no repository
    id is shuffled.  Small groups are counted exactly (the sketch keeps a
    list until it fills); with ``lg_config_k`` 16 the relative standard
    error of large groups is about 0.4%, so 2% is about five standard errors.
    Sketches merge, so per-run sketches can be combined later without
    re-reading hits.
    """
    sketch = F.hll_sketch_agg("repo_id", lg_config_k)
    return hits.groupBy("loaded_at", "topic").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("repos_estimate"))
