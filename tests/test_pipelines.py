"""Laws of the ingest pipelines over the stored tables."""

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from startrail.operators import history as Y
from startrail.plans import jobs
from startrail.plans.ingest import IngestStores, apply_run, catch_up, ensure_history, run_batch
from startrail.sources.raw import accepted, parse_raw, read_landed
from startrail.sources.tables import SchemaMismatch, read_source, read_table

import pytest


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_daily_ingest_rerun_changes_nothing(spark, source):
    first = bag(jobs.daily_ingest(spark, source))
    assert bag(jobs.daily_ingest(spark, source)) == first


def test_scd2_merge_rerun_changes_nothing(spark, source):
    first = bag(jobs.scd2_merge(spark, source))
    assert bag(jobs.scd2_merge(spark, source)) == first


def test_catch_up_equals_run_by_run_merges_and_resumes(spark, source, scratch):
    raw = read_table(spark, source, "raw_repo_payloads")
    imported = read_table(spark, source, "repo_history")
    # Reference: every run merged in order with the plain merge.
    h = Y.recompute_fingerprints(imported)
    hits = accepted(parse_raw(raw))
    for t in sorted(r[0] for r in raw.select("loaded_at").distinct().collect()):
        batch = run_batch(hits.where(F.col("loaded_at") == F.lit(t)))
        h = spark.createDataFrame(Y.scd2_merge(h, batch, t).collect(), h.schema)
    expected = bag(h)
    # Stop after two runs, then start again.
    stores = IngestStores(spark, f"{scratch}/ingest")
    ensure_history(stores, imported)
    runs = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    for t in runs[:2]:
        assert apply_run(stores, raw, t)
    applied = catch_up(stores, raw, imported)
    assert applied == runs[2:]
    assert bag(stores.history.read()) == expected
    assert catch_up(stores, raw, imported) == []
    assert stores.staging.read().select("loaded_at").distinct().first()[0] == runs[-1]


def test_declared_schema_is_enforced(spark, source, scratch):
    bad = f"{scratch}/bad.parquet"
    (read_table(spark, source, "repo_history").withColumn("stars", F.col("stars").cast("int"))
     .write.parquet(bad))
    with pytest.raises(SchemaMismatch):
        read_source(spark, "repo_history", bad)


def test_late_runs_take_their_place(spark, source, scratch):
    raw = read_table(spark, source, "raw_repo_payloads")
    imported = read_table(spark, source, "repo_history")
    runs = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())[:4]
    results = []
    for name, order in (("in order", runs), ("late", [runs[i] for i in (0, 3, 1, 2)])):
        stores = IngestStores(spark, f"{scratch}/{name.replace(' ', '-')}")
        ensure_history(stores, imported)
        assert all(apply_run(stores, raw, t) for t in order)
        assert not any(apply_run(stores, raw, t) for t in order)
        results.append(bag(stores.history.read()))
    assert results[0] == results[1]


def test_two_runs_of_one_date_keep_all_payloads(spark, source, scratch):
    raw = read_table(spark, source, "raw_repo_payloads")
    first = raw.agg(F.min("loaded_at")).first()[0]
    one = raw.where(F.col("loaded_at") == F.lit(first))
    both = one.union(one.withColumn("loaded_at", F.expr("loaded_at + interval 2 hours")))
    stores = IngestStores(spark, f"{scratch}/two-runs")
    ensure_history(stores, None)
    for t in (first, first + timedelta(hours=2)):
        assert apply_run(stores, both, t)
    assert read_landed(spark, stores.raw_path).count() == both.count()


def test_merge_follows_changed_history(spark, source, scratch):
    history = read_table(spark, source, "repo_history")
    read_table(spark, source, "staging_cleaned").write.parquet(f"{scratch}/staging_cleaned.parquet")
    for share in (history, history.where("repo_id % 2 = 0")):
        share.write.mode("overwrite").parquet(f"{scratch}/repo_history.parquet")
        merged = jobs.scd2_merge(spark, scratch)
        old = merged.where(F.col("start_date") < F.lit("2024-05-23").cast("timestamp_ntz"))
        assert old.count() == share.count()


def test_rebuild_equals_extend_of_empty_history(spark, source):
    from startrail.operators.hits import dedupe_hits

    obs = dedupe_hits(read_table(spark, source, "search_hits"))
    empty = spark.createDataFrame([], read_table(spark, source, "repo_history").schema)
    assert bag(Y.extend_history(empty, obs)) == bag(Y.replay_history(obs))


def test_model_build_publishes_views_and_reruns_the_same(spark, source):
    first = bag(jobs.transform_models(spark, source))
    views = {name: bag(spark.table(name)) for name in
             ("repo_history_snapshot", "repo_features", "repo_scoring", "repo_classification",
              "repo_trends")}
    assert bag(jobs.transform_models(spark, source)) == first
    for name, rows in views.items():
        assert bag(spark.table(name)) == rows, name
    assert views["repo_classification"] == bag(jobs.classify_repos(spark, source))
    assert views["repo_trends"] == bag(jobs.repo_trends(spark, source))
    assert views["repo_history_snapshot"] == bag(
        Y.snapshot(read_table(spark, source, "repo_history")))


def test_dashboard_refresh_counts_every_figure(spark, source):
    got = dict(jobs.dashboard_refresh(spark, source).collect())
    assert got["kpis"] == 8
    assert got["freshness"] == 1
    assert got["ranked_table"] == jobs.ranked_table(spark, source).count()
    assert got["top_growth"] == jobs.top_growth(spark, source).count()
    assert got["category_split"] == jobs.category_split(spark, source).count()


def test_every_job_runs_over_empty_tables(spark, source, scratch):
    from startrail.schemas import TABLES

    for name in TABLES:
        read_table(spark, source, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    names = [n for n in jobs.__all__ if callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n != "workspace"]
    assert len(names) > 40
    for name in names:
        df = getattr(jobs, name)(spark, scratch)
        assert df.count() >= 0, name
    assert jobs.freshness(spark, scratch).first()[0] is None
    kp = jobs.kpis(spark, scratch).collect()
    assert len(kp) == 8 and all(r.rows_tracked == 0 and r.total_stars == 0 for r in kp)
