"""Late, changed and interrupted runs; the whole daily job; compaction."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from startrail.operators import classify as C
from startrail.operators import history as Y
from startrail.operators import trends as T
from startrail.plans.daily import run_day
from startrail.plans.ingest import (IngestStores, apply_run, catch_up, compact_history, ensure_history,
                                    staged_batches)
from startrail.sources.raw import land_raw, landed_paths
from startrail.sources.store import HistoryTable, VersionedTable
from startrail.sources.tables import read_table


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    raw = read_table(spark, source, "raw_repo_payloads")
    runs = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())[:4]
    kept = raw.where(F.col("loaded_at").isin(runs))
    return kept, read_table(spark, source, "repo_history"), runs


@pytest.fixture(scope="module")
def expected(spark, tables, tmp_path_factory):
    stores = IngestStores(spark, str(tmp_path_factory.mktemp("all") / "ingest"))
    catch_up(stores, tables[0], tables[1])
    return bag(stores.history.read())


def test_payloads_that_come_later_for_a_known_run_count(spark, scratch, tables, expected):
    raw, imported, runs = tables
    stores = IngestStores(spark, f"{scratch}/ingest")
    # Half of the first run, nothing of the second, everything of the others.
    first = (F.col("loaded_at") != F.lit(runs[0])) | (F.col("payload_id") % 2 == 0)
    assert catch_up(stores, raw.where(first & (F.col("loaded_at") != F.lit(runs[1]))), imported) == [runs[0], *runs[2:]]
    assert bag(stores.history.read()) != expected
    assert catch_up(stores, raw, imported) == runs[:2]
    assert bag(stores.history.read()) == expected
    # The same payloads in another order, landed twice.
    again = raw.withColumn("landed_at", F.expr("landed_at + interval 1 day"))
    assert catch_up(stores, again.union(raw).orderBy("payload"), imported) == []


class Stopped(Exception):
    pass


def stop_at(monkeypatch, table_class, method, call):
    """Let a write method fail at its n-th call, before it writes."""
    whole, calls = getattr(table_class, method), []

    def write(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return whole(self, *args, **kwargs)

    monkeypatch.setattr(table_class, method, write)


def day_rows(stores, raw, imported):
    """The report, every model and the staged rows of one daily run."""
    report = bag(run_day(stores, raw, imported))
    names = ("repo_history_snapshot", "repo_staging", "repo_features", "repo_scoring", "repo_classification",
             "repo_trends")
    return [report, bag(stores.history.read()), *[bag(stores.spark.table(n)) for n in names]]


def test_daily_run_stopped_at_any_write_ends_the_same(spark, scratch, tables, expected, monkeypatch):
    raw, imported, runs = tables
    raw = raw.where(F.col("loaded_at").isin(runs[:2]))
    whole = day_rows(IngestStores(spark, f"{scratch}/whole"), raw, imported)
    # Writes in order: parsed, refused, then batch and history per run, models, report.
    for n, (table, method, call) in enumerate([
            (VersionedTable, "write", 2), (VersionedTable, "write", 4), (HistoryTable, "write_parts", 2),
            (HistoryTable, "write_parts", 3), (VersionedTable, "write", 7), (VersionedTable, "write", 10)]):
        stores = IngestStores(spark, f"{scratch}/stopped-{n}")
        with monkeypatch.context() as patch:
            stop_at(patch, table, method, call)
            with pytest.raises(Stopped):
                run_day(stores, raw, imported)
        assert day_rows(stores, raw, imported) == whole, (table, method, call)


def test_daily_run_reports_snapshot_growth_with_labels_of_the_newest_run(spark, scratch, tables):
    raw, imported, runs = tables
    stores = IngestStores(spark, f"{scratch}/ingest")
    report = run_day(stores, raw, imported)
    assert stores.staging.read().select("loaded_at").distinct().first()[0] == runs[-1]
    growth = T.repo_trends(Y.snapshot(stores.history.read()), "dbt_valid_from", "dbt_valid_to")
    assert bag(report.drop("de_score", "ai_score", "topic_reclassified")) == bag(growth.select(*report.columns[:8]))
    labels = {r.repo_id: r.topic_reclassified for r in C.label_repos(stores.staging.read()).collect()}
    assert {r.repo_id: r.topic_reclassified for r in report.collect()} == {
        r.repo_id: labels.get(r.repo_id) for r in growth.collect()}
    files = sorted(os.walk(stores.root))
    assert bag(run_day(stores, raw, imported)) == bag(report)
    assert sorted(os.walk(stores.root)) == files       # a rerun writes nothing


def test_runs_after_a_compaction_give_the_same_history(spark, scratch, tables, expected, monkeypatch):
    raw, imported, runs = tables
    stores = IngestStores(spark, f"{scratch}/ingest")
    ensure_history(stores, imported)
    assert apply_run(stores, raw, runs[0]) and apply_run(stores, raw, runs[2])
    before = bag(stores.history.read())
    with monkeypatch.context() as patch:
        stop_at(patch, HistoryTable, "write_parts", 1)
        with pytest.raises(Stopped):
            compact_history(stores)
    # A write that stopped halfway leaves a folder without Spark's mark.
    os.makedirs(f"{stores.history.path}/version-{stores.history.latest_key()}.base-base0123/part=open")
    assert bag(stores.history.read()) == before
    version = compact_history(stores)
    assert version.is_base and bag(spark.read.parquet(f"{stores.history.path}/{version.dirname}").drop("part")) == before
    assert compact_history(stores) == version and stores.history.versions()[-1] == version
    assert apply_run(stores, raw, runs[3]) and apply_run(stores, raw, runs[1])     # one on time, one late
    assert bag(stores.history.read()) == expected
    assert len(staged_batches(stores)) == 4


def test_one_landing_replaces_many_dates(spark, scratch, tables):
    raw, _, runs = tables
    land_raw(raw, f"{scratch}/raw", "1")
    land_raw(raw.where(F.col("loaded_at").isin(runs[1:3])).limit(5), f"{scratch}/raw", "2")
    dates = landed_paths(spark, f"{scratch}/raw")
    assert sorted(dates) == [t.date().isoformat() for t in runs]
    assert {d for d, p in dates.items() if "/landing=2-" in p} <= {t.date().isoformat() for t in runs[1:3]}
    assert len(os.listdir(f"{scratch}/raw")) == 2
