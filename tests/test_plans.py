"""Physical plans: no Python in the hot path, no pair-producing joins,
pruned scans and pushed filters, group limits before shuffles."""

import contextlib
import io
import os

import pytest

from startrail.operators import classify as C
from startrail.operators import history as Y
from startrail.operators import hits as H
from startrail.operators import trends as T
from startrail.plans import jobs
from startrail.sources.tables import read_table

PURE_JOBS = [
    "extract_features", "score_repos", "classify_repos", "classify_current_repos",
    "label_agreement", "dedupe_hits", "fingerprint_hits", "change_counts_per_run", "late_runs",
    "query_yield", "approx_repos_per_run", "current_repos", "as_of_state",
    "history_integrity_check", "detect_changes", "extend_history", "stale_current_repos",
    "stale_names", "previous_version", "rejected_payloads", "repo_trends", "trends_as_of",
    "top_starred", "top_history", "freshness", "report_by_name", "report_by_id", "kpis",
    "topic_summary", "category_split", "top_mover", "top_growth", "language_topic_counts",
    "top_languages",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def source():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_and_no_pair_joins(spark, source, name):
    text = plan(getattr(jobs, name)(spark, source))
    assert not [f for f in FORBIDDEN if f in text]


def test_snapshot_and_rebuild_plans(spark, source):
    hist = read_table(spark, source, "repo_history")
    hits = read_table(spark, source, "search_hits")
    for df in (Y.snapshot(hist), Y.replay_history(H.dedupe_hits(hits)),
               Y.scd2_merge(hist, read_table(spark, source, "staging_cleaned"),
                            "2024-05-23 06:00:00")):
        text = plan(df)
        assert not [f for f in FORBIDDEN if f in text]


def test_dedupe_limits_groups_before_the_shuffle(spark, source):
    lines = plan(H.dedupe_hits(read_table(spark, source, "search_hits")), "simple").splitlines()
    exchange = next(i for i, s in enumerate(lines) if "Exchange hashpartitioning(repo_id" in s)
    partial = next(i for i, s in enumerate(lines) if "WindowGroupLimit" in s and "Partial" in s)
    # The plan prints top-down: the partial limit sits below the exchange.
    assert partial > exchange


def test_scan_reads_only_needed_columns(spark, source):
    text = plan(T.repo_trends(read_table(spark, source, "repo_history")), "simple")
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("description" not in s and "fingerprint" not in s for s in schemas)


def test_run_filter_reaches_the_scan(spark, source):
    hits = read_table(spark, source, "search_hits")
    text = plan(H.stage_run(hits, H.latest_run(hits)), "simple")
    assert "PushedFilters: [IsNotNull(loaded_at), EqualTo(loaded_at" in text


def test_search_text_is_projected_once(spark, source):
    text = plan(C.extract_features(read_table(spark, source, "staging_cleaned")), "simple")
    assert text.count("lower(concat(") == 1


def test_top_k_stays_top_k(spark, source):
    text = plan(T.top_starred(read_table(spark, source, "repo_history")), "simple")
    assert "WindowGroupLimit" in text or "TakeOrderedAndProject" in text


def test_history_continuation_needs_no_join(spark, source):
    hist = read_table(spark, source, "repo_history")
    hits = read_table(spark, source, "search_hits")
    text = plan(Y.extend_history(hist, H.dedupe_hits(hits)), "simple")
    assert "Join" not in text


def test_snapshot_joins_only_the_end_time_lookup(spark, source):
    text = plan(Y.snapshot(read_table(spark, source, "repo_history")), "simple")
    joins = [line for line in text.splitlines() if "Join" in line]
    assert len(joins) == 1
