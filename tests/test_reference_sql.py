"""Every job against its reference SQL in DuckDB, over the stored tables."""

import os

import pytest

from startrail.plans import jobs
from startrail.plans import reference_sql as R

import oracle

PAIRS = {
    "extract_features": R.EXTRACTED_FEATURES_SQL, "score_repos": R.REPO_SCORES_SQL,
    "classify_repos": R.REPO_LABELS_SQL, "transform_models": R.REPO_LABELS_SQL,
    "classify_current_repos": R.CURRENT_REPO_LABELS_SQL, "label_agreement": R.LABEL_AGREEMENT_SQL,
    "rebuild_history": R.REBUILT_HISTORY_SQL, "as_of_state": R.STATE_AS_OF_SQL,
    "current_repos": R.CURRENT_REPOS_SQL, "history_integrity_check": R.HISTORY_ISSUES_SQL,
    "import_history": R.IMPORTED_HISTORY_SQL, "snapshot_history": R.SNAPSHOT_LAYER_SQL,
    "change_counts_per_run": R.RUN_CHANGE_COUNTS_SQL, "stale_current_repos": R.STALE_CURRENT_SQL,
    "stale_names": R.STALE_NAMES_SQL, "land_raw_payloads": R.LANDED_PAYLOADS_SQL,
    "parse_payloads": R.PARSED_PAYLOADS_SQL, "rejected_payloads": R.REJECTED_PAYLOADS_SQL,
    "dedupe_hits": R.DEDUPED_HITS_SQL, "fingerprint_hits": R.HIT_FINGERPRINTS_SQL,
    "build_staging": R.LATEST_STAGING_SQL, "detect_changes": R.STAGING_CHANGES_SQL,
    "scd2_merge": R.MERGED_HISTORY_SQL, "daily_ingest": R.DAILY_INGEST_HISTORY_SQL,
    "report_by_name": R.REPORT_BY_NAME_SQL, "report_by_id": R.REPORT_BY_ID_SQL,
    "kpis": R.KPIS_SQL, "topic_summary": R.TOPIC_SUMMARY_SQL,
    "category_split": R.CATEGORY_SPLIT_SQL, "top_mover": R.TOP_MOVERS_SQL,
    "top_growth": R.TOP_GROWTH_SQL, "ranked_table": R.RANKED_TABLE_SQL,
    "language_topic_counts": R.LANGUAGE_TOPIC_COUNTS_SQL, "top_languages": R.TOP_LANGUAGES_SQL,
    "late_runs": R.LATE_RUNS_SQL, "query_yield": R.QUERY_YIELD_SQL,
    "replay_raw_history": R.REPLAYED_RAW_HISTORY_SQL, "previous_version": R.PREVIOUS_STARS_SQL,
    "repo_trends": R.REPO_TRENDS_SQL, "rank_by_growth": R.GROWTH_RANKING_SQL,
    "hits_to_trends": R.LATEST_GROWTH_FROM_HITS_SQL, "trends_as_of": R.TRENDS_AS_OF_SQL,
    "top_starred": R.TOP_STARRED_SQL, "top_history": R.TOP_HISTORY_SQL,
    "freshness": R.FRESHNESS_SQL, "shared_names": R.SHARED_NAMES_SQL,
    "star_velocity": R.STAR_VELOCITY_SQL, "momentum_start": R.MOMENTUM_START_SQL,
    "weekly_growth": R.WEEKLY_GROWTH_SQL, "category_momentum": R.CATEGORY_MOMENTUM_SQL,
    "keyword_trends": R.KEYWORD_TRENDS_SQL, "label_changes": R.LABEL_CHANGES_SQL,
    "repair_history": R.REPAIRED_HISTORY_SQL, "keyword_impact": R.KEYWORD_IMPACT_SQL,
}


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    return [d for d in (f"{base}/sf0.001", f"{base}/odd") if os.path.isdir(d)]


@pytest.mark.parametrize("source", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference(spark, name, source):
    df = getattr(jobs, name)(spark, source)
    got = [tuple(r) for r in df.collect()]
    cols, expected = oracle.duckdb_rows(source, PAIRS[name])
    assert oracle.diff(got, df.columns, expected, cols) == ""


@pytest.mark.parametrize("source", _dirs(), ids=os.path.basename)
def test_approx_repos_within_two_percent(spark, source):
    got = {(r.loaded_at, r.topic): r.repos_estimate
           for r in jobs.approx_repos_per_run(spark, source).collect()}
    _, exact = oracle.duckdb_rows(source, "SELECT loaded_at, topic, count(DISTINCT repo_id) "
                                          "FROM search_hits GROUP BY ALL")
    assert set(got) == {(r[0], r[1]) for r in exact}
    for ts, topic, n in exact:
        assert abs(got[(ts, topic)] - n) <= 0.02 * n
