"""Named jobs: each reads the collection's tables from a source folder
(``<source_dir>/<table>.parquet``), runs one piece of the data work and
returns a DataFrame.

Jobs that persist results write below ``startrail.config.source_workspace``
for the source folder and read the result back, so what they return is what
was stored.  Every write is a new committed version; nothing is overwritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startrail.config import source_workspace
from startrail.functions.timestamps import ntz
from startrail.operators import classify as C
from startrail.operators import coverage as V
from startrail.operators import history as Y
from startrail.operators import hits as H
from startrail.operators import momentum as M
from startrail.operators import reports as R
from startrail.operators import sketches as S
from startrail.operators import topics as D
from startrail.operators import trends as T
from startrail.plans.daily import run_day
from startrail.plans.dashboard import refresh_dashboard
from startrail.plans.ingest import (
    IngestStores,
    apply_run,
    catch_up,
    compact_history,
    content_tag,
    ensure_history,
    merge_run,
    quarantine_and_accept,
    replay_raw,
)
from startrail.plans.models import build_models
from startrail.schemas import HISTORY, SNAPSHOT, STAGING, TRENDS
from startrail.sources.raw import (
    PARSED_COLUMNS,
    REJECTED_COLUMNS,
    accepted,
    land_raw,
    parse_raw,
    read_landed,
    rejected,
)
from startrail.sources.store import HistoryTable, VersionedTable, format_key
from startrail.sources.tables import read_table

# Bump when the meaning of stored state changes, so old state is not reused.
LAYOUT = "v4"

AS_OF_STATE_TS = datetime(2024, 2, 15)
TRENDS_AS_OF_TS = datetime(2024, 3, 1)


def workspace(spark: SparkSession, source_dir: str, job: str) -> str:
    return source_workspace(spark, source_dir, f"{LAYOUT}/{job}")


def _now_key() -> str:
    return format_key(datetime.now(timezone.utc).replace(tzinfo=None))


def _hits(spark, d):
    return read_table(spark, d, "search_hits")


def _history(spark, d):
    return read_table(spark, d, "repo_history")


def _staging(spark, d):
    return read_table(spark, d, "staging_cleaned")


def _raw(spark, d):
    return read_table(spark, d, "raw_repo_payloads")


# Classification of the latest staging run.

def extract_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight keyword flags of every staged repository."""
    return C.extract_features(_staging(spark, source_dir))


def score_repos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted data-engineering and AI scores of every staged repository."""
    return C.score(C.extract_features(_staging(spark, source_dir)))


def classify_repos(spark: SparkSession, source_dir: str) -> DataFrame:
    """DE, AI or OTHER label of every staged repository."""
    return C.classify(C.score(C.extract_features(_staging(spark, source_dir))))


def classify_current_repos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of every distinct current history row."""
    return C.classify_current(_history(spark, source_dir))


def label_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingested topic against keyword label over the staging run."""
    labels = C.label_repos(_staging(spark, source_dir), keep=["repo_id", "name", "topic"])
    return C.label_agreement(labels)


# Search hits.

def dedupe_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One hit per repository per run (lowest query id)."""
    return H.dedupe_hits(_hits(spark, source_dir))


def fingerprint_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change fingerprint of every deduplicated hit."""
    return H.fingerprint_hits(_hits(spark, source_dir))


def build_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging of the latest run, written as the new staging version."""
    hits = _hits(spark, source_dir)
    staged = H.stage_run(hits, H.latest_run(hits))
    table = VersionedTable(spark, workspace(spark, source_dir, "build_staging") + "/staging",
                           STAGING)
    return table.read(table.write(staged, _now_key()).key)


def change_counts_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, changed and unchanged repositories of every run."""
    return H.change_counts_per_run(_hits(spark, source_dir))


def late_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose rows landed after rows of a later run."""
    return H.late_runs(_hits(spark, source_dir))


def query_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repositories and deduplication wins of every query per run."""
    return H.query_yield(_hits(spark, source_dir), read_table(spark, source_dir, "search_queries"))


def approx_repos_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct repositories per run and topic."""
    return H.approx_repos_per_run(_hits(spark, source_dir))


# History.

def current_repos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current history rows in the shape of staging."""
    return Y.current_repos(_history(spark, source_dir))


def as_of_state(spark: SparkSession, source_dir: str, ts: datetime = AS_OF_STATE_TS) -> DataFrame:
    """Every repository's recorded state at ``ts``."""
    return Y.as_of(_history(spark, source_dir), ts)


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Type 2 rule each repository of the imported history breaks."""
    return Y.integrity_issues(_history(spark, source_dir))


def import_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the previous system's history: declared schema enforced,
    fingerprints recomputed, exact repeats dropped, integrity issues
    written next to it."""
    raw = _history(spark, source_dir)
    root = workspace(spark, source_dir, "import_history")
    key = _now_key()
    VersionedTable(spark, f"{root}/integrity_issues").write(Y.integrity_issues(raw), key)
    table = VersionedTable(spark, f"{root}/history", HISTORY)
    return table.read(table.write(Y.import_history(raw), key).key)


def repair_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The imported history as one unbroken chain of versions per repository,
    written as a new version; conflicting rows that were left out are kept aside."""
    history = _history(spark, source_dir)
    root = workspace(spark, source_dir, "repair_history")
    key = _now_key()
    VersionedTable(spark, f"{root}/left_out", HISTORY).write(Y.conflicting_rows(history), key)
    table = HistoryTable(spark, f"{root}/history", HISTORY)
    table.write_full(Y.repair_history(history), key)
    return table.read(key)


def detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, changed or unchanged for every staged repository."""
    return Y.detect_changes(_staging(spark, source_dir), _history(spark, source_dir))


def scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the staging batch into the imported history at its run time and
    write the result as the new history version; a rerun changes nothing."""
    staging = _staging(spark, source_dir)
    history = _history(spark, source_dir)
    inputs = f"{content_tag(history)}-{content_tag(staging)}"
    stores = IngestStores(spark, f"{workspace(spark, source_dir, 'scd2_merge')}/{inputs}")
    ensure_history(stores, history)
    run_ts = staging.agg(F.max("loaded_at")).first()[0]
    if run_ts is not None:
        merge_run(stores, staging, run_ts)
    return stores.history.read()


def rebuild_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the full history from all stored search-hit runs and write it
    as a new table version."""
    observations = H.dedupe_hits(_hits(spark, source_dir))
    table = HistoryTable(spark, workspace(spark, source_dir, "rebuild_history") + "/history",
                         HISTORY)
    table.write_full(Y.replay_history(observations), _now_key())
    return table.read()


def extend_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The imported history continued with every search-hit run in run order."""
    observations = H.dedupe_hits(_hits(spark, source_dir))
    return Y.extend_history(_history(spark, source_dir), observations)


def combined_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One history from every source: the imported history continued with all
    runs of search hits and of raw payloads, written as a new version; refused
    payloads are quarantined."""
    stores = IngestStores(spark, workspace(spark, source_dir, "combined_history"))
    key = _now_key()
    payload_hits = quarantine_and_accept(stores, _raw(spark, source_dir), key).select(*PARSED_COLUMNS)
    sightings = H.combine_sightings(_hits(spark, source_dir), payload_hits)
    stores.history.write_full(Y.extend_history(_history(spark, source_dir), sightings), key)
    return stores.history.read(key)


def snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot layer of the imported history, written as a new version."""
    table = VersionedTable(spark, workspace(spark, source_dir, "snapshot_history") + "/snapshot",
                           SNAPSHOT)
    return table.read(table.write(Y.snapshot(_history(spark, source_dir)), _now_key()).key)


def stale_current_repos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories current in history but missing from the staging run."""
    return Y.stale_current(_history(spark, source_dir), _staging(spark, source_dir))


def stale_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current history names that differ from the staging names."""
    return Y.stale_names(_history(spark, source_dir), _staging(spark, source_dir))


def previous_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stars of every repository's latest closed version."""
    return Y.previous_version(_history(spark, source_dir))


# Raw payloads and ingestion.

def land_raw_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw payloads by load date and read the store back."""
    path = workspace(spark, source_dir, "land_raw_payloads") + "/raw"
    land_raw(_raw(spark, source_dir), path)
    return read_landed(spark, path)


def parse_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed hits of the accepted payloads; refused ones are quarantined."""
    stores = IngestStores(spark, workspace(spark, source_dir, "parse_payloads"))
    return quarantine_and_accept(stores, _raw(spark, source_dir), _now_key()).select(*PARSED_COLUMNS)


def rejected_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads that cannot become typed hits, with the reason."""
    return rejected(parse_raw(_raw(spark, source_dir))).select(*REJECTED_COLUMNS)


def daily_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One day's collection end to end for the earliest landed run."""
    raw = _raw(spark, source_dir)
    history = _history(spark, source_dir)
    run_ts = raw.agg(F.min("loaded_at")).first()[0]
    inputs = f"{content_tag(history)}-{content_tag(raw.where(F.col('loaded_at') == ntz(run_ts)))}"
    stores = IngestStores(spark, f"{workspace(spark, source_dir, 'daily_ingest')}/{inputs}")
    ensure_history(stores, history)
    if run_ts is not None:
        apply_run(stores, raw, run_ts)
    return stores.history.read()


def catch_up_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every landed run the history does not hold yet, in run order."""
    history = _history(spark, source_dir)
    stores = IngestStores(spark, f"{workspace(spark, source_dir, 'catch_up_ingest')}/{content_tag(history)}")
    catch_up(stores, _raw(spark, source_dir), history)
    return stores.history.read()


def history_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history after every landed run, folded into one version and read back from it."""
    history = _history(spark, source_dir)
    stores = IngestStores(spark, f"{workspace(spark, source_dir, 'history_compaction')}/{content_tag(history)}")
    catch_up(stores, _raw(spark, source_dir), history)
    return stores.history.read(compact_history(stores).key)


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily job: every pending run ingested and merged, the snapshot
    layer and all models built, and every repository's growth with its label."""
    history = _history(spark, source_dir)
    stores = IngestStores(spark, f"{workspace(spark, source_dir, 'daily_run')}/{content_tag(history)}")
    return run_day(stores, _raw(spark, source_dir), history)


def replay_raw_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole history by replaying every stored raw run."""
    stores = IngestStores(spark, workspace(spark, source_dir, "replay_raw_history"))
    return replay_raw(stores, _raw(spark, source_dir), _now_key())


# Trends.

def repo_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star growth of every open version against its previous closed one."""
    return T.repo_trends(_history(spark, source_dir))


def snapshot_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star growth of every repository from the snapshot layer, where repeated
    current rows of the import don't repeat a repository."""
    return T.repo_trends(snapshot_history(spark, source_dir), "dbt_valid_from", "dbt_valid_to")


def rank_by_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend rows ranked by absolute star growth."""
    return T.rank_by_growth(T.repo_trends(_history(spark, source_dir)))


def trends_as_of(spark: SparkSession, source_dir: str, ts: datetime = TRENDS_AS_OF_TS) -> DataFrame:
    """The growth report as it stood at ``ts``."""
    return T.trends_as_of(_history(spark, source_dir), ts)


def top_starred(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five open versions with the most stars."""
    return T.top_starred(_history(spark, source_dir))


def top_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star history of every repository named in the top-five starred list."""
    return T.top_history(_history(spark, source_dir))


def freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the growth data was last updated."""
    return T.freshness(_history(spark, source_dir))


def hits_to_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """From search hits alone: rebuild and write the history, then compute,
    write and return every repository's latest star growth."""
    observations = H.dedupe_hits(_hits(spark, source_dir))
    root = workspace(spark, source_dir, "hits_to_trends")
    key = _now_key()
    history = HistoryTable(spark, f"{root}/history", HISTORY)
    history.write_full(Y.replay_history(observations), key)
    trends = T.repo_trends(history.read(key))
    table = VersionedTable(spark, f"{root}/trends", TRENDS)
    return table.read(table.write(trends, key).key)


# Momentum over everything collected.

def _readings(spark, source_dir, keep=()) -> DataFrame:
    return M.star_readings(_history(spark, source_dir), _hits(spark, source_dir), _staging(spark, source_dir),
                           accepted(parse_raw(_raw(spark, source_dir))), keep=keep)


def _sightings(spark, source_dir) -> DataFrame:
    return H.combine_sightings(_hits(spark, source_dir), accepted(parse_raw(_raw(spark, source_dir))))


def momentum_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories that are gaining stars, and when their rise began."""
    return M.momentum_start(_readings(spark, source_dir))


def weekly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repository's star growth in each week, ranked within the week."""
    return M.weekly_growth(_readings(spark, source_dir))


def category_momentum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories, stars and growth of each keyword label, week by week."""
    return M.category_momentum(_readings(spark, source_dir, M.LABEL_TEXTS))


def keyword_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week by week, the keywords found most in repositories that gain stars."""
    return M.keyword_trends(_sightings(spark, source_dir))


def label_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories whose keyword label changed between two runs, and when."""
    return M.label_changes(_sightings(spark, source_dir))


def run_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct repositories over the last run, week and month of every run,
    from one stored sketch per run and topic."""
    table = VersionedTable(spark, workspace(spark, source_dir, "run_sketches") + "/sketches")
    return S.span_estimates(table.read(table.write(S.run_sketches(_hits(spark, source_dir)), _now_key()).key))


# The classifier and the searches, judged by everything collected.

def keyword_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which keywords decide labels, and whether they do more good or harm."""
    return C.keyword_impact(H.last_sightings(_sightings(spark, source_dir)))


def detect_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repository's topic as learned from the texts of the others, next
    to the topic that most of its sightings carry."""
    sightings = _sightings(spark, source_dir)
    last = H.last_sightings(sightings.select("repo_id", "loaded_at", *M.LABEL_TEXTS))
    table = VersionedTable(spark, workspace(spark, source_dir, "detect_topics") + "/repos")
    repos = table.read(table.write(last.join(D.usual_topics(sightings), "repo_id"), _now_key()).key)
    return D.detect_topics(repos).select("repo_id", "name", "topic", "detected_topic")


def query_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The search queries, ordered by the sightings that each adds to those before it."""
    payload_hits = accepted(parse_raw(_raw(spark, source_dir)))
    table = VersionedTable(spark, workspace(spark, source_dir, "query_coverage") + "/shared")
    shared = V.sightings_by_queries(_hits(spark, source_dir), payload_hits)
    return V.query_coverage(table.read(table.write(shared, _now_key()).key),
                            read_table(spark, source_dir, "search_queries"))


# Model build and dashboard.

def transform_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly build: snapshot layer first, then features, scores, labels and
    trends written and published as views; returns the labels."""
    root = workspace(spark, source_dir, "transform_models")
    models = build_models(spark, _history(spark, source_dir), _staging(spark, source_dir), root,
                          _now_key())
    return models["repo_classification"]


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every dashboard figure from one stored report; returns each
    figure's row count."""
    root = workspace(spark, source_dir, "dashboard_refresh")
    return refresh_dashboard(spark, _history(spark, source_dir), _staging(spark, source_dir),
                             root, _now_key())


# Reports.

def _labels(spark, source_dir) -> DataFrame:
    return C.classify(C.score(C.extract_features(_staging(spark, source_dir))))


def _counted_reports(spark, source_dir) -> DataFrame:
    trends = T.repo_trends(_history(spark, source_dir))
    labels = _labels(spark, source_dir)
    return R.tag_reports({on: R.counted_report(trends, labels, on) for on in ("name", "repo_id")})


def _first_reports(spark, source_dir, n: int) -> DataFrame:
    trends = T.repo_trends(_history(spark, source_dir))
    labels = _labels(spark, source_dir)
    return R.tag_reports({"name": R.report(trends, R.first_labels(labels, n), "name"),
                          "repo_id": R.report(trends, labels, "repo_id")})


def report_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend rows labelled through a join on repository name."""
    return R.report(T.repo_trends(_history(spark, source_dir)), _labels(spark, source_dir), "name")


def report_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend rows labelled through a join on repository id."""
    return R.report(T.repo_trends(_history(spark, source_dir)), _labels(spark, source_dir),
                    "repo_id")


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per category under both join keys."""
    return R.kpis(_counted_reports(spark, source_dir))


def topic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-label summary under both join keys."""
    return R.topic_summary(_counted_reports(spark, source_dir))


def category_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label's count and share under both join keys."""
    return R.category_split(_counted_reports(spark, source_dir))


def top_mover(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest absolute star gain per category under both join keys."""
    return R.top_mover(_first_reports(spark, source_dir, 1))


def top_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest growth percents per category under both join keys."""
    return R.top_growth(_first_reports(spark, source_dir, 10))


def ranked_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full ranked table of every category, joined by name."""
    return R.ranked_pairs(T.repo_trends(_history(spark, source_dir)), _labels(spark, source_dir))


def shared_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that multiply rows in the name-joined report, and by how much."""
    return R.shared_names(T.repo_trends(_history(spark, source_dir)), _labels(spark, source_dir))


def star_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stars per day between every open version and the version before it."""
    return T.star_velocity(_history(spark, source_dir))


def language_topic_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows per language and ingested topic."""
    return R.language_topic_counts(_history(spark, source_dir))


def top_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most common languages overall and per ingested topic."""
    return R.top_languages(R.language_topic_counts(_history(spark, source_dir)))


__all__ = [n for n in dir() if not n.startswith("_")]
