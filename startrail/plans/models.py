"""The nightly model build.

Snapshot the history first, then build features, scores, labels and growth
trends, write each as a new version and publish them as views named
``repo_history_snapshot``, ``repo_staging``, ``repo_features``,
``repo_scoring``, ``repo_classification`` and ``repo_trends``.  Labels are written before any
report reads them, so filtering reports on a label never re-evaluates the
keyword tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from startrail.operators import classify as C
from startrail.operators import history as Y
from startrail.operators.hits import stage_repos
from startrail.operators import trends as T
from startrail.schemas import SNAPSHOT
from startrail.sources.store import VersionedTable
from startrail.sources.tables import publish_views

MODEL_NAMES = ("repo_history_snapshot", "repo_staging", "repo_features", "repo_scoring",
               "repo_classification", "repo_trends")


def build_models(spark: SparkSession, history: DataFrame, staging: DataFrame, root: str,
                 key: str, growth_from: str = "history") -> dict[str, DataFrame]:
    """Write every model as version ``key`` below ``root`` and publish the views.

    ``repo_trends`` compares versions of the history, or of the snapshot layer
    if ``growth_from`` is "snapshot".  Returns the published models, each read
    back from what was written; a model that version ``key`` has is kept.
    """
    def persist(name: str, df: DataFrame, schema=None) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}", schema)
        return table.read(table.write(df, key).key)

    models = {"repo_history_snapshot": persist("repo_history_snapshot", Y.snapshot(history),
                                               SNAPSHOT)}
    staged = stage_repos(staging)
    features = persist("repo_features", C.extract_features(staged))
    scoring = persist("repo_scoring", C.score(features))
    if growth_from == "snapshot":
        trends = T.repo_trends(models["repo_history_snapshot"], "dbt_valid_from", "dbt_valid_to")
    else:
        trends = T.repo_trends(history)
    models.update({
        "repo_staging": staged,
        "repo_features": features,
        "repo_scoring": scoring,
        "repo_classification": persist("repo_classification", C.classify(scoring)),
        "repo_trends": persist("repo_trends", trends),
    })
    publish_views(models)
    return models
