"""The daily job as one call: ingest, history, snapshot layer, models, report.

Every step writes versions named after the history version it was built from.
A call after a stop keeps the complete ones and writes the rest; a call
without new payloads writes nothing and returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from startrail.operators.reports import report
from startrail.plans.ingest import IngestStores, catch_up
from startrail.plans.models import build_models
from startrail.schemas import STAGING, TREND_COLUMNS
from startrail.sources.store import VersionedTable


def run_day(stores: IngestStores, raw: DataFrame, imported: DataFrame) -> DataFrame:
    """Apply every pending run of ``raw``, rebuild all models and return one row
    per repository: its growth from the snapshot layer, and the scores and
    label of the newest run, NULL for a repository that this run did not find.
    """
    catch_up(stores, raw, imported)
    key = stores.history.latest_key()
    staging = stores.staging.read() if stores.staging.exists() else stores.spark.createDataFrame([], STAGING)
    models = build_models(stores.spark, stores.history.read(key), staging, f"{stores.root}/models", key,
                          growth_from="snapshot")
    labelled = report(models["repo_trends"], models["repo_classification"], on="repo_id").select(
        *TREND_COLUMNS, "de_score", "ai_score", "topic_reclassified")
    table = VersionedTable(stores.spark, f"{stores.root}/growth_report")
    return table.read(table.write(labelled, key).key)
