"""Small builders for test inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from startrail.schemas import HISTORY, SEARCH_HITS, STAGING

D1, D2, D3 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)


def staging_rows(spark: SparkSession, rows) -> DataFrame:
    """Rows of (repo_id, name, description, language, stars, topic, loaded_at)."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], "0" * 32, r[6]) for r in rows]
    return spark.createDataFrame(full, STAGING)


def history_rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, HISTORY)


def hits_rows(spark: SparkSession, rows) -> DataFrame:
    """Rows of (repo_id, query_id, name, description, language, stars, topic,
    loaded_at[, landed_at])."""
    full = [tuple(r) + ((r[7] + timedelta(minutes=5),) if len(r) == 8 else ()) for r in rows]
    return spark.createDataFrame(full, SEARCH_HITS)


# The three-day history: (repo_id, name per day, description per day,
# language, topic, stars per day); None stars means absent that day.
THREE_DAYS = [
    (1, ["alpha"] * 3, ["dbt models"] * 3, "Python", "DE", [100, 110, 121]),
    (2, ["beta"] * 3, ["LLM chat"] * 3, "Python", "AI", [160, 183, 183]),
    (3, ["gamma"] * 3, [None] * 3, None, "OTHER", [None, None, 50]),
    (4, ["zero"] * 3, ["small tool"] * 3, "Go", "OTHER", [0, 0, 5]),
    (5, ["fall"] * 3, ["ETL jobs"] * 3, "Go", "OTHER", [800, 800, 799]),
    (6, ["edit"] * 3, [None, None, "RAG kit"], "Rust", "AI", [10, 20, 20]),
    (7, ["gone"] * 3, ["Airflow DAGs"] * 3, "Python", "DE", [1000, 1030, None]),
    (8, ["old-name", "old-name", "new-name"], ["dbt macros"] * 3, "SQL", "DE", [40, 40, 40]),
    (9, ["alpha"] * 3, ["GPT bot"] * 3, "Python", "AI", [7, 7, 14]),
    (10, ["flip"] * 3, ["small tool"] * 3, "Go", "OTHER", [5, 6, 5]),
]


def day_batch(spark: SparkSession, day: int) -> DataFrame:
    """Staging batch of day 0, 1 or 2 of the three-day history."""
    ts = [D1, D2, D3][day]
    rows = [(rid, names[day], descs[day], lang, stars[day], topic, ts)
            for rid, names, descs, lang, topic, stars in THREE_DAYS if stars[day] is not None]
    return staging_rows(spark, rows)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY)
