"""Reading warehouse tables over JDBC in parallel key ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str] | None = None) -> tuple:
    """(min, max) of ``key`` in ``table``, computed by the database."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, probe, properties=dict(properties or {})).first()
    return row[0], row[1]


def read_jdbc(spark: SparkSession, url: str, table: str, key: str = "repo_id",
              bounds: tuple | None = None, partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` (a name or a parenthesised query with an alias) as
    ``partitions`` parallel range scans on the integer column ``key``.

    ``bounds`` only shapes the ranges: rows outside them are still read, by
    the first and last partitions.  Without ``bounds`` the database is asked
    for the key's minimum and maximum first.
    """
    props = dict(properties or {})
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, key, props)
    if lo is None or hi is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
