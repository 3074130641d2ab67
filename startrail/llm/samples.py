"""Bounded samples of labelled rows that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stable_sample(rows: DataFrame, label: str, at_most: int) -> DataFrame:
    """At most ``at_most`` rows of each non-null ``label``, those whose doc_id hashes lowest.

    Rows whose hash is far above that share are left out before any shuffle, so
    a label with most of the rows sends little more to its task than it keeps.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_of_label"))
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    near = rows.join(F.broadcast(counts), label).where(place * F.col("_of_label") <= 2 * at_most + 100)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return near.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= at_most).select(*rows.columns)
