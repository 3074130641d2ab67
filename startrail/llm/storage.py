"""Intermediate tables on shared storage, and joins with very uneven groups."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startrail.config import warehouse_root

#: At most this many groups are broadcast as large; each holds at least one
#: row in this many, so their number has this bound whatever the table's size.
LARGE_GROUPS = 2000


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; where that is unset, the
    library's warehouse root."""
    return (spark.conf.get("spark.checkpoint.dir", None) or warehouse_root(spark)).rstrip("/")


class Workspace:
    """A new folder on shared storage for one run's intermediate tables.

    A table written here cuts lineage and outlives lost executors.  Results
    may still read it after the run, so only tables given to ``drop`` are
    removed; the rest stays until the folder is cleaned up.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read back from storage.

        Spark deletes a finished shuffle's files only after the driver's JVM has
        collected its plan, which may take half an hour, so that is asked for here.
        """
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this workspace wrote and nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join ``rows`` with ``groups``, which has one row for each value of
    the non-null ``keys`` and its number of rows in ``size``.

    A key with a large share of all rows would meet in one task.  There are
    few such keys, so their groups are broadcast; only the rows of other keys
    are shuffled by key, the settled rows being spread at random.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c not in keys]
    # Fewer groups than this bound can hold more than total / LARGE_GROUPS rows.
    large = groups.where(F.col(size) > max(1, total // LARGE_GROUPS) + 1)
    small = groups.where(F.col(size) <= max(1, total // LARGE_GROUPS) + 1)
    found = F.struct(*values)
    out = rows.join(F.broadcast(large.select(*keys, found.alias("_large"))), keys, "left")
    small = small.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                         F.lit(0).alias("_spread"), found.alias("_small"))
    spread = F.when(F.col("_large").isNull(), 0).otherwise(
        1 + F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20))).cast("int")
    out = out.withColumn("_row_spread", spread)
    match: Column = F.col("_row_spread") == F.col("_spread")
    for k in keys:
        match = match & (F.col(k) == F.col(f"_key_{k}"))
    out = out.join(small, match, "left")
    kept = [c for c in rows.columns]
    return out.select(*kept, *[F.coalesce(F.col("_large")[v], F.col("_small")[v]).alias(v)
                               for v in values])
