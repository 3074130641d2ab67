"""Exact deduplication against a stored index of text digests.

The index is a table bucketed and sorted by digest, with one row for each
text seen so far and the document that stands for it.  New documents are
reduced to digests and grouped.  A sort-merge anti-join, which does not shuffle
the index, finds the texts that it lacks, and these are appended.  What stands
for a text is then read from the index, for new and known texts alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startrail.llm.storage import Workspace, attach_groups

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z as a-z; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()).cast("binary"), 256))


class DigestIndex:
    """The digests of all texts seen so far, in ``folder`` on shared storage.

    ``name`` is the table's name in the session's catalogue.  A folder written
    earlier is opened again with the same number of buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, buckets: int):
        self.spark, self.name = spark, name
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS
            LOCATION '{folder}'""")
        self.buckets = int(buckets)

    @staticmethod
    def new(spark: SparkSession) -> DigestIndex:
        """An empty index in a new folder."""
        folder = Workspace(spark, "digest-index").root
        buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
        return DigestIndex(spark, f"{folder}/index", "digests_" + folder.rpartition("-")[2], buckets)

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, groups: DataFrame) -> None:
        """Append the groups whose digest the index lacks."""
        new = groups.select("digest", "keep_id").join(self.table(), "digest", "left_anti")
        (new.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Tell for each document which one stands for its text.

    Returns doc_id, keep_id, group_size (documents of this call with that
    text), kept and text_sha256.  A text already in ``index`` keeps the
    document noted there; of the others the largest doc_id stays and is added
    to the index.  Running a batch again changes nothing.

    Null texts equal empty ones.  Rows without doc_id are never kept unless no
    row of their text has one; then keep_id is null and all are kept.  Rows
    that repeat a kept doc_id are all kept.  An empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "exact-duplicates")
    digests = space.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                     text_digest(F.col("text")).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                           F.count(F.lit(1)).alias("group_size"))
    groups = space.save(groups, "groups")
    index.add(groups.where("keep_id is not null"))
    groups = space.save(groups.drop("keep_id").join(index.table(), "digest", "left"), "indexed")
    return attach_groups(digests, groups, ["digest"], "group_size").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
