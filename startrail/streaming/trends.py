"""Keeping the star-growth report current while search hits stream in.

Growth needs only a repository's last two versions, so that is all the state
there is: at most two rows for each repository, with the time of its latest hit.
A micro-batch whose hits are newer continues from these rows, however long the
repository's past.  Only repositories with a hit that arrived late, which may
change any earlier version, are built again from the log of all hits.

State and log are stored in buckets of repositories.  A micro-batch reads and
writes the buckets of its own repositories; the others stay as they are.
Writes are keyed by batch id, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startrail.operators.hits import dedupe_hits
from startrail.operators.history import change_points
from startrail.operators.trends import trends_from_observations
from startrail.schemas import SEARCH_HITS, TS
from startrail.sources.store import VersionedTable, format_key

#: Buckets of repositories; each is written by one task, so take one for every few million repositories.
BUCKETS = 16

HIT_COLUMNS = SEARCH_HITS.fieldNames()
LATEST_HIT = T.StructType([T.StructField("loaded_at", TS), T.StructField("query_id", T.IntegerType())])
STATE = T.StructType([*SEARCH_HITS.fields, T.StructField("latest", LATEST_HIT)])


class TrendState:
    """The log of hits and the last two versions of every repository, below ``root``.

    ``buckets`` must stay the same for as long as the state is used.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.log = VersionedTable(spark, f"{root}/hits", SEARCH_HITS)
        self.versions = VersionedTable(spark, f"{root}/versions", STATE)
        self.buckets = buckets

    def bucket(self, repo_id: str = "repo_id"):
        """The bucket of a repository: the task that ``gather`` sends it to."""
        return F.pmod(F.hash(repo_id), F.lit(self.buckets))

    def gather(self, rows: DataFrame) -> DataFrame:
        """One task for each bucket, which later steps by repository and the write keep."""
        return rows.repartition(self.buckets, "repo_id")

    def write(self, table: VersionedTable, rows: DataFrame, key: str) -> None:
        table.write(rows.withColumn("bucket", self.bucket()), key, ["bucket"])

    def report(self) -> DataFrame:
        """The growth of every repository seen so far."""
        return trends_from_observations(self.versions.read_newest("bucket", range(self.buckets)))


def last_two_versions(hits: DataFrame) -> DataFrame:
    """The hits that opened each repository's last two versions, with its latest hit."""
    per_repo = Window.partitionBy("repo_id")
    own = F.struct("loaded_at", "query_id")
    starts = change_points(hits.withColumn("latest", F.max(F.coalesce("latest", own)).over(per_repo)))
    newest_first = F.row_number().over(per_repo.orderBy(F.col("loaded_at").desc()))
    return starts.withColumn("_n", newest_first).where("_n <= 2").select(*STATE.fieldNames())


def process_batch(state: TrendState, batch: DataFrame, batch_id: int) -> None:
    """Log the hits of a micro-batch and bring the versions of their repositories up to date."""
    key = format_key(batch_id)
    if state.versions.find(key):
        return
    # Only each micro-batch's winner per repository and run is logged: the
    # lowest query id overall is the lowest among the batches' winners.
    state.write(state.log, dedupe_hits(state.gather(batch.select(*HIT_COLUMNS))), key)
    known = state.versions.read_newest("bucket", state.log.partitions("bucket", key), before=key)

    # New hits, which have no latest hit yet, meet the known versions of their repositories.
    per_repo = Window.partitionBy("repo_id")
    is_new, latest = F.col("latest").isNull(), F.col("_latest")
    rows = state.gather(known.unionByName(state.log.read(key).select(*HIT_COLUMNS), allowMissingColumns=True))
    rows = rows.withColumn("_latest", F.max("latest").over(per_repo))
    # A hit of the latest run that loses to the one known changes nothing.
    loses = is_new & (F.col("loaded_at") == latest["loaded_at"]) & (F.col("query_id") > latest["query_id"])
    rows = rows.where(~F.coalesce(loses, F.lit(False)))
    is_late = F.coalesce(is_new & (F.col("loaded_at") <= latest["loaded_at"]), F.lit(False))
    rows = rows.withColumn("_late", F.max(is_late).over(per_repo))
    late_buckets = [r[0] for r in rows.where("_late").select(state.bucket()).distinct().collect()]  # at most all buckets

    hits = rows.where("not _late").select(*STATE.fieldNames())
    if late_buckets:
        late = rows.where("_late").select(F.col("repo_id").alias("_repo")).distinct()
        # Merged, since late repositories can be too many to send to every task in each micro-batch.
        logged = state.log.read_partitions("bucket", late_buckets, upto=key).join(
            late.hint("merge"), F.col("repo_id").eqNullSafe(F.col("_repo")), "left_semi")
        hits = state.gather(hits.unionByName(dedupe_hits(logged), allowMissingColumns=True))
    # Repositories of these buckets without a new hit are carried along.
    state.write(state.versions, last_two_versions(hits), key)


def stream_trends(spark: SparkSession, feed_path: str, root: str, checkpoint: str,
                  max_files_per_trigger: int = 8, buckets: int = BUCKETS) -> DataFrame:
    """Process every search-hit file available under ``feed_path`` and
    return the current growth report."""
    state = TrendState(spark, root, buckets)
    stream = (spark.readStream.schema(SEARCH_HITS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(feed_path))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(state, df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state.report()
