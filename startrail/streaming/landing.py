"""Continuous landing of raw payloads into the date-partitioned store.

Spark's file sink commits every micro-batch in its metadata log together
with the source offsets in the checkpoint, so after a stop the query resumes
where it left off and no row is lost or written twice.  Rows arriving for a
date already landed are added to that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startrail.schemas import RAW_PAYLOADS
from startrail.sources.store import unsorted_partitions


def land_stream(spark: SparkSession, feed_path: str, store_path: str, checkpoint: str,
                max_files_per_trigger: int = 4) -> DataFrame:
    """Land every payload file available under ``feed_path`` and return the store.

    Runs with ``availableNow``: processes what has arrived, in arrival
    order, then stops; start it again (same ``checkpoint``) to pick up newer
    files.
    """
    stream = (spark.readStream.schema(RAW_PAYLOADS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(feed_path))
    landed = stream.select(*RAW_PAYLOADS.fieldNames(), F.to_date("loaded_at").alias("load_date"))
    with unsorted_partitions(spark):
        query = (landed.writeStream.format("parquet").partitionBy("load_date")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start(store_path))
        query.awaitTermination()
    return read_landed_stream(spark, store_path)


def read_landed_stream(spark: SparkSession, store_path: str) -> DataFrame:
    """The committed content of the streamed landing store."""
    return spark.read.parquet(store_path).select(*RAW_PAYLOADS.fieldNames(), "load_date")
