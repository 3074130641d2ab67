"""Applying each landed raw run to history, continuously and exactly once.

Payload files are read as a stream in landing order.  A row is late when a
row of a later run landed strictly before it; late rows are quarantined and
never applied, as are payloads that cannot be typed.

Accepted rows wait, stored by run, until their run is complete.  A run can
grow as long as its rows can land at the same moment as the first row of a
later run, so it is complete once any row has landed after that moment.
Complete runs are applied as a whole, in run order, with the history merge.
Runs that can still grow are merged on top into a provisional version, which
is written anew while they grow and never continued.

Every write of a micro-batch is keyed by its batch id, and every history
version by its run time, so a micro-batch replayed after a failure
rewrites nothing, and a run already applied is never applied again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startrail.operators.history import merge_open
from startrail.operators.hits import mark_late, run_arrivals
from startrail.plans.ingest import RUN_FORMAT, IngestStores, ensure_history, merge_run, run_batch
from startrail.schemas import HISTORY, PARSED_HITS, RAW_PAYLOADS
from startrail.sources.raw import REJECTED_COLUMNS, accepted, parse_raw, rejected
from startrail.sources.store import VersionedTable, format_key

ARRIVALS = T.StructType([
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("first_landed", T.TimestampNTZType()),
    T.StructField("last_landed", T.TimestampNTZType()),
])

#: Parsed rows of one micro-batch, stored by run.
LOG = T.StructType([*RAW_PAYLOADS.fields, *[f for f in PARSED_HITS.fields if f.name not in RAW_PAYLOADS.fieldNames()],
                    T.StructField("reason", T.StringType()), T.StructField("is_late", T.BooleanType()),
                    T.StructField("run", T.StringType())])


@dataclass
class StreamState:
    spark: SparkSession
    root: str

    @property
    def ingest(self) -> IngestStores:
        return IngestStores(self.spark, self.root)

    @property
    def arrivals(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/arrivals", ARRIVALS)

    @property
    def log(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/log", LOG)

    @property
    def provisional(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/provisional", HISTORY)

    @property
    def late(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/late")


def _arrivals_before(state: StreamState, key: str) -> DataFrame:
    prev = state.arrivals.latest_before(key)
    if prev is None:
        return state.spark.createDataFrame([], ARRIVALS)
    return state.arrivals.read(prev.key)


def process_batch(state: StreamState, batch: DataFrame, batch_id: int) -> None:
    """Quarantine, store and apply one micro-batch of raw payload rows."""
    key = format_key(batch_id)
    rows = batch.select(*RAW_PAYLOADS.fieldNames())
    # First and last landing of every run, including this batch: one row per run.
    seen = (_arrivals_before(state, key)
            .unionByName(rows.groupBy("loaded_at").agg(F.min("landed_at").alias("first_landed"),
                                                       F.max("landed_at").alias("last_landed")))
            .groupBy("loaded_at").agg(F.min("first_landed").alias("first_landed"),
                                      F.max("last_landed").alias("last_landed")))
    state.arrivals.write(seen, key)
    arrivals = run_arrivals(state.arrivals.read(key).withColumnRenamed("first_landed", "landed_at"))
    # One micro-batch feeds several tables: it is parsed once and stored by run.
    parsed = parse_raw(mark_late(rows, arrivals)).withColumn("run", F.date_format("loaded_at", RUN_FORMAT))
    state.log.write(parsed.select(*LOG.fieldNames()).hint("rebalance", F.col("run")), key, partition_by=["run"])
    stored = state.log.read(key)
    state.late.write(stored.where("is_late").select(*RAW_PAYLOADS.fieldNames()), key)
    state.ingest.quarantine.write(rejected(stored.where("not is_late")), key)
    apply_complete_runs(state)


def waiting_runs(state: StreamState) -> tuple[list, list]:
    """Runs seen but not yet in the history, in run order: complete ones, and
    ones that can still grow.  There is one row per run to look at."""
    if not state.arrivals.exists():
        return [], []
    seen = state.arrivals.read()
    frontier = seen.agg(F.max("last_landed")).first()[0]
    runs = run_arrivals(seen.withColumnRenamed("first_landed", "landed_at")).collect()
    latest = state.ingest.history.latest_key()
    waiting = sorted((r for r in runs if latest is None or format_key(r.loaded_at) > latest), key=lambda r: r.loaded_at)
    complete = [r.loaded_at for r in waiting if r.later_first is not None and r.later_first < frontier]
    return complete, [r.loaded_at for r in waiting[len(complete):]]


def stored_batch(state: StreamState, run_ts) -> DataFrame:
    """The staging rows of one run; only what is stored of this run is read."""
    rows = state.log.read_partition("run", format_key(run_ts))
    return run_batch(accepted(rows.where("not is_late")))


def apply_complete_runs(state: StreamState) -> list:
    """Apply every complete run not yet in history, in run order."""
    return [t for t in waiting_runs(state)[0] if merge_run(state.ingest, stored_batch(state, t), t)]


def stream_history(spark: SparkSession, feed_path: str, root: str, checkpoint: str,
                   max_files_per_trigger: int = 4) -> DataFrame:
    """Apply every raw payload file available under ``feed_path`` to the
    history below ``root`` and return the history, runs that can still grow
    included.

    Runs with ``availableNow``: processes what has arrived, then stops;
    start it again with the same ``checkpoint`` to continue.
    """
    state = StreamState(spark, root)
    ensure_history(state.ingest, None)
    stream = (spark.readStream.schema(RAW_PAYLOADS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(feed_path))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(state, df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_history(state)


def current_history(state: StreamState) -> DataFrame:
    """The stored history with the runs that can still grow merged on top.

    The rows these runs close and all open rows are written as a provisional
    version, named after the history and the micro-batch it was made from.
    """
    closed, open_rows = state.ingest.history.read_parts()
    growing = waiting_runs(state)[1]
    if not growing:
        return closed.unionByName(open_rows)
    closed_now = None
    for run_ts in growing:
        newly_closed, open_rows = merge_open(open_rows, stored_batch(state, run_ts), run_ts)
        closed_now = newly_closed if closed_now is None else closed_now.unionByName(newly_closed)
    key = f"{state.ingest.history.latest_key()}.{state.arrivals.latest().key}"
    state.provisional.write(closed_now.unionByName(open_rows), key)
    return closed.unionByName(state.provisional.read(key))


def quarantined(state: StreamState) -> DataFrame | None:
    """Refused payloads of every batch, with their reason."""
    rej = state.ingest.quarantine.read_all()
    return None if rej is None else rej.select(*REJECTED_COLUMNS)
