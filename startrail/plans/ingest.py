"""The daily collection pipeline: land, parse, quarantine, deduplicate,
fingerprint, refresh staging and merge into history.

State lives in an ``IngestStores`` folder: the landed raw store, the parsed
payloads and the refused ones of each pass, one staged batch per run, and the
history table.  Every step commits by leaving a complete new version, and the
names of these versions say what they hold, so a pipeline stopped anywhere
goes on with what is missing.

A staged batch is named ``<run>.<number>.<tag>``.  Numbers count staged batches
in the order they were staged, and the tag stands for the run's payloads.  If a
run later has other payloads, it is staged again.  A history version
``<run>.<number>`` holds every batch up to that number, and no later run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startrail.functions.fingerprint import fingerprint
from startrail.functions.timestamps import ntz
from startrail.operators.history import extend_history, merge_parts, recompute_fingerprints, replay_history
from startrail.operators.hits import first_per_key
from startrail.schemas import HISTORY, STAGING, STAGING_COLUMNS, TRACKED_COLUMNS
from startrail.sources.raw import accepted, land_raw, parse_raw, read_landed, rejected
from startrail.sources.store import HistoryTable, Version, VersionedTable, format_key

BASE_KEY = "00000000T000000000000"

#: How Spark writes a run time as ``format_key`` does.
RUN_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"

#: Ends the key of a version that holds the same rows as the one before it, in one part.
COMPACTED = ".base"


@dataclass
class IngestStores:
    """The tables one collection pipeline keeps below ``root``."""

    spark: SparkSession
    root: str

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def parsed(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/parsed")

    @property
    def quarantine(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/quarantine")

    @property
    def staging(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/staging", STAGING)

    @property
    def history(self) -> HistoryTable:
        return HistoryTable(self.spark, f"{self.root}/history", HISTORY)


def ensure_history(stores: IngestStores, imported: DataFrame | None) -> None:
    """Start the history from an imported one (fingerprints recomputed,
    repeats kept) or empty, unless it already exists."""
    if stores.history.exists():
        return
    if imported is None:
        imported = stores.spark.createDataFrame([], HISTORY)
    stores.history.write_full(recompute_fingerprints(imported), BASE_KEY)


def content_tag(df: DataFrame) -> str:
    """A short name for the rows of ``df``, whatever their order; other rows get
    another name, so stored results never outlive the input they came from."""
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]).cast("decimal(20,0)")
    rows, total = df.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{rows}-{int(total or 0) % (1 << 64):016x}"


def run_batch(accepted_hits: DataFrame) -> DataFrame:
    """One fingerprinted staging row per repository: lowest query id, then
    lowest payload id.

    A run may be stored in one large file.  Its hits are dealt out by repository
    before they are sorted, so no task holds a whole run in memory."""
    one = first_per_key(accepted_hits.repartition("repo_id"), ["repo_id"], ["query_id", "payload_id"])
    return one.withColumn("fingerprint", fingerprint(TRACKED_COLUMNS)).select(*STAGING_COLUMNS)


def now_key() -> str:
    return format_key(datetime.now(timezone.utc).replace(tzinfo=None))


def quarantine_and_accept(stores: IngestStores, raw_rows: DataFrame, key: str) -> DataFrame:
    """Parse payloads once, write the refused ones with their reason to the
    quarantine version ``key``, and return the accepted hits.

    What was parsed is stored by run, on shared storage, so a lost executor
    takes none of it along and each run is read on its own later."""
    parsed = parse_raw(raw_rows).withColumn("run", F.date_format("loaded_at", RUN_FORMAT))
    stores.parsed.write(parsed.hint("rebalance", F.col("run")), key, partition_by=["run"])
    stored = stores.spark.read.schema(parsed.schema).parquet(stores.parsed.path_of(key))
    stores.quarantine.write(rejected(stored), key)
    return accepted(stored, "run")


def merge_batch(history: HistoryTable, batch: DataFrame, run_ts) -> bool:
    """Merge a staged batch into ``history`` at ``run_ts``; False when it
    already holds that run or a later one (nothing is written)."""
    key = format_key(run_ts)
    latest = history.latest_key()
    if latest is not None and key <= latest:
        return False
    _, open_rows = history.read_parts()
    history.write_parts(merge_parts(open_rows, batch, run_ts), key)
    return True


def merge_run(stores: IngestStores, batch: DataFrame, run_ts) -> bool:
    """``merge_batch`` into the stored history."""
    return merge_batch(stores.history, batch, run_ts)


@dataclass(frozen=True, order=True)
class Batch:
    """A staged batch: its place in the order of staging, its run and its payloads' tag."""

    number: int
    run: str
    tag: str

    @property
    def key(self) -> str:
        return f"{self.run}.{self.number:06d}.{self.tag}"


def staged_batches(stores: IngestStores) -> list[Batch]:
    """All staged batches in the order they were staged."""
    parts = [v.key.split(".") for v in stores.staging.versions()]
    return sorted(Batch(int(number), run, tag) for run, number, tag in parts)


def held_by(version: Version) -> tuple[str, int]:
    """The newest run that a history version holds, and its last batch's number."""
    run, _, rest = version.key.partition(".")
    return run, int(rest.partition(".")[0] or 0)


def run_tags(raw: DataFrame) -> dict[datetime, str]:
    """For every run a short name for its payloads: the same however they are
    ordered, when they landed and how often.  One row per run reaches the driver."""
    row = F.xxhash64("payload_id", "query_id", "topic", "payload")
    runs = raw.select("loaded_at", row.alias("row")).distinct().groupBy("loaded_at").agg(
        F.sum(F.col("row").cast("decimal(20,0)")).alias("total"))
    return {r.loaded_at: f"{int(r.total) % (1 << 64):016x}" for r in runs.collect()}


def ingest_runs(stores: IngestStores, raw: DataFrame, runs: list | None = None) -> list:
    """Bring the history up to date with the payloads of ``runs`` (default: all in ``raw``).

    Runs that are new, or whose payloads differ from those staged before, are
    landed and parsed in one pass; then each is staged and merged in turn.
    ``raw`` must hold whole dates, since a landing replaces its date.  Returns
    the runs applied now, those a stopped call had left included.
    """
    applied = apply_staged(stores)
    staged = staged_batches(stores)
    known = {b.run: b.tag for b in staged}
    tags = run_tags(raw if runs is None else raw.where(F.col("loaded_at").isin([ntz(t) for t in runs])))
    pending = [t for t in sorted(tags) if known.get(format_key(t)) != tags[t]]
    if not pending:
        return applied
    dates = sorted({t.date() for t in pending})
    land_raw(raw.where(F.to_date("loaded_at").isin(dates)), stores.raw_path)
    landed = read_landed(stores.spark, stores.raw_path, dates)
    hits = quarantine_and_accept(stores, landed.where(F.col("loaded_at").isin([ntz(t) for t in pending])), now_key())
    number = staged[-1].number if staged else 0
    # Runs before the newest one come first, and are corrected together.
    newest = held_by(stores.history.versions()[-1])[0]
    for late in (True, False):
        for t in pending:
            if (format_key(t) <= newest) == late:
                number += 1
                batch = Batch(number, format_key(t), tags[t])
                stores.staging.write(run_batch(hits.where(F.col("run") == batch.run)), batch.key)
                applied += [] if late else apply_staged(stores)
        applied += apply_staged(stores)
    return applied


def apply_staged(stores: IngestStores) -> list:
    """Give every staged batch that the history lacks its place, in the order of staging."""
    run, number = held_by(stores.history.versions()[-1])
    waiting = [b for b in staged_batches(stores) if b.number > number]
    applied = [datetime.strptime(b.run, "%Y%m%dT%H%M%S%f") for b in waiting]
    while waiting:
        late = list(takewhile(lambda b: b.run <= run, waiting))
        if late:
            correct_history(stores, late[-1].number)
        else:
            batch = waiting[0]
            run = batch.run
            _, open_rows = stores.history.read_parts()
            merged = merge_parts(open_rows, stores.staging.read(batch.key), datetime.strptime(run, "%Y%m%dT%H%M%S%f"))
            stores.history.write_parts(merged, f"{run}.{batch.number:06d}")
        waiting = waiting[max(1, len(late)):]
    return applied


def correct_history(stores: IngestStores, number: int) -> None:
    """Write the history anew with late and changed runs, up to batch ``number``, in their places.

    It starts from the last version that none of them concerns and continues it
    with all batches after it in one pass, however many runs there are.
    """
    batches = [b for b in staged_batches(stores) if b.number <= number]
    newest = {b.run: b for b in batches}

    def unconcerned(version: Version) -> bool:
        run, held = held_by(version)
        return not any(b.run <= run and b.number > held for b in batches)

    start = [v for v in stores.history.versions() if unconcerned(v)][-1]
    after = [b.key for run, b in newest.items() if run > held_by(start)[0]]
    history = extend_history(stores.history.read(start.key), stores.staging.read_keys(after))
    stores.history.write_full(history, f"{max(newest)}.{number:06d}")


def apply_run(stores: IngestStores, raw: DataFrame, run_ts) -> bool:
    """Run one day's collection end to end for the run ``run_ts`` of ``raw``,
    also when later runs were merged before.  Returns False (and writes
    nothing) when the history already holds these payloads."""
    return bool(ingest_runs(stores, raw, [run_ts]))


def catch_up(stores: IngestStores, raw: DataFrame, imported: DataFrame) -> list:
    """Apply, in run order, every run of ``raw`` later than the newest start of
    the imported history that the history lacks, or holds with other payloads.
    Returns the runs applied now."""
    ensure_history(stores, imported)
    newest = imported.agg(F.max("start_date")).first()[0]
    later = raw if newest is None else raw.where(F.col("loaded_at") > ntz(newest))
    # A landing replaces its date, so the dates of these runs go along whole.
    runs = None if newest is None else [r[0] for r in later.select("loaded_at").distinct().collect()]
    return ingest_runs(stores, raw, runs)


def compact_history(stores: IngestStores) -> Version:
    """Fold the history's parts into one version with the same rows.

    Later runs merge onto it.  A late run still finds the versions before it,
    which stay.  A history that is in one part already is left as it is, and a
    compaction that stops halfway leaves the parts in use.
    """
    latest = stores.history.versions()[-1]
    return latest if latest.is_base else stores.history.compact(latest.key + COMPACTED)


def replay_raw(stores: IngestStores, raw: DataFrame, key: str) -> DataFrame:
    """Rebuild the whole history from every stored raw run (rejects
    quarantined, one row per repository and run) and write it as one version."""
    hits = quarantine_and_accept(stores, raw, key)
    # Dealt out by repository before any sort, as in ``run_batch``; the replay needs them so anyway.
    observations = first_per_key(hits.repartition("repo_id"), ["repo_id", "loaded_at"], ["query_id", "payload_id"])
    stores.history.write_full(replay_history(observations), key)
    return stores.history.read()
