"""Versioned Parquet tables that are never overwritten in place.

Each write creates a new directory ``version-<key>-<attempt>`` and is
committed when Spark's job commit leaves ``_SUCCESS`` in it.  Readers take
the committed directory with the greatest key.  Nothing is ever deleted or
overwritten, so a job that dies mid-write leaves the previous version
readable, and a rerun that finds its key already committed does nothing.

``HistoryTable`` stores a Type 2 history in two parts: rows that are closed
(``is_current`` false) are append-only, each version holding only the rows
it closed; the open rows are stored in full per version.  A merge therefore
reads and rewrites only the open rows, however long the closed history grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "version-"

#: Partitions to which a task writes at once; each open file buffers up to one row group.
OPEN_PARTITIONS = 4


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this, partitioned writes put rows into their files as they come.

    Otherwise each task first sorts its rows by partition, for which it holds
    all of them in memory.  Where a task has rows of more than
    ``OPEN_PARTITIONS`` partitions, it sorts only what is left from there on.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it is missing)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def committed_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-directories of ``path`` starting with ``prefix`` that
    hold a ``_SUCCESS`` marker, found with one listing."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{path.rstrip('/')}/{prefix}*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(s.getPath().getParent().getName() for s in found)


@dataclass(frozen=True)
class Version:
    key: str
    attempt: str

    @property
    def dirname(self) -> str:
        return f"{_PREFIX}{self.key}-{self.attempt}"

    @property
    def is_base(self) -> bool:
        """Whether a history version holds the whole history by itself."""
        return self.attempt.startswith("base")


def _parse(name: str) -> Version | None:
    if not name.startswith(_PREFIX):
        return None
    key, _, attempt = name[len(_PREFIX):].rpartition("-")
    return Version(key, attempt) if key else None


def format_key(value) -> str:
    """A version key that sorts like the value: timestamps as compact ISO
    text, integers zero-padded."""
    if hasattr(value, "strftime"):
        return value.strftime("%Y%m%dT%H%M%S%f")
    if isinstance(value, int):
        return f"{value:015d}"
    return str(value)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    writer = df.write.mode("errorifexists").options(**options or {})
    if partition_by:
        with unsorted_partitions(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)


class VersionedTable:
    """A table whose every write is a new immutable version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[Version]:
        """Committed versions, by key; one attempt per key."""
        chosen: dict[str, Version] = {}
        for name in committed_dirs(self.spark, self.path, _PREFIX):
            v = _parse(name)
            if v and v.key not in chosen:
                chosen[v.key] = v
        return [chosen[k] for k in sorted(chosen)]

    def latest(self) -> Version | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def find(self, key: str) -> Version | None:
        return next((v for v in self.versions() if v.key == key), None)

    def write(self, df: DataFrame, key: str, partition_by: list[str] | None = None,
              options: dict[str, str] | None = None) -> Version:
        """Commit ``df`` as version ``key``, written with these Parquet ``options``;
        a key already committed is kept as is."""
        existing = self.find(key)
        if existing:
            return existing
        version = Version(key, uuid.uuid4().hex[:12])
        _write(df, f"{self.path}/{version.dirname}", partition_by, options)
        return version

    def read(self, key: str | None = None) -> DataFrame:
        version = self.find(key) if key is not None else self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path}"
                                    + (f" with key {key}" if key else ""))
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.path}/{version.dirname}")

    def path_of(self, key: str) -> str:
        """Where the committed version ``key`` lies."""
        version = self.find(key)
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path} with key {key}")
        return f"{self.path}/{version.dirname}"

    def read_keys(self, keys: list[str]) -> DataFrame:
        """Several committed versions as one table."""
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{v.dirname}" for v in self.versions() if v.key in set(keys)])

    def read_partition(self, column: str, value: str) -> DataFrame:
        """The rows of one partition in all committed versions; no file of
        another partition is opened."""
        fs, _ = _hadoop_fs(self.spark, self.path)
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{_PREFIX}*/{column}={value}")
        holding = {s.getPath().getParent().getName() for s in fs.globStatus(pattern) or []}
        paths = [f"{self.path}/{v.dirname}/{column}={value}" for v in self.versions() if v.dirname in holding]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).withColumn(column, F.lit(value))

    def partitions(self, column: str, key: str) -> list[str]:
        """The values of partition ``column`` in the committed version ``key``."""
        prefix = f"{column}="
        return [name.removeprefix(prefix) for name in list_dirs(self.spark, self.path_of(key))
                if name.startswith(prefix)]

    def read_partitions(self, column: str, values: Iterable, upto: str) -> DataFrame:
        """The rows of some partitions in all committed versions up to a key,
        for logs.  At least one version must have one of them."""
        versions = ",".join(v.dirname for v in self.versions() if v.key <= upto)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{{{versions}}}/{column}={{{','.join(map(str, values))}}}")

    def read_newest(self, column: str, values: Iterable, before: str | None = None) -> DataFrame:
        """Some partitions, each from the newest committed version that has it
        (below the key ``before``), for tables whose versions replace partitions."""
        paths, wanted = [], {f"{column}={v}" for v in values}
        for version in reversed(self.versions()):
            if not wanted:
                break
            if before is None or version.key < before:
                found = wanted.intersection(list_dirs(self.spark, f"{self.path}/{version.dirname}"))
                paths += [f"{self.path}/{version.dirname}/{name}" for name in sorted(found)]
                wanted -= found
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def exists(self) -> bool:
        return self.latest() is not None

    def latest_before(self, key: str) -> Version | None:
        """The committed version with the greatest key below ``key``."""
        earlier = [v for v in self.versions() if v.key < key]
        return earlier[-1] if earlier else None

    def read_all(self, upto: str | None = None) -> DataFrame | None:
        """All committed versions as one table, for tables used as an
        append-only log (one version per appended batch); None when empty."""
        versions = [v for v in self.versions() if upto is None or v.key <= upto]
        if not versions:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{v.dirname}" for v in versions])


class HistoryTable:
    """A Type 2 history kept as append-only closed rows plus open-row versions.

    Each version is one committed directory with two parts, ``part=closed``
    (the rows this version closed) and ``part=open`` (all open rows), written
    by one job, so a version appears whole or not at all.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.table = VersionedTable(spark, self.path)

    def versions(self) -> list[Version]:
        return self.table.versions()

    def latest_key(self) -> str | None:
        v = self.table.latest()
        return v.key if v else None

    def exists(self) -> bool:
        return self.table.exists()

    def write_parts(self, parts: DataFrame, key: str, base: bool = False) -> Version:
        """Commit a version from history rows tagged ``part`` = 'closed' (rows
        this version closed, or every closed row of a ``base`` version) or
        'open' (every open row).  A ``base`` version holds the whole history:
        readers ignore the versions before it.  A committed key is kept."""
        existing = self.table.find(key)
        if existing:
            return existing
        version = Version(key, ("base" if base else "") + uuid.uuid4().hex[:12])
        _write(parts.select(*self.schema.fieldNames(), "part"),
               f"{self.path}/{version.dirname}", partition_by=["part"])
        return version

    def write(self, newly_closed: DataFrame, open_rows: DataFrame, key: str,
              base: bool = False) -> Version:
        """Commit a version from the rows it closed and all open rows."""
        parts = (newly_closed.select(*self.schema.fieldNames()).withColumn("part", F.lit("closed"))
                 .unionByName(open_rows.select(*self.schema.fieldNames())
                              .withColumn("part", F.lit("open"))))
        return self.write_parts(parts, key, base)

    def write_full(self, history: DataFrame, key: str) -> Version:
        """Commit a whole history as one base version (an import or a rebuild)."""
        current = F.coalesce(F.col("is_current"), F.lit(False))
        parts = history.withColumn("part", F.when(current, "open").otherwise("closed"))
        return self.write_parts(parts, key, base=True)

    def compact(self, key: str) -> Version:
        """Fold every version up to the latest into one base version ``key``.

        Readers then list one directory instead of one per applied run; the
        rows are unchanged.  ``key`` must sort after the latest key, and a
        committed key is kept as is.
        """
        latest = self.latest_key()
        if latest is not None and key < latest:
            raise ValueError(f"compaction key {key} sorts before the latest version {latest}")
        if latest == key:
            return self.table.find(key)
        return self.write_full(self.read(), key)

    def _part(self, version: Version, part: str) -> str | None:
        path = f"{self.path}/{version.dirname}/part={part}"
        return path if path_exists(self.spark, path) else None

    def read_parts(self, key: str | None = None) -> tuple[DataFrame, DataFrame]:
        """(closed rows, open rows) as of version ``key`` (default: latest)."""
        versions = self.versions()
        if key is not None:
            versions = [v for v in versions if v.key <= key]
        if not versions:
            raise FileNotFoundError(f"no committed version of {self.path}")
        target = versions[-1]
        bases = [i for i, v in enumerate(versions) if v.is_base]
        versions = versions[bases[-1]:] if bases else versions
        reader = self.spark.read.schema(self.schema)
        empty = self.spark.createDataFrame([], self.schema)
        closed_paths = [p for p in (self._part(v, "closed") for v in versions) if p]
        closed = reader.parquet(*closed_paths) if closed_paths else empty
        open_path = self._part(target, "open")
        open_rows = reader.parquet(open_path) if open_path else empty
        return closed, open_rows

    def read(self, key: str | None = None) -> DataFrame:
        closed, open_rows = self.read_parts(key)
        return closed.unionByName(open_rows)


def full_refresh(df: DataFrame, path: str, key: str, schema: StructType | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` as version ``key`` and
    return the stored rows.  Rerunning with the same key keeps what was
    committed first, so a retried refresh is harmless."""
    table = VersionedTable(df.sparkSession, path, schema)
    return table.read(table.write(df, key).key)


def write_history(history: DataFrame, path: str, key: str, schema: StructType) -> DataFrame:
    """Persist a whole Type 2 history as a base version of the history table
    at ``path`` and return the stored rows."""
    table = HistoryTable(history.sparkSession, path, schema)
    table.write_full(history, key)
    return table.read(key)
