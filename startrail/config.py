"""Session settings and storage locations.

Jobs that persist tables write below a warehouse root taken from the session,
never from a machine-local temporary folder: ``startrail.warehouse.dir`` when
set, else a ``startrail`` folder inside the cluster's shared
``spark.checkpoint.dir``, else inside ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "startrail.warehouse.dir"

# Settings the jobs are designed for.  Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes; its skew handling
# splits the partitions of hot join keys such as widely shared repository names.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep their tables."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/startrail"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/startrail"


def source_workspace(spark: SparkSession, source_dir: str, job: str) -> str:
    """A job's folder for one source dataset.

    Different source datasets get different folders, so the stored state of
    one collection never mixes with another's; the same dataset always maps
    to the same folder, so reruns find what earlier runs wrote.
    """
    norm = os.path.normpath(source_dir.rstrip("/"))
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "root"
    return f"{warehouse_root(spark)}/{base}-{tag}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; when the session names none,
    one is set inside the warehouse root (never a machine-local folder)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or warehouse_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
