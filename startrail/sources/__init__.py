"""Scans, sinks and stores: declared-schema reads, versioned tables, the raw layer, JDBC."""

from startrail.sources.jdbc import read_jdbc
from startrail.sources.raw import (
    accepted,
    land_raw,
    landed_paths,
    parse_raw,
    read_landed,
    rejected,
)
from startrail.sources.store import HistoryTable, VersionedTable, full_refresh, write_history
from startrail.sources.tables import SchemaMismatch, publish_views, read_source, read_table

__all__ = [
    "HistoryTable",
    "SchemaMismatch",
    "VersionedTable",
    "accepted",
    "full_refresh",
    "land_raw",
    "landed_paths",
    "parse_raw",
    "publish_views",
    "read_jdbc",
    "read_landed",
    "read_source",
    "read_table",
    "rejected",
    "write_history",
]
