"""Timestamp literals without a time zone.

Run times are ``TIMESTAMP_NTZ`` holding UTC.  A Python ``datetime`` passed
to ``lit`` becomes a zoned timestamp through the Python process's zone and
is then cast with the session's zone; building the literal from ISO text
keeps it exact whatever either zone is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, ISO text or a Column."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
