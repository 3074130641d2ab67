"""Change fingerprints.

A fingerprint is the lower-case hex MD5 of the tracked values joined with
``|``, each written as ``<code points>:<value>`` or ``~`` for NULL.  Writing
the length makes the encoding unambiguous: plain concatenation that skips
NULLs would give the same hash when a text moves from one column to another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from startrail.schemas import TRACKED_COLUMNS


def _field(col: Column) -> Column:
    text = col.cast("string")
    return F.when(col.isNull(), F.lit("~")).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text)
    )


def _field_sql(name: str) -> str:
    col = "`" + name.replace("`", "``") + "`"
    text = f"CAST({col} AS STRING)"
    return (f"CASE WHEN {col} IS NULL THEN '~' "
            f"ELSE concat(CAST(char_length({text}) AS STRING), ':', {text}) END")


def fingerprint(columns: Sequence[str | Column] = TRACKED_COLUMNS) -> Column:
    """MD5 fingerprint of the given columns, in order."""
    if all(isinstance(c, str) for c in columns):
        # The same expression, built in one call rather than one per node.
        return F.expr(f"md5(concat_ws('|', {', '.join(_field_sql(c) for c in columns)}))")
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.md5(F.concat_ws("|", *[_field(c) for c in cols]))


def with_fingerprint(df: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS,
                     name: str = "fingerprint") -> DataFrame:
    """Add (or replace) the fingerprint column computed from ``columns``."""
    return df.withColumn(name, fingerprint(columns))
