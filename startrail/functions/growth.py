"""Star growth between two versions of a record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROWTH_PCT_TYPE = "decimal(27,2)"


def star_growth(current: Column, previous: Column) -> Column:
    """Difference of star counts; NULL when either side is NULL, may be negative."""
    return (current - previous).cast("bigint")


def growth_pct(current: Column, previous: Column) -> Column:
    """Percent change rounded half away from zero to 2 places.

    Computed in exact decimals: doubles would round 23 on 160 to 14.37
    instead of 14.38.  NULL when the previous value is 0 or NULL.
    """
    delta = (current - previous).cast("decimal(20,0)")
    base = F.when(previous != 0, previous.cast("decimal(20,0)"))
    return F.round(delta * F.lit(100) / base, 2).cast(GROWTH_PCT_TYPE)
