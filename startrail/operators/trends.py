"""Star growth: each open version against its previous closed version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.functions.growth import growth_pct, star_growth
from startrail.functions.timestamps import ntz
from startrail.operators.history import (
    change_points,
    previous_version,
    previous_versions,
    versions,
)
from startrail.operators.ranking import rank_rows, top_n
from startrail.schemas import TREND_COLUMNS


def _growth(df: DataFrame) -> DataFrame:
    return df.select(
        "repo_id", "name", "topic", "current_stars", "prev_stars",
        star_growth(F.col("current_stars"), F.col("prev_stars")).alias("star_growth"),
        growth_pct(F.col("current_stars"), F.col("prev_stars")).alias("growth_pct"),
        "last_updated",
    )


def repo_trends(history: DataFrame, start_col: str = "start_date",
                end_col: str = "end_date") -> DataFrame:
    """One row per open version (no end), repeats kept: current stars, the
    stars of the latest closed version, growth and percent.

    Growth is version over version: a description edit alone gives 0, and a
    repository with one version has NULL growth.  ``start_col``/``end_col``
    name the validity columns: the history's by default, or the snapshot
    layer's (``dbt_valid_from``/``dbt_valid_to``).
    """
    open_rows = versions(history, is_open=True, end_col=end_col).select(
        "repo_id", "name", "topic", F.col("stars").alias("current_stars"),
        F.col(start_col).alias("last_updated"))
    prev = previous_version(history, start_col, end_col)
    return _growth(open_rows.join(prev, "repo_id", "left"))


def trends_as_of(history: DataFrame, ts) -> DataFrame:
    """The growth report as it stood at ``ts``: only rows started by then
    count, and a row open at ``ts`` may have closed since."""
    t = ntz(ts)
    seen = history.where(F.col("start_date") <= t)
    then = seen.withColumn(
        "end_date", F.when(F.col("end_date") <= t, F.col("end_date")))
    return repo_trends(then)


def trends_from_observations(observations: DataFrame) -> DataFrame:
    """Latest growth of every repository straight from its observations (one
    row per repository and run): the last version against the one before."""
    cps = change_points(observations)
    last = cps.where(F.col("_next").isNull()).select(
        "repo_id", "name", "topic", F.col("stars").alias("current_stars"),
        F.col("_prev_stars").alias("prev_stars"), F.col("loaded_at").alias("last_updated"))
    return _growth(last).select(*TREND_COLUMNS)


def growth_order() -> list:
    """Largest star growth first (NULL last), then repo_id, newest first."""
    return [F.col("star_growth").desc_nulls_last(), F.col("repo_id").asc(),
            F.col("last_updated").desc()]


def rank_by_growth(trends: DataFrame) -> DataFrame:
    """Every trend row with ``growth_rank``: largest star growth first, unknown last."""
    ranked = rank_rows(trends, growth_order(), rank_col="growth_rank")
    return ranked.select("growth_rank", "repo_id", "name", "current_stars", "prev_stars",
                         "star_growth", "growth_pct", "last_updated")


def top_starred(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` open versions with the most stars; NULL stars sort first."""
    open_rows = history.where(F.col("end_date").isNull())
    order = [F.col("stars").desc_nulls_first(), F.col("repo_id").asc(),
             F.col("start_date").desc()]
    return top_n(open_rows, order, n).select("rank", "repo_id", "name", "stars", "start_date")


def top_history(history: DataFrame, n: int = 5) -> DataFrame:
    """Every history row whose name is among the top-``n`` starred names."""
    names = top_starred(history, n).where(F.col("name").isNotNull()).select("name").distinct()
    # At most n names.
    rows = history.join(F.broadcast(names), "name", "left_semi")
    return rows.select("name", "repo_id", "stars", "start_date")


def freshness(history: DataFrame) -> DataFrame:
    """When the growth data was last updated: the latest start of an open row."""
    return history.where(F.col("end_date").isNull()).agg(
        F.max("start_date").alias("last_updated"))


def star_velocity(history: DataFrame) -> DataFrame:
    """Stars gained per day between every open version and the latest closed
    version before it: how fast a repository is moving now, not only how far.

    ``days`` is the time between the two versions' starts; the rate is NULL
    without a previous version, without stars on either side, or when the
    starts coincide.
    """
    open_rows = history.where(F.col("end_date").isNull()).select(
        "repo_id", "name", F.col("stars").alias("current_stars"),
        F.col("start_date").alias("last_updated"))
    j = open_rows.join(previous_versions(history), "repo_id", "left")
    micros = F.timestamp_diff("MICROSECOND", F.col("prev_start"), F.col("last_updated"))
    days = micros.cast("double") / F.lit(86_400_000_000.0)
    growth = star_growth(F.col("current_stars"), F.col("prev_stars"))
    return j.select(
        "repo_id", "name", "current_stars", "prev_stars", growth.alias("star_growth"),
        "prev_start", "last_updated", days.alias("days"),
        F.when(days > 0, growth / days).alias("stars_per_day"))
