"""Momentum: which repositories gain stars, since when, and what they are about.

Every collected row that carries stars is a reading of one repository at one
time.  Readings come from all sources at once, so a rise can begin in the
imported history and go on in yesterday's run.  Weeks run from Monday to
Sunday, in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from startrail.functions.growth import growth_pct, star_growth
from startrail.functions.keywords import KEYWORD_RULES, KeywordRule, keywords_found, search_text
from startrail.operators.classify import label_repos
from startrail.operators.ranking import rank_rows

#: Columns of a reading that labels are made from.
LABEL_TEXTS = ["name", "description", "language"]


def star_readings(history: DataFrame, *sightings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(repo_id, read_at, stars)`` of every row with stars: history rows at
    their start, other tables at their run; ``keep`` names further columns."""
    out = history.select("repo_id", F.col("start_date").alias("read_at"), "stars", *keep)
    for rows in sightings:
        out = out.unionByName(rows.select("repo_id", F.col("loaded_at").alias("read_at"), "stars", *keep))
    return out.where(F.col("stars").isNotNull())


def week_start(time: Column) -> Column:
    """The Monday of a time's week."""
    return F.date_trunc("week", time).cast("date")


def momentum_start(readings: DataFrame) -> DataFrame:
    """Repositories whose current rise has gained stars, and when it began.

    A rise runs from a repository's last fall (a reading below the one before
    it), or its first reading, to its last reading.  ``started_at`` and
    ``last_gain_at`` are the first and last readings in it that are above the
    one before.  Of several readings at one time the largest counts.

    Repeated readings are merged before the shuffle, so a repository sends at
    most one row per run and task, however often it was found.
    """
    per_time = readings.groupBy("repo_id", "read_at").agg(F.max("stars").alias("stars"))
    per_repo = Window.partitionBy("repo_id")
    before = F.lag("stars").over(per_repo.orderBy("read_at"))
    steps = per_time.withColumn("_before", before).withColumn(
        "_fell_at", F.max(F.when(F.col("stars") < F.col("_before"), F.col("read_at"))).over(per_repo))
    rise = steps.where(F.col("_fell_at").isNull() | (F.col("read_at") >= F.col("_fell_at")))
    gained_at = F.when(F.col("stars") > F.col("_before"), F.col("read_at"))
    ends = rise.groupBy("repo_id").agg(
        F.min(gained_at).alias("started_at"), F.max(gained_at).alias("last_gain_at"),
        F.min_by("stars", "read_at").alias("base_stars"), F.max_by("stars", "read_at").alias("current_stars"))
    return ends.where(F.col("current_stars") > F.col("base_stars")).withColumn(
        "gained", F.col("current_stars") - F.col("base_stars"))


def last_of_week(rows: DataFrame, time: str, *values: str) -> DataFrame:
    """Each repository's last row of every week; of rows at one time the one
    with the greatest ``values`` counts.  One partial aggregation and one shuffle."""
    last = F.max(F.struct(time, *values)).alias("_last")
    return rows.groupBy("repo_id", week_start(F.col(time)).alias("week_start")).agg(last).select(
        "repo_id", "week_start", "_last.*")


def weekly_growth(readings: DataFrame) -> DataFrame:
    """Every repository's star growth in each week that has a reading of it,
    against its last reading before that week, however old.

    ``growth_rank`` orders a week by growth, unknown growth last, then by
    repository; it is numbered across tasks, as a week may hold most rows.
    """
    earlier = F.lag("stars").over(Window.partitionBy("repo_id").orderBy("week_start"))
    weeks = last_of_week(readings, "read_at", "stars").withColumn("prev_stars", earlier)
    grown = weeks.select("week_start", "repo_id", "stars", "prev_stars",
                         star_growth(F.col("stars"), F.col("prev_stars")).alias("star_growth"),
                         growth_pct(F.col("stars"), F.col("prev_stars")).alias("growth_pct"))
    order = [F.col("star_growth").desc_nulls_last(), F.col("repo_id").asc()]
    return rank_rows(grown, order, ["week_start"], "growth_rank").select(*grown.columns, "growth_rank")


def category_momentum(readings: DataFrame) -> DataFrame:
    """Repositories, stars and growth of each label at the end of every week.

    ``readings`` keep ``LABEL_TEXTS``.  A repository counts with its last
    reading so far, also in weeks that have none of it.  So each reading is
    turned into what it changes (it takes its repository's old stars from the
    old label and adds the new ones), and totals are running sums over weeks:
    no repository is repeated for the weeks in between.
    """
    labelled = label_repos(readings, keep=["repo_id", "read_at", "stars", *LABEL_TEXTS])
    # Of equal readings the label first in this order counts, so it gets the greatest number.
    labels = ["OTHER", "DE", "AI"]
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("topic_reclassified")).alias("label")
    last = last_of_week(labelled.select("repo_id", "read_at", "stars", place), "read_at", "stars", "label")
    per_repo = Window.partitionBy("repo_id").orderBy("week_start")
    steps = last.select("week_start", "label", "stars", F.lag("label").over(per_repo).alias("old_label"),
                        F.lag("stars").over(per_repo).alias("old_stars"))
    gain = F.col("stars") - F.col("old_stars")
    arrives = F.struct("label", F.lit(1).alias("repos"), F.col("stars").alias("total_stars"),
                       F.coalesce(gain, F.lit(0)).alias("star_growth"),
                       F.coalesce((gain > 0).cast("long"), F.lit(0)).alias("rising_repos"))
    leaves = F.struct(F.col("old_label").alias("label"), F.lit(-1).alias("repos"),
                      (-F.col("old_stars")).alias("total_stars"), F.lit(0).cast("long").alias("star_growth"),
                      F.lit(0).cast("long").alias("rising_repos"))
    changes = steps.select("week_start", F.explode(F.array(arrives, leaves)).alias("_c")).select(
        "week_start", "_c.*").where(F.col("label").isNotNull())
    sums = ["repos", "total_stars", "star_growth", "rising_repos"]
    weekly = changes.groupBy("week_start").pivot("label", [1, 2, 3]).agg(*[F.sum(c).alias(c) for c in sums])
    by_label = weekly.select("week_start", F.explode(F.array(*[
        F.struct(F.lit(name).alias("topic_reclassified"),
                 *[F.coalesce(F.col(f"{n}_{c}"), F.lit(0)).alias(c) for c in sums])
        for n, name in enumerate(labels, 1)])).alias("_w")).select("week_start", "_w.*")
    so_far = Window.partitionBy("topic_reclassified").orderBy("week_start")
    return by_label.select(
        "week_start", "topic_reclassified", F.sum("repos").over(so_far).alias("repos"),
        F.sum("total_stars").over(so_far).alias("total_stars"), "star_growth", "rising_repos",
    ).where(F.col("repos") > 0)


def keyword_trends(sightings: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES) -> DataFrame:
    """Per week and keyword: the repositories whose text holds it, and how many
    of them are rising, that is, have more stars than when last seen before the week.

    ``sightings`` hold one row per repository and run.  A repository counts
    with its last sighting of the week; unknown stars are not rising.
    """
    last = last_of_week(sightings, "loaded_at", "stars", "name", "description")
    earlier = F.lag("stars").over(Window.partitionBy("repo_id").orderBy("week_start"))
    texts = last.select("week_start", "name", (F.col("stars") > earlier).alias("_rising"),
                        search_text(F.col("name"), F.col("description")).alias("_text"))
    found = texts.select("week_start", "_rising",
                         F.explode(keywords_found(F.col("_text"), F.col("name"), rules)).alias("keyword"))
    counts = found.groupBy("week_start", "keyword").agg(
        F.count(F.lit(1)).alias("repos"), F.count(F.when(F.col("_rising"), 1)).alias("rising_repos"))
    # One row per keyword and week, so a week's window is as small as the list of keywords.
    order = Window.partitionBy("week_start").orderBy(F.col("rising_repos").desc(), "keyword")
    return counts.withColumn("keyword_rank", F.row_number().over(order))


def label_changes(sightings: DataFrame) -> DataFrame:
    """Every sighting whose keyword label differs from that of the same
    repository's sighting before it, with both labels.

    ``sightings`` hold one row per repository and run.  Runs without the
    repository are passed over; its first sighting changes nothing.
    """
    labelled = label_repos(sightings, keep=["repo_id", "loaded_at", *LABEL_TEXTS]).select(
        "repo_id", "loaded_at", "name", F.col("topic_reclassified").alias("new_label"))
    before = F.lag("new_label").over(Window.partitionBy("repo_id").orderBy("loaded_at"))
    return labelled.withColumn("old_label", before).where(F.col("old_label") != F.col("new_label")).select(
        "repo_id", F.col("loaded_at").alias("changed_at"), "name", "old_label", "new_label")
