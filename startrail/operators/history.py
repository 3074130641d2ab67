"""Type 2 history: change detection, the merge, replay, the snapshot layer
and integrity checks.

A history row is one version of a repository with ``start_date``,
``end_date`` (start of the next version, NULL while open) and ``is_current``.
A version starts when ``stars``, ``description``, ``language`` or ``topic``
change; a rename alone starts nothing.  Every operator here is set-based:
one pass of joins and windows keyed on ``repo_id``, never a loop over rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from startrail.functions.fingerprint import fingerprint
from startrail.functions.timestamps import ntz
from startrail.schemas import HISTORY_COLUMNS, STAGING_COLUMNS, TRACKED_COLUMNS

VERSION_ATTRS = ["name", "description", "language", "stars", "topic"]


def _same(cols: Sequence[str]) -> Column:
    """Every column equals its ``_p_`` (previous) counterpart, NULL equal to NULL."""
    out = None
    for c in cols:
        t = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        out = t if out is None else out & t
    return out


def recompute_fingerprints(history: DataFrame) -> DataFrame:
    """Replace stored fingerprints with ones computed from the row's own values."""
    return history.withColumn("fingerprint", fingerprint(TRACKED_COLUMNS)).select(*HISTORY_COLUMNS)


def import_history(history: DataFrame) -> DataFrame:
    """The previous system's history with fingerprints recomputed and exact
    repeats collapsed; nothing else is repaired."""
    return recompute_fingerprints(history).distinct()


def current_repos(history: DataFrame) -> DataFrame:
    """Current history rows in the shape of staging (``start_date`` as ``loaded_at``)."""
    cur = history.where(F.col("is_current")).withColumn("loaded_at", F.col("start_date"))
    return cur.select(*STAGING_COLUMNS)


def versions(df: DataFrame, is_open: bool, end_col: str = "end_date") -> DataFrame:
    """Open versions (no end) or closed ones, by the end column, not the flag."""
    end = F.col(end_col)
    return df.where(end.isNull() if is_open else end.isNotNull())


def as_of(history: DataFrame, ts) -> DataFrame:
    """Every history row valid at ``ts``; intervals are half-open."""
    t = ntz(ts)
    valid = (F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date")))
    return history.where(valid).select("repo_id", "name", "description", "language", "stars",
                                       "topic", "start_date")


def detect_changes(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Mark each staged repository new, changed or unchanged against the
    current history rows, comparing recomputed fingerprints."""
    st = staged.select("repo_id", fingerprint(TRACKED_COLUMNS).alias("fp"))
    cur = (history.where(F.col("is_current"))
           .select("repo_id", fingerprint(TRACKED_COLUMNS).alias("hfp")).distinct())
    j = st.join(cur, "repo_id", "left")
    per_row = j.groupBy("repo_id", "fp").agg(
        F.count("hfp").alias("_n"),
        F.max((F.col("hfp") == F.col("fp")).cast("int")).alias("_same"))
    change = (F.when(F.col("_n") == 0, "new")
              .when(F.col("_same") == 1, "unchanged")
              .otherwise("changed"))
    return per_row.select("repo_id", change.alias("change"))


def merge_parts(open_rows: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Merge one batch (one row per repo_id) into the open history rows at ``run_ts``.

    Returns the rows after the merge tagged ``part``: 'closed' for the rows
    the merge closed, 'open' for every open row.  Open rows whose repository
    is in the batch with another fingerprint close at ``run_ts``; batch rows whose
    repository has no open row with their fingerprint open a version.  Only
    open rows take part: closed history never enters the merge.  Open rows
    and batch rows meet in one shuffle on ``repo_id`` and are resolved with
    per-repository window aggregates, without a join.
    """
    t = ntz(run_ts)
    o = open_rows.select(*HISTORY_COLUMNS).withColumn("_is_b", F.lit(False))
    b = batch.select(
        "repo_id", *VERSION_ATTRS, fingerprint(TRACKED_COLUMNS).alias("fingerprint"),
        t.alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"), F.lit(True).alias("_is_b"))
    per_repo = Window.partitionBy("repo_id")
    u = o.unionByName(b).withColumn(
        "_bfp", F.max(F.when(F.col("_is_b"), F.col("fingerprint"))).over(per_repo))
    u = u.withColumn("_matched", F.max(
        (~F.col("_is_b") & (F.col("fingerprint") == F.col("_bfp"))).cast("int")).over(per_repo))
    is_open = ~F.col("_is_b")
    closes = is_open & F.col("_bfp").isNotNull() & (F.col("fingerprint") != F.col("_bfp"))
    keeps = (is_open & ~closes) | (F.col("_is_b") & (F.col("_matched") == 0))
    closed_value = {"end_date": t, "is_current": F.lit(False)}

    def after(c: str) -> Column:
        if c in closed_value:
            return F.when(closes, closed_value[c]).otherwise(F.col(c)).alias(c)
        return F.col(c)

    part = F.when(closes, F.lit("closed")).otherwise(F.lit("open")).alias("part")
    return u.where(closes | keeps).select(*[after(c) for c in HISTORY_COLUMNS], part)


def merge_open(open_rows: DataFrame, batch: DataFrame, run_ts) -> tuple[DataFrame, DataFrame]:
    """``merge_parts`` split into ``(newly_closed, open_after)``."""
    merged = merge_parts(open_rows, batch, run_ts)
    return (merged.where(F.col("part") == "closed").drop("part"),
            merged.where(F.col("part") == "open").drop("part"))


def scd2_merge(history: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """The whole history after merging ``batch`` at ``run_ts``, repeats kept.

    Every fingerprint is recomputed.  Merging the same batch again, or an
    empty batch, changes nothing.
    """
    h = recompute_fingerprints(history)
    current = F.coalesce(F.col("is_current"), F.lit(False))
    closed = h.where(~current)
    newly_closed, open_after = merge_open(h.where(current), batch, run_ts)
    return closed.unionByName(newly_closed).unionByName(open_after)


def change_points(observations: DataFrame, key: str = "repo_id",
                  time_col: str = "loaded_at") -> DataFrame:
    """Observations that start a version: each key's first one and every one
    whose tracked values differ from the key's previous observation.

    Adds ``_next`` (the next change point's time) and ``_prev_stars`` (stars
    of the previous version).  ``observations`` holds one row per key and time.
    """
    w = Window.partitionBy(key).orderBy(time_col)
    prev = observations.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED_COLUMNS],
                               F.row_number().over(w).alias("_rn"))
    starts = prev.where((F.col("_rn") == 1) | ~_same(TRACKED_COLUMNS))
    starts = starts.drop(*[f"_p_{c}" for c in TRACKED_COLUMNS])
    return (starts.withColumn("_next", F.lead(time_col).over(w))
            .withColumn("_prev_stars", F.lag("stars").over(w)))


def replay_history(observations: DataFrame, key: str = "repo_id",
                   time_col: str = "loaded_at") -> DataFrame:
    """Rebuild a Type 2 history from observations (one row per key and run).

    Equal to merging the runs one by one into an empty history: a version
    starts at a key's first run and whenever a tracked value changes, and
    ends where the next one starts.
    """
    cps = change_points(observations, key, time_col)
    return cps.select(
        F.col(key).alias("repo_id"), *VERSION_ATTRS,
        fingerprint(TRACKED_COLUMNS).alias("fingerprint"),
        F.col(time_col).alias("start_date"), F.col("_next").alias("end_date"),
        F.col("_next").isNull().alias("is_current"),
    )


def extend_history(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Continue ``history`` with every run of ``observations``, in run order.

    Equal to applying ``scd2_merge`` run after run, computed in one pass:
    only each repository's first observed run interacts with its current
    rows, and later runs open a version at each change.  Current rows and
    change points meet in one shuffle on ``repo_id`` and are resolved with
    per-repository window aggregates; closed rows pass through untouched.
    """
    h = recompute_fingerprints(history)
    current = F.coalesce(F.col("is_current"), F.lit(False))
    closed = h.where(~current)
    cps = change_points(observations).select(
        "repo_id", *VERSION_ATTRS, fingerprint(TRACKED_COLUMNS).alias("fingerprint"),
        F.col("loaded_at").alias("start_date"), F.col("_next").alias("end_date"),
        F.col("_next").isNull().alias("is_current"), (F.col("_rn") == 1).alias("_first"),
        F.lit(True).alias("_obs"))
    old = h.where(current).select(*HISTORY_COLUMNS, F.lit(False).alias("_first"),
                                  F.lit(False).alias("_obs"))
    per_repo = Window.partitionBy("repo_id")
    first_obs = F.col("_obs") & F.col("_first")
    u = old.unionByName(cps).select(
        "*",
        F.max(F.when(first_obs, F.col("fingerprint"))).over(per_repo).alias("_f1"),
        F.max(F.when(first_obs, F.col("start_date"))).over(per_repo).alias("_t1"),
        F.max(F.when(first_obs, F.col("end_date"))).over(per_repo).alias("_t2"))
    same = F.col("fingerprint") == F.col("_f1")
    u = u.withColumn("_matched", F.max(
        F.when(~F.col("_obs") & same, F.lit(1)).otherwise(F.lit(0))).over(per_repo))
    # Current rows: closed at the first observed run unless they match it;
    # a matching row stays open until the next change point.
    is_old = ~F.col("_obs")
    observed = F.col("_t1").isNotNull()
    closes_first = is_old & observed & ~same
    closes_later = is_old & observed & same & F.col("_t2").isNotNull()
    end = (F.when(closes_first, F.col("_t1")).when(closes_later, F.col("_t2"))
           .otherwise(F.col("end_date")))
    flag = F.when(closes_first | closes_later, F.lit(False)).otherwise(F.col("is_current"))
    # Change points open versions, except a first one that a current row matches.
    keep = is_old | ~(F.col("_first") & (F.col("_matched") == 1))
    resolved = u.where(keep).select(
        *[end.alias(c) if c == "end_date" else flag.alias(c) if c == "is_current" else F.col(c)
          for c in HISTORY_COLUMNS])
    return closed.unionByName(resolved)


#: Which of several rows with one start counts: the greatest by these columns, NULL lowest.
CLAIM_ORDER = ["stars", "topic", "language", "description", "name"]


def repair_history(history: DataFrame) -> DataFrame:
    """One unbroken chain of versions per repository, with exactly one current row.

    Only what the rows say about a repository at their start is taken over, and
    of several rows with one start the greatest counts (``CLAIM_ORDER``).  Ends,
    current flags and fingerprints follow from that, so a version that was never
    expired ends where the next begins.  Repairing the result changes nothing.

    Repeats are merged before the shuffle, so a repository sends one row per
    start and task.
    """
    claims = history.groupBy("repo_id", "start_date").agg(F.max(F.struct(*CLAIM_ORDER)).alias("_claim"))
    return replay_history(claims.select("repo_id", "start_date", "_claim.*"), time_col="start_date")


def conflicting_rows(history: DataFrame) -> DataFrame:
    """The distinct rows that ``repair_history`` leaves out because another row
    of the same repository and start says something else."""
    claim = F.struct(*CLAIM_ORDER)
    disputed = history.groupBy("repo_id", "start_date").agg(
        F.max(claim).alias("_claim"), F.min(claim).alias("_least")).where("_claim != _least").drop("_least")
    return history.join(disputed, ["repo_id", "start_date"]).where(claim != F.col("_claim")).select(
        *HISTORY_COLUMNS).distinct()


def integrity_issues(history: DataFrame) -> DataFrame:
    """(repo_id, issue) for every Type 2 rule a repository breaks.

    ``repeated_row``: two identical rows; ``several_current``: more than one
    distinct current row; ``flag_mismatch``: ``is_current`` disagrees with a
    NULL ``end_date``; ``bad_interval``: ``end_date <= start_date``;
    ``overlap``: two distinct rows whose half-open intervals intersect.
    """
    cols = HISTORY_COLUMNS
    counted = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counted.where(F.col("_n") > 1).select("repo_id", F.lit("repeated_row").alias("issue"))
    distinct_rows = counted.drop("_n")
    several = (distinct_rows.where(F.col("is_current")).groupBy("repo_id")
               .agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
               .select("repo_id", F.lit("several_current").alias("issue")))
    mismatch = (history.where(F.col("is_current") != F.col("end_date").isNull())
                .select("repo_id", F.lit("flag_mismatch").alias("issue")))
    bad = (history.where(F.col("end_date") <= F.col("start_date"))
           .select("repo_id", F.lit("bad_interval").alias("issue")))
    # Sweep over the distinct rows of a repository in start order: a row
    # overlaps an earlier one when it starts before the latest end seen so far.
    w = (Window.partitionBy("repo_id").orderBy("start_date", F.col("end_date").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    end = F.coalesce(F.col("end_date"), far)
    nonempty = distinct_rows.where(F.col("end_date").isNull()
                                   | (F.col("end_date") > F.col("start_date")))
    swept = nonempty.select("repo_id", "start_date", F.max(end).over(w).alias("_reach"))
    overlap = (swept.where(F.col("start_date") < F.col("_reach"))
               .select("repo_id", F.lit("overlap").alias("issue")))
    out = repeated.unionByName(several).unionByName(mismatch).unionByName(bad).unionByName(overlap)
    return out.distinct()


def previous_versions(history: DataFrame, start_col: str = "start_date",
                      end_col: str = "end_date") -> DataFrame:
    """Per repository, the start and stars of its closed row with the
    greatest start (ties: the largest stars, NULL lowest).

    ``start_col``/``end_col`` name the validity columns, so the same
    operator runs over the snapshot layer (``dbt_valid_from``/``dbt_valid_to``).
    """
    closed = versions(history, is_open=False, end_col=end_col)
    best = closed.groupBy("repo_id").agg(
        F.max(F.struct(F.col(start_col).alias("s"), F.col("stars"))).alias("_b"))
    return best.select("repo_id", F.col("_b.s").alias("prev_start"),
                       F.col("_b.stars").alias("prev_stars"))


def previous_version(history: DataFrame, start_col: str = "start_date",
                     end_col: str = "end_date") -> DataFrame:
    """Per repository, the stars of its latest closed version."""
    return previous_versions(history, start_col, end_col).select("repo_id", "prev_stars")


def stale_current(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Repositories current in history but missing from the staging run."""
    cur = (history.where(F.col("is_current")).groupBy("repo_id")
           .agg(F.max("start_date").alias("last_start"),
                F.count(F.lit(1)).alias("current_rows")))
    return cur.join(staging.select("repo_id"), "repo_id", "left_anti")


def stale_names(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Current history names that differ from the staging name of the same repository."""
    cur = (history.where(F.col("is_current"))
           .select("repo_id", F.col("name").alias("history_name")).distinct())
    st = staging.select("repo_id", F.col("name").alias("staging_name"))
    j = cur.join(st, "repo_id", "inner")
    return j.where(~F.col("history_name").eqNullSafe(F.col("staging_name")))


def _end_to_snapshot(history: DataFrame) -> DataFrame:
    """For every distinct ``end_date``, the first snapshot time (a distinct
    ``start_date``) at or after it, as ``_next_t``.  One row per distinct
    timestamp, which grows with the number of runs, not with the data, so
    the single ordered window here stays tiny."""
    times = history.select(F.col("start_date").alias("ts")).distinct()
    ends = history.where(F.col("end_date").isNotNull()).select(
        F.col("end_date").alias("ts")).distinct()
    marks = (times.withColumn("is_t", F.lit(True))
             .unionByName(ends.withColumn("is_t", F.lit(False))))
    ahead = Window.orderBy("ts").rangeBetween(0, Window.unboundedFollowing)
    return (marks.withColumn("_next_t", F.min(F.when(F.col("is_t"), F.col("ts"))).over(ahead))
            .where(~F.col("is_t")).select(F.col("ts").alias("end_date"), "_next_t"))


def snapshot(history: DataFrame) -> DataFrame:
    """The snapshot layer: the current history rows snapshotted at every run.

    At each snapshot time a repository's source row is its history row valid
    then (the latest-starting one if several are).  A snapshot version opens
    at the first time with a source row and whenever the source's tracked
    values differ from the open version, which then closes; absence never
    closes a version.  The source can only change at a repository's own
    starts and at the first snapshot time after one of its ends, so only
    those times are evaluated: per repository, never per (repository, run).
    """
    rows = history.select(*HISTORY_COLUMNS)
    start, end = F.col("start_date"), F.col("end_date")
    ever_valid = rows.where(start.isNotNull() & (end.isNull() | (end > start)))
    # The lookup has one row per run.  A repository's rows then meet in one shuffle
    # and are kept once, as one list.
    per_repo = ever_valid.join(F.broadcast(_end_to_snapshot(rows)), "end_date", "left").groupBy("repo_id").agg(
        F.collect_set(F.struct("start_date", "stars", "description", "language", "topic", "name",
                               "fingerprint", "end_date", "_next_t")).alias("_rows"))

    def valid_at(t: Column) -> Column:
        return F.filter("_rows", lambda r: (r["start_date"] <= t) & (r["end_date"].isNull() | (t < r["end_date"])))

    # A row is its own source when it starts.  Only after an end that no start
    # follows at once does an older row, never expired, have to be looked for.
    starts = F.transform("_rows", lambda r: F.struct(r["start_date"].alias("tau"), r.alias("src")))
    gaps = F.array_except(F.array_compact(F.transform("_rows", lambda r: r["_next_t"])),
                          F.transform("_rows", lambda r: r["start_date"]))
    after_gaps = F.transform(gaps, lambda t: F.struct(t.alias("tau"), F.array_max(valid_at(t)).alias("src")))
    source = per_repo.select("repo_id", F.inline(F.concat(starts, after_gaps))).where(F.col("src").isNotNull())
    src = source.groupBy("repo_id", "tau").agg(F.max("src").alias("_src")).select("repo_id", "tau", "_src.*")
    w = Window.partitionBy("repo_id").orderBy("tau")
    lagged = src.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED_COLUMNS],
                        F.row_number().over(w).alias("_rn"))
    opens = lagged.where((F.col("_rn") == 1) | ~_same(TRACKED_COLUMNS))
    return opens.select(
        "repo_id", "name", "description", "language", "stars", "topic", "fingerprint",
        F.col("start_date").alias("loaded_at"), F.col("tau").alias("dbt_valid_from"),
        F.lead("tau").over(w).alias("dbt_valid_to"),
    )
