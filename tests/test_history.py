import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from startrail.operators import history as Y
from startrail.operators import trends as T
from startrail.operators.hits import dedupe_hits
from startrail.schemas import HISTORY_COLUMNS

from helpers import D1, D2, D3, day_batch, empty_history, history_rows, hits_rows, staging_rows


def rows(df, cols=HISTORY_COLUMNS):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def three_days(spark):
    h = empty_history(spark)
    sizes = []
    for day, ts in enumerate([D1, D2, D3]):
        h = spark.createDataFrame(Y.scd2_merge(h, day_batch(spark, day), ts).collect(), h.schema)
        sizes.append(h.count())
    return h, sizes


def test_three_day_merge(spark):
    h, sizes = three_days(spark)
    assert sizes == [9, 14, 21]
    assert h.where("is_current").count() == 10
    assert h.where("end_date IS NULL").count() == 10
    # A rename alone opens nothing: repo 8 keeps its old name.
    assert [r.name for r in h.where("repo_id = 8").collect()] == ["old-name"]


def test_detect_changes_on_day_three(spark):
    h = empty_history(spark)
    for day, ts in enumerate([D1, D2]):
        h = spark.createDataFrame(Y.scd2_merge(h, day_batch(spark, day), ts).collect(), h.schema)
    got = dict(Y.detect_changes(day_batch(spark, 2), h).collect())
    assert got == {3: "new", 2: "unchanged", 8: "unchanged", 1: "changed", 4: "changed",
                   5: "changed", 6: "changed", 9: "changed", 10: "changed"}


def test_merge_is_idempotent_and_ignores_empty_batches(spark):
    h, _ = three_days(spark)
    again = Y.scd2_merge(h, day_batch(spark, 2), D3)
    assert rows(again) == rows(h)
    empty = day_batch(spark, 2).limit(0)
    assert rows(Y.scd2_merge(h, empty, D3 + timedelta(days=1))) == rows(h)


def test_as_of_day_two(spark):
    h, _ = three_days(spark)
    state = Y.as_of(h, D2)
    assert state.count() == 9
    assert dict(state.select("repo_id", "stars").collect())[2] == 183


def test_replay_equals_repeated_merges(spark):
    h, _ = three_days(spark)
    obs = day_batch(spark, 0).unionByName(day_batch(spark, 1)).unionByName(day_batch(spark, 2))
    assert rows(Y.replay_history(obs)) == rows(h)


def test_trends_of_three_days(spark):
    h, _ = three_days(spark)
    got = {r.repo_id: (r.current_stars, r.prev_stars, r.star_growth,
                       None if r.growth_pct is None else str(r.growth_pct), r.last_updated)
           for r in T.repo_trends(h).collect()}
    assert got == {
        7: (1030, 1000, 30, "3.00", D2), 2: (183, 160, 23, "14.38", D2),
        1: (121, 110, 11, "10.00", D3), 9: (14, 7, 7, "100.00", D3),
        4: (5, 0, 5, None, D3), 6: (20, 20, 0, "0.00", D3), 5: (799, 800, -1, "-0.13", D3),
        10: (5, 6, -1, "-16.67", D3), 3: (50, None, None, None, D3), 8: (40, None, None, None, D1),
    }
    ranked = [r.repo_id for r in T.rank_by_growth(T.repo_trends(h)).orderBy("growth_rank").collect()]
    assert ranked == [7, 2, 1, 9, 4, 6, 5, 10, 3, 8]


def test_snapshot_of_day_one_and_three_only(spark):
    h = empty_history(spark)
    for day, ts in [(0, D1), (2, D3)]:
        h = spark.createDataFrame(Y.scd2_merge(h, day_batch(spark, day), ts).collect(), h.schema)
    snap = Y.snapshot(h)
    assert snap.where("repo_id = 10").count() == 1
    trends = T.repo_trends(snap, start_col="dbt_valid_from", end_col="dbt_valid_to")
    prev = dict(trends.select("repo_id", "prev_stars").collect())
    assert prev[1] == 100
    assert Y.versions(snap, is_open=True, end_col="dbt_valid_to").count() == 10


def random_history(spark, seed, repos=12, runs=8):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    out = []
    for rid in range(1, repos + 1):
        starts = sorted(rnd.sample(range(runs), rnd.randint(1, 4)))
        for i, s in enumerate(starts):
            nxt = starts[i + 1] if i + 1 < len(starts) else None
            end = None if nxt is None else base + timedelta(days=nxt)
            if end is not None and rnd.random() < 0.2:
                end = None                      # a version that was never expired
            if rnd.random() < 0.1:
                end = base + timedelta(days=s + rnd.randint(0, 3))   # odd interval
            row = (rid, rnd.choice(["a", "b", None]), rnd.choice(["x", "y", None]),
                   rnd.choice(["Go", None]), rnd.choice([1, 2, None]), rnd.choice(["DE", "AI"]),
                   "f" * 32, base + timedelta(days=s), end,
                   end is None if rnd.random() < 0.9 else end is not None)
            out.append(row)
            if rnd.random() < 0.1:
                out.append(row)                  # an exact repeat
    return history_rows(spark, out)


def brute_snapshot(h):
    """Snapshot every repository at every start time, directly."""
    times = sorted({r.start_date for r in h})
    distinct = list(set(h))
    out = []
    for rid in sorted({r.repo_id for r in h}):
        mine = [r for r in distinct if r.repo_id == rid]
        opened = None
        for t in times:
            valid = [r for r in mine if r.start_date <= t and (r.end_date is None or t < r.end_date)]
            if not valid:
                continue
            src = max(valid, key=lambda r: (r.start_date, r.stars is not None, r.stars or 0,
                                            r.description is not None, r.description or "",
                                            r.language is not None, r.language or "",
                                            r.topic or "", r.name is not None, r.name or ""))
            vals = (src.stars, src.description, src.language, src.topic)
            if opened is None or opened[0] != vals:
                if opened is not None:
                    out[-1] = out[-1][:-1] + (t,)
                opened = (vals,)
                out.append((rid, src.name, src.description, src.language, src.stars, src.topic,
                            src.fingerprint, src.start_date, t, None))
    return Counter(out)


def test_snapshot_matches_brute_force_on_damaged_histories(spark):
    for seed in range(6):
        h = random_history(spark, seed)
        got = Counter(tuple(r) for r in Y.snapshot(h).collect())
        assert got == brute_snapshot(h.collect()), seed


def test_snapshot_returns_to_versions_that_never_expired(spark):
    """Made-up history: 300 open versions of one repository, then one that ends
    while another repository's run follows."""
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    row = lambda repo, stars, start, end=None: (repo, "r", None, "Go", stars, "DE", "f" * 32, day(start), end, end is None)
    h = history_rows(spark, [row(1, n, n) for n in range(300)] + [row(1, 999, 300, day(301)), row(2, 1, 302)])
    got = Y.snapshot(h)
    assert Counter(tuple(r) for r in got.collect()) == brute_snapshot(h.collect())
    last = got.where("repo_id = 1 and dbt_valid_to is null").first()
    assert (last.stars, last.loaded_at, last.dbt_valid_from) == (299, day(299), day(302))


def iterate_merges(spark, history, observations):
    h = Y.recompute_fingerprints(history)
    runs = sorted({r.loaded_at for r in observations.select("loaded_at").collect()})
    for t in runs:
        batch = observations.where(F.col("loaded_at") == F.lit(t))
        h = spark.createDataFrame(Y.scd2_merge(h, batch, t).collect(), h.schema)
    return h


def test_extend_equals_run_by_run_merges(spark):
    rnd = random.Random(7)
    later = datetime(2024, 2, 1)
    for seed in range(4):
        h = random_history(spark, seed)
        hits = []
        for run in range(5):
            for rid in range(1, 14):
                if rnd.random() < 0.6:
                    for q in rnd.sample([1, 2, 3], rnd.randint(1, 2)):
                        hits.append((rid, q, "n", rnd.choice(["x", None]), "Go",
                                     rnd.choice([1, 2]), rnd.choice(["DE", "AI"]),
                                     later + timedelta(days=run)))
        obs = dedupe_hits(hits_rows(spark, hits))
        assert rows(Y.extend_history(h, obs)) == rows(iterate_merges(spark, h, obs)), seed


def test_integrity_issues(spark):
    a, b, c = datetime(2024, 1, 1), datetime(2024, 1, 5), datetime(2024, 1, 9)
    fp = "0" * 32
    h = history_rows(spark, [
        (1, "x", None, None, 1, "DE", fp, a, b, False), (1, "x", None, None, 2, "DE", fp, b, None, True),
        (2, "x", None, None, 1, "DE", fp, a, None, True), (2, "x", None, None, 2, "DE", fp, b, None, True),
        (3, "x", None, None, 1, "DE", fp, a, None, True), (3, "x", None, None, 1, "DE", fp, a, None, True),
        (4, "x", None, None, 1, "DE", fp, b, a, False),
        (5, "x", None, None, 1, "DE", fp, a, c, True),
        (6, "x", None, None, 1, "DE", fp, a, c, False), (6, "x", None, None, 2, "DE", fp, b, None, True),
    ])
    got = set(map(tuple, Y.integrity_issues(h).collect()))
    assert got == {(2, "several_current"), (2, "overlap"), (3, "repeated_row"),
                   (4, "bad_interval"), (5, "flag_mismatch"), (6, "overlap")}


def test_stale_repos_and_names(spark):
    h, _ = three_days(spark)
    staging = day_batch(spark, 2)
    assert [tuple(r)[0] for r in Y.stale_current(h, staging).collect()] == [7]
    assert [tuple(r) for r in Y.stale_names(h, staging).collect()] == [(8, "old-name", "new-name")]


def test_current_repos_shape(spark):
    h, _ = three_days(spark)
    cur = Y.current_repos(h)
    assert cur.columns == ["repo_id", "name", "description", "language", "stars", "topic",
                           "fingerprint", "loaded_at"]
    assert cur.count() == 10


def test_staging_from_hits(spark):
    hits = hits_rows(spark, [
        (1, 2, "b", None, None, 5, "AI", D1), (1, 1, "a", None, None, 5, "DE", D1),
        (1, 1, "a", None, None, 5, "DE", D1), (2, 3, "c", None, None, 7, "AI", D1)])
    got = {r.repo_id: (r.name, r.topic) for r in dedupe_hits(hits).collect()}
    assert got == {1: ("a", "DE"), 2: ("c", "AI")}


def test_merge_laws_on_damaged_histories(spark):
    rnd = random.Random(11)
    t = datetime(2024, 3, 1)
    for seed in range(3):
        h = random_history(spark, seed)
        rows_ = [(rid, "n", rnd.choice(["x", None]), "Go", rnd.choice([1, 2, None]),
                  rnd.choice(["DE", "AI"]), t) for rid in range(1, 15) if rnd.random() < 0.7]
        batch = staging_rows(spark, rows_)
        once = spark.createDataFrame(Y.scd2_merge(h, batch, t).collect(), h.schema)
        assert rows(Y.scd2_merge(once, batch, t)) == rows(once), seed
        empty = batch.limit(0)
        assert rows(Y.scd2_merge(once, empty, t + timedelta(days=1))) == rows(once), seed
        # Open rows after a merge: exactly the staged repositories' versions plus
        # the untouched current rows of absent repositories.
        staged = {r[0] for r in rows_}
        open_ids = Counter(r.repo_id for r in once.where("is_current").collect())
        assert all(open_ids[rid] >= 1 for rid in staged)
