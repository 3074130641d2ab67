"""Streaming jobs: arrival in landing order, late rows, stops and restarts."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from startrail.operators.hits import dedupe_hits, mark_late
from startrail.operators.history import replay_history
from startrail.operators.trends import trends_from_observations
from startrail.plans.ingest import run_batch
from startrail.schemas import RAW_PAYLOADS, SEARCH_HITS
from startrail.sources.raw import accepted, parse_raw
from startrail.streaming.history import StreamState, stream_history
from startrail.streaming.landing import land_stream
from startrail.streaming.trends import TrendState, process_batch, stream_trends

import helpers


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def write_arrivals(df, feed, first, last):
    """Write hour slices first..last-1 of ``df`` in landing order."""
    sliced = df.withColumn("_slice", F.date_trunc("hour", "landed_at"))
    slices = sorted(r[0] for r in sliced.select("_slice").distinct().collect())
    for n in range(first, min(last, len(slices))):
        (sliced.where(F.col("_slice") == F.lit(slices[n])).drop("_slice").coalesce(1)
         .write.parquet(f"{feed}/arrival-{n:05d}"))
    return len(slices)


R1, R2, R3 = datetime(2024, 5, 16, 6), datetime(2024, 5, 17, 6), datetime(2024, 5, 18, 6)


def payload_rows():
    """Made-up payloads: run 2 lands after run 3, run 1 lands twice, and
    some payloads are broken."""
    rows, pid = [], 0

    def add(run, landed, repo, stars, desc="tool", payload=None):
        nonlocal pid
        pid += 1
        text = payload or (f'{{"id": {repo}, "name": "r{repo}", "description": "{desc}", '
                           f'"language": "Go", "stargazers_count": {stars}}}')
        rows.append((pid, 1 + repo % 2, "DE", run, landed, text))
        return rows[-1]

    for repo in range(1, 6):
        add(R1, R1 + timedelta(minutes=repo), repo, 10)
        add(R1, R1 + timedelta(minutes=30 + repo), repo, 10, desc="other query")
    add(R1, R1 + timedelta(minutes=40), 9, 0, payload='{"id": 9, "name": "cut')
    for r in list(rows[:10]):
        rows.append((r[0], r[1], r[2], r[3], r[4] + timedelta(hours=2), r[5]))   # landed again
    for repo in range(1, 6):
        add(R3, R3 + timedelta(minutes=repo), repo, 30 + repo)
    for repo in range(1, 7):
        add(R2, R3 + timedelta(hours=3, minutes=repo), repo, 20)                # late run
    add(R3, R3 + timedelta(hours=4), 7, 1, payload='{"id": "7"}')
    return rows


def test_stream_history_restarts_and_quarantines_late_runs(spark, scratch):
    raw = spark.createDataFrame(payload_rows(), RAW_PAYLOADS)
    on_time = mark_late(raw).where(~F.col("is_late")).drop("is_late")
    obs = accepted(parse_raw(on_time))
    per_run = None
    for t in [R1, R3]:
        b = run_batch(obs.where(F.col("loaded_at") == F.lit(t)))
        per_run = b if per_run is None else per_run.unionByName(b)
    expected = bag(replay_history(per_run))
    feed, n = f"{scratch}/feed", 0
    total = write_arrivals(raw, feed, 0, 0)
    got = None
    for stop in [1, 2, 4, total]:
        write_arrivals(raw, feed, n, stop)
        n = stop
        got = stream_history(spark, f"{feed}/arrival-*", f"{scratch}/state", f"{scratch}/ckpt",
                             max_files_per_trigger=1)
    assert bag(got) == expected
    again = stream_history(spark, f"{feed}/arrival-*", f"{scratch}/state", f"{scratch}/ckpt")
    assert bag(again) == expected
    assert not got.where(F.col("start_date") == F.lit(R2)).count()


def test_rows_that_land_together_with_a_later_run_are_applied(spark, scratch):
    """Made-up payloads: run 2 begins to land at the moment the last rows of run
    1 do, and a micro-batch ends between them."""
    def row(pid, run, landed, repo):
        return (pid, 1, "DE", run, landed, f'{{"id": {repo}, "name": "r{repo}", "stargazers_count": 1}}')

    tie, later = R2 + timedelta(hours=1), R2 + timedelta(hours=2)
    steps = [[row(1, R1, R1, 1), row(2, R2, tie, 2)], [row(3, R1, tie, 3)], [row(4, R2, later, 4), row(5, R1, later, 5)],
             [row(6, R2, later, 6)]]
    seen = []
    for n, rows in enumerate(steps):
        spark.createDataFrame(rows, RAW_PAYLOADS).coalesce(1).write.parquet(f"{scratch}/feed/arrival-{n}")
        got = stream_history(spark, f"{scratch}/feed/arrival-*", f"{scratch}/state", f"{scratch}/ckpt")
        seen.append({(r.repo_id, r.start_date) for r in got.collect()})
    assert seen == [{(1, R1), (2, R2)}, {(1, R1), (2, R2), (3, R1)}, {(1, R1), (2, R2), (3, R1), (4, R2)},
                    {(1, R1), (2, R2), (3, R1), (4, R2), (6, R2)}]
    state = StreamState(spark, f"{scratch}/state")
    assert [r.payload_id for r in state.late.read_all().collect()] == [5]
    # Run 1 is complete and stored; run 2 can still grow and is provisional.
    assert {r.start_date for r in state.ingest.history.read().collect()} == {R1}
    assert {r.repo_id for r in state.provisional.read().collect()} == {1, 2, 3, 4, 6}


def hits_rows():
    """Made-up hits: the second run lands three days late, one repo changes
    only its description, one row arrives twice."""
    rows = []
    runs = [datetime(2024, 4, 1, 6) + timedelta(days=d) for d in range(4)]
    for d, run in enumerate(runs):
        landed = run + timedelta(minutes=5) + (timedelta(days=3) if d == 1 else timedelta())
        for repo in range(1, 6):
            stars = 10 * repo + (d if repo % 2 else 0)
            desc = "v2" if (repo == 4 and d >= 2) else "v1"
            for q in ([1, 2] if repo == 3 else [2]):
                rows.append((repo, q, f"r{repo}", desc, "Go", stars, "AI" if q == 1 else "DE",
                             run, landed + timedelta(seconds=repo)))
    rows.append(rows[0])
    return rows


def test_stream_trends_matches_batch_after_restarts(spark, scratch):
    hits = spark.createDataFrame(hits_rows(), SEARCH_HITS)
    expected = bag(trends_from_observations(dedupe_hits(hits)))
    feed = f"{scratch}/feed"
    total = write_arrivals(hits, feed, 0, 2)
    stream_trends(spark, f"{feed}/arrival-*", f"{scratch}/state", f"{scratch}/ckpt",
                  max_files_per_trigger=1)
    write_arrivals(hits, feed, 2, total)
    got = stream_trends(spark, f"{feed}/arrival-*", f"{scratch}/state", f"{scratch}/ckpt",
                        max_files_per_trigger=1)
    assert bag(got) == expected


def test_trends_in_any_order_of_arrival(spark, scratch):
    """Made-up hits in random order: every micro-batch mixes runs, searches and
    repositories, one of them without an id."""
    rnd = random.Random(5)
    runs = [datetime(2024, 4, 1, 6) + timedelta(days=d) for d in range(6)]
    rows = [(repo, query, f"r{repo}-{query}", rnd.choice(["a", None]), "Go", rnd.choice([1, 2, None]), "DE", run, run)
            for repo in [None, *range(1, 9)] for run in runs for query in (1, 2) if rnd.random() < 0.7]
    rnd.shuffle(rows)
    state = TrendState(spark, scratch, buckets=4)
    for n in range(5):
        process_batch(state, spark.createDataFrame(rows[n::5], SEARCH_HITS), n)
        seen = [r for m in range(n + 1) for r in rows[m::5]]
        assert bag(state.report()) == bag(trends_from_observations(dedupe_hits(spark.createDataFrame(seen, SEARCH_HITS))))


def test_a_batch_replaces_only_the_buckets_of_its_repositories(spark, scratch):
    hits = spark.createDataFrame(hits_rows(), SEARCH_HITS)
    state = TrendState(spark, scratch, buckets=64)
    process_batch(state, hits.where("loaded_at < '2024-04-03'"), 0)
    process_batch(state, hits.where("loaded_at > '2024-04-03' and repo_id = 1"), 1)
    before = bag(state.report())
    process_batch(state, hits, 1)   # a replay of a finished batch changes nothing
    assert bag(state.report()) == before
    first, second = (state.versions.partitions("bucket", v.key) for v in state.versions.versions())
    assert len(first) > 1 and len(second) == 1
    assert state.versions.read().count() == 2   # two versions, however many runs


def test_trends_of_an_empty_batch(spark, scratch):
    state = TrendState(spark, scratch)
    process_batch(state, spark.createDataFrame([], SEARCH_HITS), 0)
    assert state.report().count() == 0


def test_land_stream_exactly_once(spark, scratch):
    raw = spark.createDataFrame(payload_rows(), RAW_PAYLOADS)
    feed = f"{scratch}/feed"
    total = write_arrivals(raw, feed, 0, 2)
    land_stream(spark, f"{feed}/arrival-*", f"{scratch}/store", f"{scratch}/ckpt")
    write_arrivals(raw, feed, 2, total)
    got = land_stream(spark, f"{feed}/arrival-*", f"{scratch}/store", f"{scratch}/ckpt")
    expected = bag(raw.withColumn("load_date", F.to_date("loaded_at")))
    assert bag(got) == expected


def test_growth_stream_sends_no_repositories_to_every_task(spark, scratch, monkeypatch):
    state = TrendState(spark, scratch, buckets=2)
    plans, write = [], TrendState.write

    def recorded(self, table, rows, key):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(self, table, rows, key)

    monkeypatch.setattr(TrendState, "write", recorded)
    hit = lambda repo, day: (repo, 1, "a", None, None, day, "DE", datetime(2024, 1, day))
    process_batch(state, helpers.hits_rows(spark, [hit(1, 2), hit(2, 2)]), 0)
    process_batch(state, helpers.hits_rows(spark, [hit(1, 4), hit(2, 1)]), 1)     # the last one is late
    assert len(plans) == 4 and not any("Broadcast" in p for p in plans)
    assert {(r.repo_id, r.star_growth) for r in state.report().collect()} == {(1, 2), (2, 1)}


def task_ends(spark):
    """Metrics of all tasks that have ended so far, from the session's event log."""
    log = f"{spark.conf.get('spark.eventLog.dir').removeprefix('file://')}/{spark.sparkContext.applicationId}.inprogress"
    with open(log) as lines:
        return [json.loads(line)["Task Metrics"] for line in lines if line.startswith('{"Event":"SparkListenerTaskEnd"')]


def test_landing_does_not_hold_a_task_s_rows_in_memory(spark, scratch):
    # Made-up payloads of 1 kB, of two dates in turn.
    rows = spark.range(40000).selectExpr(
        "id AS payload_id", "1 AS query_id", "'DE' AS topic", "timestamp_ntz'2024-05-16 06:00:00' + make_dt_interval(id % 2) AS loaded_at",
        "timestamp_ntz'2024-05-18 06:00:00' AS landed_at", "repeat(sha2(string(id), 256), 16) AS payload")
    rows.coalesce(1).write.parquet(f"{scratch}/feed/arrival-0")
    before = len(task_ends(spark))
    landed = land_stream(spark, f"{scratch}/feed/arrival-*", f"{scratch}/raw", f"{scratch}/checkpoint")
    ended = task_ends(spark)[before:]
    assert {tuple(r) for r in landed.groupBy("load_date").count().select("count").collect()} == {(20000,)}
    assert ended and max(m["Peak Execution Memory"] for m in ended) < 10e6


def test_a_run_in_one_file_is_not_sorted_by_one_task(spark, scratch):
    # Made-up hits of 1 kB, each repository found by two queries.
    spark.range(100000).selectExpr(
        "id AS payload_id", "id DIV 2 AS repo_id", "int(id % 2) AS query_id", "'a' AS name",
        "repeat(sha2(string(id), 256), 16) AS description", "'SQL' AS language", "id AS stars", "'DE' AS topic",
        "timestamp_ntz'2024-05-16 06:00:00' AS loaded_at", "timestamp_ntz'2024-05-16 06:00:00' AS landed_at",
    ).coalesce(1).write.parquet(f"{scratch}/run")
    before = len(task_ends(spark))
    found = run_batch(spark.read.parquet(f"{scratch}/run")).agg(F.count("*"), F.sum("stars")).first()
    ended = task_ends(spark)[before:]
    assert tuple(found) == (50000, sum(range(0, 100000, 2)))
    assert ended and max(m["Peak Execution Memory"] for m in ended) < 70e6
