"""Momentum, weekly growth, labels over time and sketches against plain loops."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from startrail.functions.keywords import KEYWORD_RULES, keywords_found
from startrail.operators import momentum as M
from startrail.operators import sketches as S

MONDAY = datetime(2024, 1, 1, 6)
READING = "repo_id bigint, read_at timestamp_ntz, stars bigint"
SIGHTING = "repo_id bigint, loaded_at timestamp_ntz, name string, description string, language string, stars bigint"


def random_readings(seed, repos=40, days=120):
    """Readings with falls, equal values, gaps of many weeks, repeats and two values at one time."""
    draw = random.Random(seed)
    rows = []
    for repo in range(repos):
        for day in sorted(draw.sample(range(days), draw.randint(1, 14))):
            at = MONDAY + timedelta(days=day)
            rows += [(repo, at, draw.randint(0, 6)) for _ in range(draw.choice([1, 1, 1, 2, 3]))]
    draw.shuffle(rows)
    return rows


def largest(rows):
    """Per repository its (time, stars) in order, the largest stars of each time."""
    out = {}
    for repo, at, stars in rows:
        times = out.setdefault(repo, {})
        times[at] = max(stars, times.get(at, stars))
    return {repo: sorted(times.items()) for repo, times in out.items()}


def test_momentum_equals_a_walk_through_the_readings(spark):
    rows = random_readings(1, repos=120)
    expected = {}
    for repo, series in largest(rows).items():
        base, gains, last = series[0][1], [], series[0][1]
        for at, stars in series[1:]:
            if stars < last:
                base, gains = stars, []
            elif stars > last:
                gains.append(at)
            last = stars
        if last > base:
            expected[repo] = (gains[0], gains[-1], base, last, last - base)
    found = M.momentum_start(spark.createDataFrame(rows, READING)).collect()
    assert len(found) == len(expected) > 20
    assert {r.repo_id: tuple(r)[1:] for r in found} == expected


def test_weekly_growth_looks_back_over_weeks_without_readings(spark):
    rows = random_readings(2)
    expected = []
    for repo, series in largest(rows).items():
        weeks = {}
        for at, stars in series:
            weeks[at.date() - timedelta(days=at.weekday())] = stars
        before = None
        for week, stars in weeks.items():
            expected.append((week, repo, stars, before, None if before is None else stars - before))
            before = stars
    found = M.weekly_growth(spark.createDataFrame(rows, READING)).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    for week in {r.week_start for r in found}:
        order = sorted((r for r in found if r.week_start == week),
                       key=lambda r: (r.star_growth is None, -(r.star_growth or 0), r.repo_id))
        assert [r.growth_rank for r in order] == list(range(1, len(order) + 1))


def test_sunday_night_belongs_to_the_week_before(spark):
    rows = [(1, datetime(2024, 1, 7, 23, 59, 59), 5), (1, datetime(2024, 1, 8), 7), (1, datetime(2024, 3, 1), 160),
            (1, datetime(2024, 3, 8), 183)]
    found = {r.week_start: (r.prev_stars, r.growth_pct) for r in M.weekly_growth(spark.createDataFrame(rows, READING)).collect()}
    assert set(found) == {date(2024, 1, 1), date(2024, 1, 8), date(2024, 2, 26), date(2024, 3, 4)}
    assert found[date(2024, 1, 1)] == (None, None) and found[date(2024, 2, 26)][0] == 7
    assert str(found[date(2024, 3, 4)][1]) == "14.38"


def test_label_changes_report_returns_but_no_first_sighting(spark):
    at = [MONDAY + timedelta(days=n) for n in range(6)]
    texts = ["dbt models", "DBT MODELS", "llm agent", "dbt models", None]
    rows = [(1, at[n + (n > 2)], "Kit", text, None, 1) for n, text in enumerate(texts)]
    rows += [(2, at[3], "llm", None, None, None), (3, at[0], "dbt", None, None, 4), (3, at[5], "tool", None, None, 4)]
    random.Random(3).shuffle(rows)
    found = sorted(M.label_changes(spark.createDataFrame(rows, SIGHTING)).collect())
    assert [tuple(r) for r in found] == [
        (1, at[2], "Kit", "DE", "AI"), (1, at[4], "Kit", "AI", "DE"), (1, at[5], "Kit", "DE", "OTHER"),
        (3, at[5], "tool", "DE", "OTHER")]


def test_every_keyword_in_a_text_is_found(spark):
    words = [(k, True) for r in KEYWORD_RULES for k in r.text] + [(k, False) for r in KEYWORD_RULES for k in r.name_only]
    rows = [(k, f"x{k}x") for k, _ in words] + [("overlap", "autogpt storage data-engineering"), ("none", None)]
    df = spark.createDataFrame(rows, "id string, text string")
    by_text = {r.id: set(r.found) for r in df.select("id", keywords_found(F.coalesce("text", F.lit("")), F.lit(None).cast("string")).alias("found")).collect()}
    for keyword, in_text in words:
        held = {k for k, anywhere in words if anywhere and k in keyword}
        assert by_text[keyword] == held and (keyword in held) == in_text
    assert by_text["overlap"] == {"autogpt", "gpt", "rag"} and by_text["none"] == set()
    named = df.select("id", keywords_found(F.lit(""), F.col("text")).alias("found")).where("id = 'overlap'")
    assert named.first().found == ["data-engineering"]


def test_keyword_trends_count_a_repository_once_a_week(spark):
    at = [MONDAY + timedelta(days=n) for n in (0, 2, 8, 22)]
    rows = [(1, at[0], "dbt", "dbt dbt", None, 5), (1, at[1], "dbt", None, None, 9), (1, at[2], "dbt", None, None, 9),
            (1, at[3], "dbt", None, None, 10), (2, at[2], "dbt rag", None, None, None), (2, at[3], "rag", None, None, 3)]
    found = M.keyword_trends(spark.createDataFrame(rows, SIGHTING)).collect()
    assert sorted(tuple(r) for r in found) == [
        (date(2024, 1, 1), "dbt", 1, 0, 1), (date(2024, 1, 8), "dbt", 2, 0, 1), (date(2024, 1, 8), "rag", 1, 0, 2),
        (date(2024, 1, 22), "dbt", 1, 1, 1), (date(2024, 1, 22), "rag", 1, 0, 2)]


def test_spans_of_runs_come_from_stored_sketches_within_two_percent(spark, scratch):
    runs, per_run, step = 40, 30_000, 9_000
    ids = spark.range(runs * per_run).select(
        (F.col("id") % runs).alias("run"), F.floor(F.col("id") / runs).alias("n"))
    hits = ids.select((F.col("run") * step + F.col("n")).alias("repo_id"),
                      F.timestamp_add("DAY", F.col("run").cast("int"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("loaded_at"),
                      F.when(F.col("n") % 3 == 0, "AI").otherwise("DE").alias("topic"))
    S.run_sketches(hits.where("topic = 'AI' or run % 10 != 0")).write.parquet(f"{scratch}/sketches")
    stored = spark.read.parquet(f"{scratch}/sketches")
    found = {(r.loaded_at, r.span_runs, r.topic): r for r in S.span_estimates(stored, (1, 7, 30)).collect()}
    for run in range(runs):
        at = datetime(2024, 1, 1) + timedelta(days=run)
        for span in (1, 7, 30):
            first = max(0, run - span + 1)
            exact = {"AI": set(), "DE": set()}
            for r in range(first, run + 1):
                exact["AI"].update(range(r * step, r * step + per_run, 3))
                if r % 10:
                    exact["DE"].update(r * step + n for n in range(per_run) if n % 3)
            both = len(exact["AI"] | exact["DE"])
            for topic, repos in exact.items():
                assert ((at, span, topic) in found) == bool(repos)
                if repos:
                    row = found[at, span, topic]
                    assert abs(row.repos_estimate / len(repos) - 1) < 0.02
                    assert abs(row.all_repos_estimate / both - 1) < 0.02
