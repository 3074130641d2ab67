"""Repaired histories, keyword impact, query coverage and learned topics on small made-up rows."""

import random
from datetime import timedelta

from startrail.operators import classify as C
from startrail.operators import coverage as V
from startrail.operators import history as Y
from startrail.operators import hits as H
from startrail.operators import topics as D
from startrail.schemas import SEARCH_QUERIES

from helpers import D1, history_rows, hits_rows

REPO = "repo_id bigint, name string, description string, language string, topic string"


def damaged_rows(seed, repos=60):
    """Versions that never ended, repeats, rival rows for one start, and starts that change nothing."""
    draw = random.Random(seed)
    rows = []
    for repo in range(repos):
        for day in draw.sample(range(12), draw.randint(1, 7)):
            for _ in range(draw.choice([1, 1, 1, 2])):
                at = D1 + timedelta(days=day)
                end = draw.choice([None, at, at + timedelta(days=draw.randint(1, 9))])
                row = (repo, draw.choice(["a", "B", None]), draw.choice([None, "x"]), draw.choice([None, "Go"]),
                       draw.choice([None, 1, 2]), draw.choice(["DE", "AI"]), "0" * 32, at, end, draw.random() < 0.5)
                rows += [row] * draw.choice([1, 1, 2])
    draw.shuffle(rows)
    return rows


def test_repair_gives_unbroken_chains(spark):
    rows = damaged_rows(5)
    low = lambda v: (v is not None, v or 0 if not isinstance(v, str) else v)
    rank = lambda r: [low(r[i]) for i in (4, 5, 3, 2, 1)]  # stars, topic, language, description, name
    expected, left_out = [], set()
    for repo in {r[0] for r in rows}:
        chain = []
        own = [r for r in rows if r[0] == repo]
        previous = None
        for at in sorted({r[7] for r in own}):
            best = max((r for r in own if r[7] == at), key=rank)
            left_out |= {r for r in own if r[7] == at and r[1:6] != best[1:6]}
            if previous is None or best[2:6] != previous[2:6]:
                chain.append(best)
            previous = best
        ends = [r[7] for r in chain[1:]] + [None]
        expected += [(*r[:6], r[7], end, end is None) for r, end in zip(chain, ends)]
    history = history_rows(spark, rows)
    repaired = Y.repair_history(history)
    found = repaired.drop("fingerprint").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert Y.integrity_issues(repaired).isEmpty()
    assert sorted(map(repr, Y.repair_history(repaired).collect())) == sorted(map(repr, repaired.collect()))
    aside = [(*r[:6], r[7]) for r in Y.conflicting_rows(history).collect()]
    assert set(aside) == {(*r[:6], r[7]) for r in left_out} and aside


def test_only_a_keyword_that_stands_alone_decides(spark):
    rows = [(1, "Ollama kit", None, None, "AI"),             # llama still matches without ollama
            (2, "agent", None, None, "DE"),                  # without agent: OTHER
            (3, "dag", "storage", None, "AI"),               # DE 2 against AI 2; without dag: AI
            (4, "data-engineering", None, None, "DE"), (5, "x", "data-engineering", None, "DE"),
            (6, "spark", None, "SQL", "OTHER"), (7, None, None, None, "AI")]
    found = {r.keyword: tuple(r)[1:] for r in C.keyword_impact(spark.createDataFrame(rows, REPO)).collect()}
    assert len(found) == 47
    assert {k: v for k, v in found.items() if v != (0, 0, 0, 0)} == {
        "ollama": (1, 0, 0, 0), "llama": (1, 0, 0, 0), "agent": (1, 1, 0, 0), "dag": (1, 1, 0, 1),
        "rag": (1, 0, 0, 0), "data-engineering": (1, 1, 1, 0), "spark": (1, 0, 0, 0)}


def test_queries_are_picked_by_what_they_add(spark):
    draw = random.Random(7)
    rows = [(draw.randint(1, 60), draw.randint(1, 9), "r", None, None, 1, "DE", D1 + timedelta(days=draw.randint(0, 2)))
            for _ in range(260)]
    known = [(n, f"query {n}", "DE", 10, D1) for n in (1, 2, 3, 4, 5, 6, 7, 8, 12, 11)]
    covers = {n: {(r[0], r[7]) for r in rows if r[1] == n} for n in range(1, 13) if n != 10}
    expected, seen, total = [], set(), len(set.union(*covers.values()))
    while covers:
        best = min(covers, key=lambda n: (-len(covers[n] - seen), n))
        new = len(covers[best] - seen)
        seen |= covers.pop(best)
        expected.append((len(expected) + 1, best, None if best == 9 else f"query {best}", new, len(seen), len(seen) / total))
    hits, queries = hits_rows(spark, rows), spark.createDataFrame(known, SEARCH_QUERIES)
    shared = V.sightings_by_queries(hits.where("repo_id < 30"), hits)
    for leaders in (1, 3, 12):
        found = V.query_coverage(shared, queries, leaders)
        assert [tuple(r) for r in found.orderBy("pick").collect()] == expected
    empty = V.query_coverage(V.sightings_by_queries(hits.limit(0)), queries.where("query_id < 3")).collect()
    assert [tuple(r) for r in empty] == [(1, 1, "query 1", 0, 0, None), (2, 2, "query 2", 0, 0, None)]


def test_topics_are_learned_from_other_repositories(spark):
    said = {"AI": ["chat model", "speech nets"], "DE": ["batch loads", "table sync"], "OTHER": ["chess game", "web blog"]}
    draw = random.Random(9)
    rows = [(n, None, f"{draw.choice(said[topic])} {draw.choice(['tool', 'kit'])}", None, topic)
            for n, topic in enumerate(draw.choices(list(said), [3, 2, 1], k=300))]
    rows += [(1000, None, None, None, "DE"), (1001, None, "chess game", None, "AI")]
    detect = lambda data: {r.repo_id: r.detected_topic for r in D.detect_topics(spark.createDataFrame(data, REPO)).collect()}
    found = detect(rows)
    assert all(found[r[0]] == r[4] for r in rows[:300])
    assert found[1000] == "AI" and found[1001] == "OTHER"
    other = detect([(*r[:4], "DE") if r[0] == 1001 else r for r in rows])
    assert other[1001] == found[1001]
    assert detect([rows[0]]) == {0: rows[0][4]}
    assert D.detect_topics(spark.createDataFrame([], REPO)).isEmpty()


def test_usual_topic_and_last_sighting(spark):
    at = [D1 + timedelta(days=n) for n in range(4)]
    rows = [(1, 1, f"n{n}", None, None, n, topic, at[n]) for n, topic in enumerate(["DE", "AI", "AI", "DE"])]
    hits = hits_rows(spark, rows + [(2, 1, None, None, None, None, "OTHER", at[0])])
    assert {tuple(r) for r in D.usual_topics(hits).collect()} == {(1, "AI"), (2, "OTHER")}
    assert {(r.repo_id, r.name) for r in H.last_sightings(hits).collect()} == {(1, "n3"), (2, None)}
