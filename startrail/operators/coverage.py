"""Which searches find what others miss.

A sighting is one repository in one run, found by one or more queries.
Queries are put in the order in which each adds the most sightings that those
before it miss; the last ones can be dropped at little or no loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.operators.hits import union_hits

COVERAGE = ("pick int, query_id int, query_text string, new_sightings bigint, covered_sightings bigint, "
            "covered_share double")


def sightings_by_queries(*results: DataFrame) -> DataFrame:
    """The number of sightings that each set of queries shares (``queries``, sorted).

    This is all that picking needs.  It has at most one row for each set of
    queries that finds the same repository, far fewer than there are sightings.
    """
    rows = union_hits(*[r.select("repo_id", "loaded_at", "query_id") for r in results])
    found_by = rows.groupBy("repo_id", "loaded_at").agg(F.sort_array(F.collect_set("query_id")).alias("queries"))
    return found_by.groupBy("queries").agg(F.count(F.lit(1)).alias("sightings"))


def _best(gains: dict[int, int]) -> int:
    return min(gains, key=lambda q: (-gains[q], q))


def query_coverage(shared: DataFrame, queries: DataFrame, leaders: int = 12) -> DataFrame:
    """Order queries by what they add (ties: the lowest query id first).

    ``shared`` is a stored result of ``sightings_by_queries``.  Queries that add
    nothing come last, by query id.  Queries missing from ``queries`` have no
    text; without sightings the share is NULL.

    What a query adds only falls as others are picked.  So the ``leaders``,
    those that add the most now, are picked from for as long as one of them still
    adds more than any other query could.  That takes what the leaders share, at
    most 2 ** ``leaders`` sums; no sightings or sets of queries reach the driver.
    """
    texts = {r.query_id: r.query_text for r in queries.select("query_id", "query_text").distinct().collect()}
    total = shared.agg(F.sum("sightings")).first()[0] or 0
    left, picks, known = shared, {}, set(texts)
    while True:
        gains = {r.query_id: r.gain for r in left.select(F.explode("queries").alias("query_id"), "sightings")
                 .groupBy("query_id").agg(F.sum("sightings").alias("gain")).collect()}
        known |= set(gains)
        if not gains:
            break
        order = sorted(gains, key=lambda q: (-gains[q], q))
        first, rest = order[:leaders], {q: gains[q] for q in order[leaders:leaders + 1]}
        among = F.array_intersect("queries", F.array(*map(F.lit, first)))
        parts = [(set(r.among), r.gain) for r in left.groupBy(among.alias("among")).agg(
            F.sum("sightings").alias("gain")).collect()]
        while True:
            now = {q: sum(n for found_by, n in parts if q in found_by) for q in first if q not in picks}
            if not now or _best(now | rest) in rest or not max(now.values()):
                break
            best = _best(now)
            picks[best] = now[best]
            parts = [(found_by, n) for found_by, n in parts if best not in found_by]
        left = left.where(~F.arrays_overlap("queries", F.array(*map(F.lit, picks))))
    picks |= dict.fromkeys(sorted(known - set(picks)), 0)
    rows, covered = [], 0
    for pick, (query_id, gain) in enumerate(picks.items(), 1):
        covered += gain
        rows.append((pick, query_id, texts.get(query_id), gain, covered, covered / total if total else None))
    return shared.sparkSession.createDataFrame(rows, COVERAGE)
