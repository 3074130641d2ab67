"""Sightings and growth that join several sources or layers."""

from startrail.operators import hits as H
from startrail.operators import history as Y
from startrail.operators import trends as T

from helpers import D1, D2, D3, day_batch, empty_history

HIT = ("repo_id bigint, query_id int, name string, description string, language string, stars bigint, "
       "topic string, loaded_at timestamp_ntz, landed_at timestamp_ntz")


def test_typed_hit_comes_before_a_payload_of_the_same_query(spark):
    row = lambda repo, query, name, at: (repo, query, name, None, None, 1, "DE", at, at)
    hits = spark.createDataFrame([row(1, 2, "typed", D1), row(2, 3, "typed", D1)], HIT)
    payloads = spark.createDataFrame(
        [(9, *row(1, 2, "payload", D1)), (8, *row(2, 1, "payload", D1)),
         (7, *row(3, 1, "second", D2)), (6, *row(3, 1, "first", D2))], "payload_id bigint, " + HIT)
    found = H.combine_sightings(hits, payloads)
    assert found.columns == H.dedupe_hits(hits).columns
    assert {(r.repo_id, r.loaded_at, r.name) for r in found.collect()} == {
        (1, D1, "typed"), (2, D1, "payload"), (3, D2, "first")}
    assert sorted(H.combine_sightings(hits, payloads.limit(0)).collect()) == sorted(H.dedupe_hits(hits).collect())


def test_growth_over_the_snapshot_layer_has_one_row_per_repository(spark):
    history = empty_history(spark)
    for day, ts in enumerate([D1, D2, D3]):
        history = spark.createDataFrame(Y.scd2_merge(history, day_batch(spark, day), ts).collect(), history.schema)
    plain = {r.repo_id: (r.current_stars, r.prev_stars) for r in T.repo_trends(history).collect()}
    repeated = history.union(history.where("is_current"))
    rows = T.repo_trends(Y.snapshot(repeated), "dbt_valid_from", "dbt_valid_to").collect()
    assert len(rows) == len(plain)
    assert {r.repo_id: r.current_stars for r in rows} == {k: v[0] for k, v in plain.items()}
