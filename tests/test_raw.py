from datetime import datetime

from pyspark.sql import functions as F

from startrail.schemas import RAW_PAYLOADS
from startrail.sources.raw import accepted, land_raw, parse_raw, read_landed, rejected
from startrail.sources.store import HistoryTable, VersionedTable

T1, T2 = datetime(2024, 5, 16, 6), datetime(2024, 5, 17, 6)

# Payloads made up for the test, including deliberately broken ones.
PAYLOADS = [
    (1, '{"id": 5, "name": "a", "description": " Caf\\u00e9 ", "language": "Go", "stargazers_count": 3}', None),
    (2, '{"id": 6, "name": 7, "description": null, "stargazers_count": "9"}', None),
    (3, '{"id": 7, "name": "b", "full_name": "x/b", "descr', "invalid_json"),
    (4, '{"name": "no id"}', "missing_id"),
    (5, '{"id": null, "name": "null id"}', "missing_id"),
    (6, '{"id": "8", "name": "string id"}', "bad_id"),
    (7, '{"id": 1.5}', "bad_id"),
    (8, '[1, 2]', "invalid_json"),
    (9, '', "invalid_json"),
    *[(20 + i, '{"id": 11}' + text, "invalid_json")
      for i, text in enumerate([" trailing", '{"id": 12}', "]", "}", ",", ',{"id": 12}', ",10", "],["])],
    (30, ' {"id": 12}\n', None),
    (10, '{"id": 9, "name": "café ✓", "topics": ["x"], "license": {"key": "mit"}}', None),
]


def raw_frame(spark, rows=PAYLOADS, ts=T1):
    return spark.createDataFrame(
        [(pid, 1, "DE", ts, ts, payload) for pid, payload, _ in rows], RAW_PAYLOADS)


def test_parse_and_reject_partition_the_input(spark):
    parsed = parse_raw(raw_frame(spark))
    ok = {r.payload_id: r for r in accepted(parsed).collect()}
    bad = {r.payload_id: r.reason for r in rejected(parsed).collect()}
    assert set(ok) | set(bad) == {p[0] for p in PAYLOADS} and not set(ok) & set(bad)
    assert bad == {p[0]: p[2] for p in PAYLOADS if p[2]}
    assert (ok[1].repo_id, ok[1].name, ok[1].description, ok[1].stars) == (5, "a", " Café ", 3)
    assert (ok[2].name, ok[2].description, ok[2].stars) == (None, None, None)
    assert ok[10].name == "café ✓" and ok[10].language is None


def test_rejected_payload_is_copied_exactly(spark):
    rej = rejected(parse_raw(raw_frame(spark))).where("payload_id = 3").first()
    assert rej.payload == PAYLOADS[2][1]


def test_landing_replaces_only_the_landed_date(spark, scratch):
    path = f"{scratch}/raw"
    first = raw_frame(spark).unionByName(raw_frame(spark, PAYLOADS[:2], T2))
    land_raw(first, path, landing_key="a")
    assert read_landed(spark, path).count() == len(PAYLOADS) + 2
    land_raw(raw_frame(spark, PAYLOADS[:3]), path, landing_key="b")
    back = read_landed(spark, path)
    counts = dict(back.groupBy("load_date").count().collect())
    assert counts == {T1.date(): 3, T2.date(): 2}
    got = {r.payload_id: r.payload for r in back.where(F.col("load_date") == T1.date()).collect()}
    assert got == {p[0]: p[1] for p in PAYLOADS[:3]}


def test_versioned_table_keeps_committed_versions(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    df = spark.range(3)
    v1 = table.write(df, "001")
    assert table.write(spark.range(5), "001") == v1      # a committed key is kept
    table.write(spark.range(7), "002")
    assert table.read().count() == 7 and table.read("001").count() == 3
    assert table.read_all().count() == 10


def test_history_table_rebuild_hides_older_closed_rows(spark, scratch):
    from helpers import day_batch, empty_history
    from startrail.operators.history import merge_open, replay_history

    table = HistoryTable(spark, f"{scratch}/h", empty_history(spark).schema)
    table.write_full(empty_history(spark), "000")
    for day, key in [(0, "001"), (1, "002")]:
        _, open_rows = table.read_parts()
        closed, open_after = merge_open(open_rows, day_batch(spark, day), datetime(2024, 1, 1 + day))
        table.write(closed, open_after, key)
    assert table.read().count() == 14
    assert table.read("001").count() == 9
    rebuilt = replay_history(day_batch(spark, 0))
    table.write_full(rebuilt, "003")
    assert table.read().count() == 9


def test_history_compaction_keeps_rows_and_merges_continue(spark, scratch):
    from collections import Counter

    from helpers import day_batch, empty_history
    from startrail.operators.history import merge_parts

    table = HistoryTable(spark, f"{scratch}/h", empty_history(spark).schema)
    table.write_full(empty_history(spark), "000")
    for day, key in [(0, "001"), (1, "002")]:
        _, open_rows = table.read_parts()
        table.write_parts(merge_parts(open_rows, day_batch(spark, day), datetime(2024, 1, 1 + day)), key)
    before = Counter(map(tuple, table.read().collect()))
    table.compact("002a")
    assert Counter(map(tuple, table.read().collect())) == before
    _, open_rows = table.read_parts()
    table.write_parts(merge_parts(open_rows, day_batch(spark, 2), datetime(2024, 1, 3)), "003")
    assert table.read().count() == 21


def test_refresh_and_history_write_round_trip(spark, scratch):
    from collections import Counter

    from helpers import day_batch
    from startrail.operators.history import replay_history
    from startrail.schemas import HISTORY
    from startrail.sources import full_refresh, write_history

    first = full_refresh(spark.range(3), f"{scratch}/staging", "001")
    assert first.count() == 3
    assert full_refresh(spark.range(9), f"{scratch}/staging", "002").count() == 9
    assert full_refresh(spark.range(5), f"{scratch}/staging", "002").count() == 9   # kept
    history = replay_history(day_batch(spark, 0).unionByName(day_batch(spark, 1)))
    stored = write_history(history, f"{scratch}/history", "001", HISTORY)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, history.collect()))
