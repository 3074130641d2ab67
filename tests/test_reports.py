from datetime import datetime

import pytest
from startrail.operators import trends as T

from helpers import D1, D2, D3, empty_history


def test_null_stars_rank_first(spark):
    h = spark.createDataFrame(
        [(1, "a", None, None, None, "DE", "f", D1, None, True),
         (2, "b", None, None, 9, "DE", "f", D1, None, True)], empty_history(spark).schema)
    assert [r.repo_id for r in T.top_starred(h).orderBy("rank").collect()] == [1, 2]


def test_trends_as_of(spark):
    ts = datetime(2024, 1, 2, 12)
    h = spark.createDataFrame(
        [(1, "a", None, None, 5, "DE", "f", D1, D2, False),
         (1, "a", None, None, 8, "DE", "f", D2, D3, False),
         (1, "a", None, None, 9, "DE", "f", D3, None, True)], empty_history(spark).schema)
    got = [tuple(r) for r in T.trends_as_of(h, ts).collect()]
    assert got == [(1, "a", "DE", 8, 5, 3, __import__("decimal").Decimal("60.00"), D2)]
