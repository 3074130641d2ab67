"""Connected groups of a large graph given as links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.llm.storage import Workspace


def union_find(a: np.ndarray, b: np.ndarray) -> dict[int, int]:
    """The least member of each node's group, for the links a[i] - b[i]."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while (up := parent[x]) != top:
            parent[x], x = top, up
        return top

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in list(parent)}


def connect(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the least node of its group.

    Each task first joins the links that it reads by union-find, which leaves
    one link for each of its nodes.  Across tasks the least label then spreads
    over the links, and every node also takes its label's label, so the number
    of rounds grows with the logarithm of a group's diameter.
    """

    def forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = [f for f in frames if len(f)]
        if read:
            rows = pd.concat(read)
            found = union_find(rows["a"].to_numpy(), rows["b"].to_numpy())
            yield pd.DataFrame({"a": list(found.keys()), "b": list(found.values())}, dtype="int64")

    stars = space.save(links.select("a", "b").mapInPandas(forest, "a long, b long"), f"{name}-stars")
    both = stars.union(stars.select("b", "a")).where("a != b")
    labels = space.save(stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        least = (both.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        spread = labels.join(least, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = space.save(spread.join(jump, "label", "left").select(
            "node", "old", F.least("label", "next").alias("label")), f"{name}-{turn}")
        changed = after.where("old != label").limit(1).count()
        space.drop(f"{name}-{turn - 1}")
        labels = after.select("node", "label")
        if not changed:
            return labels
