"""Hard negatives: rows of other labels that score almost as high as a positive.

An anchor's positives are its best-scoring rows of the same label.  Each of them
allows negatives in a window of scores relative to its own, so an anchor's
windows overlap.  Their upper limits split the scores into disjoint slots.
Every block of rows keeps its best rows of each slot, which is all that any
window can need; the blocks' results are combined slot by slot, and merging
the slots from the lowest up answers the windows one after another.

Scores are exact integer inner products.  Anchors and rows meet in blocks of
bounded size, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from startrail.llm.storage import Workspace

#: Anchors and rows of one block.
ANCHORS_AT_ONCE = 8192
ROWS_AT_ONCE = 32768
#: Scores held in memory at once.
SCORES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class Windows:
    """How many positives an anchor has, and which negatives each allows.

    A negative's score lies between ``low`` and ``high`` percent of the
    positive's; the ``negatives`` best stay.
    """

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def quantized(vector: Column, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down; null if a component
    is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of one length as float64, whose products are exact while they fit 53
    bits, and as whole numbers otherwise."""
    flat = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), length)
    largest = max(abs(int(flat.max(initial=0))), abs(int(flat.min(initial=0))))
    return flat.astype(np.float64) if largest ** 2 * max(1, length) < 1 << 52 else flat


def _scored(anchors: pa.Table, rows: pa.Table):
    """Yield (anchor indices, row indices, scores) for vectors of equal length."""
    sizes = [np.asarray(pc.list_value_length(t["vector"])) for t in (anchors, rows)]
    for length in np.intersect1d(*sizes).tolist():
        left, right = (np.flatnonzero(s == length) for s in sizes)
        a, b = _matrix(anchors["vector"].take(left), length), _matrix(rows["vector"].take(right), length)
        if a.dtype != b.dtype:
            a, b = a.astype(np.int64), b.astype(np.int64)
        step = max(1, SCORES_AT_ONCE // len(right))
        for at in range(0, len(left), step):
            yield left[at: at + step], right, (a[at: at + step] @ b.T).astype(np.int64)


def _first(group: np.ndarray, score: np.ndarray, row_id: np.ndarray, count: int) -> np.ndarray:
    """Indices of the first ``count`` of each group, by score downwards, then id."""
    order = np.lexsort((row_id, -score, group))
    begins = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[place < count]


def _best_positives(count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        anchor_ids, ids = anchors["row_id"].to_numpy(), rows["row_id"].to_numpy()
        anchor_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        for left, right, scores in _scored(anchors, rows):
            allowed = ((anchor_labels[left, None] == labels[right])
                       & (anchor_ids[left, None] != ids[right]))
            if scores.shape[1] > count:
                # Nothing below a row's count-th best score can be among the first.
                ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
                allowed &= scores >= np.partition(ranked, -count, axis=1)[:, -count, None]
            a, b = np.nonzero(allowed)
            best = _first(a, scores[a, b], ids[right[b]], count)
            found.append((anchor_ids[left[a[best]]], ids[right[b[best]]], scores[a[best], b[best]]))
        return _table(found, ["anchor_id", "positive_id", "score"])

    return run


def _best_of_slots(windows: Windows):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        anchor_ids, ids = anchors["row_id"].to_numpy(), rows["row_id"].to_numpy()
        anchor_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        limits = np.full((len(anchors), windows.positives), np.iinfo(np.int64).min)
        for n, uppers in enumerate(anchors["uppers"].to_pylist()):
            limits[n, : len(uppers)] = uppers
        lowest = anchors["lowest"].to_numpy()
        for left, right, scores in _scored(anchors, rows):
            a, b = np.nonzero((scores <= limits[left, :1]) & (scores >= lowest[left, None])
                              & (anchor_labels[left, None] != labels[right]))
            score = scores[a, b]
            # Slot n holds the scores that n upper limits reach, so windows 1 to n allow them.
            slot = (limits[left[a]] >= score[:, None]).sum(axis=1)
            best = _first(a * (windows.positives + 1) + slot, score, ids[right[b]], windows.negatives)
            found.append((anchor_ids[left[a[best]]], slot[best], ids[right[b[best]]], score[best]))
        return _table(found, ["anchor_id", "slot", "negative_id", "score"])

    return run


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], names=names)


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: int, shards: int, run, schema: str) -> DataFrame:
    """Apply ``run`` to every block of anchors and every block of rows."""
    spread = lambda n: F.pmod(F.monotonically_increasing_id() % 1_000_003, F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", spread(blocks)).withColumn("shard", others(shards))
    right = rows.withColumn("shard", spread(shards)).withColumn("block", others(blocks))
    # A fixed number of tasks: these tables are small for the work that they give.
    both = [t.toDF(*t.columns).repartition(blocks * shards, "block", "shard").groupBy("block", "shard")
            for t in (left, right)]
    return both[0].cogroup(both[1]).applyInArrow(run, schema)


def _best(rows: DataFrame, keys: list[str], row_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), row_id)
    return rows.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= count).drop("_nth")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, windows: Windows = Windows()) -> DataFrame:
    """The best negatives of every anchor and positive.

    ``rows`` has row_id, label (whole numbers) and vector (an array of whole
    numbers, see ``quantized``).  ``is_anchor`` tells the anchors among them.
    Higher scores come first, ties by smaller row_id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null in row_id, label or vector take no part.  Repeated rows
    count once, and rows with the anchor's own row_id are not its positives.
    Vectors of different lengths are not compared.  A positive with a score
    below zero has no negatives, and an empty table gives no rows.  Products
    must fit 64 bits.
    """
    space = Workspace(rows.sparkSession, "hard-negatives")
    rows = space.save(rows.select(
        F.col("row_id").cast("long").alias("row_id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("is_anchor"))
        .where("row_id is not null and label is not null and vector is not null").distinct(), "rows")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-rows.count() // ROWS_AT_ONCE), -(-min(partitions, 64) // blocks))

    found = _in_blocks(anchors, rows, blocks, shards, _best_positives(windows.positives),
                       "anchor_id long, positive_id long, score long")
    positives = space.save(_best(found, ["anchor_id"], "positive_id", windows.positives), "positives")

    # An anchor's positives in order, with the upper limits that part its slots.
    place = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "positive_id")
    upper = F.floor(F.col("score").cast("decimal(20,0)") * windows.high / 100).cast("long")
    limits = positives.withColumns({"slot": F.row_number().over(place), "upper": upper})
    by_anchor = limits.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "upper", "positive_id", "score"))).alias("positives"))
    lowest = F.ceil(F.array_min("positives.score").cast("decimal(20,0)") * windows.low / 100).cast("long")
    limited = anchors.join(by_anchor.select(
        F.col("anchor_id").alias("row_id"), F.col("positives.upper").alias("uppers"), lowest.alias("lowest")), "row_id")
    found = _in_blocks(limited, rows, blocks, shards, _best_of_slots(windows),
                       "anchor_id long, slot long, negative_id long, score long")
    slots = _best(found, ["anchor_id", "slot"], "negative_id", windows.negatives).groupBy("anchor_id").agg(
        F.collect_list(F.struct((-F.col("score")).alias("below"), "negative_id", "slot")).alias("found"))
    return _answer(by_anchor.join(slots, "anchor_id"), windows)


def _answer(anchors: DataFrame, windows: Windows) -> DataFrame:
    """Merge each anchor's slots from the lowest up; after slot n the merged list
    holds the first negatives below the n-th upper limit, which answers window n."""
    kind = "array<struct<below: bigint, negative_id: bigint, slot: bigint>>"

    def merge(state: Column, positive: Column) -> Column:
        slot = F.filter("found", lambda row: row["slot"] == positive["slot"])
        best = F.slice(F.array_sort(F.concat(state["best"], slot)), 1, windows.negatives)
        return F.struct(best.alias("best"), F.concat(state["windows"], F.array(F.struct(
            positive["positive_id"].alias("positive_id"), positive["score"].alias("positive_score"),
            best.alias("negatives")))).alias("windows"))

    start = F.struct(F.array().cast(kind).alias("best"), F.array().cast(
        f"array<struct<positive_id: bigint, positive_score: bigint, negatives: {kind}>>").alias("windows"))
    merged = F.aggregate(F.reverse("positives"), start, merge)["windows"]
    each = anchors.select("anchor_id", F.explode(merged).alias("_w")).select("anchor_id", "_w.*")
    out = each.select("anchor_id", "positive_id", F.posexplode("negatives").alias("_at", "_n"), "positive_score")
    score = -F.col("_n.below")
    # What lies below the window comes last in its list, so ranks have no gaps.
    inside = score.cast("decimal(20,0)") * 100 >= F.col("positive_score").cast("decimal(20,0)") * windows.low
    return out.where(inside).select(
        "anchor_id", "positive_id", (F.col("_at") + 1).alias("rank"), F.col("_n.negative_id").alias("negative_id"),
        "positive_score", score.alias("negative_score"))
