"""Passages of benchmark items in documents, found by winnowing.

Of every six consecutive five-word hashes the least is a fingerprint, in items
and in documents alike.  Any ten consecutive words that they share therefore
share a fingerprint too.  Fingerprints are compared first; around each that
agrees, the match is extended to all ten-word windows that contain it, and
these are joined with the windows of the items.  Items of fewer than ten words
are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.llm.storage import Workspace
from startrail.llm.words import (NOT_ALPHANUMERIC, U64, lists, local_minima, sequence_hashes,
                                 signed, split_words)

WINDOW = 10
GRAM = 5
#: Every run of this many grams lies in one window and holds a fingerprint.
RUN = WINDOW - GRAM + 1
#: Size of the filter of item hashes that is sent to all tasks: 2 MB.  A fuller
#: filter lets more hashes through to the join and loses none.
FILTER_BITS = 1 << 24


def _item_hashes(items: DataFrame) -> DataFrame:
    """One row for each window (length above 0) and fingerprint (length 0) of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), NOT_ALPHANUMERIC, fold_case=True):
                owner, sizes = words.owner(), np.diff(words.bounds)
                found = []
                for length in range(1, WINDOW + 1):
                    whole = words.runs(length, owner)
                    if length < WINDOW:
                        whole[whole] = sizes[owner[whole]] == length
                    at = np.flatnonzero(whole)
                    found.append((owner[at], length, sequence_hashes(words.hash, length)[at]))
                grams = sequence_hashes(words.hash, GRAM)
                at = np.flatnonzero(local_minima(grams, RUN) & words.runs(GRAM, owner)[: len(grams)])
                found.append((owner[at], 0, grams[at]))
                texts = np.concatenate([f[0] for f in found]) + words.first_text
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(texts)),
                    pa.array(np.concatenate([np.full(len(f[0]), f[1], np.int32) for f in found])),
                    signed(np.concatenate([f[2] for f in found]))], names=["item_id", "length", "hash"])

    return (items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
            .mapInArrow(run, "item_id string, length int, hash long").distinct())


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each hash modulo FILTER_BITS; Spark joins them into bytes-long words."""
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    words = (hashes.select(F.shiftright(bit, 5).alias("word"), F.expr(f"shiftleft(1L, int(pmod(hash, {FILTER_BITS}) & 31))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS >> 5, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def find_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of each document occurs in ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z.  A
    word is hit when it lies in ten consecutive words that also stand in an
    item, or in the whole of an item that has fewer.  Returns for each document
    doc_id, n_words, n_hit, n_items, items_sha256 (of the items' ids, sorted as
    strings and joined by commas) and contaminated.

    Null and empty texts have no words.  Repeated rows give one row.  Items
    without an id mark words but are not counted.  An empty benchmark hits
    nothing.
    """
    space = Workspace(docs.sparkSession, "benchmark-overlap")
    hashes = space.save(_item_hashes(benchmark), "items")
    windows = hashes.where("length > 0")
    known = docs.sparkSession.sparkContext.broadcast(_filter(hashes))
    shorter = [r[0] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value

        def passes(values: np.ndarray) -> np.ndarray:
            at = (values & U64(FILTER_BITS - 1)).astype(np.int64)
            return (bits[at >> 5] >> (at & 31).astype(np.uint32)) & np.uint32(1) > 0

        for batch in batches:
            for words in split_words(batch.column(2), NOT_ALPHANUMERIC, fold_case=True):
                owner = words.owner()
                grams = sequence_hashes(words.hash, GRAM)
                near = np.flatnonzero(local_minima(grams, RUN) & passes(grams))
                begins = np.unique((near[:, None] - np.arange(RUN)).ravel())
                begins = begins[begins >= 0]
                begins = begins[words.runs(WINDOW, owner)[begins]]
                found = [(begins, WINDOW, sequence_hashes(words.hash, WINDOW)[begins])]
                for length in shorter:
                    at = np.flatnonzero(words.runs(length, owner))
                    found.append((at, length, sequence_hashes(words.hash, length)[at]))
                found = [(at[ok], length, h[ok]) for at, length, h in found for ok in [passes(h)]]
                at = np.concatenate([f[0] for f in found])
                order = np.argsort(at, kind="stable")
                at = at[order]
                matches = pa.StructArray.from_arrays([
                    pa.array((at - words.bounds[owner[at]]).astype(np.int32)),
                    pa.array(np.concatenate([np.full(len(f[0]), f[1], np.int32) for f in found])[order]),
                    signed(np.concatenate([f[2] for f in found])[order])], names=["start", "length", "hash"])
                part = batch.slice(words.first_text, words.texts)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(np.diff(words.bounds).astype(np.int64)),
                    lists(matches, np.bincount(owner[at], minlength=words.texts))],
                    names=["doc_id", "doc_key", "n_words", "matches"])

    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("doc_key"),
        F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, doc_key long, n_words long, matches array<struct<start:int,length:int,hash:long>>")
    # Documents without a match get a hash of their own, so they don't meet in one task.
    rows = found.select("doc_id", "doc_key", "n_words", F.explode_outer("matches").alias("match")).select(
        "doc_id", "doc_key", "n_words", "match.start", F.coalesce("match.length", F.lit(-1)).alias("length"),
        F.coalesce("match.hash", F.xxhash64("doc_id", "doc_key")).alias("hash"))
    items = windows.select("item_id", "length", "hash", F.lit(True).alias("hit"))
    spans = F.collect_set(F.when(F.col("hit"), F.struct("start", "length")))
    ids = F.array_sort(F.collect_set("item_id"))
    covered = F.expr("""aggregate(array_sort(spans), named_struct('upto', 0, 'n', 0L),
        (a, s) -> named_struct('upto', greatest(a.upto, s.start + s.length),
            'n', a.n + greatest(0, s.start + s.length - greatest(a.upto, s.start))), a -> a.n)""")
    return (rows.join(items, ["length", "hash"], "left").groupBy("doc_id", "doc_key", "n_words")
            .agg(spans.alias("spans"), ids.alias("items"))
            .select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                    (F.size("spans") > 0).alias("contaminated")))
