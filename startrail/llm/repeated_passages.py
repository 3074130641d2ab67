"""Removal of passages of 50 words or more that an earlier document has too.

The method is that of fixed blocks as anchors.  Documents are cut into blocks
of five words, which form the index, and rolling windows of five words probe
it.  Both sides keep only the least hash of every nine that follow each other
block by block: 50 shared words always hold nine whole blocks of either
document, and both sides keep the same one.  This leaves a fifth of the probes
and loses no passage.

Around each anchor that two documents share, the match is extended: all
50-word windows over it are hashed and joined, which decides.  No pairs of
documents are formed, so a passage in very many of them costs no more than its
length in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.llm.storage import Workspace, attach_groups
from startrail.llm.words import WHITE_SPACE, lists, local_minima, sequence_hashes, signed, split_words

WINDOW = 50
BLOCK = 5
#: Whole blocks in any window, wherever it begins.
BLOCKS = (WINDOW - BLOCK + 1) // BLOCK

#: ``doc_key`` is a short hash of the text.  It parts rows that share a doc_id,
#: and is short because it goes along with every anchor and window.
DOC = ["doc_id", "doc_key"]


def _anchors(docs: DataFrame, blocks_only: bool) -> DataFrame:
    """The chosen rolling windows of every document, or only those that are its blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2), WHITE_SPACE, fold_case=False):
                owner = words.owner()
                hashes = sequence_hashes(words.hash, BLOCK)
                owner = owner[: len(hashes)]
                chosen = local_minima(hashes, BLOCKS, BLOCK) & words.runs(BLOCK, words.owner())[: len(hashes)]
                chosen &= np.diff(words.bounds)[owner] >= WINDOW
                position = np.arange(len(hashes)) - words.bounds[owner]
                if blocks_only:
                    chosen &= position % BLOCK == 0
                at = np.flatnonzero(chosen)
                part = batch.slice(words.first_text, words.texts)
                texts = pa.array(owner[at])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(texts), part.column(1).take(texts),
                    pa.array(position[at].astype(np.int32)), signed(hashes[at])],
                    names=["doc_id", "doc_key", "position", "anchor"])

    return docs.mapInArrow(run, "doc_id long, doc_key long, position int, anchor long")


def _totals(docs: DataFrame) -> DataFrame:
    """Number of words and digest of each document as it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests = [], []
            for words in split_words(batch.column(2), WHITE_SPACE, fold_case=False):
                for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                    counts.append(b - a)
                    digests.append(_digest(words, np.arange(a, b)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                              pa.array(digests, pa.binary())],
                                             names=["doc_id", "doc_key", "n_words", "digest"])

    return docs.mapInArrow(run, "doc_id long, doc_key long, n_words long, digest binary")


def _digest(words, kept: np.ndarray) -> bytes:
    """SHA-256 of the given words joined by one space."""
    begin, end = words.begin[kept], words.end[kept]
    # Words stay next to each other in long runs; a space is all that parts most of them.
    breaks = np.flatnonzero((np.diff(kept) != 1) | (begin[1:] - end[:-1] != 1)
                            | (words.data[end[:-1]] != 0x20)) if len(kept) > 1 else np.zeros(0, np.int64)
    first = np.concatenate([begin[:1], begin[1:][breaks]])
    last = np.concatenate([end[:-1][breaks], end[-1:]])
    data = memoryview(words.data)
    return hashlib.sha256(b" ".join([data[a:b] for a, b in zip(first, last)])).digest()


def _windows(found: DataFrame) -> DataFrame:
    """Hashes of all 50-word windows over the given positions of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2), WHITE_SPACE, fold_case=False):
                part = batch.slice(words.first_text, words.texts)
                marks = np.zeros(len(words.hash) + 1, np.int32)
                anchors = part.column(3)
                at = anchors.flatten().to_numpy() + np.repeat(words.bounds[:-1], anchors.value_lengths().to_numpy())
                np.add.at(marks, np.maximum(at - (WINDOW - BLOCK), 0), 1)
                np.add.at(marks, at + 1, -1)
                begins = np.flatnonzero((np.cumsum(marks[:-1]) > 0) & words.runs(WINDOW, words.owner()))
                owner = words.owner()[begins]
                windows = pa.StructArray.from_arrays([
                    pa.array((begins - words.bounds[owner]).astype(np.int32)),
                    signed(sequence_hashes(words.hash, WINDOW)[begins])], names=["start", "window"])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), lists(windows, np.bincount(owner, minlength=words.texts))],
                    names=["doc_id", "doc_key", "windows"])

    return found.select(*DOC, "text", "positions").mapInArrow(
        run, "doc_id long, doc_key long, windows array<struct<start:int,window:long>>")


def _shared_by(places: DataFrame, key: str) -> DataFrame:
    """For each value of ``key`` the first and the last document that has it, and in how many places."""
    return places.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                   F.count(F.lit(1)).alias("size"))


def _cut(found: DataFrame) -> DataFrame:
    """Take out the windows that begin at ``starts``; also returns the text that is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for words in split_words(batch.column(2), WHITE_SPACE, fold_case=False):
                starts = batch.column(3).slice(words.first_text, words.texts)
                for text, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    marks = np.zeros(b - a + WINDOW + 1, np.int32)
                    at = starts[text].values.to_numpy()
                    np.add.at(marks, at, 1)
                    np.add.at(marks, at + WINDOW, -1)
                    gone = np.cumsum(marks)[: b - a] > 0
                    removed.append(int(gone.sum()))
                    digests.append(_digest(words, a + np.flatnonzero(~gone)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(removed, pa.int64()),
                                              pa.array(digests, pa.binary())],
                                             names=["doc_id", "doc_key", "cut_words", "cut_digest"])

    return found.select(*DOC, "text", "starts").mapInArrow(
        run, "doc_id long, doc_key long, cut_words long, cut_digest binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each document the passages that a smaller doc_id has as well.

    Words are runs of characters other than ASCII white space.  A word goes
    when it lies in 50 consecutive words that also follow each other in a
    document with a smaller doc_id, as both were before any removal.  Returns
    doc_id, n_words, n_removed and kept_sha256, the digest of the words that
    stay, joined by single spaces.

    Null and empty texts have no words.  Rows with equal doc_id never remove
    words from each other, and rows without one neither lose words nor cause a
    loss.  Repeated rows each give a row.
    """
    space = Workspace(docs.sparkSession, "repeated-passages")
    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        (F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFF))).alias("doc_key"), F.col("text").cast("string").alias("text"))
    texts = every.where("doc_id is not null")

    # A document that is a copy as a whole loses all words; its windows are those of the first one.
    totals = space.save(_totals(every), "totals")
    groups = space.save(totals.where(F.col("n_words") >= WINDOW).groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("size")).where("size > 1"), "groups")
    totals = space.save(attach_groups(totals, groups, ["digest"], "size").select(
        *DOC, "n_words", "digest", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("copy")), "copies")
    space.drop("totals")
    space.drop("groups")

    blocks = _anchors(texts, blocks_only=True)
    index = space.save(_shared_by(blocks, "anchor"), "index")
    hits = space.save(attach_groups(_anchors(texts, blocks_only=False), index, ["anchor"], "size")
                      .where("doc_id != low or doc_id != high"), "hits")
    space.drop("index")
    # Where one document alone has the block, its own windows are needed to compare with.
    single = hits.where("low = high").select("anchor").distinct()
    shared = hits.select(*DOC, "position").unionByName(
        blocks.join(single, "anchor", "left_semi").select(*DOC, "position"))
    positions = shared.groupBy(*DOC).agg(F.collect_set("position").alias("positions")).join(
        totals.where("copy").select(*DOC), DOC, "left_anti")

    windows = space.save(_windows(texts.join(positions, DOC)), "windows")
    space.drop("hits")
    starts = windows.select(*DOC, F.explode("windows").alias("at")).select(*DOC, "at.start", "at.window")
    first = space.save(_shared_by(starts, "window").where("low < high"), "first")
    repeats = space.save(attach_groups(starts, first, ["window"], "size").where("doc_id > low")
                         .groupBy(*DOC).agg(F.collect_set("start").alias("starts")), "repeats")
    space.drop("windows")
    space.drop("first")
    cut = _cut(texts.join(repeats, DOC)).dropDuplicates(DOC)

    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return totals.join(cut, DOC, "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("cut_words", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), nothing).otherwise(F.lower(F.hex(F.coalesce("cut_digest", "digest")))).alias("kept_sha256"))
