"""Groups of near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles.  Its signature gives every shingle
a random order of all slots and lets it enter them one after another with
ever larger values; the least value of a slot stays.  As the values of one
shingle depend on each other, estimates vary less than with independent
hashes, and a shingle stops as soon as no slot can still be lowered.

Signatures are cut into bands.  Documents with an equal band are candidates;
each is compared with the most central one of its band on the full shingle sets, and
linked documents are grouped by union-find.  Where a band then still holds
documents of several groups, all pairs between those groups are compared too,
so no link is lost for want of a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.llm.components import connect
from startrail.llm.storage import Workspace, attach_groups
from startrail.llm.words import LARGEST, MULTIPLIER, U64, WHITE_SPACE, lists, mix, sequence_hashes, signed, split_words

#: 42 bands of 6 slots miss a pair of similarity 0.8 three times in a million.
BANDS = 42
ROWS = 6
SLOTS = BANDS * ROWS

#: Bits of a set's parities, by which pairs are told apart without the sets.
PARITIES = 2048

#: Shingles whose orders are held in memory at once.
AT_ONCE = 4096


def shingles(words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order, and their number.

    A text with fewer than ``length`` words, but not none, is one shingle.
    """
    sizes = np.diff(words.bounds)
    hashes = sequence_hashes(words.hash, length)
    short = {n: sequence_hashes(words.hash, n) for n in range(1, length) if (sizes == n).any()}
    found = []
    for first, n in zip(words.bounds[:-1].tolist(), sizes.tolist()):
        if n >= length:
            found.append(np.unique(hashes[first: first + n - length + 1]))
        else:
            found.append(short[n][first: first + 1] if n else hashes[:0])
    return np.concatenate(found) if found else hashes[:0], np.array(list(map(len, found)), np.int64)


def signatures(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of sets of hashes: one row of SLOTS values for each set."""
    lowest = np.full((len(counts), SLOTS), LARGEST)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = 0
    while first < len(counts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + AT_ONCE, "right")) - 1)
        for at in range(bounds[first], bounds[last], AT_ONCE):  # more than one turn for a large set only
            end = min(at + AT_ONCE, bounds[last]) if last == first + 1 else bounds[last]
            owner = np.repeat(np.arange(last - first), np.diff(np.clip(bounds[first: last + 1], at, end)))
            _enter(elements[at:end], owner, lowest[first:last])
            if end == bounds[last]:
                break
        first = last
    return lowest


def _enter(elements: np.ndarray, owner: np.ndarray, lowest: np.ndarray) -> None:
    """Let the elements enter the slots of their sets, in ``lowest``."""
    order = np.tile(np.arange(SLOTS, dtype=np.int16), (len(elements), 1))
    rows = np.arange(len(elements))
    for level in range(SLOTS):
        # Values at this level begin at ``level``: where all slots are lower, nothing can change.
        open_sets = (lowest.max(axis=1) >> U64(32)) >= level
        live = open_sets[owner]
        if not live.any():
            return
        if live.mean() < 0.7:
            elements, owner, order = elements[live], owner[live], order[live]
            rows = np.arange(len(elements))
        random = mix(elements + U64((level + 1) * int(MULTIPLIER) & int(LARGEST)))
        pick = level + (((random & U64(0xFFFFFFFF)) * U64(SLOTS - level)) >> U64(32)).astype(np.int64)
        slot = order[rows, pick]
        order[rows, pick] = order[:, level]
        np.minimum.at(lowest.reshape(-1), owner * SLOTS + slot, U64(level << 32) | (random >> U64(32)))


def parities(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each set and each of PARITIES values of a hash, whether an odd number of elements has it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    cells = owner * PARITIES + (elements % U64(PARITIES)).astype(np.int64)
    odd = np.bincount(cells, minlength=len(counts) * PARITIES) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sketch(docs: DataFrame, length: int) -> DataFrame:
    """For each document the number of shingles, a digest of the set, its bands, and what tells pairs apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), WHITE_SPACE, fold_case=True):
                elements, counts = shingles(words, length)
                sums = [np.concatenate([[U64(0)], np.cumsum(mix(elements ^ U64(salt)))]) for salt in (1, 2)]
                bounds = np.concatenate([[0], np.cumsum(counts)])
                digest = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
                slots = signatures(elements, counts).reshape(-1, BANDS, ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=U64), slots.shape[:2])
                for row in range(ROWS):
                    bands = mix(bands * MULTIPLIER + slots[:, :, row])
                short = np.zeros((words.texts, -(-SLOTS // 8) * 8), np.uint8)
                short[:, :SLOTS] = slots.reshape(-1, SLOTS) & U64(0xFF)
                part = batch.slice(words.first_text, words.texts)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(counts), pa.array([d.tobytes() for d in digest], pa.binary()),
                    lists(signed(bands.reshape(-1)), np.full(words.texts, BANDS)),
                    lists(pa.array(short.view(np.int64).reshape(-1)), np.full(words.texts, short.shape[1] // 8)),
                    lists(pa.array(parities(elements, counts)), np.full(words.texts, PARITIES // 64))],
                    names=["doc_id", "n_shingles", "digest", "bands", "slots", "parities"])

    return docs.mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, slots array<long>, parities array<long>")


def _few_differ(percent: int) -> str:
    """Whether the parities of ``a`` and ``b`` leave room for a link.

    Each element that only one of them has turns one parity, so they never differ
    in more places than the sets in elements, and no link is lost.
    """
    return (f"aggregate(zip_with(a.parities, b.parities, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"
            f" * {100 + percent} <= (a.shingles + b.shingles) * {100 - percent}")


def _may_link(percent: int) -> str:
    """Whether the slots of ``a`` and ``b``, a byte for each, differ in few enough places.

    The limit lies five standard deviations above what linked sets show, so
    the full comparison that follows misses none for this.
    """
    share = percent / 100
    limit = SLOTS * (1 - share) + 5 * (SLOTS * share * (1 - share)) ** 0.5
    # A byte that differs ends up with its lowest bit set.
    differing = "zip_with(a.slots, b.slots, (x, y) -> x ^ y)"
    for shift in (4, 2, 1):
        differing = f"transform({differing}, x -> x | shiftrightunsigned(x, {shift}))"
    return f"aggregate({differing}, 0, (n, x) -> n + bit_count(x & {0x0101010101010101}L)) <= {limit:.1f}"


def _shingle_sets(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), WHITE_SPACE, fold_case=True):
                elements, counts = shingles(words, length)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first_text, words.texts),
                                                  lists(signed(elements), counts)], names=["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    ``b`` may be the same in very many pairs, so its set joins while rows are small.
    """
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(of("b"), "b").join(of("a"), "a").select(
        "a", "b", F.size(F.array_intersect("a_set", "b_set")).cast("long").alias("common"),
        (F.size("a_set") + F.size("b_set")).cast("long").alias("total"))
    return both.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Words are runs of characters other than ASCII white space, A-Z as a-z.
    Returns for each document doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to) and kept, true for that document.  ``percent``
    below 80 needs more bands.

    Texts without words, null among them, are linked with nothing and kept, and
    so are rows without doc_id, whose component_id is null.  Repeated rows each
    give a row.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = space.save(_sketch(texts, shingle_words), "sketch")

    # Documents with the same set are one node from here on, named after the smallest doc_id.
    same = space.save(sketch.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("shingles"),
        F.count(F.lit(1)).alias("size")), "same")
    nodes = sketch.join(same.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"]).select(
        F.col("doc_id").alias("node"), F.explode(F.array_distinct("bands")).alias("band"))
    shared = nodes.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    bands = space.save(nodes.join(shared, "band"), "bands")
    # The original of many copies is more like each copy than these are like each other, so it
    # shares its bands with the most nodes; the others of a band are compared with such a node.
    central = bands.groupBy("node").agg(F.sum("size").alias("near"))
    first = bands.select("band", "node").join(central, "node").groupBy("band").agg(
        F.max(F.struct("near", "node"))["node"].alias("first"))
    members = space.save(bands.select("band", "node").join(first, "band"), "members")

    involved = members.select(F.col("node").alias("doc_id")).distinct()
    sets = space.save(_shingle_sets(texts.join(involved, "doc_id", "left_semi"), shingle_words)
                      .dropDuplicates(["node"]), "sets")
    stars = members.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = space.save(_linked(stars, sets, percent), "links")
    groups = connect(links, space, "groups")

    # Bands that still hold several groups: compare what has not been compared.
    placed = members.join(groups, "node", "left").select(
        "band", "node", "first", F.coalesce("label", "node").alias("label"))
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
        "low < high").select("band")
    left = space.save(placed.join(mixed, "band").join(
        same.select("node", "shingles", "digest"), "node").join(
        sketch.select(F.col("doc_id").alias("node"), "digest", "slots", "parities", "bands"), ["node", "digest"]), "mixed")
    a, b = left.alias("a"), left.alias("b")
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.label") != F.col("b.label"))
                   & (F.col("a.node") != F.col("a.first")) & (F.col("b.node") != F.col("b.first"))
                   & (F.least("a.shingles", "b.shingles") * 100 >= F.greatest("a.shingles", "b.shingles") * percent)
                   & F.expr(_few_differ(percent)) & F.expr(_may_link(percent))
                   # Of the bands that a pair shares, one brings it forward.
                   & (F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.band"))
                   ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    more = space.save(_linked(pairs, sets, percent), "more-links")
    if not more.isEmpty():
        groups = connect(links.union(more), space, "all-groups")

    same = same.join(groups, "node", "left").select(
        "digest", F.coalesce("label", "node").alias("component_id"), "size")
    return attach_groups(sketch.select("doc_id", "n_shingles", "digest"), same, ["digest"], "size").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
