"""Phrases whose words keep together, mined by sampling.

A sample of the documents proposes the frequent phrases.  One pass over all
documents then counts the proposals and their negative border exactly: every
phrase whose parts, a word shorter at either end, were proposed.  If a border
phrase turns out frequent, the sample had missed it, and longer phrases around
it were left out.  A further pass counts these.  It treats phrases not counted
yet as if they could be frequent, so it finds all that is missing at once.

Tasks know the proposed phrases by a bit table of bounded size.  Where two
phrases share their bits, more is counted than needed, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from startrail.llm.storage import Workspace, attach_groups
from startrail.llm.words import MULTIPLIER, U64, Words, mix, sequence_hashes, signed, split_words

_bytes = np.arange(256)
#: Words end at a space, a tab or what ends a piece of text: . , ; : ! ? and the bytes 10 to 13.
ENDS_PIECE = np.isin(_bytes, list(b".,;:!?\n\x0b\x0c\r"))
ENDS_WORD = ENDS_PIECE | np.isin(_bytes, list(b" \t"))

#: One document in so many proposes phrases: those found at least twice among them.
SAMPLE = 16
#: A bit table has at most two to this power bits (128 MB).
MOST_BITS = 30
#: Phrases that a task collects before it passes on their counts.
AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Rules:
    """Which phrases count.  ``covered`` percent of a phrase's occurrences inside
    a longer one make it part of that."""

    longest: int = 4
    support: int = 30
    covered: int = 80
    scale: int = 2_000_000
    top: int = 2000


def phrase_keys(words: Words, languages: np.ndarray, length: int) -> np.ndarray:
    """For each word the key of the phrase of ``length`` words that begins there,
    within its language; the last three bits hold the length.  61 bits tell
    phrases apart: among ten billion, one in a million frequent ones errs at most
    with a chance of about one in two hundred."""
    hashes = sequence_hashes(words.hash, length)
    return (mix(hashes ^ languages[: len(hashes)]) & ~U64(7)) | U64(length)


class BitTable:
    """A set of keys as bits, two for each key."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.shift = bits, U64(64 - (len(bits) * 8).bit_length() + 1)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys * MULTIPLIER) >> self.shift, mix(keys) >> self.shift

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set."""
        one, two = self.places(keys)
        bit = lambda at: (self.bits[at >> U64(3)] >> (at & U64(7)).astype(np.uint8)) & 1
        return (bit(one) & bit(two)).astype(bool)


def bit_table(keys: DataFrame) -> BitTable:
    """The bit table of a column of keys: segments are made in tasks and put together here."""
    power = min(MOST_BITS, max(16, (keys.count() * 16).bit_length()))
    size = min(power, 20) - 3
    table = BitTable(np.zeros(1 << (power - 3), np.uint8))
    places, shift = table.places, size + 3

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(np.concatenate(places(batch.column(0).to_numpy().view(U64))))
            yield pa.RecordBatch.from_arrays([signed(at >> U64(shift)), signed(at)], names=["segment", "place"])

    def packed(group: pa.Table) -> pa.Table:
        at = group["place"].to_numpy()
        bits = np.zeros(8 << size, np.uint8)
        bits[at & ((8 << size) - 1)] = 1
        return pa.table({"segment": group["segment"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = keys.mapInArrow(segments, "segment long, place long").groupBy("segment").applyInArrow(
        packed, "segment long, bits binary")
    for row in found.toLocalIterator():
        table.bits[row.segment << size: (row.segment + 1) << size] = np.frombuffer(row.bits, np.uint8)
    return table


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words of a batch (text, language number), for each word its language and a
    number that changes wherever no phrase goes on."""
    numbers = mix((batch.column(1).to_numpy().view(U64) + U64(1)) * MULTIPLIER)
    for words in split_words(batch.column(0), ENDS_WORD, fold_case=True):
        owner = words.owner()
        yield words, numbers[words.first_text + owner], np.cumsum(ENDS_PIECE[words.data])[words.begin] + owner


def _border(words: Words, section: np.ndarray, keys: list[np.ndarray], proposed: BitTable | None) -> list[np.ndarray]:
    """For each length, which phrases a pass counts: those whose parts were
    proposed, in turn for the same reason.  Without proposals that is all phrases."""
    counted, open_ = [], np.ones(len(keys[0]), bool)
    for length, of in enumerate(keys, 1):
        if length > 1:
            open_ = open_[:-1] & open_[1:] & words.runs(length, section)[: len(of)]
        counted.append(open_)
        open_ = open_ if proposed is None else open_ & proposed.has(of)
    return counted


def _missed(words: Words, section: np.ndarray, keys: list[np.ndarray], proposed: BitTable,
            frequent: BitTable) -> list[np.ndarray]:
    """For each length, the phrases that a pass with these proposals left out and
    that can be frequent: none of their parts was counted and found rare."""
    missed, open_ = [], np.ones(len(keys[0]), bool)
    for length, (of, counted) in enumerate(zip(keys, _border(words, section, keys, proposed)), 1):
        if length > 1:
            open_ = open_[:-1] & open_[1:] & words.runs(length, section)[: len(of)]
        missed.append(open_ & ~counted)
        open_ = open_ & (~counted | frequent.has(of))
    return missed


def _count(texts: DataFrame, rules: Rules, choose, *tables) -> DataFrame:
    """Occurrences by key of the phrases that ``choose`` picks with these bit
    tables.  A language's number is the key of all its words together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counts() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([signed(found), pa.array(n)], names=["key", "n"])

        for batch in batches:
            all_words = np.zeros(len(batch), np.int64)
            for words, languages, section in _pieces(batch):
                all_words[words.first_text: words.first_text + words.texts] = np.diff(words.bounds)
                keys = [phrase_keys(words, languages, n) for n in range(1, rules.longest + 1)]
                chosen = choose(words, section, keys, *[t and t.value for t in tables])
                waiting += [of[picked] for of, picked in zip(keys, chosen)]
                size += sum(map(np.count_nonzero, chosen))
                if size >= AT_ONCE:
                    yield counts()
                    waiting, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(all_words)], names=["key", "n"])
        if waiting:
            yield counts()

    return texts.select("text", "number").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _spell(texts: DataFrame, wanted, rules: Rules) -> DataFrame:
    """The words of phrases in ``wanted``, with the keys of both parts of every cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for words, languages, section in _pieces(batch):
                keys = [phrase_keys(words, languages, n) for n in range(1, rules.longest + 1)]
                for length in range(2, rules.longest + 1):
                    of = keys[length - 1]
                    at = np.flatnonzero(words.runs(length, section)[: len(of)] & wanted.value.has(of))
                    distinct, first = np.unique(of[at], return_index=True)
                    new = np.array([k not in seen for k in distinct.tolist()], bool)
                    if not new.any():
                        continue
                    seen.update(distinct[new].tolist())
                    at = at[first[new]]
                    ends = words.end[at + length - 1]
                    text = [b" ".join(words.data[a:b].tobytes().lower().split()).decode()
                            for a, b in zip(words.begin[at].tolist(), ends.tolist())]
                    part = lambda n, skip: pa.array(keys[n - 1][at + skip].view(np.int64))
                    cuts = [pa.StructArray.from_arrays([part(k, 0), part(length - k, k)], ["left", "right"])
                            for k in range(1, length)]
                    order = np.arange(len(at) * (length - 1)).reshape(length - 1, -1).T.reshape(-1)
                    offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * (length - 1))
                    text_of = np.searchsorted(words.bounds, at, "right") - 1 + words.first_text
                    yield pa.RecordBatch.from_arrays(
                        [signed(of[at]), batch.column(1).take(pa.array(text_of)), pa.array(text),
                         pa.ListArray.from_arrays(offsets, pa.concat_arrays(cuts).take(pa.array(order)))],
                        names=["key", "number", "phrase", "cuts"])

    found = texts.select("text", "number").mapInArrow(
        run, "key long, number long, phrase string, cuts array<struct<left: long, right: long>>")
    return found.groupBy("key").agg(*[F.first(c).alias(c) for c in ("number", "phrase", "cuts")])


def frequent_phrases(texts: DataFrame, space: Workspace, rules: Rules) -> DataFrame:
    """Keys and exact counts of all phrases found ``support`` times or more, words
    included, and of all words of each language."""
    share = lambda keys: texts.sparkSession.sparkContext.broadcast(bit_table(keys.select("key")))
    enough = F.col("n") >= rules.support
    length = F.col("key").bitwiseAND(F.lit(7))
    proposed = share(space.save(_count(texts.where("sampled"), rules, _border, None).where(
        (F.col("n") >= 2) & (length > 0)), "proposed"))
    counts = space.save(_count(texts, rules, _border, proposed).where(enough | (length == 0)), "counts")

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(keys[~proposed.value.has(keys.view(U64))])], names=["key"])

    parts = counts.where((length > 0) & (length < rules.longest)).select("key")
    if parts.mapInArrow(outside, "key long").isEmpty():
        return counts
    more = _count(texts, rules, _missed, proposed, share(counts)).where(enough & (length > 0))
    return counts.unionByName(space.save(more, "more-counts"))


def mine_phrases(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The phrases of each language whose words come together most.

    Texts (null: empty) are split into pieces and words, A-Z as a-z; languages
    are the values of lang (null: ``und``).  A phrase of ``a`` occurrences, cut
    after its first words, has ``l`` and ``r`` occurrences of its two parts and
    scores scale * a / (l + r), rounded down; its lowest-scoring cut counts, the
    first if equal.  A phrase mostly found inside a longer one is dropped.

    Returns each language's ``top`` phrases with lang, rank, phrase, a, l, r, n
    (all its words) and score.  Repeated rows count as often as they occur,
    other columns are ignored and an empty table gives no rows.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "phrases")
    rows = docs.select(F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       (F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLE)) == 0).alias("sampled"))
    # The last three bits of a key are a phrase's length, here 0.
    texts = rows.withColumn("number", F.xxhash64("lang").bitwiseAND(F.lit(-8)))
    frequent = frequent_phrases(texts, space, rules)
    candidates = frequent.where(F.col("key").bitwiseAND(F.lit(7)) > 1)

    # The sample spells out most candidates; the rest are rare, and any document may.
    def spelled(texts: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
        table = spark.sparkContext.broadcast(bit_table(wanted.select("key")))
        return space.save(wanted.join(_spell(texts, table, rules), "key"), name)

    found = spelled(texts.where("sampled"), candidates, "spelled")
    rest = space.save(candidates.join(found, "key", "left_anti"), "rest")
    found = found.unionByName(spelled(texts, rest, "spelled-rest"))

    languages = texts.select("lang", "number").distinct().join(
        frequent.select(F.col("key").alias("number"), F.col("n").alias("words")), "number")
    kept = _scores(found, frequent, rules).join(_inside_longer(found), "key", "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * rules.covered, F.lit(True))).join(
        F.broadcast(languages), "number")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= rules.top).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def _scores(found: DataFrame, frequent: DataFrame, rules: Rules) -> DataFrame:
    """Each phrase with the cut that scores lowest."""
    cuts = found.select("key", "number", "phrase", F.col("n").alias("a"), F.posexplode("cuts").alias("k", "_c")).select(
        "key", "number", "phrase", "a", "k", "_c.*")
    for part, name in (("left", "l"), ("right", "r")):
        # A common word is part of very many phrases.
        sizes = cuts.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
        known = sizes.join(frequent.select(F.col("key").alias(part), F.col("n").alias(name)), part)
        cuts = attach_groups(cuts, known, [part], "_size").drop("_size")
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.call_function("div", exact("a") * F.lit(rules.scale), exact("l") + exact("r"))
    lowest = cuts.select("key", "number", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("_s"))
    return lowest.groupBy("key", "number", "phrase", "a").agg(F.min("_s").alias("_s")).select(
        "key", "number", "phrase", "a", "_s.score", "_s.l", "_s.r")


def _inside_longer(found: DataFrame) -> DataFrame:
    """For each phrase the most occurrences of one that is a word longer and
    contains it.  Still longer ones occur no more often than these."""
    inner = F.array(F.element_at("cuts", -1)["left"], F.col("cuts")[0]["right"])
    return found.select("n", F.explode(inner).alias("key")).groupBy("key").agg(F.max("n").alias("longer"))
