"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts come from all training documents.  Their most frequent words have a
place in a recurrent network (see ``recurrent``).  It also predicts when some
other word follows, and which one is then left to the counts.  So every text
has a probability, and the model's probabilities of all words sum to one.

Only tables of fixed size are sent to the tasks.  The counts of words too rare
for these are joined to the documents that hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.llm.recurrent import PLACES, Weights, score, train
from startrail.llm.storage import Workspace, attach_groups
from startrail.llm.words import LARGEST, U64, WHITE_SPACE, lists, signed, split_words

#: Training documents that one task learns from before the others go on from there, and about how many each of these gets.
FIRST_DOCUMENTS, DOCUMENTS_A_TASK = 2000, 8000
#: Words whose counts every task knows (4 MB).
KNOWN_WORDS = 1 << 18
#: Words that a task scores at once; a longer text is scored by itself.
WORDS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class Model:
    """A trained model.  ``tokens`` and ``distinct`` are of the training text,
    ends of documents included, ``ends`` are these and ``learned`` are those that the
    network learned from; ``words`` are the known words in order, with ``counts`` and
    ``places`` in the network; ``all_counts`` is the stored table of all of them."""

    tokens: int
    distinct: int
    ends: int
    learned: int
    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    others: float
    weights: Weights
    all_counts: DataFrame

    @property
    def total(self) -> float:
        """What counts, each raised by a half, and one for all unknown words, sum up to."""
        return self.tokens + 0.5 * (self.distinct + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, given by a hash, occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for words in split_words(batch.column(0), WHITE_SPACE, fold_case=True):
                waiting.append(words.hash)
                size += len(words.hash)
                if size >= WORDS_AT_ONCE:
                    yield _counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield _counted(waiting)

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
    words, n = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([signed(words), pa.array(n)], names=["word", "n"])


class _Places:
    """Finds hashes among ``words``, which are sorted hashes too: their leading bits tell nearly where each stands."""

    BITS = 18

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, LARGEST)
        self.known = len(words)
        self.begin = np.searchsorted(words, np.arange(1 << self.BITS, dtype=U64) << U64(64 - self.BITS))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 if it is not known."""
        at = self.begin[hashes >> U64(64 - self.BITS)]
        before = np.flatnonzero(self.words[at] < hashes)
        while len(before):
            at[before] += 1
            before = before[self.words[at[before]] < hashes[before]]
        at[(self.words[at] != hashes) | (at == self.known)] = -1
        return at


def _texts(batches: Iterator[pa.RecordBatch], words: np.ndarray, values: list[np.ndarray]):
    """Yield texts in groups: the numbers of the batch columns beside the text, the
    limits between texts, and for every word and end its hash and values."""
    rows, sizes, parts, total = [], [], [], 0
    places = _Places(words)

    def group():
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return pa.concat_arrays(rows), bounds, [np.concatenate(p) for p in zip(*parts)]

    for batch in batches:
        for piece in split_words(batch.column(1), WHITE_SPACE, fold_case=True):
            # Every text is followed by its end; its values stand before those of unknown words, which are the last.
            after = piece.bounds[1:]
            at = np.insert(places.find(piece.hash), after, -2)
            found = [np.insert(piece.hash, after, U64(0)), *[v[at] for v in values]]
            rows.append(batch.column(0).slice(piece.first_text, piece.texts))
            sizes.append(np.diff(piece.bounds) + 1)
            parts.append(found)
            total += len(found[0])
            if total >= WORDS_AT_ONCE:
                yield group()
                rows, sizes, parts, total = [], [], [], 0
    if rows:
        yield group()


def fit(docs: DataFrame) -> Model:
    """Count the words of all ``docs`` (doc_id, text) and train the network on all of them.

    The first documents are learned by one task.  Other tasks go on from there with
    the rest, side by side, and their weights are averaged.
    """
    counts = Workspace(docs.sparkSession, "word-counts").save(count_words(docs), "counts")
    ends = docs.count()
    words, distinct = counts.agg(F.sum("n"), F.count("n")).first()
    tokens, distinct = (words or 0) + ends, distinct + bool(ends)
    # One row for each number of occurrences tells from which on words are known everywhere.
    levels = sorted(((r.n, r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    enough = np.cumsum([c for _, c in levels])
    least = [n for (n, _), c in zip(levels, enough) if c <= KNOWN_WORDS]
    known = counts.where(F.col("n") >= least[-1]).toArrow() if least else counts.limit(0).toArrow()
    hashes, n = known["word"].to_numpy().view(U64), known["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]

    # Place 0 is the end of a text; the most frequent words take the others.
    first = np.lexsort((hashes, -n))[: PLACES - 1]
    places = np.full(len(hashes), PLACES)
    places[first] = np.arange(1, len(first) + 1)
    frequency = np.zeros(PLACES + 1)
    frequency[0], frequency[1: len(first) + 1] = ends + 0.5 * bool(ends), n[first] + 0.5
    frequency[PLACES] = others = tokens + 0.5 * (distinct + 1) - frequency.sum()
    weights, learned = _train(docs, ends, hashes, places, Weights.start(frequency))
    return Model(tokens, distinct, ends, learned, hashes, n, places, others, weights, counts)


def _train(docs: DataFrame, count: int, words: np.ndarray, places: np.ndarray,
           weights: Weights) -> tuple[Weights, int]:
    """The weights after all ``count`` documents, and the number of words and ends learned from."""
    spark = docs.sparkSession
    tasks = math.ceil(max(0, count - FIRST_DOCUMENTS) / DOCUMENTS_A_TASK)
    place = F.xxhash64("doc_id", "text")
    texts = docs.select(place.alias("place"), F.col("text").cast("string").alias("text"))
    is_first = F.col("place") / F.lit(2.0 ** 64) + 0.5 <= FIRST_DOCUMENTS / max(count, 1)
    table = spark.sparkContext.broadcast((words, np.append(places, [0, PLACES])))

    def learned(texts: DataFrame, start: Weights) -> tuple[Weights, int]:
        begin = spark.sparkContext.broadcast(start)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, seen = begin.value, 0
            for _, bounds, (_, ids) in _texts(batches, table.value[0], [table.value[1]]):
                now, seen = train(ids, bounds, now), seen + len(ids)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()]), pa.array([seen]),
                     pa.array([now.flat().tobytes()], pa.binary())],
                    names=["part", "seen", "weights"])

        def added(group: pa.Table) -> pa.Table:
            seen = group["seen"].to_pylist()
            total = sum(n * np.frombuffer(w.as_py(), np.float32).astype(np.float64) for n, w in zip(seen, group["weights"]))
            return pa.table({"seen": [sum(seen)], "weights": [total.tobytes()]})

        # Weights are added up in groups, so few of them reach the driver.
        found = texts.mapInArrow(run, "part long, seen long, weights binary").groupBy(
            F.floor(F.col("part") / max(1, round(tasks ** 0.5)))).applyInArrow(added, "seen long, weights binary")
        total, seen = np.zeros(len(start.flat())), 0
        for row in found.toLocalIterator():
            total, seen = total + np.frombuffer(row.weights, np.float64), seen + row.seen
        return (start.replaced(total / seen) if seen else start), seen

    weights, seen = learned(texts.where(is_first).repartition(1), weights)
    if tasks:
        # Dealt in turn, so every task gets as many documents, and only so many weights are shuffled.
        weights, more = learned(texts.where(~is_first).repartition(tasks), weights)
        seen += more
    return weights, seen


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of every whole text of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, A-Z as a-z; the
    end of a text counts as a word.  Returns doc_id, n_tokens, n_known (words
    that the training text has), base_score (from word counts alone) and score
    (from the model).

    Null and empty texts consist of their end.  Repeated rows each give a row, a
    null doc_id stays null, other columns are ignored, and an empty table gives
    no rows.  A model of no training text gives every word the same probability.
    """
    spark = docs.sparkSession
    end, total, others = bool(model.ends), model.total, model.others
    # Logarithms of the known words' shares: in all words, and in those without a place for the words that have none.
    places = np.append(model.places, [0 if end else PLACES, PLACES])
    of_all, of_others = (np.append(np.log10((np.append(model.counts, model.ends) + 0.5) / whole), 0) for whole in (total, others))
    table = spark.sparkContext.broadcast((
        model.words, [of_all, np.where(places == PLACES, of_others, 0), places, np.arange(len(places)) == len(places) - 1]))
    weights = spark.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for doc_ids, bounds, (hashes, base, inside, ids, rest) in _texts(batches, *table.value):
            first, sizes = bounds[:-1], np.diff(bounds)
            added = lambda values: np.add.reduceat(values, first)
            found = score(ids, bounds, weights.value) / np.log(10) + inside
            unknown = added(rest.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(first))), doc_ids, pa.array(sizes),
                 pa.array(sizes - unknown - (not end)), pa.array(added(base)), pa.array(added(found)),
                 lists(signed(hashes[rest]), unknown)],
                names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "rest"])
            row += len(first)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = Workspace(spark, "language-model").save(texts.mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rest array<long>"), "scored")

    # Counts of the words that the tasks did not know; a word that training lacks has none.
    words = scored.select("row", F.explode("rest").alias("word"))
    sizes = words.groupBy("word").agg(F.count(F.lit(1)).alias("size")).join(model.all_counts, "word", "left")
    counted = attach_groups(words, sizes.select("word", "size", F.coalesce("n", F.lit(0)).alias("n")), ["word"], "size")
    share = lambda whole: F.sum(F.log10((F.col("n") + 0.5) / F.lit(float(whole))))
    rest = counted.groupBy("row").agg(F.count(F.when(F.col("n") > 0, 1)).alias("more_known"),
                                      share(total).alias("more_base"), share(others).alias("more_score"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias({"base": "base_score"}.get(a, a))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), plus("base", "more_base"), plus("score", "more_score"))
