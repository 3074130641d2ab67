"""Packing of tokenised examples into training sequences of one length.

This is vector bin packing.  A sequence has room for so many tokens, so many
segments and so many loss-bearing tokens.  It is filled by taking, again and
again, the waiting piece that fits in every respect and has the largest dot
product with the room left, both measured in shares of the limits.  When no
waiting piece fits whole, the largest is cut to the room left, so sequences
come out full.  The last sequences of a task take lengths that are powers of
two, which need no padding either.

Each task packs the rows that it reads, a bounded number at a time; nothing is
shuffled.  The same stored input gives the same sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.llm.tokens import encoder

#: Examples that wait in a task to be placed; half of them are placed at a time.
WAITING = 512

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
    ("offset", pa.int64()), ("loss_tokens", pa.int64()), ("ids", pa.list_(pa.int32())),
    ("bears_loss", pa.list_(pa.bool_()))])
PIECES_SQL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, loss_tokens long, ids array<int>, bears_loss array<boolean>")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence needs room for a token, a segment and a loss-bearing token at least")


class Example:
    """A tokenised example, of which the first ``start`` ids have been placed."""

    def __init__(self, doc_id: int | None, ids: np.ndarray, bears_loss: np.ndarray | None = None):
        self.doc_id, self.ids, self.start, self.masked = doc_id, ids, 0, bears_loss is not None
        # Loss-bearing ids before each position; without a mask all ids bear loss.
        self.loss = np.arange(len(ids) + 1) if bears_loss is None else np.concatenate(
            [[0], np.cumsum(bears_loss)])

    def left(self) -> tuple[int, int]:
        return len(self.ids) - self.start, int(self.loss[-1] - self.loss[self.start])

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """How many of the next ids fit into this room."""
        end = min(len(self.ids), self.start + tokens)
        if self.loss[end] - self.loss[self.start] > loss_tokens:
            end = int(np.searchsorted(self.loss, self.loss[self.start] + loss_tokens, "right")) - 1
        return end - self.start


def pack(examples: Iterable[Example], limits: Limits) -> Iterator[tuple[int, int, Example, int, int]]:
    """Yield every piece as (sequence, offset in it, example, start, length)."""
    waiting: list[Example] = []
    sizes = np.zeros((2, WAITING + 1))
    sequence = 0

    def keep(at: int) -> None:
        sizes[:, at] = waiting[at].left()

    def remove(at: int) -> None:
        last = waiting.pop()
        if at < len(waiting):
            waiting[at] = last
            sizes[:, at] = sizes[:, len(waiting)]

    def fill(length: int) -> Iterator[tuple[int, int, Example, int, int]]:
        room, segments, loss_room = length, limits.segments, limits.loss_tokens
        while waiting and room and segments:
            tokens, loss = sizes[:, : len(waiting)]
            fits = (tokens <= room) & (loss <= loss_room)
            if fits.any() and segments > 1:
                value = (tokens * (room / limits.tokens ** 2) + loss * (loss_room / limits.loss_tokens ** 2)
                         + segments / limits.segments ** 2)
                at = int(np.argmax(np.where(fits, value, -1.0)))
            else:
                at = int(np.argmax(tokens))
            example = waiting[at]
            n = example.fitting(room, loss_room)
            if not n:
                break
            yield sequence, length - room, example, example.start, n
            loss_room -= int(example.loss[example.start + n] - example.loss[example.start])
            room, segments = room - n, segments - 1
            example.start += n
            if example.start == len(example.ids):
                remove(at)
            else:
                keep(at)

    for example in examples:
        if not len(example.ids):
            continue
        waiting.append(example)
        keep(len(waiting) - 1)
        if len(waiting) == WAITING:
            while len(waiting) > WAITING // 2:
                yield from fill(limits.tokens)
                sequence += 1
    while waiting:
        total = int(sizes[0, : len(waiting)].sum())
        yield from fill(min(limits.tokens, 1 << (total.bit_length() - 1)))
        sequence += 1


def _with_end(batch: pa.RecordBatch, tokenizer: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """The id and token ids of each row (doc_id, text), the end id last."""
    for first, sizes, ids in encoder(tokenizer).encode_texts(batch.column(1)):
        ends = np.cumsum(sizes)
        ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
        yield from zip(batch.column(0).slice(first, len(sizes)).to_pylist(), np.split(ids, ends[:-1]))


def _conversations(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[Example]:
    """One example for each run of rows (conv_id, texts, loss flags) with the same conv_id."""
    conv, ids, loss = None, [], []
    for batch in batches:
        texts = pc.list_flatten(batch.column(1))
        groups = list(encoder(tokenizer).encode_texts(texts))
        sizes = np.concatenate([np.zeros(0, np.int64), *[g[1] for g in groups]])
        flags = np.asarray(pc.fill_null(pc.list_flatten(batch.column(2)), False))
        # Where each row's ids begin, and the last ends.
        limits = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(np.asarray(pc.list_value_length(batch.column(1)))))]
        all_ids, all_loss = np.concatenate([np.zeros(0, np.int32), *[g[2] for g in groups]]), np.repeat(flags, sizes)
        for conv_id, a, b in zip(batch.column(0).to_pylist(), limits[:-1], limits[1:]):
            if ids and conv_id != conv:
                yield Example(conv, np.concatenate([*ids, [end_id]]), np.concatenate([*loss, [True]]))
                ids, loss = [], []
            conv = conv_id
            ids.append(all_ids[a:b])
            loss.append(all_loss[a:b])
    if ids:
        yield Example(conv, np.concatenate([*ids, [end_id]]), np.concatenate([*loss, [True]]))


def _packed(examples: Iterable[Example], limits: Limits, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Rows of PIECES for packed examples, a bounded number at a time."""
    first = TaskContext.get().partitionId() << 32
    rows = []
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
    for sequence, offset, example, start, length in pack(examples, limits):
        ids, loss = example.ids[start: start + length], example.loss[start: start + length + 1]
        rows.append((example.doc_id, start, length, zlib.crc32(ids.astype("<i4", copy=False)), len(example.ids),
                     first + sequence, offset, int(loss[-1] - loss[0]), ids if with_ids else None,
                     np.diff(loss).astype(bool) if with_ids and example.masked else None))
        if len(rows) == 4096:
            yield batch()
            rows = []
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   with_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them; one row for each piece.

    ``tokenizer`` is the text of a tokenizer's JSON file; ``end_id`` follows
    each document.  ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's.  ``ids_crc32`` is a checksum of the piece's ids
    as little-endian 32-bit values.  ``with_ids=False`` leaves ``ids`` null.

    Null and empty texts consist of the end id alone.  Repeated rows are packed
    as often as they occur, a null doc_id stays null, other columns are ignored
    and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (Example(doc_id, ids) for batch in batches for doc_id, ids in _with_end(batch, tokenizer, end_id))
        return _packed(examples, limits, with_ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES_SQL)


def pack_conversations(formatted: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Pack formatted conversations (see ``chats.format_conversations``) as instruction data.

    ``formatted`` has conv_id, position and segments, texts with loss flags.  A
    segment's ids bear loss as it does, and so does the end id after each
    conversation; ``bears_loss`` tells it for each of a piece's ids.  The rows are
    those of ``pack_documents``, with conv_id as doc_id.  Rows without conv_id form
    one conversation; a conversation's ids are held in one task, not its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_conversations(batches, tokenizer, end_id), limits, True)

    turns = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return turns.select(F.col("conv_id").cast("long"), "segments.text", "segments.bears_loss").mapInArrow(run, PIECES_SQL)
