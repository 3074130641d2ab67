"""Words of many texts at once, as flat numpy arrays of positions and hashes.

Texts are split on single bytes of their UTF-8 form.  Every separator is an
ASCII character, and no byte of a longer character equals one, so this finds
the same words as a split on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
MULTIPLIER = U64(0x9E3779B97F4A7C15)
LARGEST = U64(0xFFFFFFFFFFFFFFFF)

#: Texts are handled in pieces of about so many bytes and at most so many texts;
#: a longer text is a piece of its own.
PIECE_BYTES = 1 << 18
PIECE_TEXTS = 512

_bytes = np.arange(256)
#: Separators of words that end at white space: space and the bytes 9 to 13.
WHITE_SPACE = (_bytes == 0x20) | ((_bytes >= 9) & (_bytes <= 13))
#: Separators of words made of letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = (_bytes < 0x80) & ~(
    ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x41) & (_bytes <= 0x5A))
    | ((_bytes >= 0x61) & (_bytes <= 0x7A)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix((np.arange(256, dtype=U64) + U64(1)) * MULTIPLIER)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_STEP = 0xD6E8FEB86659FD93
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, up to ``n``."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, PIECE_BYTES * 2)
        with np.errstate(over="ignore"):
            for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
                table = np.full(size, U64(base))
                table[0] = 1
                _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def byte_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A hash of the bytes from each ``begin`` to its ``end``, wherever they lie."""
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


@dataclass
class Words:
    """Words of the texts ``first_text`` onward; ``bounds[i]`` is the index of
    text i's first word, with one entry more than there are texts."""

    first_text: int
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def owner(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))

    def runs(self, length: int, owner: np.ndarray) -> np.ndarray:
        """Whether ``length`` consecutive words from each word on lie in one text."""
        ok = np.zeros(len(owner), bool)
        if len(owner) >= length:
            ok[: len(owner) - length + 1] = owner[length - 1:] == owner[: len(owner) - length + 1]
        return ok


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def split_words(texts: pa.Array, separators: np.ndarray, fold_case: bool) -> Iterator[Words]:
    """The words of every text, piece by piece.  With ``fold_case`` A-Z hash as a-z."""
    data, offsets = text_buffers(texts)
    values = _FOLDED if fold_case else _BYTE_VALUES
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + PIECE_TEXTS, len(texts))
        piece = data[offsets[first]: offsets[last]]
        cuts = offsets[first: last + 1] - offsets[first]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = ~separators[piece]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        # A word also ends where its text ends.
        inner = cuts[1:-1]
        inner = inner[(inner > 0) & (inner < len(piece))]
        touching = inner[inside[inner] & inside[inner + 1]]
        opens[touching] = True
        closes[touching] = True
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
        yield Words(first, piece, begin, end, byte_hashes(piece, begin, end, values), np.searchsorted(begin, cuts))
        first = last


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, one for each start.

    Hashes of 1, 2, 4, ... values are joined, so long sequences cost a few
    passes.  Sequences of different lengths get unrelated hashes.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.full(n, U64(length))
    block, size, done = hashes, 1, 0
    while done < length:
        if length & size:
            out = mix(out * MULTIPLIER + block[done: done + n])
            done += size
        if done < length:
            block = mix(block[: len(block) - size] * MULTIPLIER + block[size:])
            size *= 2
    return out


def local_minima(hashes: np.ndarray, window: int, step: int = 1) -> np.ndarray:
    """Marks each value that is the least of some ``window`` values that lie
    ``step`` apart and include it.

    Two arrays that share such a run of values mark the same one in it.
    """
    n, reach = len(hashes), (window - 1) * step
    padded = np.full(n + 2 * reach, LARGEST)
    padded[reach: reach + n] = hashes
    least = padded[: n + reach].copy()
    for k in range(1, window):
        np.minimum(least, padded[k * step: k * step + n + reach], out=least)
    # Runs that reach over either end hold fewer values and would mark more than is needed.
    least[:reach] = 0
    if reach:
        least[n:] = 0
    highest = least[reach: reach + n].copy()
    for k in range(1, window):
        np.maximum(highest, least[reach - k * step: reach - k * step + n], out=highest)
    return highest == hashes


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def signed(hashes: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's signed long values."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
