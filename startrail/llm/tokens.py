"""Token ids of whole texts, with each distinct word encoded once.

The public byte-pair vocabularies used here split a text into words before any
merge, and no word continues over white space.  So a text can be cut before
its spaces and line ends, and its pieces encoded on their own: the ids, put
together, are those of the whole text.  Natural text repeats its words, so most
are found in a table of known pieces, all words of many texts at once, and the
tokenizer is called for the others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from startrail.llm.words import MULTIPLIER, U64, byte_hashes, text_buffers

#: Unicode's White_Space characters other than space and line end.
_OTHER_SPACE = r"\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_TOUCHES_OTHER_SPACE = re.compile(f"[ \n]?[{_OTHER_SPACE}]|(?s:.*)[{_OTHER_SPACE}]$")
_LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7),
                             *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_PLAIN_WORD = re.compile(f"([ \\n])([{_LETTERS}]+)([!-/:-@\\[-`{{-~]*)$")

#: Distinct pieces that one Python worker remembers before it starts anew, and
#: places in the table that finds them (50 MB).
KNOWN_PIECES = 1_500_000
TABLE_BITS = 22

#: Texts are encoded in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20


class TextEncoder:
    """Encodes texts with a tokenizer given as the text of its JSON file.

    A special token's string inside a text becomes that token, as the tokenizer
    has it; with ``special_as_text`` it is ordinary text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # How the tokenizer shows letters, and a space before a word, to its merges.
        self.letters = str.maketrans({c: self._before_merges(c) for c in _LETTERS})
        self.before = {" ": ([], self._before_merges(" a").removesuffix("a")), "\n": (self._ids("\n"), "")}
        self._forget()

    def _before_merges(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Empty the table: each piece has two possible places in it, by its hash."""
        self.hashes = np.zeros(1 << TABLE_BITS, U64)
        self.number = np.zeros(1 << TABLE_BITS, np.int32)
        self.ids = np.zeros(1 << 16, np.int32)
        self.begin = np.zeros(1 << 16, np.int64)
        self.unsafe = np.zeros(1 << 16, bool)
        self.known = self.used = 0
        self.marks: dict[str, list[int]] = {"": []}

    def _encode_plain(self, first: str, word: str, marks: str) -> list[int]:
        """Ids of a word of letters after a space or line end, which goes straight
        to the merges, and of the punctuation after it, a word of its own."""
        ids, space = self.before[first]
        if marks not in self.marks:
            self.marks[marks] = self._ids(marks)
        merged = self.tokenizer.model.tokenize(space + word.translate(self.letters))
        return [*ids, *[token.id for token in merged], *self.marks[marks]]

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Encode new pieces and return their numbers."""
        plain = [_PLAIN_WORD.match(p) for p in pieces]
        found = [self._encode_plain(*m.groups()) if m else self._ids(p) for p, m in zip(pieces, plain)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))
        first, last = self.known, self.known + len(pieces)
        while len(self.begin) <= last:
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
            self.unsafe = np.concatenate([self.unsafe, np.zeros_like(self.unsafe)])
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used: self.used + len(flat)] = flat
        self.begin[first + 1: last + 1] = self.used + np.cumsum(lengths)
        self.unsafe[first: last] = [m is None and bool(_TOUCHES_OTHER_SPACE.match(p)) for p, m in zip(pieces, plain)]
        self.used += len(flat)
        self.known = last
        return np.arange(first, last)

    def _numbers(self, hashes: np.ndarray, spell) -> np.ndarray:
        """The numbers of pieces with these hashes; ``spell`` gives the text of the piece at a position."""
        if self.known > KNOWN_PIECES:
            self._forget()
        one, two = hashes >> U64(64 - TABLE_BITS), (hashes * MULTIPLIER) >> U64(64 - TABLE_BITS)
        second = self.hashes[two] == hashes
        numbers = self.number[np.where(second, two, one)].astype(np.int64)
        missing = np.flatnonzero(~second & (self.hashes[one] != hashes))
        if len(missing):
            new, first, where = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            learned = self._learn([spell(i) for i in at.tolist()])
            numbers[missing] = learned[where]
            # A place once taken stays taken, so pieces that come early, the common ones, remain.
            slot = np.where(self.hashes[one[at]] == 0, one[at], two[at])
            self.hashes[slot], self.number[slot] = new, learned
        return numbers

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode many texts; null and empty ones have no ids.

        Yields groups of texts in order: the first one's index, how many ids each
        text has, and the ids of all of them, one after another.
        """
        data, offsets = text_buffers(texts)
        whole = np.zeros(len(texts), bool)
        for special in self.special:
            whole |= np.asarray(pc.fill_null(pc.match_substring(texts, special), False))
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
            last = min(last, len(texts))
            yield first, *self._encode_group(data[offsets[first]: offsets[last]],
                                             offsets[first: last + 1] - offsets[first], whole[first:last])
            first = last

    def _encode_group(self, data: np.ndarray, cuts: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A piece begins at each space and line end, and where a text does.
        breaks = (data == 0x20) | (data == 0x0A)
        opens = breaks.copy()
        opens[cuts[:-1][cuts[:-1] < len(data)]] = True
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(data))[: len(begin)]
        owner = np.searchsorted(cuts, begin, "right") - 1
        numbers = self._numbers(byte_hashes(data, begin, end),
                                lambda i: data[begin[i]: end[i]].tobytes().decode())
        # Three white-space characters in a row may form words of their own.
        alone = breaks[begin] & (end - begin == 1)
        in_row = alone[1:] & alone[:-1] & (owner[1:] == owner[:-1])
        whole = whole.copy()
        whole[owner[1:][in_row]] = True
        whole[owner[self.unsafe[numbers]]] = True

        lengths = np.where(whole[owner], 0, self.begin[numbers + 1] - self.begin[numbers])
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begin[numbers] - ends + lengths, lengths)]
        sizes = np.bincount(owner, lengths, len(whole)).astype(np.int64)
        if whole.any():
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for text in np.flatnonzero(whole).tolist():
                parts[text] = np.array(self._ids(data[cuts[text]: cuts[text + 1]].tobytes().decode()), np.int32)
                sizes[text] = len(parts[text])
            ids = np.concatenate(parts)
        return sizes, ids

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of one text."""
        return next(self.encode_texts(pa.array([text], pa.string())))[2]


_encoders: dict[str, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer; what it has learned serves later tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = TextEncoder(definition)
    return _encoders[definition]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: TOKENIZER_DIR).

    It is read where the job starts and sent to the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
