"""Language identification in two steps: the family first, then the language.

Texts become frequencies of hashed letter triples.  A linear support vector
machine for each family tells it from all others; within the family chosen,
one machine for each pair of languages compares the two, and the language with
the most support wins.  Close languages are thus told apart by weights that no
distant language has pulled at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startrail.llm.samples import stable_sample
from startrail.llm.words import NOT_ALPHANUMERIC, split_words

#: Families of related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "pl", "cs", "sk", "sr", "hr", "sl", "mk"),
}
UNDETERMINED = "und"
FEATURES = 4096

_values = np.arange(256)
_SHOWN = np.where(NOT_ALPHANUMERIC | ((_values >= 0x30) & (_values <= 0x39)), 0x20, _values)
_SHOWN[0x41:0x5B] = _values[0x61:0x7B]
_SHOWN = _SHOWN.astype(np.uint32)


def letter_triples(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the number of a first text and a row of features for it and each that follows."""
    for words in split_words(texts, NOT_ALPHANUMERIC, fold_case=True):
        # Letters of words, each word between two spaces.
        lengths = words.end - words.begin + 1
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.begin - ends + lengths, lengths)
        shown = _SHOWN[np.append(words.data, 0x20)[at]]
        if len(ends):
            shown[ends - 1] = 0x20
        owner = np.repeat(words.owner(), lengths)
        rows = np.zeros((words.texts, FEATURES), np.float32)
        if len(shown) > 2:
            code = (shown[:-2] << 16 | shown[1:-1] << 8 | shown[2:]) * np.uint32(2654435761) >> np.uint32(20)
            inside = owner[:-2] == owner[2:]
            rows = np.bincount(owner[:-2][inside] * FEATURES + code[inside],
                               minlength=rows.size).reshape(rows.shape).astype(np.float32)
        rows = np.sqrt(rows)
        yield words.first_text, rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, steps: int = 120, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; both sides weigh the same."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        after = ahead - (decay * ahead - 2 * rows.T @ (share * sign * short)) / 4
        ahead = after + (step / (step + 3)) * (after - weights)
        weights = after
    return weights.astype(np.float32)


@dataclass
class LanguageModel:
    """Machines by family, and by pair of languages of one family."""

    families: dict[str, list[str]]
    by_family: dict[str, np.ndarray]
    by_pair: dict[tuple[str, str], np.ndarray]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        def support(weights: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-4 * (rows @ weights[:-1] + weights[-1])))

        names = list(self.by_family)
        family = np.stack([support(self.by_family[f]) for f in names], axis=1)
        chosen = family.argmax(axis=1)
        language, score = np.empty(len(rows), object), family.max(axis=1)
        for at, name in enumerate(names):
            members, mine = self.families[name], chosen == at
            votes = {m: np.zeros(len(rows)) for m in members}
            for a, b in combinations(members, 2):
                for_a = support(self.by_pair[a, b])
                votes[a] += for_a
                votes[b] += 1 - for_a
            table = np.stack(list(votes.values()), axis=1)
            language[mine] = np.array(members, object)[table.argmax(axis=1)][mine]
            if len(members) > 1:
                score[mine] *= table.max(axis=1)[mine] / (len(members) - 1)
        return language, score


def fit(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from at most ``per_language`` rows (doc_id, text, lang) of each language.

    The rows are chosen by a hash of doc_id, so the choice is stable.  Rows
    without text or lang are left out.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample: pd.DataFrame = stable_sample(known, "lang", per_language).toPandas().sort_values(["lang", "doc_id"])
    if sample.empty:
        return LanguageModel({}, {}, {})
    rows = np.concatenate([r for _, r in letter_triples(pa.array(sample["text"], pa.string()))])
    lang = sample["lang"].to_numpy()
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(next((f for f, m in FAMILIES.items() if name in m), name), []).append(name)
    by_family = {f: fit_machine(rows, np.isin(lang, m)) for f, m in families.items()}
    by_pair = {(a, b): fit_machine(rows[(lang == a) | (lang == b)], (lang == a)[(lang == a) | (lang == b)])
               for members in families.values() for a, b in combinations(members, 2)}
    return LanguageModel(families, by_family, by_pair)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole text: doc_id, lang_pred, score.

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts when the model has seen no language.  Each row gives a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in letter_triples(batch.column(1)):
                part = batch.slice(first, len(rows))
                if model.by_family:
                    language, score = model.predict(rows)
                else:
                    language, score = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
                for at, text in enumerate(part.column(1).to_pylist()):
                    if not any(map(str.isalpha, text or "")):
                        language[at], score[at] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(language, pa.string()),
                                                  pa.array(score, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
