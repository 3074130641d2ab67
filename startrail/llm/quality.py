"""Document quality by multiple-instance learning with gated attention.

Labels are known for documents, while what spoils one may stand in a few of
its passages.  Every passage of 64 words is encoded; a gated attention layer,
learned from the document labels alone, weighs the passages, and the weighted
mean of their codes is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from startrail.llm.samples import stable_sample
from startrail.llm.words import WHITE_SPACE, split_words

PASSAGE_WORDS = 64
HIDDEN = 24

#: Documents with this score or more count as good.
KEEP_FROM = 0.3

# Each ASCII punctuation mark is a class of characters; so are lower-case
# letters, capitals, digits, white space and non-ASCII characters.
_KINDS = np.zeros(256, np.int64)
for _byte in range(0x21, 0x7F):
    _KINDS[_byte] = 5 + _byte % 32 if not chr(_byte).isalnum() else 1 + chr(_byte).isupper() + 2 * chr(_byte).isdigit()
_KINDS[0x80:] = 4
KINDS = 37
FEATURES = KINDS * KINDS + 3


def passages(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the number of a first text, features of passages, and their number in each text.

    Features are the frequencies of pairs of character classes, the shares of
    words equal to the one before and to the one before that, and the mean
    length of words.  A text without words has one passage of zeros.
    """
    for words in split_words(texts, WHITE_SPACE, fold_case=True):
        sizes = np.diff(words.bounds)
        counts = np.maximum(1, -(-sizes // PASSAGE_WORDS))
        firsts = np.cumsum(counts) - counts
        owner = words.owner()
        passage = firsts[owner] + (np.arange(len(owner)) - words.bounds[owner]) // PASSAGE_WORDS
        total = int(counts.sum())
        lengths = words.end - words.begin + 1
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.begin - ends + lengths, lengths)
        kinds = _KINDS[np.append(words.data, 0x20)[at]]
        if len(ends):
            kinds[ends - 1] = 0
        place = np.repeat(passage, lengths)
        inside = place[:-1] == place[1:]
        pairs = np.bincount(place[:-1][inside] * KINDS * KINDS + (kinds[:-1] * KINDS + kinds[1:])[inside],
                            minlength=total * KINDS * KINDS).reshape(total, -1).astype(np.float32)
        rows = np.zeros((total, FEATURES), np.float32)
        rows[:, :-3] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
        n = np.maximum(1, np.bincount(passage, minlength=total))
        for column, back in ((-3, 1), (-2, 2)):
            same = np.zeros(len(owner), bool)
            same[back:] = (words.hash[back:] == words.hash[:-back]) & (passage[back:] == passage[:-back])
            rows[:, column] = np.bincount(passage[same], minlength=total) / n
        rows[:, -1] = np.minimum(np.bincount(passage, lengths, minlength=total) / n / 10, 3)
        yield words.first_text, rows, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Parameters of the encoder, the attention and the final score."""

    parts: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.parts, np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        code = np.tanh(rows @ p["encode"] + p["encode_bias"])
        view, gate = np.tanh(code @ p["view"]), _sigmoid(code @ p["gate"])
        raw = (view * gate) @ p["attend"]
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        weight /= np.add.reduceat(weight, starts)[owner]
        mean = np.add.reduceat(weight[:, None] * code, starts)
        return {"owner": owner, "code": code, "view": view, "gate": gate, "weight": weight,
                "mean": mean, "logit": mean @ p["score"] + p["score_bias"]}

    def score(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each document."""
        return _sigmoid(self.forward(rows, counts)["logit"])

    def gradients(self, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parts, self.forward(rows, counts)
        owner = f["owner"]
        error = (_sigmoid(f["logit"]) - labels) / len(labels)
        to_mean = np.outer(error, p["score"])[owner]
        gain = (to_mean * (f["code"] - f["mean"][owner])).sum(axis=1) * f["weight"]
        to_view = np.outer(gain, p["attend"]) * f["gate"] * (1 - f["view"] ** 2)
        to_gate = np.outer(gain, p["attend"]) * f["view"] * f["gate"] * (1 - f["gate"])
        to_code = f["weight"][:, None] * to_mean + to_view @ p["view"].T + to_gate @ p["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {"encode": rows.T @ to_code, "encode_bias": to_code.sum(axis=0), "view": f["code"].T @ to_view,
                "gate": f["code"].T @ to_gate, "attend": (f["view"] * f["gate"]).T @ gain,
                "score": f["mean"].T @ error, "score_bias": error.sum(keepdims=True)}


def train(rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64,
          rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Fit a model by Adam on documents with the given numbers of passages."""
    random = np.random.default_rng(7)
    shape = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "view": (HIDDEN, HIDDEN),
             "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    parts = {k: (random.normal(size=s) * (0 if "bias" in k else 0.3)).astype(np.float32) for k, s in shape.items()}
    model, first, second, turn = QualityModel(parts), {}, {}, 0
    starts = np.cumsum(counts) - counts
    for _ in range(epochs):
        order = random.permutation(len(counts))
        for at in range(0, len(order), batch):
            chosen, turn = order[at: at + batch], turn + 1
            n = counts[chosen]
            ends = np.cumsum(n)
            where = np.arange(ends[-1]) + np.repeat(starts[chosen] - ends + n, n)
            for k, g in model.gradients(rows[where], n, labels[chosen]).items():
                g = g + decay * parts[k]
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                parts[k] -= (rate * (first[k] / (1 - 0.9 ** turn)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-6)).astype(np.float32)
    return model


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> QualityModel:
    """Learn from at most ``per_label`` documents of each value of ``quality``.

    ``labels`` has doc_id and quality (0 or 1).  Documents are chosen by a hash
    of doc_id.  The score is then moved to the share of label 1 among all of
    ``labels``.  With one label alone every document gets that label.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").dropDuplicates(["doc_id"])
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = stable_sample(known, "quality", per_label)  # at most 2 * per_label rows
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "text", "quality").toPandas().sort_values("doc_id"))
    target = sample["quality"].to_numpy(np.float32)
    ones, zeros = totals.get(1, 0), totals.get(0, 0)
    if not len(target) or target.min() == target.max():
        parts = {"encode": np.zeros((FEATURES, HIDDEN)), "encode_bias": np.zeros(HIDDEN), "view": np.zeros((HIDDEN, HIDDEN)),
                 "gate": np.zeros((HIDDEN, HIDDEN)), "attend": np.zeros(HIDDEN), "score": np.zeros(HIDDEN)}
        return QualityModel(parts | {"score_bias": np.array([math.log((ones + 1) / (zeros + 1))])})
    found = list(passages(pa.array(sample["text"], pa.string())))
    model = train(np.concatenate([r for _, r, _ in found]), np.concatenate([c for _, _, c in found]), target)
    model.parts["score_bias"] += np.float32(math.log(ones / zeros) - math.log(target.sum() / (len(target) - target.sum())))
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each whole text, from 0 to 1; empty and null texts have one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.score(rows, counts) for _, rows, counts in passages(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score.asNondeterministic()(text.cast("string"))  # else a filter on the score would compute it twice
