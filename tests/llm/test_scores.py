"""Hard negatives, phrases and the language model against plain versions of their rules.

All rows are made up for the tests; they include nulls, ties, repeated rows and
columns named like those that the operators use inside.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from startrail.llm import hard_negatives, language_model, phrases, recurrent


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_hard_negatives_equal_a_search_through_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 9)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 60)
    rng = random.Random(4)
    common = [0.5, 0.5, 0.25, 0.0]
    rows = [(n, rng.randrange(3), common if n % 3 == 0 else [rng.uniform(-0.2, 1) for _ in range(4)]) for n in range(300)]
    odd = [(None, 1, common), (901, None, common), (902, 1, None), (903, 1, [0.1, None, 0.1, 0.1]),
           (904, 1, [0.1, math.nan, 0.1, 0.1]), (905, 1, [0.1, math.inf, 0.1, 0.1]), (906, 1, [0.5]), rows[0]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "row_id long, label int, embedding array<double>, slot int")
    vectors = df.withColumn("vector", hard_negatives.quantized(F.col("embedding"), 256))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("row_id") % 10 == 0).collect()
    whole = {n: (label, [math.floor(256 * x) for x in v]) for n, label, v in rows}
    expected = set()
    for a in range(0, 300, 10):
        score = {n: sum(x * y for x, y in zip(whole[a][1], v)) for n, (_, v) in whole.items()}
        order = sorted(score, key=lambda n: (-score[n], n))
        for p in [n for n in order if whole[n][0] == whole[a][0] and n != a][:5]:
            fits = [n for n in order if whole[n][0] != whole[a][0] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            expected |= {(a, p, k, n, score[p], score[n]) for k, n in enumerate(fits[:3], 1)}
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("row_id") % 10 == 0).count() == 0


def plain_phrases(rows, rules):
    """Every phrase counted, without samples or tables."""
    counts, out = defaultdict(Counter), set()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, of in counts.items():
        total = sum(n for phrase, n in of.items() if len(phrase) == 1)
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= rules.support}
        inside = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i: i + n]] = max(inside[p[i: i + n]], a)
        scored = []
        for p, a in often.items():
            if inside[p] * 100 < a * rules.covered:
                score, k = min((rules.scale * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out |= {(lang, n, p.decode(), -a, l, r, total, -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[: rules.top], 1)}
    return out


@pytest.mark.parametrize("share", [1, 16, 10 ** 9])
def test_phrases_are_whole_whatever_the_sample_proposes(spark, monkeypatch, share):
    monkeypatch.setattr(phrases, "SAMPLE", share)      # all documents, some, or none propose phrases
    rng = random.Random(6)
    words = ["new", "York", "the", "Of", "naïve", "data", "x"] + [f"w{n}" for n in range(5)]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(60))
    rows = [(n, text() + "New York city hall opens", rng.choice(["en", "de", None])) for n in range(150)]
    rows += [(None, None, "en"), (7, "", "fr"), rows[0], rows[0]]
    rules = phrases.Rules(support=8, top=50)
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, number int").repartition(3)
    found = phrases.mine_phrases(df, rules).collect()
    assert len(found) > 60 and {tuple(r) for r in found} == plain_phrases([r[1:] for r in rows], rules)
    assert phrases.mine_phrases(df.limit(0)).count() == 0


def test_counts_behind_the_language_model_are_exact(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 20)     # most counts are joined
    rng = random.Random(8)
    text = lambda: " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randrange(90)))
    rows = [(n, text()) for n in range(80)] + [(None, "W1 w1"), (81, None), (82, ""), (83, "never seen " * 30), (5, "w1"), (5, "w1")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(2)
    training = df.where("doc_id % 5 != 1 and doc_id != 83")
    model = language_model.fit(training)
    tokens = lambda t: [*re.findall("[^\x20\x09-\x0D]+", lower(t)), None]
    count = Counter(w for r in training.collect() for w in tokens(r.text))
    total = sum(count.values()) + 0.5 * (len(count) + 1)
    found = language_model.score_documents(df, model).collect()
    want = Counter((doc_id, len(t), sum(count[w] > 0 for w in t), round(sum(math.log10((count[w] + 0.5) / total) for w in t), 6))
                   for doc_id, t in ((r[0], tokens(r[1])) for r in rows))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    nothing = language_model.fit(df.limit(0))
    assert {r.base_score for r in language_model.score_documents(df, nothing).collect()} == {0.0}


def test_network_learns_order_and_its_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    counts = np.zeros(recurrent.PLACES + 1)
    counts[[0, 1, 2, 70, recurrent.PLACES]] = 10, 40, 40, 40, 5
    # Words 1, 2 and 70 follow each other in turn.
    texts = [np.append(np.resize([1, 2, 70], rng.integers(5, 60)), 0) for _ in range(600)]
    ids, bounds = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    start = recurrent.Weights.start(counts)
    frequency = np.log(counts[ids] / counts.sum())
    assert np.allclose(recurrent.score(ids, bounds, start), frequency, atol=1e-4)
    trained = recurrent.train(ids, bounds, start)
    scores = recurrent.score(ids, bounds, trained)
    assert scores.mean() > frequency.mean() + 0.5
    # A text scores the same alone as among others, however long.
    alone = recurrent.score(texts[7], np.array([0, len(texts[7])]), trained)
    assert np.allclose(alone, scores[bounds[7]: bounds[8]], atol=1e-4)
    state = rng.normal(0, 0.5, (1, recurrent.UNITS)).astype(np.float32)
    every = np.arange(recurrent.PLACES + 1)
    chances = np.exp(recurrent.log_probabilities(np.repeat(state, len(every), 0), every, trained))
    assert abs(chances.sum() - 1) < 1e-3


def test_lanes_end_together_whatever_the_lengths_of_texts():
    rng = np.random.default_rng(4)
    sizes = np.concatenate([(rng.pareto(1.5, 300) * 50).astype(int).clip(2, 1500), np.ones(500, int)])
    rng.shuffle(sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    lanes = recurrent.Lanes(np.arange(bounds[-1]), bounds, 8)
    assert lanes.length[0] - lanes.length[-1] <= 1
    assert sorted(lanes.source) == list(range(bounds[-1])) and lanes.opens.sum() == len(sizes)
    read = [at[runs] for at, runs in lanes.windows(16)]
    assert sorted(np.concatenate(read)) == list(range(bounds[-1]))


def test_network_learns_from_every_training_document(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(6)))) for n in range(2600)]
    model = language_model.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.learned == model.tokens == sum(len(text.split()) + 1 for _, text in rows)
