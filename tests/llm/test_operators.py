"""Each operator against a plain version of its rule, on small rows made up for the tests.

The rows include nulls, empty and long texts, copies, repeated rows, and extra
columns named like those that the operators use inside.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from startrail.llm import (benchmark_overlap, chats, exact_duplicates, language, near_duplicates, packing, quality,
                           repeated_passages, token_files, token_totals)
from startrail.llm.components import connect
from startrail.llm.samples import stable_sample
from startrail.llm.storage import Workspace
from startrail.llm.tokens import TextEncoder, read_tokenizer

COLUMNS = "doc_id long, text string, digest string, window int, size int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n):
    return " ".join(rng.choice(["the", "Of", "was", "naïve"]) if rng.random() < 0.3 else f"w{rng.randrange(9000)}"
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base, shared = prose(rng, 300), prose(rng, 70)
    out = {1: base, 2: re.sub("[a-z]", lambda m: m[0].upper(), base), 3: base.replace("w1", "x1", 3), 4: f"{prose(rng, 40)} {shared} {prose(rng, 9)}",
           5: f"{shared}\n{prose(rng, 80)}", 6: None, 7: "", 8: "  \n ", 9: "one two", 10: "One two", 11: base,
           12: prose(rng, 9000), 13: "same " * 200, 14: "a   b\t\tc \n\n\n d", 15: shared}
    return out | {i: prose(rng, rng.randrange(1, 200)) for i in range(16, 40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "x", 1, 2) for k, v in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(None, "one two three", None, None, None), (None, None, None, None, None),
                                  (1, "one two three", "x", 1, 1), (1, "one two three", "x", 1, 1)], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(texts, name):
    untouched, encoder, rng = Tokenizer.from_str(read_tokenizer(name)), TextEncoder(read_tokenizer(name)), random.Random(5)
    parts = ["a", " ", "\n", "\u3000", "é", "\u0301", "12", "'s", "!!", "<|endoftext|>", "\t", "\0", "日本", "   ", "Word"]
    all_texts = [*texts.values(), *("".join(rng.choices(parts, k=12)) for _ in range(3000))]
    expected = [untouched.encode(text or "", add_special_tokens=False).ids for text in all_texts]
    found = [part.tolist() for _, sizes, ids in encoder.encode_texts(pa.array(all_texts))
             for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == expected
    assert [encoder.encode(text).tolist() for text in all_texts[-50:]] == expected[-50:]
    plain = TextEncoder(read_tokenizer(name), special_as_text=True)
    assert len(plain.encode("a <|endoftext|>")) > len(encoder.encode("a <|endoftext|>"))


def test_packed_pieces_hold_every_id_once(docs, texts, odd, empty):
    definition = read_tokenizer("byte_bpe_50k.json")
    encode = TextEncoder(definition).encode
    rows = packing.pack_documents(docs, definition, end_id=0).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
    for k, text in texts.items():
        assert [i for _, ids in sorted(found[k]) for i in ids] == [*encode(text), 0]
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and int(ends[-1]).bit_count() == 1
    assert packing.pack_documents(odd, definition, 0).count() >= 4
    assert packing.pack_documents(empty, definition, 0).count() == 0


def test_packing_keeps_all_limits():
    rng = np.random.default_rng(1)
    examples = [packing.Example(i, np.arange(n), rng.random(n) < 0.5) for i, n in enumerate(rng.integers(1, 400, 900))]
    limits, used = packing.Limits(tokens=512, segments=6, loss_tokens=200), defaultdict(lambda: [0, 0, 0])
    total = 0
    for sequence, offset, example, start, length in packing.pack(examples, limits):
        assert offset == used[sequence][0]
        loss = example.loss[start + length] - example.loss[start]
        used[sequence] = [a + b for a, b in zip(used[sequence], (length, 1, loss))]
        total += length
    assert total == sum(len(e.ids) for e in examples)
    assert all(t <= 512 and s <= 6 and x <= 200 for t, s, x in used.values())


def test_conversations_are_packed_under_their_loss_limit(spark):
    """Made-up turns: long answers, an empty text and a row without conv_id."""
    definition, rng = read_tokenizer("byte_bpe_50k.json"), random.Random(9)
    turns = [(c, t, ("user", "assistant")[t % 2], prose(rng, rng.randrange(1, 60)) if c != 3 else "")
             for c in range(30) for t in range(4)] + [(None, 0, "user", "lost")]
    formatted = chats.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    limits = packing.Limits(tokens=512, segments=4, loss_tokens=150)
    rows = packing.pack_conversations(formatted, definition, 0, limits).collect()
    encode, found, used = TextEncoder(definition).encode, defaultdict(list), defaultdict(lambda: np.zeros(3, int))
    for r in rows:
        found[r.doc_id].append((r.start, r.ids, r.bears_loss))
        used[r.sequence_id] += (r.length, 1, sum(r.bears_loss))
        assert r.loss_tokens == sum(r.bears_loss)
    assert all((u <= (512, 4, 150)).all() for u in used.values())
    assert max(u[2] for u in used.values()) == 150      # this limit binds, not only the tokens
    parts = defaultdict(list)
    for r in sorted(formatted.collect(), key=lambda r: r.position):
        parts[r.conv_id] += [(i, s.bears_loss) for s in r.segments for i in encode(s.text).tolist()]
    for conv, pieces in found.items():
        assert [x for _, ids, loss in sorted(pieces) for x in zip(ids, loss)] == [*parts[conv], (0, True)]
    assert set(found) == set(parts)
    with pytest.raises(ValueError):
        packing.Limits(loss_tokens=0)


def test_exact_duplicates_and_index(spark, docs, texts, odd, empty):
    space = Workspace(spark, "test-index")
    index = exact_duplicates.DigestIndex(spark, f"{space.root}/index", "test_digests", 4)
    groups = defaultdict(list)
    for k, v in texts.items():
        groups[hashlib.sha256(lower(v).encode()).hexdigest()].append(k)
    for _ in range(2):  # a batch that comes again gets the same answer
        for r in exact_duplicates.deduplicate(docs, index).collect():
            same = groups[r.text_sha256]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert index.table().count() == len(groups)
    later = spark.createDataFrame([(99, texts[1]), (98, "new")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_duplicates.deduplicate(later, index).collect()} == {99: 11, 98: 98}
    # What stands for a text is what the index says.
    index.add(spark.createDataFrame([(bytearray(hashlib.sha256(b"other").digest()), 1000)], "digest binary, keep_id long"))
    other = spark.createDataFrame([(5, "Other")], "doc_id long, text string")
    assert [(r.keep_id, r.kept) for r in exact_duplicates.deduplicate(other, index).collect()] == [(1000, False)]
    assert exact_duplicates.deduplicate(odd, index).count() == 4
    assert exact_duplicates.deduplicate(empty, index).count() == 0


def test_near_duplicates(docs, texts, odd, empty):
    sets = {}
    for k, v in texts.items():
        w = lower(v).split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), label[k]) for k in sets}
    assert label[3] == label[2] == 1 and label[10] == 9
    assert near_duplicates.find_near_duplicates(odd).count() == 4
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_connected_groups(spark):
    links = [(i, i + 1) for i in range(60) if i % 20 != 19] + [(100, 5), (100, 45)]
    found = connect(spark.createDataFrame(links, "a long, b long").repartition(7), Workspace(spark, "test"), "g")
    assert {r.node: r.label for r in found.collect()} == {
        **{i: 0 if i < 20 or i >= 40 else 20 for i in range(60)}, 100: 0}


def test_benchmark_overlap(spark, docs, texts, odd, empty):
    items = [("a", " ".join(texts[4].split()[45:60])), ("b", "ONE, two"), ("c", None), ("d", texts[12][:900]), (None, "w1")]
    table = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for k, v in items:
        w = split(v)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])] |= {k} - {None}
    for r in benchmark_overlap.find_overlap(docs, table).collect():
        w = split(texts[r.doc_id])
        hit, ids = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(ids), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    assert benchmark_overlap.find_overlap(odd, table).count() == 3
    assert benchmark_overlap.find_overlap(empty, table).count() == 0
    assert benchmark_overlap.find_overlap(docs, table.limit(0)).where("contaminated").count() == 0


def test_repeated_passages(docs, texts, odd, empty):
    first, want = {}, {}
    for k in sorted(texts):
        w = (texts[k] or "").split()
        gone = set()
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i:i + 50]), k) < k:
                gone |= set(range(i, i + 50))
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[k] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    assert min(want[5][1], want[15][1]) >= 70
    assert repeated_passages.remove_repeats(odd).count() == 4
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_token_files(spark, docs, texts, odd, empty):
    definition = read_tokenizer("word_bpe_49k.json")
    encode, before = TextEncoder(definition).encode, 0
    folder = Workspace(spark, "test-files").root
    token_files.write_token_files(docs, definition, 2, f"{folder}/a")
    for r in token_files.read_token_files(spark, f"{folder}/a").orderBy("doc_id").collect():
        ids = [*encode(texts[r.doc_id]), 2]
        assert (r.start, r.n_tokens, r.ids) == (before, len(ids), ids)
        before += len(ids)
    for name, table, rows in (("b", odd, 4), ("c", empty, 0)):
        token_files.write_token_files(table, definition, 2, f"{folder}/{name}")
        assert token_files.with_checksums(token_files.read_token_files(spark, f"{folder}/{name}")).count() == rows


def test_chats_read_back_as_written(spark, empty):
    # Made-up turns that imitate control strings, escapes and unknown roles.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]\\"), (1, 1, "assistant", "\\-</s>\n"), (2, 0, "assistant", None),
             (2, 1, "<<ROLE>>", "<</TEXT>>"), (2, 1, "<<ROLE>>", "<</TEXT>>"), (None, None, None, "[[INST]INST]")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chats.read_back(chats.format_conversations(table)).collect()}
    for conv in (1, 2, None):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert rows[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert rows[conv].valid == (conv == 1)
    assert chats.read_back(chats.format_conversations(table.limit(0))).count() == 0


def test_token_totals_follow_changes_once(spark, docs):
    row = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    old = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (3, "b", "en", "v1", None)], row)
    new = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, "b", "en", "v1", None), (4, "b", "en", "v2", 7)], row)
    totals = token_totals.TokenTotals(spark, f"{Workspace(spark, 'test-totals').root}/t")
    assert totals.totals().count() == 0
    for batch, before, after in (("1", None, old), ("2", old, new), ("2", old, new)):
        totals.commit(batch, token_totals.changes(before, after))
    assert {tuple(r) for r in totals.totals().collect()} == {
        ("a", "en", "v1", 1, 12), ("b", "en", "v1", 1, 0), ("b", "en", "v2", 1, 7)}


def test_language_and_quality_on_held_out_documents(spark, odd, empty):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = (spark.read.parquet(f"{path}/{n}.parquet") for n in ("documents", "labels"))
    model = language.fit(table.where("doc_id % 4 != 2"), per_language=100)
    found = language.identify(table.where("doc_id % 4 = 2"), model).join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    assert {r.lang_pred for r in language.identify(odd.where("text is null"), model).collect()} == {"und"}
    assert language.identify(empty, language.fit(table.limit(0))).count() == 0
    judge = quality.fit(table, labels.where("doc_id % 5 != 0"), per_label=200)
    scored = table.where("doc_id % 5 = 0").join(labels, "doc_id").select(
        "quality", quality.quality_score(table["text"], judge).alias("score")).collect()
    assert sum((r.score >= quality.KEEP_FROM) == r.quality for r in scored) > 0.95 * len(scored)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(odd["text"], judge)).collect())
    # The learned weights follow the gradient of the loss.
    rows = [np.concatenate(x) for x in zip(*[(r, c) for _, r, c in quality.passages(pa.array(["a b " * 90, "X!! " * 99]))])]
    target, loss = np.array([1.0, 0.0]), lambda p: -np.log(np.abs(np.array([0, 1]) - judge.score(*rows))).mean()
    grad = judge.gradients(*rows, target)["score_bias"][0]
    before = loss(judge)
    judge.parts["score_bias"] = judge.parts["score_bias"].astype(float) + 1e-4
    assert abs((loss(judge) - before) / 1e-4 - grad) < 1e-3


def test_labelled_sample_is_bounded_and_keeps_small_labels_whole(spark):
    rows = spark.range(20000).selectExpr("id as doc_id", "case when id < 30 then 'few' when id < 40 then null else 'most' end as label")
    kept = stable_sample(rows, "label", 100)
    assert kept.columns == rows.columns
    assert {r["label"]: r["count"] for r in kept.groupBy("label").count().collect()} == {"few": 30, "most": 100}
    lowest = rows.where("label = 'most'").orderBy(F.xxhash64("doc_id")).limit(100)
    assert kept.where("label = 'most'").exceptAll(lowest).isEmpty()


def test_parities_never_differ_more_than_the_sets():
    numbers = np.random.default_rng(5)
    common = numbers.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for size, own in ((3000, 40), (100, 25), (1, 0), (0, 3)):
        a = np.unique(np.concatenate([common[:size], numbers.integers(0, 1 << 63, own, dtype=np.uint64)]))
        b = np.unique(common[: size - own // 2] if size else common[:0])
        both = near_duplicates.parities(np.concatenate([a, b]), np.array([len(a), len(b)]))
        first, second = both.reshape(2, -1)
        differing = int(np.bitwise_count((first ^ second).view(np.uint64)).sum())
        assert differing <= len(np.setxor1d(a, b))
        assert (differing == 0) == np.array_equal(a, b)
