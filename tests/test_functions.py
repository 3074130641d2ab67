import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from startrail.functions import FLAG_COLUMNS, KEYWORD_RULES, classify_label, fingerprint, growth_pct
from startrail.operators.classify import classify, extract_features, score

from helpers import staging_rows


def test_fingerprint_example(spark):
    df = spark.createDataFrame([(10, "café", None, "DE")],
                               "stars bigint, description string, language string, topic string")
    assert df.select(fingerprint()).first()[0] == "ed55e54242dd609c4823d98e26a319c8"


def test_fingerprint_laws(spark):
    rows = [(1, 5, "x", None, "AI"), (2, 5, None, "x", "AI"), (3, 5, "x", None, "AI"),
            (4, 5, "X", None, "AI"), (5, 5, "x ", None, "AI"), (6, None, None, None, "AI")]
    df = spark.createDataFrame(rows, "id int, stars bigint, description string, "
                                     "language string, topic string")
    fp = dict(df.select("id", fingerprint()).collect())
    assert fp[1] == fp[3]          # equal values, equal fingerprints
    assert fp[1] != fp[2]          # moving text between columns changes it
    assert fp[1] != fp[4]          # case counts
    assert fp[1] != fp[5]          # white space counts
    assert len(set(fp.values())) == 5


@pytest.mark.parametrize("prev,cur,expected", [
    (800, 801, "0.13"), (800, 799, "-0.13"), (160, 183, "14.38"), (800, 857, "7.13"),
    (20000, 20201, "1.01"), (0, 5, None), (None, 5, None), (20, 20, "0.00"),
    (6, 5, "-16.67"), (7, 14, "100.00"), (3, 2, "-33.33"), (8, 9, "12.50"), (8, 7, "-12.50"),
])
def test_growth_pct(spark, prev, cur, expected):
    df = spark.createDataFrame([(cur, prev)], "cur bigint, prev bigint")
    got = df.select(growth_pct(F.col("cur"), F.col("prev"))).first()[0]
    assert got == (None if expected is None else Decimal(expected))


# name, description, language, flags, de, ai, label
CLASSIFIER_CASES = [
    ("dbt-core", "Transform data", "Python", "10000000", 3, 0, "DE"),
    ("flow", "ETL on Airflow", "Python", "01100000", 4, 0, "DE"),
    ("queries", None, "SQL", "00010000", 1, 0, "OTHER"),
    ("queries", "SQL snippets", "sql", "00000000", 0, 0, "OTHER"),
    ("AutoGPT", None, "Python", "00001100", 0, 5, "AI"),
    ("bucket", "object storage", "Go", "00000010", 0, 2, "AI"),
    ("delta", None, "Scala", "01000000", 2, 0, "DE"),
    ("shop", "order fulfillment", "Ruby", "00001000", 0, 3, "AI"),
    ("dbt-llm", None, None, "10001000", 3, 3, "DE"),
    ("spark-text", "neural models", "Scala", "00010001", 1, 2, "AI"),
    ("big-data", "quality checks", "Java", "01000000", 2, 0, "DE"),
    ("data-engineering-course", None, None, "01000000", 2, 0, "DE"),
    ("notes", "data-engineering notes", None, "00000000", 0, 0, "OTHER"),
    ("kit", "orchestration", "Go", "01000000", 2, 0, "DE"),
    ("crawler", "web scraper", "Python", "00000001", 0, 2, "AI"),
    ("crawler", "web scraping", "Python", "00000000", 0, 0, "OTHER"),
    (None, None, None, "00000000", 0, 0, "OTHER"),
    ("all", "dbt etl dag spark llm agent rag neural", "Go", "11111111", 8, 9, "AI"),
]


def test_classifier_cases(spark):
    rows = [(i, c[0], c[1], c[2], 1, "DE", None) for i, c in enumerate(CLASSIFIER_CASES)]
    staged = staging_rows(spark, rows)
    feats = {r["repo_id"]: r for r in extract_features(staged).collect()}
    labels = {r["repo_id"]: r for r in classify(score(extract_features(staged))).collect()}
    for i, (name, desc, lang, flags, de, ai, label) in enumerate(CLASSIFIER_CASES):
        got = "".join(str(feats[i][f]) for f in FLAG_COLUMNS)
        assert got == flags, (name, desc, lang)
        assert (labels[i]["de_score"], labels[i]["ai_score"]) == (de, ai), (name, desc)
        assert labels[i]["topic_reclassified"] == label, (name, desc)


def test_every_keyword_alone_sets_its_flag(spark):
    rows, expected = [], []
    for rule in KEYWORD_RULES:
        for k in rule.text:
            rows.append((len(rows), "x", f"an {k.upper()} inside", "Go", 1, "DE", None))
            expected.append(rule.flag)
        for k in rule.name_only:
            rows.append((len(rows), f"my-{k}", None, "Go", 1, "DE", None))
            expected.append(rule.flag)
        for lang in rule.languages:
            rows.append((len(rows), "x", None, lang, 1, "DE", None))
            expected.append(rule.flag)
    feats = {r["repo_id"]: r for r in extract_features(staging_rows(spark, rows)).collect()}
    overlaps = {"autogpt": {"has_llm", "has_ai_frameworks"},
                "data engineer": {"has_pipeline"}}
    for i, flag in enumerate(expected):
        on = {f for f in FLAG_COLUMNS if feats[i][f] == 1}
        assert flag in on, rows[i]
        keyword = rows[i][2]
        extra = on - {flag}
        allowed = set().union(*[v for k, v in overlaps.items() if keyword and k.upper() in keyword])
        assert extra <= allowed, (rows[i], extra)


def test_name_only_keyword_ignores_description(spark):
    staged = staging_rows(spark, [(1, "notes", "data-engineering notes", None, 1, "DE", None),
                                  (2, "Data-Engineering", None, None, 1, "DE", None)])
    got = dict(extract_features(staged).select("repo_id", "has_pipeline").collect())
    assert got == {1: 0, 2: 1}


def test_all_flag_combinations_label_counts(spark):
    combos = list(itertools.product([0, 1], repeat=8))
    df = spark.createDataFrame(combos, ", ".join(f"{f} int" for f in FLAG_COLUMNS))
    scored = score(df.withColumn("repo_id", F.lit(1)).withColumn("name", F.lit("n")))
    labelled = scored.withColumn("lab", classify_label(F.col("de_score"), F.col("ai_score")))
    counts = dict(labelled.groupBy("lab").count().collect())
    assert counts == {"AI": 128, "DE": 126, "OTHER": 2}
    ties = labelled.where((F.col("lab") == "DE") & (F.col("de_score") == F.col("ai_score")))
    assert ties.count() == 29
    scores = labelled.agg(F.collect_set("de_score"), F.collect_set("ai_score")).first()
    assert 1 in scores[0] and 8 in scores[0]
    assert 1 not in scores[1] and 8 not in scores[1] and max(scores[1]) == 9
