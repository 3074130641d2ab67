"""Weighted keyword rules that label repositories DE, AI or OTHER.

Each rule sets one 0/1 flag when the search text contains any of its
keywords as a plain substring: no word boundaries and no stemming, so
``storage`` matches ``rag`` and ``delta`` matches ``elt``.  The search text
is the lower-cased name, one space and the lower-cased description, with NULL
read as empty.  Flags are never NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeywordRule:
    """One flag: keywords searched in the text, in the lower-cased name only,
    and exact values of the language column."""

    flag: str
    text: tuple[str, ...] = ()
    name_only: tuple[str, ...] = ()
    languages: tuple[str, ...] = field(default=())


# The eight signal flags and their keywords, in the order the labels are defined.
KEYWORD_RULES: tuple[KeywordRule, ...] = (
    KeywordRule("has_dbt", text=("dbt",)),
    KeywordRule(
        "has_pipeline",
        text=("pipeline", "etl", "elt", "ingestion", "data engineer", "orchestration",
              "data stack", "data quality", "warehousing", "analytics database",
              "workflow engine", "business intelligence", "compare tables"),
        name_only=("data-engineering",),
    ),
    KeywordRule("has_orchestration", text=("airflow", "prefect", "dag")),
    KeywordRule("has_sql", text=("spark", "bigquery", "warehouse"), languages=("SQL",)),
    KeywordRule("has_llm", text=("llm", "gpt", "transformer")),
    KeywordRule(
        "has_ai_frameworks",
        text=("langchain", "llama", "huggingface", "autogpt", "ollama", "webui", "agent",
              "claude", "codex"),
    ),
    KeywordRule("has_embeddings", text=("embedding", "vector", "rag")),
    KeywordRule(
        "has_ml_framework",
        text=("machine learning", "deep learning", "neural", "tensorflow", "pytorch", "scikit",
              "automl", "mlops", "ai-driven", "scrape", "jupyterlab"),
    ),
)

FLAG_COLUMNS = [r.flag for r in KEYWORD_RULES]

# Score weights: de_score and ai_score are weighted sums of flags.
SCORE_WEIGHTS: Mapping[str, Mapping[str, int]] = {
    "de_score": {"has_dbt": 3, "has_pipeline": 2, "has_orchestration": 2, "has_sql": 1},
    "ai_score": {"has_llm": 3, "has_ai_frameworks": 2, "has_embeddings": 2,
                 "has_ml_framework": 2},
}

CLASSIFY_LABELS = ("DE", "AI", "OTHER")


def search_text(name: Column, description: Column) -> Column:
    """Lower-cased name, one space, lower-cased description; NULL reads as empty."""
    return F.lower(F.concat(F.coalesce(name, F.lit("")), F.lit(" "),
                            F.coalesce(description, F.lit(""))))


def _rule_column(rule: KeywordRule, text: Column, lower_name: Column,
                 language: Column) -> Column:
    tests = [text.contains(k) for k in rule.text]
    tests += [lower_name.contains(k) for k in rule.name_only]
    tests += [language == lit for lit in rule.languages]
    hit = tests[0]
    for t in tests[1:]:
        hit = hit | t
    # A NULL test (NULL name or language) falls to 0, so flags are never NULL.
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_columns(text: Column, name: Column, language: Column,
                 rules: Sequence[KeywordRule] = KEYWORD_RULES) -> list[Column]:
    """One integer 0/1 column per rule, named after its flag.

    ``text`` should be a column already projected once (see ``search_text``),
    so the lower-casing is not repeated for every keyword.
    """
    lower_name = F.lower(name)
    return [_rule_column(r, text, lower_name, language).alias(r.flag) for r in rules]


def keywords_found(text: Column, name: Column, rules: Sequence[KeywordRule] = KEYWORD_RULES) -> Column:
    """Every keyword of ``rules`` that the search text holds, overlapping ones
    included, as an array; keywords for names are searched in the name alone.
    Tests of the language column play no part."""
    lower_name = F.lower(name)
    tests = [F.when(text.contains(k), F.lit(k)) for r in rules for k in r.text]
    tests += [F.when(lower_name.contains(k), F.lit(k)) for r in rules for k in r.name_only]
    return F.array_distinct(F.array_compact(F.array(*tests)))


def score_columns(weights: Mapping[str, Mapping[str, int]] = SCORE_WEIGHTS) -> list[Column]:
    """Weighted flag sums, one column per score."""
    out = []
    for score, parts in weights.items():
        total = None
        for flag, weight in parts.items():
            term = F.col(flag) * F.lit(weight)
            total = term if total is None else total + term
        out.append(total.cast("int").alias(score))
    return out


def classify_label(de: Column, ai: Column) -> Column:
    """First rule that holds: AI if ai > de and ai >= 1; DE if de > ai and
    de >= 2; DE on a tie with de >= 2; otherwise OTHER."""
    return (F.when((ai > de) & (ai >= 1), F.lit("AI"))
            .when((de > ai) & (de >= 2), F.lit("DE"))
            .when((de == ai) & (de >= 2), F.lit("DE"))
            .otherwise(F.lit("OTHER")))
