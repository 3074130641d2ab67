"""Column expressions shared by the operators: fingerprints, growth, keyword rules."""

from startrail.functions.fingerprint import fingerprint, with_fingerprint
from startrail.functions.growth import growth_pct, star_growth
from startrail.functions.keywords import (
    CLASSIFY_LABELS,
    FLAG_COLUMNS,
    KEYWORD_RULES,
    SCORE_WEIGHTS,
    KeywordRule,
    classify_label,
    flag_columns,
    keywords_found,
    score_columns,
    search_text,
)
from startrail.functions.timestamps import ntz

__all__ = [
    "CLASSIFY_LABELS",
    "FLAG_COLUMNS",
    "KEYWORD_RULES",
    "SCORE_WEIGHTS",
    "KeywordRule",
    "classify_label",
    "fingerprint",
    "flag_columns",
    "growth_pct",
    "keywords_found",
    "ntz",
    "score_columns",
    "search_text",
    "star_growth",
    "with_fingerprint",
]
