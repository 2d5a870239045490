"""Column functions: text features and key cleaning, all JVM-side expressions."""

from wayfarer.functions.cleaning import (
    clean_key,
    grade_code,
    is_malformed_key,
    month_number,
    parse_decimal,
)
from wayfarer.functions.text import (
    Lexicon,
    caps_ratio,
    char_count,
    exclamation_count,
    lexicon_hits,
    question_count,
    sentiment_score,
    tokenize,
    word_count,
)

__all__ = [
    "Lexicon",
    "caps_ratio",
    "char_count",
    "clean_key",
    "exclamation_count",
    "grade_code",
    "is_malformed_key",
    "lexicon_hits",
    "month_number",
    "parse_decimal",
    "question_count",
    "sentiment_score",
    "tokenize",
    "word_count",
]
