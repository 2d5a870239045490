"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import cleaning as C
from wayfarer.functions import text as T

# A small lexicon made up for these tests.
LEX = T.Lexicon.of(
    positive=["good", "like", "great"],
    negative=["bad", "dirty", "problem"],
    negations=["not", "no", "don"],
    intensifiers=["very", "so"],
)


def _one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text,score",
    [
        (None, 0.0), ("", 0.0), ("good", 1.0), ("not good", -1.0), ("not. Good", -1.0), ("not not good", -1.0),
        ("not very good", 1.0), ("no problem", 1.0), ("don't like", 1.0), ("very good but dirty", 0.2),
        ("good good bad", 1 / 3), ("tourist trap", 0.0), ("so bad", -1.0), ("very not good", -1.0),
    ],
)
def test_sentiment_examples(spark, text, score):
    got = _one_col(spark, [text], lambda c: T.sentiment_score(T.tokenize(c), LEX))[0]
    assert math.isclose(got, score, abs_tol=1e-12)


def test_tokens_follow_word_boundaries(spark):
    # Made-up review snippets with accents, digits, underscores and other scripts.
    texts = ["café good_x 5star don't ok", "straße ＧＯＯＤ good", "𝐚good ok", "Über GOOD!", "naïve good", "👍good ok𝐛"]
    got = _one_col(spark, texts, T.tokenize)
    assert got[0] == ["don", "t", "ok"]
    assert got[1] == ["good"]
    assert got[2] == ["ok"]
    assert got[3] == ["good"]
    assert got[4] == ["good"]
    assert got[5] == ["good"]


def test_lexicon_hits_count_distinct_words(spark):
    got = _one_col(spark, ["good good bad", None], lambda c: F.array(T.lexicon_hits(T.tokenize(c), LEX.positive), T.lexicon_hits(T.tokenize(c), LEX.negative)))
    assert got == [[1, 1], [0, 0]]


def test_style_and_lengths(spark):
    rows = _one_col(
        spark,
        ["WOW ok!?", None, "", "   ", "a\tb c\nd", "👍🏽 ÀÉ Ⓐ ǅ"],
        lambda c: F.struct(T.exclamation_count(c), T.question_count(c), T.caps_ratio(c), T.char_count(c), T.word_count(c)),
    )
    assert tuple(rows[0]) == (1, 1, 0.375, 8, 2)
    assert tuple(rows[1]) == (0, 0, 0.0, 0, 0)
    assert tuple(rows[2]) == (0, 0, 0.0, 0, 0)
    assert tuple(rows[3])[3:] == (3, 0)
    assert tuple(rows[4])[4] == 4
    # Two-code-point emoji counts 2; Ⓐ is Uppercase, the title-case ǅ is not.
    assert rows[5][3] == 9
    assert math.isclose(rows[5][2], 3 / 9)


def test_clean_key_and_malformed(spark):
    got = _one_col(spark, ["  North\t", "no\"rth", None, " Kestra Bay\n", "ÉAST"], lambda c: F.struct(C.clean_key(c), C.is_malformed_key(C.clean_key(c))))
    assert [tuple(r) for r in got] == [("north", False), ('no"rth', True), (None, False), ("kestra bay", False), ("éast", False)]


def test_grade_codes(spark):
    assert _one_col(spark, ["A", "B", "C", "D", "a", "b ", "DELUXE", "", "N/A", None], C.grade_code) == [4, 3, 2, 1, 2, 2, 2, 2, 2, 2]


def test_parse_decimal(spark):
    vals = ["4.5", " 4.5 ", "5", "3.0", "1e1", "-2", "N/A", "NA", "null", "NaN", "4,8", "five", "16+", "2 guests", "-", "", None, "inf"]
    got = _one_col(spark, vals, C.parse_decimal)
    assert got == [4.5, 4.5, 5.0, 3.0, 10.0, -2.0] + [None] * 12


def test_month_number(spark):
    got = _one_col(spark, ["March", "march", "MARCH", "Mar", " March", "March ", "December", None], C.month_number)
    assert got == [3, 3, 3, None, None, None, 12, None]
