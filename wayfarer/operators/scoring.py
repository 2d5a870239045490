"""Weighted experience score and class of every destination.

Scaling is global: one aggregation gives the minimum and maximum of the six
factors over the whole table, and that single row is broadcast back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.features import ACCOMMODATION_STATS, NATIONAL_CONTEXT, REVIEW_STATS

# Weights of the scaled factors in the experience score.
SCORE_WEIGHTS: dict[str, float] = {
    "avg_sentiment": 0.45,
    "review_count": 0.15,
    "num_accommodations": 0.15,
    "avg_accommodation_grade": 0.10,
    "total_places": 0.10,
    "sentiment_consistency": 0.05,
}
# Upper bounds applied to a factor before it is scaled.
SCORE_CAPS: dict[str, float] = {"review_count": 500}
# Category cuts, highest first: (lower bound, label, class code).
CATEGORY_CUTS: tuple[tuple[float, str, int], ...] = ((0.65, "Excellent", 3), (0.45, "Good", 2), (0.25, "Average", 1))
LOWEST_CATEGORY: tuple[str, int] = ("Poor", 0)
CATEGORIES: tuple[tuple[str, int], ...] = tuple((c[1], c[2]) for c in CATEGORY_CUTS) + (LOWEST_CATEGORY,)

KEYS = ("destination", "district")
TARGETS = ("experience_score", "experience_category", "experience_class")


def min_max_scaled(df: DataFrame, factors: Sequence[str], caps: Mapping[str, float] = SCORE_CAPS, prefix: str = "s_", by: Sequence[str] = ()) -> DataFrame:
    """Adds ``prefix + factor`` = (x - min) / (max - min) over the whole table, or over the rows that share the
    columns ``by``; 0.5 for a constant column."""
    capped = {f: (F.least(F.col(f), F.lit(caps[f])) if f in caps else F.col(f)).cast("double") for f in factors}
    bounds = df.groupBy(*by).agg(
        *[F.min(capped[f]).alias(f"__min_{f}") for f in factors],
        *[F.max(capped[f]).alias(f"__max_{f}") for f in factors],
    )
    j = df.join(bounds, list(by)) if by else df.crossJoin(F.broadcast(bounds))
    out = {}
    for f in factors:
        lo, hi = F.col(f"__min_{f}"), F.col(f"__max_{f}")
        out[prefix + f] = F.when(hi == lo, F.lit(0.5)).otherwise((capped[f] - lo) / (hi - lo))
    return j.withColumns(out).drop(*[c for c in j.columns if c.startswith("__m")])


def experience_category(score: Column, cuts=CATEGORY_CUTS, lowest=LOWEST_CATEGORY) -> tuple[Column, Column]:
    """(label, class code) of a score by descending lower bounds."""
    label = code = None
    for bound, name, cls in cuts:
        label = F.when(score >= bound, F.lit(name)) if label is None else label.when(score >= bound, F.lit(name))
        code = F.when(score >= bound, F.lit(cls)) if code is None else code.when(score >= bound, F.lit(cls))
    return label.otherwise(F.lit(lowest[0])), code.otherwise(F.lit(lowest[1])).cast("int")


def experience_classes(features: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS, caps: Mapping[str, float] = SCORE_CAPS, by: Sequence[str] = ()) -> DataFrame:
    """Adds experience_score, experience_category and experience_class to a zero-filled feature table,
    scaled over the whole table or within the columns ``by``."""
    factors = list(weights)
    scaled = min_max_scaled(features, factors, caps, by=by)
    score = sum((F.lit(w) * F.col("s_" + f) for f, w in weights.items()), F.lit(0.0))
    scored = scaled.withColumn("experience_score", score)
    label, code = experience_category(F.col("experience_score"))
    return scored.withColumns({"experience_category": label, "experience_class": code}).drop(*["s_" + f for f in factors])


def scaled_factors(features: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS, caps: Mapping[str, float] = SCORE_CAPS) -> DataFrame:
    factors = list(weights)
    return min_max_scaled(features, factors, caps).select(*KEYS, *["s_" + f for f in factors])


def wide_feature_table(
    stats: DataFrame, accommodation: DataFrame, places: DataFrame, national: DataFrame
) -> DataFrame:
    """Destination stats + indicators, district supply and the one national row, in table order,
    every numeric NULL filled with 0.  ``national`` must hold exactly one row."""
    from wayfarer.operators.features import sentiment_indicators

    place_cols = [c for c in places.columns if c != "district"]
    wide = (
        sentiment_indicators(stats)
        .join(accommodation, "district", "left")
        .join(places, "district", "left")
        .crossJoin(F.broadcast(national))
    )
    ordered = [*KEYS, *REVIEW_STATS, "sentiment_consistency", "sentiment_ratio", *ACCOMMODATION_STATS, *place_cols, *NATIONAL_CONTEXT]
    wide = wide.select(*ordered)
    numeric = [f.name for f in wide.schema.fields if f.name not in KEYS]
    return wide.na.fill(0, subset=numeric)


def feature_columns(scored: DataFrame) -> list[str]:
    """Model features: every column except the keys and the three targets, in table order."""
    return [c for c in scored.columns if c not in KEYS and c not in TARGETS]
