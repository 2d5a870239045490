"""How sure a destination's experience class is, and what would lift it into the next one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.scoring import CATEGORY_CUTS, KEYS, LOWEST_CATEGORY, SCORE_CAPS, SCORE_WEIGHTS

# Beyond this the error function is 1 to the last digit of a double.
ERF_LIMIT = 6.0
ERF_TERMS = 150


def erf(x: Column) -> Column:
    """Error function by its series of equal signs: 2 / sqrt(pi) * exp(-x^2) * sum of x (2 x^2)^n / (2n + 1)!!."""
    x = F.greatest(F.least(x, F.lit(ERF_LIMIT)), F.lit(-ERF_LIMIT))
    start = F.struct(x.alias("term"), x.alias("sum"))

    def add(acc: Column, n: Column) -> Column:
        term = acc["term"] * 2 * x * x / (2 * n + 1)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(ERF_TERMS)), start, add, lambda acc: acc["sum"])
    return F.lit(2 / math.sqrt(math.pi)) * F.exp(-x * x) * series


def class_certainty(scored: DataFrame) -> DataFrame:
    """Probability of each experience class, given how few reviews a destination has and how much they differ.

    Reviews of a destination scatter around its true sentiment, and true sentiments scatter around the mean of
    all reviews. Both variances come from the table itself (one-way random effects), and the true sentiment
    then has a normal distribution between the destination's own mean and that of all reviews. The score is a
    straight line in the sentiment, so it is normal too. With no scatter at all a class has probability 0 or 1.
    """
    n, m = F.col("review_count").cast("double"), F.col("avg_sentiment")
    overall = scored.agg(
        F.count(F.lit(1)).alias("k"), F.sum(n).alias("n_all"), (F.sum(n * m) / F.sum(n)).alias("mean_all"),
        F.sum((n - 1) * F.col("sentiment_std") ** 2).alias("inner_squares"), F.sum(n * n).alias("n_squares"),
        (F.max(m) - F.min(m)).alias("range"),
    )
    outer = scored.crossJoin(F.broadcast(overall)).agg(F.sum(n * (m - F.col("mean_all")) ** 2).alias("outer_squares"))
    inner_variance = F.coalesce(F.try_divide("inner_squares", F.col("n_all") - F.col("k")), F.lit(0.0))
    variances = overall.crossJoin(outer).withColumn("w", inner_variance).select(
        "mean_all", "range", "w",
        F.greatest(F.lit(0.0), F.coalesce(
            F.try_divide(F.col("outer_squares") - (F.col("k") - 1) * F.col("w"), F.col("n_all") - F.col("n_squares") / F.col("n_all")), F.lit(0.0)
        )).alias("b"),
    )
    b, v = F.col("b"), F.col("w") / n
    step = F.coalesce(F.try_divide(F.lit(SCORE_WEIGHTS["avg_sentiment"]), "range"), F.lit(0.0))
    placed = scored.select(*KEYS, "experience_class", "experience_score", "avg_sentiment", "review_count").crossJoin(F.broadcast(variances)).select(
        *KEYS, "experience_class",
        (F.col("experience_score") + step * F.coalesce(F.try_divide(v * (F.col("mean_all") - m), b + v), F.lit(0.0))).alias("centre"),
        (step * F.sqrt(F.coalesce(F.try_divide(b * v, b + v), F.lit(0.0)))).alias("spread"),
    )

    def at_least(cut: float) -> Column:
        distance = F.col("centre") - F.lit(cut)
        return F.when(F.col("spread") > 0, (1 + erf(distance / (F.col("spread") * math.sqrt(2)))) / 2).otherwise((distance >= 0).cast("double"))

    reached = placed.withColumns({f"from_{code}": at_least(cut) for cut, _, code in CATEGORY_CUTS}).withColumn("from_0", F.lit(1.0))
    labels = {code: label for _, label, code in CATEGORY_CUTS} | {LOWEST_CATEGORY[1]: LOWEST_CATEGORY[0]}
    share = {
        code: F.greatest(F.lit(0.0), F.col(f"from_{code}") - (F.col(f"from_{code + 1}") if code + 1 in labels else F.lit(0.0))) for code in sorted(labels)
    }
    return reached.select(
        *KEYS, "experience_class", *[p.alias("p_" + labels[code].lower()) for code, p in share.items()],
        F.element_at(F.array(*share.values()), F.col("experience_class") + 1).alias("certainty"),
    )


def next_class_targets(scored: DataFrame) -> DataFrame:
    """The value that each score factor would have to reach by itself to lift a destination into the next class.

    One row per destination below the top class and factor. The other factors and the scaling ranges stay as
    they are. A target may lie beyond what any destination has, which ``reachable`` tells. A factor that is the
    same everywhere moves no score: its target is NULL.
    """
    value = {f: (F.least(F.col(f), F.lit(SCORE_CAPS[f])) if f in SCORE_CAPS else F.col(f)).cast("double") for f in SCORE_WEIGHTS}
    ranges = scored.agg(*[F.struct(F.min(x).alias("low"), F.max(x).alias("high")).alias("range_" + f) for f, x in value.items()])
    next_cuts = F.array(*[F.lit(cut) for cut, _, _ in sorted(CATEGORY_CUTS)])
    lowest = scored.where(F.col("experience_class") < len(CATEGORY_CUTS)).withColumn("missing", F.element_at(next_cuts, F.col("experience_class") + 1) - F.col("experience_score"))

    def target(f: str) -> Column:
        low, high = F.col("range_" + f)["low"], F.col("range_" + f)["high"]
        needed = F.when(high > low, value[f] + F.col("missing") / F.lit(SCORE_WEIGHTS[f]) * (high - low))
        return F.struct(
            F.lit(f).alias("factor"), value[f].alias("current_value"), needed.alias("needed_value"), F.coalesce(needed <= high, F.lit(False)).alias("reachable")
        )

    targets = F.inline(F.array(*[target(f) for f in SCORE_WEIGHTS]))
    rows = lowest.crossJoin(F.broadcast(ranges)).select(*KEYS, (F.col("experience_class") + 1).cast("int").alias("next_class"), targets)
    return rows.select(*KEYS, "factor", "next_class", "current_value", "needed_value", "reachable")
