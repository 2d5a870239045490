"""Dashboard reports over the scored table: distributions, KPIs, rankings,
search and lookup.

Reports with one row per district use ordinary windows: districts are a
small, bounded set.  Rankings over destinations use the range-partitioned
numbering of :mod:`wayfarer.operators.ordering` or a top-k sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.ordering import global_row_number
from wayfarer.operators.scoring import feature_columns

SORTABLE = ("experience_score", "avg_sentiment", "review_count")


def category_by_district(scored: DataFrame) -> DataFrame:
    """Counts and shares per district and occurring category (district totals by aggregation,
    so a very large district is never one window partition)."""
    counts = scored.groupBy("district", "experience_category").agg(F.count(F.lit(1)).alias("destinations"))
    totals = scored.groupBy("district").agg(F.count(F.lit(1)).alias("__total"))
    return counts.join(totals, "district").select(
        "district", "experience_category", "destinations", (F.col("destinations") * 100.0 / F.col("__total")).alias("percent")
    )


def score_summary(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("destinations"),
        F.count_distinct("district").alias("districts"),
        F.avg("experience_score").alias("mean_score"),
        F.stddev_samp("experience_score").alias("std_score"),
        F.min("experience_score").alias("min_score"),
        F.max("experience_score").alias("max_score"),
    )


def score_histogram(scored: DataFrame, bins: int = 25) -> DataFrame:
    """Counts per equal-width bin over [0, 1]; a score of exactly 1 falls in the last bin."""
    spark = scored.sparkSession
    b = F.least(F.greatest(F.floor(F.col("experience_score") * bins).cast("int") + 1, F.lit(1)), F.lit(bins))
    counts = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("destinations"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
            (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
            F.coalesce("destinations", F.lit(0)).cast("bigint").alias("destinations"),
        )
    )


def overview_kpis(scored: DataFrame, enriched: DataFrame) -> DataFrame:
    head = scored.agg(
        F.count(F.lit(1)).alias("destinations"),
        F.count_distinct("district").alias("districts"),
        F.count_if(F.col("experience_class") == 3).cast("bigint").alias("excellent"),
    )
    return head.crossJoin(enriched.agg(F.count(F.lit(1)).alias("cleaned_reviews")))


def dashboard_kpis(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("destinations"),
        F.avg("experience_score").alias("mean_score"),
        F.avg("avg_sentiment").alias("mean_sentiment"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("total_reviews"),
    )


def district_performance(scored: DataFrame) -> DataFrame:
    per = scored.groupBy("district").agg(
        F.avg("experience_score").alias("mean_score"),
        F.count(F.lit(1)).alias("destinations"),
        F.avg("avg_sentiment").alias("mean_sentiment"),
    )
    pos = F.row_number().over(Window.orderBy(F.desc("mean_score"), F.asc("district"))).cast("int")
    return per.select(pos.alias("position"), "district", "mean_score", "destinations", "mean_sentiment")


def district_scorecard(scored: DataFrame) -> DataFrame:
    return scored.groupBy("district").agg(
        F.count(F.lit(1)).alias("destinations"),
        F.avg("experience_score").alias("mean_score"),
        (F.count_if(F.col("experience_class") == 3) * 100.0 / F.count(F.lit(1))).alias("excellent_percent"),
        F.count_if(F.col("experience_class") == 0).cast("bigint").alias("poor"),
    )


def distinct_values(scored: DataFrame) -> DataFrame:
    """Sorted distinct districts and destination names, numbered per kind."""
    out = None
    for kind in ("district", "destination"):
        vals = scored.select(F.col(kind).alias("value")).where(F.col("value").isNotNull()).distinct()
        numbered = global_row_number(vals, [F.col("value")]).select(F.lit(kind).alias("kind"), "value", "position")
        out = numbered if out is None else out.unionByName(numbered)
    return out


def search_destinations(
    scored: DataFrame,
    query: str | None = "lagoon",
    district: str | None = None,
    category: str | None = None,
    sort_by: str = "experience_score",
    descending: bool = True,
    limit: int = 50,
) -> DataFrame:
    """ANDs a name pattern, a district and a category; the first ``limit`` rows by ``sort_by``,
    with the number of matches before the limit on every row."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    cond = F.lit(True)
    if query:
        cond = cond & F.coalesce(F.lower("destination").rlike(query.lower()), F.lit(False))
    if district is not None:
        cond = cond & (F.col("district") == district)
    if category is not None:
        cond = cond & (F.col("experience_category") == category)
    hits = scored.where(cond)
    key = F.desc(sort_by) if descending else F.asc(sort_by)
    order = [key, F.asc("destination"), F.asc("district")]
    cols = ["destination", "district", "experience_category", "experience_score", "avg_sentiment", "review_count"]
    top = hits.select(*cols).orderBy(*order).limit(limit)
    matches = hits.agg(F.count(F.lit(1)).alias("matches"))
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.crossJoin(matches).select(pos.alias("position"), *cols, "matches")


def lookup_destinations(scored: DataFrame) -> DataFrame:
    """Headline figures per destination name from its first district (code-point order)."""
    first = F.min_by(
        F.struct("district", "experience_category", "experience_score", "avg_sentiment", "review_count"), F.col("district")
    )
    return (
        scored.where(F.col("destination").isNotNull())
        .groupBy("destination")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("districts"))
        .select("destination", "f.district", "f.experience_category", "f.experience_score", "f.avg_sentiment", "f.review_count", "districts")
    )


def needs_attention(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per district, the k lowest scores among classes 0 and 1 (a per-group top-k with a
    partial limit before the shuffle)."""
    w = Window.partitionBy("district").orderBy(F.asc("experience_score"), F.asc("destination"))
    return (
        scored.where(F.col("experience_class") <= 1)
        .select("district", "destination", "experience_score", "experience_category", F.row_number().over(w).alias("position"))
        .where(F.col("position") <= k)
        .select("district", F.col("position").cast("int"), "destination", "experience_score", "experience_category")
    )


def select_exemplars(scored: DataFrame) -> DataFrame:
    """First Excellent row (else the first row) and first Poor row (else the last row) in key order."""
    row = F.struct("destination", "district", "experience_category")
    key = F.struct("destination", "district")
    picked = scored.agg(
        F.min_by(F.when(F.col("experience_category") == "Excellent", row), F.when(F.col("experience_category") == "Excellent", key)).alias("exc"),
        F.min_by(F.when(F.col("experience_category") == "Poor", row), F.when(F.col("experience_category") == "Poor", key)).alias("poor"),
        F.min_by(row, key).alias("first"),
        F.max_by(row, key).alias("last"),
    )
    ex = picked.select(F.lit("excellent").alias("role"), F.coalesce("exc", "first").alias("r"))
    po = picked.select(F.lit("poor").alias("role"), F.coalesce("poor", "last").alias("r"))
    return ex.unionByName(po).select("role", "r.destination", "r.district", "r.experience_category")


def feature_matrix(scored: DataFrame) -> DataFrame:
    feats = feature_columns(scored)
    return scored.select(
        "destination", "district",
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
        F.col("experience_class").cast("int").alias("label"),
        F.col("experience_score").cast("double").alias("target"),
    )
