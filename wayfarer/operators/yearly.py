"""Experience of destinations year by year, and a forecast of the next year's class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators import features as feat
from wayfarer.operators import ml, scoring
from wayfarer.operators.boosting import Setting
from wayfarer.operators.monitoring import utc_day
from wayfarer.operators.scoring import KEYS
from wayfarer.plans.preprocess import materialize

NOT_INPUTS = ("experience_category", "target", "year")
# Shallow trees: a year holds few destinations, and most keep their class.
FORECAST_SETTING = Setting(learning_rate=0.1, max_iter=200, max_depth=3, min_leaf=20, max_bins=255)


def yearly_features(enriched: DataFrame, accommodations: DataFrame, places: DataFrame) -> DataFrame:
    """Features, score and class of each destination from the reviews posted in each UTC year.

    Factors are scaled within the year, so other years change nothing. Reviews without a posting time
    belong to no year."""
    dated = enriched.where("posted_at is not null").withColumn("year", F.year(utc_day(F.col("posted_at"))))
    stats = feat.sentiment_indicators(feat.destination_review_stats(dated, by=["year"]))
    wide = stats.join(feat.accommodation_stats(accommodations), "district", "left").join(feat.place_profile(places), "district", "left")
    numeric = [c for c in wide.columns if c not in KEYS]
    # Scaling reads the table twice, and the reviews should be scored once.
    return scoring.experience_classes(materialize(wide.na.fill(0, subset=numeric)), by=["year"])


def yearly_experience(features: DataFrame) -> DataFrame:
    """Score and class per destination and year, with the class of its latest earlier year."""
    earlier = F.lag("experience_class").over(Window.partitionBy(*KEYS).orderBy("year"))
    moved = features.withColumn("previous_class", earlier)
    return moved.select(
        *KEYS, "year", "review_count", "experience_score", "experience_class", "previous_class",
        (F.col("experience_class") - F.col("previous_class")).alias("class_change"),
    )


def next_year_classes(features: DataFrame, setting: Setting = FORECAST_SETTING) -> DataFrame:
    """Forecasts the latest year that follows another one, from the features of the year before it.

    The model learns from all earlier pairs of neighbouring years, so nothing of the forecast year is known
    to it. Returns the current, actual and predicted class and the model's confidence; no rows without
    earlier pairs."""
    later = features.select(*KEYS, (F.col("year") - 1).alias("year"), F.col("experience_class").alias("target"))
    pairs = features.join(later, [*KEYS, "year"])
    latest = pairs.agg(F.max("year")).first()[0]
    known = pairs.where(F.col("year") < F.lit(latest).cast("int"))
    wanted = pairs.where(F.col("year") == F.lit(latest).cast("int"))
    if known.isEmpty():
        wanted = wanted.limit(0)
    inputs = [c for c in features.columns if c not in KEYS and c not in NOT_INPUTS]
    model = ml.fit_classifier(known, inputs, setting, label="target")
    return ml.class_probabilities(wanted, model, inputs).select(
        *KEYS, (F.col("year") + 1).alias("year"), F.col("experience_class").alias("current_class"), F.col("target").alias("actual_class"),
        F.col("prediction").alias("predicted_class"), "confidence",
    )
