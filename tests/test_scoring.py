"""Scaling, scoring, cut points and aggregate edge cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wayfarer.operators import features as feat
from wayfarer.operators import scoring


def test_min_max_constant_and_cap(spark):
    df = spark.createDataFrame([("a", "x", 7.0, 100), ("b", "x", 7.0, 500), ("c", "x", 7.0, 900)], "destination string, district string, v double, review_count long")
    out = scoring.min_max_scaled(df, ["v", "review_count"]).orderBy("destination").collect()
    assert [r["s_v"] for r in out] == [0.5, 0.5, 0.5]
    assert [r["s_review_count"] for r in out] == [0.0, 1.0, 1.0]


def test_category_cut_points(spark):
    df = spark.createDataFrame([(0.2499,), (0.25,), (0.45,), (0.65,), (0.0,), (1.0,)], "s double")
    label, code = scoring.experience_category(F.col("s"))
    got = [(r[0], r[1]) for r in df.select(label, code).collect()]
    assert got == [("Poor", 0), ("Average", 1), ("Good", 2), ("Excellent", 3), ("Poor", 0), ("Excellent", 3)]


def test_single_review_and_opposite_reviews(spark):
    rows = [
        ("One", "d", 0.5, 1, 0, 10, 2, 0, 0, 0.0),
        ("Two", "d", -1.0, 0, 1, 10, 2, 0, 0, 0.0),
        ("Two", "d", 1.0, 1, 0, 10, 2, 0, 0, 0.0),
    ]
    schema = "destination string, district_clean string, sentiment_score double, positive_word_count int, negative_word_count int, review_length int, word_count int, exclamation_count int, question_count int, caps_ratio double"
    stats = feat.sentiment_indicators(feat.destination_review_stats(spark.createDataFrame(rows, schema)))
    got = {r["destination"]: r for r in stats.collect()}
    assert got["One"]["sentiment_std"] == 0.0 and got["One"]["sentiment_consistency"] == 1.0
    assert math.isclose(got["Two"]["sentiment_std"], math.sqrt(2)) and got["Two"]["sentiment_consistency"] == 0.0
    assert got["Two"]["sentiment_ratio"] == 1.0


def test_place_type_column_names():
    assert feat.place_type_column("Spa & Wellness") == "places_spa_and_wellness"
    assert feat.place_type_column("Spa & Wellness Centers") == "places_spa_and_wellness_centers"
    import pytest

    with pytest.raises(ValueError):
        feat.place_type_columns(["Dive Centres", "dive centres"])


def test_scored_table_columns_and_ranges(spark, sf0001):
    from wayfarer.plans import queries as q

    scored = q.scored_table(spark, sf0001)
    assert scored.columns[:2] == ["destination", "district"]
    assert scored.columns[-3:] == ["experience_score", "experience_category", "experience_class"]
    r = scored.agg(F.min("experience_score"), F.max("experience_score"), F.min("avg_sentiment"), F.max("avg_sentiment")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and -1.0 <= r[2] <= r[3] <= 1.0
    assert scored.where(F.col("destination").isNull() | F.col("district").isNull()).count() == 0


def test_rental_supply_per_district(spark):
    from wayfarer.operators.features import district_rental_supply

    listings = spark.createDataFrame([(1, "a", "4", "2"), (1, "a", "4", "2"), (2, "a", "New", "3"), (3, "a", "1", "9")], "listing_id bigint, roomType string, stars string, numberOfGuests string")
    places = spark.createDataFrame([(1, " North "), (2, "north"), (3, None)], "listing_id bigint, district string")
    assert [tuple(r) for r in district_rental_supply(listings, places).collect()] == [("north", 4.0, 3, 7 / 3, 0.0, 7.0)]


def test_name_variants(spark):
    from wayfarer.operators.features import destination_name_variants

    names = [(1, "Blue Bay", "n"), (2, "blue  bay ", "N"), (3, "blue  bay ", "n"), (3, "blue  bay ", "n"), (4, "Blue Bay", "s"), (5, "Cove", "n")]
    rows = [(i, n, d, "x", None, None) for i, n, d in names]
    df = spark.createDataFrame(rows, "review_id bigint, destination string, district string, review string, posted_at timestamp, ingested_at timestamp")
    got = {tuple(r) for r in destination_name_variants(df).collect()}
    assert got == {("Blue Bay", "n", "blue  bay ", 1), ("blue  bay ", "n", "blue  bay ", 2)}
