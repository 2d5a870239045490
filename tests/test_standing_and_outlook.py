"""Class certainty, arrival forecasts and alike destinations against plain computations on made-up rows."""

from __future__ import annotations

import math
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.text import Lexicon
from wayfarer.operators import features, standing, wording, yearly

SCORED = """destination string, district string, avg_sentiment double, sentiment_std double, review_count bigint, num_accommodations bigint,
avg_accommodation_grade double, total_places bigint, sentiment_consistency double, experience_score double, experience_class int"""


def test_erf(spark):
    xs = [-7.0, -2.5, -0.3, 0.0, 1e-9, 0.7, 3.0, 5.9]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", standing.erf(F.col("x")).alias("y")).collect()
    assert all(r["y"] == pytest.approx(math.erf(r["x"]), abs=1e-12) for r in got)


def certainty(spark, rows):
    """Rows of (sentiment, deviation, reviews, score, class)."""
    table = [(f"d{i}", "x", m, s, n, 1, 1.0, 1, 1.0, score, c) for i, (m, s, n, score, c) in enumerate(rows)]
    return {r["destination"]: r for r in standing.class_certainty(spark.createDataFrame(table, SCORED)).collect()}


def test_class_certainty_shrinks_towards_the_mean_of_all_reviews(spark):
    rows = [(0.9, 0.3, 2, 0.7, 3), (0.5, 0.2, 40, 0.5, 2), (-0.2, 0.4, 10, 0.2, 0)]
    got = certainty(spark, rows)
    n_all = sum(r[2] for r in rows)
    mean = sum(r[2] * r[0] for r in rows) / n_all
    w = sum((r[2] - 1) * r[1] ** 2 for r in rows) / (n_all - 3)
    b = (sum(r[2] * (r[0] - mean) ** 2 for r in rows) - 2 * w) / (n_all - sum(r[2] ** 2 for r in rows) / n_all)
    for i, (m, _, n, score, code) in enumerate(rows):
        v = w / n
        step = 0.45 / (0.9 + 0.2)
        law = NormalDist(score + step * ((b * m + v * mean) / (b + v) - m), step * math.sqrt(b * v / (b + v)))
        want = [law.cdf(0.25), law.cdf(0.45) - law.cdf(0.25), law.cdf(0.65) - law.cdf(0.45), 1 - law.cdf(0.65)]
        r = got[f"d{i}"]
        assert [r["p_poor"], r["p_average"], r["p_good"], r["p_excellent"]] == pytest.approx(want, abs=1e-9)
        assert r["certainty"] == pytest.approx(want[code], abs=1e-9)


def test_class_certainty_without_scatter(spark):
    # One destination, single reviews, and one sentiment everywhere: nothing to doubt.
    assert certainty(spark, [(0.4, 0.1, 5, 0.5, 2)])["d0"]["certainty"] == 1.0
    assert {r["certainty"] for r in certainty(spark, [(0.4, 0.0, 1, 0.3, 1), (0.4, 0.0, 1, 0.7, 3)]).values()} == {1.0}
    assert certainty(spark, []) == {}


def test_next_class_targets_reach_the_cut(spark):
    table = [("low", "x", 0.0, 0.1, 600, 3, 2.0, 1, 1.0, 0.41, 1), ("high", "x", 0.5, 0.1, 20, 9, 4.0, 1, 0.5, 0.9, 3), ("worst", "x", -0.5, 0.1, 10, 1, 1.0, 1, 0.2, 0.1, 0)]
    got = {(r["destination"], r["factor"]): r for r in standing.next_class_targets(spark.createDataFrame(table, SCORED)).collect()}
    assert len(got) == 12 and ("high", "avg_sentiment") not in got
    sentiment = got["low", "avg_sentiment"]
    assert (sentiment["next_class"], sentiment["needed_value"], sentiment["reachable"]) == (2, pytest.approx(0.04 / 0.45), True)
    reviews = got["low", "review_count"]
    assert (reviews["current_value"], reviews["reachable"]) == (500.0, False)
    constant = got["worst", "total_places"]
    assert constant["needed_value"] is None and constant["reachable"] is False


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]


def arrivals(spark, rows):
    """Rows of (country, year, month number, count)."""
    return spark.createDataFrame([(c, y, MONTHS[m - 1], n) for c, y, m, n in rows], "originCountry string, year int, month string, totalCount bigint")


def test_likeness_is_the_same_in_small_blocks(spark, sf0001):
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")

    def found(block):
        return {tuple(r)[:5]: r["similarity"] for r in wording.similar_destinations(reviews, block=block).collect()}

    whole = found(1_000)
    assert len(whole) > 100 and found(7) == pytest.approx(whole, abs=1e-9)
    assert wording.similar_destinations(reviews.limit(0)).count() == 0


def made_up_reviews(spark):
    rows = [(i, f"Cove {'abcdefgh'[i % 8]}", "Kestra", f"good walk {'sand' if i % 3 else 'rain'} {'path' if i % 2 else 'boat'}", 2020 + i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "review_id bigint, destination string, district string, review string, year int")
    posted = F.make_timestamp("year", F.lit(5), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.select("review_id", "destination", "district", "review", posted.alias("posted_at"), posted.alias("ingested_at"))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_blocks_of_destinations_are_stored_once(spark):
    near = wording.similar_destinations(made_up_reviews(spark), block=3)
    assert near.count() > 8
    # Tasks read both sides from storage, so no block is copied for each block that it is compared with.
    assert "CartesianProduct" in plan_of(near) and "Generate" not in plan_of(near)


def test_yearly_features_score_reviews_once(spark):
    lexicon = Lexicon.of(["good"], [])
    lodging = spark.createDataFrame([(1, "Inn", "Hotel", "Kestra", "A", 4.0)], "accommodation_id bigint, Name string, Type string, District string, Grade string, Rooms double")
    places = spark.createDataFrame([(1, "Bar", "Cafes", "Kestra", "B")], "place_id bigint, Name string, Type string, District string, Grade string")
    found = yearly.yearly_features(features.enrich_reviews(made_up_reviews(spark), lexicon), lodging, places)
    assert found.count() == 8
    # Scaling starts from the stored features, not from the texts.
    assert not re.search(r"\breview#", plan_of(found))
