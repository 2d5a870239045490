"""Metrics, explanation tables, trip figures and yearly reports worked out by hand on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.text import Lexicon, tokenize
from wayfarer.operators import  ml, monitoring, planner, yearly
from wayfarer.operators.boosting import Setting
from wayfarer.operators.planner import Taxonomy


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.fixture(scope="module")
def predictions(spark):
    # Labels 0 0 0 1 1 2, predictions 0 0 1 1 3 2.
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 2)]
    data = [("test", a, b, float(a), float(a) + 0.5 * (i % 2)) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(data, "split string, label int, prediction int, score double, predicted_score double")


def test_classification_metrics(predictions):
    r = ml.classification_metrics(predictions).first()
    # Precision 1, 1/2, 1, 0; recall 2/3, 1/2, 1, 0; F1 4/5, 1/2, 1, 0 for classes 0 to 3.
    assert (r["rows"], r["accuracy"]) == (6, pytest.approx(4 / 6))
    assert r["f1_macro"] == pytest.approx((0.8 + 0.5 + 1 + 0) / 4)
    assert r["f1_weighted"] == pytest.approx((3 * 0.8 + 2 * 0.5 + 1) / 6)
    assert r["precision_weighted"] == pytest.approx((3 + 2 * 0.5 + 1) / 6)
    assert r["recall_weighted"] == pytest.approx((3 * 2 / 3 + 2 * 0.5 + 1) / 6)


def test_classification_report_and_confusion(predictions):
    got = rows(ml.classification_report(predictions), "row_name")
    assert (got["Poor",]["precision"], got["Poor",]["recall"], got["Poor",]["support"]) == (1.0, pytest.approx(2 / 3), 3)
    assert (got["Excellent",]["f1"], got["Excellent",]["support"]) == (0.0, 0)
    assert got["accuracy",]["f1"] == pytest.approx(4 / 6) and got["macro avg",]["recall"] == pytest.approx((2 / 3 + 0.5 + 1) / 4)
    cells = rows(ml.confusion_matrix(predictions), "actual", "predicted")
    assert len(cells) == 16 and (cells[1, 3]["rows"], cells[1, 3]["row_share"]) == (1, 0.5) and cells[3, 0]["row_share"] == 0


def test_regression_metrics(predictions):
    r = ml.regression_metrics(predictions).first()
    # Errors 0, 0.5, 0, 0.5, 0, 0.5; the scores 0 0 0 1 1 2 have mean 2/3 and variance 5/9.
    assert r["rmse"] == pytest.approx((0.75 / 6) ** 0.5) and r["mae"] == pytest.approx(0.25)
    assert r["r2"] == pytest.approx(1 - (0.75 / 6) / (5 / 9))


def test_zones_annotations_and_legs(spark):
    tax = Taxonomy(tags=(), zones=(("Coast", ("bay", "port")), ("Hills", ("glen",))), route={"Coast": 2, "Hub": 1}, activities={"Food": ("eat", "cook"), "General": ("walk",)})
    df = spark.createDataFrame([("port glen",), ("old glen",), ("plain",)], "d string")
    got = df.select(planner.zone_of(F.col("d"), tax).alias("z")).withColumn("r", planner.route_rank(F.col("z"), tax)).collect()
    assert [tuple(r) for r in got] == [("Coast", 2), ("Hills", 99), ("Other", 99)]
    one = spark.range(1)
    lists = one.select(planner.activity_list(F.array(F.lit("Food"), F.lit("Odd")), tax, 1), planner.activity_list(F.array(F.lit("Odd")), tax)).first()
    assert list(lists) == [["eat"], ["walk"]]
    marks = one.select(*[planner.sentiment_label(F.lit(v)) for v in (0.3, 0.2, -0.1)], *[planner.grade_letter(F.lit(v)) for v in (3.6, 2.5, 0.0)]).first()
    assert list(marks) == ["positive", "mixed", "needs_attention", "A", "C", None]
    legs = one.select(*[planner.travel_time(F.lit(a), F.lit(b), tax.hub) for a, b in (("Coast", "Coast"), ("Hub", "Coast"), ("Coast", "Hills"))]).first()
    assert list(legs) == ["1-2 hours", "3-4 hours", "4-6 hours"]
    asked = spark.createDataFrame([(1, 4, "luxury"), (2, 3, None), (3, 2, "budget")], "request_id int, days int, style string")
    assert [tuple(r) for r in planner.trip_budget(asked).orderBy("request_id").collect()] == [(1, 300, 500, 1200, 2000), (2, 80, 150, 240, 450)]


def test_complaints(spark):
    lexicon = Lexicon.of(["clean", "kind"], ["dirty", "kind"], ["not"], ["very"])
    texts = ["Dirty, DIRTY and not clean", "not dirty, clean", "not very clean", None, "not kind"]
    df = spark.createDataFrame([(i, "Bay", "north", t) for i, t in enumerate(texts)] + [(0, "Bay", "north", texts[0]), (9, "Cove", "north", "dirty")], "review_id int, destination string, district_clean string, review string")
    words = df.select("review_id", monitoring.complaints_of(tokenize("review"), lexicon).alias("c")).where("review_id = 0").first()["c"]
    assert [tuple(w) for w in words] == [("dirty", False), ("clean", True)]
    got = rows(monitoring.destination_complaints(df, lexicon), "destination", "word")
    assert set(got) == {("Bay", "dirty"), ("Bay", "clean"), ("Bay", "kind"), ("Cove", "dirty")}
    # One of Bay's five reviews is dirty, and two of all six.
    assert (got["Bay", "dirty"]["reviews"], got["Bay", "dirty"]["share"]) == (1, 0.2) and got["Bay", "dirty"]["lift"] == pytest.approx(0.2 / (2 / 6))
    assert got["Cove", "dirty"]["lift"] == pytest.approx(3.0) and got["Bay", "kind"]["negated"]


def test_years(spark):
    data = [("Bay", "x", y, 5, 0.5, c) for y, c in ((2019, 1), (2021, 3), (2022, 2))]
    df = spark.createDataFrame(data, "destination string, district string, year int, review_count bigint, experience_score double, experience_class int")
    got = [(r["year"], r["previous_class"], r["class_change"]) for r in yearly.yearly_experience(df).orderBy("year").collect()]
    assert got == [(2019, None, None), (2021, 1, 2), (2022, 3, -1)]


def test_forecast_learns_from_earlier_pairs_only(spark):
    # Classes swap every year between 0 and 1, so the next class is known from the present one.
    schema = "destination string, district string, year int, signal double, experience_score double, experience_category string, experience_class int"
    data = [(f"d{i}", "x", y, float((i + y) % 2), 0.1, "", (i + y) % 2) for i in range(60) for y in (2019, 2020, 2021, 2022)]
    df = spark.createDataFrame(data, schema)
    got = yearly.next_year_classes(df, Setting(0.3, 20, 2, 5, 255)).collect()
    assert len(got) == 60 and all(r["year"] == 2022 and r["predicted_class"] == r["actual_class"] == 1 - r["current_class"] for r in got)
    assert yearly.next_year_classes(df.where("year > 2020")).count() == 0
    assert yearly.next_year_classes(df.limit(0)).count() == 0
