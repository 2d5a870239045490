"""Readers and writers: CSV round trips and declared schemas."""

from __future__ import annotations

import math
import tempfile

import pytest

from wayfarer.sources.tables import INPUT_SCHEMAS, read_csv_table, read_input, write_table


def test_csv_round_trip_keeps_every_string(spark):
    # Made-up names that stress the CSV dialect.
    rows = [
        (" Lead", "trail ", 1, 1.5),
        ("com,ma", 'quo"te', 2, -0.0),
        ("line\nbreak", "", 3, None),
        (None, "\ttab\t", None, float("nan")),
        ("", None, 5, 1e-300),
        ("NA", "null", 6, 2.0),
    ]
    df = spark.createDataFrame(rows, "a string, b string, n bigint, x double")
    path = tempfile.mkdtemp(prefix="wayfarer-csv-") + "/t"
    write_table(df, path, fmt="csv")
    back = read_csv_table(spark, path, df.schema)
    assert back.schema == df.schema
    got = sorted(back.collect(), key=lambda r: (r["n"] is None, r["n"] or 0))
    want = sorted(df.collect(), key=lambda r: (r["n"] is None, r["n"] or 0))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g["a"] == w["a"] and g["b"] == w["b"] and g["n"] == w["n"]
        if w["x"] is None:
            assert g["x"] is None
        elif math.isnan(w["x"]):
            assert math.isnan(g["x"])
        else:
            assert g["x"] == w["x"]


def test_inputs_read_with_declared_schemas(spark, sf0001):
    for name, schema in INPUT_SCHEMAS.items():
        df = read_input(spark, sf0001, name)
        assert df.schema == schema
        assert df.count() >= 0


def test_scored_csv_round_trip_equals_scored_table(spark, odd):
    from pyspark.sql import functions as F

    from wayfarer.plans import queries as q

    scored = q.scored_table(spark, odd)
    back = q.scored_csv_roundtrip(spark, odd)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in scored.schema]
    assert back.count() == scored.count()
    diff = back.exceptAll(scored)
    if diff.count():
        # Doubles may differ in the last digits only.
        j = back.alias("a").join(scored.alias("b"), ["destination", "district"])
        assert j.count() == scored.count()
        worst = j.agg(F.max(F.abs(F.col("a.experience_score") - F.col("b.experience_score")))).first()[0]
        assert worst < 1e-12


def test_load_outputs_after_preprocessing(spark, sf0001):
    from wayfarer.plans import preprocess
    from wayfarer.sources.tables import load_outputs

    out = tempfile.mkdtemp(prefix="wayfarer-stage-") + "/pre"
    preprocess.run_preprocessing(spark, sf0001, out)
    loaded = load_outputs(spark, out, explanations_dir=out + "/none")
    assert loaded["scored"].count() > 0
    assert loaded["reviews"] is not None and loaded["arrivals"] is not None
    assert loaded["importance"] is None
    arrivals = read_input(spark, sf0001, "arrivals")
    assert loaded["arrivals"].drop("month_num").exceptAll(arrivals).isEmpty() and loaded["arrivals"].count() == arrivals.count()
    assert loaded["countries"].count() == arrivals.where("originCountry IS NOT NULL").select("originCountry").distinct().count()


def test_csv_is_read_by_column_name(spark, tmp_path):
    from wayfarer.sources.tables import INPUT_SCHEMAS, read_csv_table

    (tmp_path / "places.csv").write_text('Type,Grade, Name ,extra,District,place_id\nSpa,A,"Blue, Lagoon",x,north,7\n')
    row = read_csv_table(spark, str(tmp_path / "places.csv"), INPUT_SCHEMAS["places"]).first()
    assert tuple(row) == (7, "Blue, Lagoon", "Spa", "north", "A")
    (tmp_path / "short.csv").write_text("Type,Name\nSpa,x\n")
    with pytest.raises(ValueError, match="place_id"):
        read_csv_table(spark, str(tmp_path / "short.csv"), INPUT_SCHEMAS["places"])


def test_scoring_from_csv_drops_equals_parquet(spark, odd):
    from pyspark.sql import functions as F

    from wayfarer.plans import preprocess

    drop = tempfile.mkdtemp(prefix="wayfarer-drop-")
    for name in ("reviews", "accommodations", "places", "listings", "arrivals", "lexicon"):
        write_table(read_input(spark, odd, name), f"{drop}/{name}.csv", fmt="csv")
    from_csv = preprocess.score_destinations(preprocess.ScoringInputs.read(spark, drop, "csv"))
    from_parquet = preprocess.score_destinations(preprocess.ScoringInputs.read(spark, odd))
    assert from_csv.count() == from_parquet.count()
    j = from_csv.alias("a").join(from_parquet.alias("b"), ["destination", "district"])
    r = j.agg(
        F.count("*"), F.max(F.abs(F.col("a.experience_score") - F.col("b.experience_score"))),
        F.sum((F.col("a.review_count") != F.col("b.review_count")).cast("int")),
    ).first()
    assert r[0] == from_parquet.count() and r[1] < 1e-12 and r[2] == 0
