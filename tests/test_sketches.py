"""Sketch-backed reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.text import char_count
from wayfarer.operators import features as feat
from wayfarer.plans import queries as q
from wayfarer.sources.tables import read_input


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_destinations_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    cleaned = feat.cleaned_reviews(read_input(spark, root, "reviews"))
    exact = {r[0]: r[1] for r in cleaned.groupBy("district_clean").agg(F.count_distinct("destination")).collect()}
    got = {r["district"]: r["destinations"] for r in q.approx_destinations_per_district(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_length_quantiles_within_rank_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    cleaned = feat.cleaned_reviews(read_input(spark, root, "reviews")).withColumn("len", char_count("review"))
    lengths: dict[str, list[int]] = {}
    for r in cleaned.select("district_clean", "len").collect():
        lengths.setdefault(r[0], []).append(r[1])
    for row in q.review_length_quantiles(spark, root).collect():
        values = sorted(lengths[row["district"]])
        n = len(values)
        assert row["reviews"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = sum(v < row[col] for v in values)
            hi = sum(v <= row[col] for v in values)
            target = p * n
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    named = feat.cleaned_reviews(read_input(spark, root, "reviews")).where(F.col("destination").isNotNull())
    total = named.count()
    exact = {r[0]: r[1] / total for r in named.groupBy("destination").count().collect()}
    got = {r["destination"]: r["share"] for r in q.heavy_hitter_destinations(spark, root).collect()}
    assert {d for d, s in exact.items() if s >= 0.01} <= set(got)
    for d, s in got.items():
        assert exact[d] >= 0.009 and math.isclose(s, exact[d], abs_tol=1e-3)
