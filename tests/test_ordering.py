"""Global numbering and running maxima agree with a sorted list, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.ml import hash_key, rank_within
from wayfarer.operators.ordering import global_row_number, max_before


def _rows(n: int, seed: int = 5):
    rng = random.Random(seed)
    # Made-up keys with one very frequent value, to exercise range partitioning under skew.
    return [(i, "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 50)}", rng.randint(0, 1000)) for i in range(n)]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_global_row_number(spark, parts):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "id long, k string, v long").repartition(parts)
    got = {r["id"]: r["position"] for r in global_row_number(df, [F.col("k"), F.col("id")], partitions=parts + 2).collect()}
    want = {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1)}
    assert got == want


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_max_before(spark, parts):
    rows = _rows(400)
    df = spark.createDataFrame(rows, "id long, k string, v long").repartition(parts)
    got = {r["id"]: r["m"] for r in max_before(df, [F.col("v"), F.col("id")], "id", "m", partitions=parts + 1).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    best = None
    want = {}
    for r in ordered:
        want[r[0]] = best
        best = r[0] if best is None else max(best, r[0])
    assert got == want


def test_rank_within_groups(spark):
    rows = _rows(600)
    df = spark.createDataFrame(rows, "id long, k string, v long").repartition(7)
    ranked = rank_within(df, "k", hash_key(1, "id"), buckets=16)
    got = ranked.groupBy("k").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count_distinct("rank").alias("d")).collect()
    for r in got:
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])
