"""Raw CSV drops: rows cut across blocks, columns by name, missing values and types."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from wayfarer.sources.raw_csv import MISSING, column_report, read_raw_csv

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("text", T.StringType()), T.StructField("x", T.DoubleType())])


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that quoted fields lie across their edges."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "300")
    yield
    spark.conf.set(key, before)


def test_rows_across_block_edges(spark, tmp_path, small_blocks):
    draw = random.Random(2)
    pieces = ["word", '"', "\n", ",", " ", "\r\n", "é", '""', "\n\n\n"]
    rows = [(i, "a" + "".join(draw.choice(pieces) for _ in range(draw.choice([1, 5, 60]))) + "z", i / 7) for i in range(300)]
    path = tmp_path / "drop.csv"
    with open(path, "w", newline="", encoding="utf-8-sig") as f:
        out = csv.writer(f)
        out.writerow([" x ", "extra", "text\t", " n"])
        out.writerows([x, "-", text, n] for n, text, x in rows)
    got = read_raw_csv(spark, str(path), SCHEMA)
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
    assert sorted(tuple(r) for r in got.collect()) == rows


def test_missing_markers_in_typed_columns(spark, tmp_path):
    cells = ["", '""', *MISSING]
    path = tmp_path / "drop.csv"
    path.write_text("n,text,x\n" + "".join(f"{c},{c},{c}\n" for c in cells) + "\n1, NA ,2.5\n", encoding="utf-8")
    got = [tuple(r) for r in read_raw_csv(spark, str(path), SCHEMA).collect()]
    assert len(got) == len(cells) + 1 and sorted(got, key=str)[0] == (1, " NA ", 2.5) and got.count((None, None, None)) == len(cells)


def test_wrong_drops_stop_the_import(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,text\n1,a\n")
    with pytest.raises(ValueError, match="lacks the columns x"):
        read_raw_csv(spark, str(tmp_path / "a.csv"), SCHEMA)
    (tmp_path / "b.csv").write_text("n,text,x\nseven,a,1\n")
    with pytest.raises(Exception, match="can't hold seven"):
        read_raw_csv(spark, str(tmp_path / "b.csv"), SCHEMA).collect()


def test_report(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "A", 2.0), (2, None, 2.0)], SCHEMA)
    got = {r["column_name"]: (r["table_name"], r["rows"], r["missing"], r["distinct_values"]) for r in column_report(df, "t").collect()}
    assert got == {"n": ("t", 3, 0, 2), "text": ("t", 3, 1, 2), "x": ("t", 3, 1, 1)}
    assert [r["rows"] for r in column_report(df.limit(0), "t").collect()] == [0, 0, 0]
