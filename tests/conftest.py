"""Shared fixtures: one local session, the test-data folders and a comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

from wayfarer.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, app="wayfarer-tests", memory="6g")
    s.conf.set("spark.sql.shuffle.partitions", "8")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wayfarer-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


DUCK_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
    "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp", "VARCHAR[]": "array<string>",
}


def duckdb_query(root: str, sql: str):
    """Result of ``sql`` over views named like the tables of ``root``; the frame carries the
    Spark spelling of each column type in ``attrs['types']``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    rel = con.sql(sql)
    types = [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    pdf = rel.df()
    pdf.attrs["types"] = types
    return pdf


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        listed = v.tolist()
        if isinstance(listed, list):
            return tuple(_norm(x) for x in listed)
        return _norm(listed)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        if isinstance(v, float):
            return round(v, 6) + 0.0
    return v


def rows_of(pdf, columns):
    import pandas as pd

    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else _norm(x) for x in rec))
    return out


def assert_same_rows(spark_df, duck_pdf, tol: float = 1e-6):
    """Order-insensitive comparison of a Spark result and a DuckDB result, doubles within ``tol``."""
    columns = spark_df.columns
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    if "types" in duck_pdf.attrs:
        spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
        assert spark_types == duck_pdf.attrs["types"], (spark_types, duck_pdf.attrs["types"])
    left = sorted(rows_of(spark_df.toPandas(), columns), key=repr)
    right = sorted(rows_of(duck_pdf, columns), key=repr)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
