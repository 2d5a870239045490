"""Revisits against a plain walk through the captures (made up for the tests)."""

import random

from pyspark.sql import functions as F

from wayfarer.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, captured_at timestamp, kind string, headers map<string,string>"


def test_canonical_url(spark):
    same = ["http://www.A.com:80/x/?b=2&a=1#top", "https://a.com/x?a=1&b=2", " HTTPS://a.com:443/x/?a=1&b=2 "]
    other = ["https://a.com/X?a=1&b=2", "https://a.com/x", "https://b.com/x?a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in same + other], "u string")
    keys = [r.k for r in df.select(canonical_url(F.col("u")).alias("k")).collect()]
    assert set(keys[:3]) == {"a.com/x?a=1&b=2"} and len(set(keys)) == 4


def test_as_of_join_equals_walk(spark):
    from datetime import datetime, timedelta

    rng = random.Random(6)
    rows = []
    for i in range(900):  # one address has most captures
        url = "http://hot.org/" if rng.random() < 0.7 else f"http://{rng.randrange(9)}.org/p"
        kind = rng.choice(["response", "revisit", "revisit"])
        headers = {"ETag": f'"{rng.randrange(2)}"', "Content-Length": str(i), "X-N": str(i)}
        if rng.random() < 0.2:
            headers.pop("ETag")
        rows.append((f"r{i:04}", url, datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(2000)), kind, headers))
    expected, last = {}, {}
    for r, url, at, kind, headers in sorted(rows, key=lambda x: (x[2], x[3] != "response", x[0])):
        headers = {k.lower(): v for k, v in headers.items()}
        if kind == "response":
            last[url] = (r, headers)
            expected[r] = ("response", r, headers)
            continue
        other, stored = last.get(url, (None, None))
        tags = (headers.get("etag"), (stored or {}).get("etag"))
        if other is None:
            expected[r] = ("missing", None, headers)
        elif None in tags:
            expected[r] = ("unverified", None, headers)
        elif tags[0] != tags[1]:
            expected[r] = ("changed", None, headers)
        else:
            expected[r] = ("resolved", other, stored | {k: v for k, v in headers.items() if k != "content-length"})
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.record_id: (r.outcome, r.refers_to, r.headers) for r in got} == expected


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), ("a", "u", None, "response", {}), ("b", "u", None, "revisit", None), ("b", "u", None, "revisit", None)]
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit(1))).collect()
    assert sorted(r.outcome for r in got) == ["missing", "missing", "missing", "response"]
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
