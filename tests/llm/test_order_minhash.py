"""Order MinHash on texts whose edit distance is known."""

import random

from pyspark.sql import functions as F

from wayfarer.llm.order_minhash import COORDINATES, DIGITS, fingerprint, likeness, order_minhash


def _alike(a, b):
    cut = lambda x: [x[i : i + DIGITS] for i in range(0, len(x), DIGITS)]
    return sum(x == y for x, y in zip(cut(fingerprint(a)), cut(fingerprint(b)))) / COORDINATES


def test_likeness_follows_edits_and_order():
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnop é") for _ in range(n))
    text = letters(4000)
    light, heavy = text[:3900] + letters(100), text[:2600] + letters(1400)
    assert _alike(text, text) == 1
    assert _alike(text, light) > 0.8 > _alike(text, heavy) > 0.15 > _alike(text, letters(4000))
    # The same characters in another order keep their items, so only the order tells them apart.
    assert 0.3 < _alike(text, text[2000:] + text[:2000]) < 0.7


def test_repeats_are_numbered():
    assert _alike("abcdefgh" * 50, "abcdefgh" * 100) < 0.7


def test_columns_and_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "b"), (6, "x" * 300_000)]
    df = spark.createDataFrame(rows, "id int, text string").select("id", order_minhash(F.col("text")).alias("f"))
    found = {r.id: r.f for r in df.collect()}
    assert found[1] == found[2] and found[3] == found[4] and found[3] != found[5]
    assert {len(f) for f in found.values()} == {COORDINATES * DIGITS}
    pairs = df.select(likeness(F.col("f"), F.col("f")).alias("same"), likeness(F.col("f"), F.lit(None).cast("string")).alias("none"))
    assert {tuple(r) for r in pairs.collect()} == {(1.0, None)}
