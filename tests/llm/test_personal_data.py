"""Personal data: fixed patterns against plain regular expressions, and learned spans on new sentences.

All names, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from wayfarer.llm.personal_data import BASE, KINDS, base_spans, fit_personal_data, personal_spans, redacted
from wayfarer.llm.personal_examples import laid_out_sentences

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for kind, pattern in enumerate(PLAIN.values()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m.group().split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[KINDS[kind]]
            if good():
                out.append((m.start(), kind, m.end()))
    return sorted(out)


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data(spark)


def test_fixed_patterns_equal_plain_regular_expressions(spark):
    draw = random.Random(3)
    pieces = ["a@b.c", "_x@y.z", "@", ".", "-", "+", " ", "(", "é", "😀", "1", "22", "255", "0256", "4111 1111", "4111111111111111", "+1 (743) 555-3824", "a"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 14))) for _ in range(1500)]
    texts += ["1.2.3.4.5.6.7.8", "a@b.c_d@e.f", "x" * 40000, "1" * 40000, "1 2 " * 9000, "1.2.3.4 " * 2000, "a@b.c " * 700]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in df.select("i", base_spans(F.col("text")).alias("s")).collect():
        assert sorted((s["start"], s["kind"], s["end"]) for s in r["s"]) == plain_spans(texts[r["i"]]), texts[r["i"]][:80]
    assert len(BASE) == len(PLAIN)


def test_learned_spans_on_new_sentences(spark, model):
    sentences = laid_out_sentences(1000, seed=99)
    df = spark.createDataFrame([(i, s[0]) for i, s in enumerate(sentences)], "i int, text string")
    right = found = wanted = 0
    for r in df.select("i", personal_spans(F.col("text"), model).alias("s")).collect():
        _, starts, ends = sentences[r["i"]]
        want, got = set(zip(starts, ends)), {(s["start"], s["end"]) for s in r["s"]}
        right, found, wanted = right + len(want & got), found + len(got), wanted + len(want)
    assert right / found > 0.96 and right / wanted > 0.94, (right / found, right / wanted)


def test_overlaps_and_redaction(spark, model):
    cases = {
        "call (743) 555-3824 4465758382889437 now": "call [phone] [card] now",
        "+1 (743) 555-3824 4465758382889437": "[phone] [card]",
        "é ann.lee (at) host dot org, 10.0.0.1": "é [email], [ip]",
        "on 2024-01-02 at 12:30:45 we sold 1 234 567 of them": "on 2024-01-02 at 12:30:45 we sold 1 234 567 of them",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in cases] * 2, "text string")
    rows = df.select("text", redacted(F.col("text"), personal_spans(F.col("text"), model)).alias("r")).collect()
    assert len(rows) == 12 and all(r["r"] == cases[r["text"]] for r in rows), rows
    assert df.limit(0).select(personal_spans(F.col("text"), model)).count() == 0


def test_overlapping_spans_leave_one_mark_each(spark):
    spans = [(0, 0, 7, True), (2, 1, 7, True), (9, 3, 12, True)]
    df = spark.createDataFrame([("abcdefg hijkl", spans)], "text string, s array<struct<start: bigint, kind: int, end: bigint, base: boolean>>")
    assert df.select(redacted(F.col("text"), F.col("s"))).first()[0] == "[email][ip] h[phone]l"
