"""Repeated runs against a direct search for every period. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wayfarer.llm.repeated_runs import collapse, collapse_runs


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    """Extends every stretch of equal words q apart, for each q, and keeps the smallest period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if i > start and length >= max(12, 2 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed_by_search(words: list[str]) -> str:
    dropped = {i for s, n, q in runs_by_search(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(texts: list[str | None]) -> None:
    runs, collapsed = collapse(pa.array(texts, pa.string()))
    for text, got, left in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        words = (text or "").split()
        assert [(r["start"], r["length"], r["period"]) for r in got] == runs_by_search(words)
        assert left == collapsed_by_search(words)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=40), min_size=1, max_size=6))
def test_short_alphabets(texts):
    check([" ".join(t) for t in texts])


def test_repeated_phrases():
    draw = random.Random(5)
    texts = []
    for _ in range(60):
        phrase = [draw.choice(["x", "y", "é", "long-word"]) for _ in range(draw.randint(1, 9))]
        noise = [str(draw.random()) for _ in range(draw.randint(0, 9))]
        texts.append("\t ".join(noise + phrase * draw.randint(2, 12) + phrase[:2] + noise[:3] + phrase * 3))
    check(texts)


def test_odd_texts():
    check([None, "", " \n", "one", "a " * 11, "a " * 12, "A a " * 6, "a b " * 500 + "c", "\n".join(["same line of five words"] * 40)])
    check([None])
    check(["word" * 5000 + " end", "x" + " y z" * 3000])


def test_words_do_not_join_across_texts():
    check(["a " * 8 + "a", "a" + " a" * 8, "b"])


def test_table(spark):
    df = spark.createDataFrame([(1, "a b " * 6, "x"), (1, "a b " * 6, "y"), (2, None, "z")], "doc_id bigint, text string, runs string")
    got = sorted(collapse_runs(df).collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["collapsed"], len(r["runs"])) for r in got] == [(1, "a b", 1), (1, "a b", 1), (2, "", 0)]
    assert collapse_runs(df.limit(0)).count() == 0
