"""Benchmark hits against a scan of every window of every document."""

import random
import re

import numpy as np
import pytest

from wayfarer.llm import decontamination
from wayfarer.llm.decontamination import benchmark_hits, suffix_array


def _words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _brute_force(text, items, window):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 400):
        words = rng.integers(0, 3, n).astype(np.uint64)
        assert suffix_array(words, n).tolist() == sorted(range(n), key=lambda i: words[i:].tolist())


@pytest.mark.parametrize("block_chars", [20_000_000, 60])
def test_hits_equal_brute_force(spark, block_chars):
    rng = random.Random(5)
    letters = ["a", "b", "c!", "É", "7"]  # few words, so that windows recur everywhere
    line = lambda n: " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, line(rng.choice([2, 5, 9, 14]))) for i in range(12)] + [(12, ""), (13, None), (2, "b B b")]
    docs = [(i, line(rng.choice([1, 4, 30, 80]))) for i in range(60)] + [(60, None), (61, ""), (62, "..")]
    docs += [(63, items[3][1]), (63, items[3][1])]
    got = benchmark_hits(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"),
        window=6,
        block_chars=block_chars,
    ).collect()
    assert len(got) == 64
    for row in got:
        assert (row.n_words, row.n_hit, row["items"]) == _brute_force(dict(docs)[row.doc_id], items, 6)


def test_equal_items_are_searched_once(spark, monkeypatch):
    blocks, build = [], decontamination.TestSuffixes.build
    monkeypatch.setattr(decontamination.TestSuffixes, "build", lambda names, texts, window: blocks.append(texts) or build(names, texts, window))
    items = [(i, "one two three four") for i in range(300)] + [(300, "five six seven"), (None, "five six seven")]
    docs = spark.createDataFrame([(1, "zero one two three four"), (2, "five six seven one two three four"), (3, "eight")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string"), window=3, block_chars=100).collect()}
    assert sorted(t for texts in blocks for t in texts) == ["five six seven", "one two three four"]
    assert got[1]["items"] == sorted(map(str, range(300))) and got[2]["items"] == sorted(map(str, range(301))) and got[3]["items"] == []
    assert (got[1].n_hit, got[2].n_hit, got[3].n_hit) == (4, 7, 0)


def test_one_word_repeated_on_both_sides(spark):
    # Made up so that every window of the item occurs at nearly every word of the long text.
    items = [(1, "ha " * 300), (2, "ha " * 12), (3, "ha ho " * 20), (4, "ha ha")]
    docs = spark.createDataFrame([(1, "ha " * 400_000 + "end"), (2, "ha ho " * 6), (3, "ha")], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert got == {1: (400_001, 400_000, ["1", "2", "4"]), 2: (12, 12, ["3"]), 3: (1, 0, [])}


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "x")], "doc_id bigint, text string, n_words int, items string")
    benchmark = spark.createDataFrame([(None, "One, two", 5)], "item_id bigint, text string, hits int")
    row = benchmark_hits(docs, benchmark).first()
    assert (row.n_hit, row["items"]) == (2, [])
    assert benchmark_hits(docs, benchmark.limit(0)).first().n_hit == 0
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
