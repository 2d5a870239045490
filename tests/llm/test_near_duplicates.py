"""Near-duplicate groups against a brute-force comparison of all pairs."""

import os
import random

import pytest

from wayfarer.llm import components
from wayfarer.llm.near_duplicates import near_duplicates
from wayfarer.session import output_dir


def _shingles(text, width):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in (text or "")).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return set()
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _brute_force(rows, width):
    sets = {i: _shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                    a, b = sorted((root(i), root(j)))
                    group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def _texts(seed):
    """Texts made up for the test: bases with copies at every distance from 0 to a third of the words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 90]))]
        for _ in range(14):
            text = list(base)
            for _ in range(rng.randrange(0, len(base) // 6 + 1)):
                text[rng.randrange(len(text))] = rng.choice(words)
            out.append(" ".join(text))
    return out


@pytest.mark.parametrize(("width", "exhaustive"), [(2, False), (5, False), (2, True)])
def test_groups_equal_brute_force(spark, width, exhaustive):
    texts = _texts(width) + [None, "", " \t\n", "One", "one", "one two", "ONE  two", "É é", "é é"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width=width, exhaustive=exhaustive).collect()}
    assert got == _brute_force(rows, width)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, node string, component string, id int"
    rows = [(1, "a b c", "x", "y", 1), (1, "a b c", "x", "y", 1), (None, "a b c", None, None, None), (None, "q r s", "x", "y", 2), (4, None, "x", "y", 3)]
    got = near_duplicates(spark.createDataFrame(rows, schema), width=2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (4, 4, True)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_near_copy_without_id_is_linked(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(5, " ".join(words)), (None, " ".join(words[:-1] + ["x"])), (7, "w1 w2 w3")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=2).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (5, 5), (7, 7)]


def test_intermediate_tables_are_removed(spark):
    root = output_dir(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    near_duplicates(spark.createDataFrame([(1, "a b c"), (2, "a b c")], "doc_id bigint, text string"), width=2).collect()
    assert [name.split("-")[0] for name in set(os.listdir(root)) - before] == ["groups"]


def test_components_of_chains_and_stars(spark):
    star, chain = [("b", "a"), ("c", "a"), ("y", "x")], [(f"n{i}", f"n{i + 1}") for i in range(6)]
    links = spark.createDataFrame(star, "a string, b string")
    assert components._all_stars(links) and not components._all_stars(spark.createDataFrame(chain, links.schema))
    assert not components._all_stars(spark.createDataFrame([("c", "a"), ("c", "b")], links.schema))
    found = components.connected_components(links.union(spark.createDataFrame(chain, links.schema)))
    assert {tuple(r) for r in found.collect()} == {(n, "a") for n in "abc"} | {("x", "x"), ("y", "x")} | {(f"n{i}", "n0") for i in range(7)}
