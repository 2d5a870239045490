"""Removed lines against a comparison of every line with all earlier ones."""

import random

from wayfarer.llm.line_dedup import remove_duplicate_lines


def _brute_force(docs):
    seen, out = [], {}
    for doc_id, text in sorted(docs, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            if not words or not any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    bases = [[rng.choice(words) for _ in range(rng.choice([1, 2, 5, 9, 20, 40]))] for _ in range(40)]

    def line():
        own = list(rng.choice(bases))
        for _ in range(rng.randrange(0, len(own) // 4 + 1)):
            own[rng.randrange(len(own))] = rng.choice(words)
        return rng.choice([" ", "  ", "\t"]).join(own).capitalize()

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 9)))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "\n\n"), (153, "same\nSame\nother\n\n")]
    got = remove_duplicate_lines(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(6)).collect()
    assert {r.doc_id: r.text for r in got} == _brute_force(docs)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, id int, line int, word string, key string"
    rows = [(None, "a b", 1, 1, "x", "y"), (None, "a b", 1, 1, "x", "y"), (2, "a b\nc", None, None, None, None), (2, "a b\nc", None, None, None, None)]
    got = remove_duplicate_lines(spark.createDataFrame(rows, schema))
    assert sorted((r.doc_id or 0, r.text, r.removed_lines) for r in got.collect()) == [(0, "a b", 0)] * 2 + [(2, "a b\nc", 0)] * 2
    assert remove_duplicate_lines(spark.createDataFrame([], schema)).count() == 0


def test_clashing_column_names(spark):
    schema = "doc_id bigint, text string, removed_lines string, __id int, id string, lines int, `row` int"
    rows = [(1, "one two three four five six", "x", 3, "y", 1, 2), (2, "one two three four five six\nmore", "x", 4, "z", 5, 6)]
    got = sorted(remove_duplicate_lines(spark.createDataFrame(rows, schema)).collect())
    assert [(r.text, r.removed_lines, r["__id"], r.id, r.lines, r.row) for r in got] == [(rows[0][1], 0, 3, "y", 1, 2), ("more", 1, 4, "z", 5, 6)]
