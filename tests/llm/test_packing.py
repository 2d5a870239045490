"""Packed sequences: whole coverage, permitted lengths, and few wasted tokens."""

import random

import numpy as np

from wayfarer.llm.packing import pack, pack_documents


def test_bins_hold_their_pieces():
    rng = np.random.default_rng(0)
    lengths = np.minimum(rng.pareto(1.2, 5000) * 60 + 1, 2048).astype(np.int64)
    bins, sizes = pack(lengths, [512, 1024, 2048], 16)
    filled = np.bincount(bins, lengths)
    assert len(filled) == len(sizes) and (filled <= sizes).all()
    assert lengths.sum() / sizes.sum() > 0.98
    assert all(s == 512 or f > s // 2 for f, s in zip(filled, sizes))  # no bin could be smaller


def test_sizes_suit_the_lengths_to_come():
    # Three pieces leave 100 tokens of the large size empty; two fill the small one.
    bins, sizes = pack(np.full(12, 500), [1000, 1600], 10)
    assert sizes.tolist() == [1000] * 6 and np.bincount(bins).tolist() == [2] * 6


def test_pieces_cover_documents(spark):
    rng = random.Random(8)
    docs = [(i, "é" * rng.choice([0, 1, 30, 700])) for i in range(80)] + [(80, None), (None, "ab"), (5, "abc"), (5, "abc")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as bin", "2 as length")
    got = pack_documents(df, capacities=(64, 256)).collect()
    assert sum(r.piece_tokens for r in got) == sum(len((t or "").encode()) + 1 for _, t in docs)
    used = {}
    for r in got:
        used.setdefault((r.bin, r.capacity), []).append(r.piece_tokens)
    assert len({b for b, _ in used}) == len(used) and all(sum(x) <= c for (_, c), x in used.items())
    own = sorted((r.piece_start, r.piece_tokens) for r in got if r.doc_id == 79)
    assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    assert pack_documents(df.limit(0)).count() == 0
