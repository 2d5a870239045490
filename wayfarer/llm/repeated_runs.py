"""Finds stretches of a text that repeat one phrase back to back, and keeps the phrase once.

A run is a stretch of words with a smallest period: words that far apart are the same. It holds at least two
periods and ``MIN_LENGTH`` words, and can't be extended. A run that starts at word s and has period q makes
the suffixes at s and s + q share all words up to its end, and neither the words before them nor those after
agree. Runs are therefore exactly the pairs of places that

* share l words, no more to the right (the suffixes part at an LCP interval of l words) or to the left
  (the words to their left belong to different classes), and
* lie at most l words apart.

The LCP intervals are built from the bottom up. Each holds its places in text order. Places one smallest
period apart are neighbours in that order, so comparing neighbours as intervals merge finds every run.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import SPACE_SEPARATED, chunks, mix, text_buffers

MIN_LENGTH = 12
SHARED = MIN_LENGTH // 2  # a pair of places shares at least half of the run
CHUNK_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20_013).integers(1, 1 << 63, 256, dtype=np.uint64)


def word_spans(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its end. No word goes across a cut."""
    inside = np.concatenate([[False], SPACE_SEPARATED[data], [False]])
    edge = inside[1:] != inside[:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    split = np.unique(cuts[SPACE_SEPARATED[data[cuts]] & SPACE_SEPARATED[data[cuts - 1]]]) if len(cuts) else cuts
    starts = np.flatnonzero(edge & inside[1:])
    ends = np.flatnonzero(edge & inside[:-1])
    return np.sort(np.append(starts, split)), np.sort(np.append(ends, split))


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words: sums over their bytes, each weighted by its place in the word."""
    length = ends - starts
    if not len(length):
        return np.zeros(0, np.uint64)
    begin = np.append(0, np.cumsum(length)[:-1])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    code = _BYTE_CODES[data[np.cumsum(inside[:-1], dtype=np.int8) > 0]]
    weights = mix(np.arange(1, int(length.max()) + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    place = np.arange(len(code)) - np.repeat(begin, length)
    return mix(np.add.reduceat(code * weights[place], begin) + length.astype(np.uint64))


def texts_to_search(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts in which some ``SHARED`` words in a row occur twice. No other text has a run."""
    n = len(words) - SHARED + 1
    if n < 2:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    gram = text[:n].astype(np.uint64) * _STEP
    for k in range(SHARED):
        gram = mix(gram * _STEP + words[k : k + n])
    whole = np.flatnonzero(text[:n] == text[SHARED - 1 :])
    order = whole[np.argsort(gram[whole])]
    return np.unique(text[order[1:][gram[order[1:]] == gram[order[:-1]]]])


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted so that those with equal beginnings lie together, and the number of words that each
    shares with its predecessor. Suffixes without ``SHARED`` words in common with another are left out.

    ``words`` ends with a word that occurs once."""
    rank = np.unique(words, return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    group = rank[order]
    # A rank is the place at which the group of equal beginnings starts.
    rank = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[rank]
    ranks, width = [rank], 1
    while True:
        tied = rank[order]
        same = tied[1:] == tied[:-1]
        shared = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(shared):
            break
        own = order[shared]
        key, then = rank[own], rank[own + width]
        by = np.lexsort((then, key))
        own, key, then = own[by], key[by], then[by]
        order[shared] = own
        new = np.append(True, (key[1:] != key[:-1]) | (then[1:] != then[:-1]))
        rank = rank.copy()
        rank[own] = np.maximum.accumulate(np.where(new, shared, 0))
        ranks.append(rank)
        width *= 2
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    near = np.flatnonzero(ranks[min(2, len(ranks) - 1)][a] == ranks[min(2, len(ranks) - 1)][b])  # four words
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a[near] + common[near], b[near] + common[near]
        common[near] += (ranks[level][x] == ranks[level][y]) * (1 << level)
    joined = common >= SHARED
    keep = np.append(joined, False) | np.append(False, joined)
    return order[keep], np.append(0, np.where(joined, common, 0))[keep]


def _merge(small: list[int], big: list[int], shared: int, words: list[int], found: dict[tuple[int, int], int]) -> list[int]:
    """Joins the places of two child intervals whose suffixes share ``shared`` words, and notes new runs."""
    if len(small) > len(big):
        small, big = big, small
    for place in small:
        at = bisect(big, place)
        big.insert(at, place)
        for i, j in ((big[at - 1] if at else place, place), (place, big[at + 1] if at + 1 < len(big) else place)):
            period = j - i
            if 0 < period <= shared and shared + period >= MIN_LENGTH and words[i - 1] != words[j - 1] and words[i + shared] != words[j + shared]:
                run = (i, shared + period)
                found[run] = min(period, found.get(run, period))
    return big


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, in text order (3 columns).

    ``words`` numbers the words. Its first and last word occur nowhere else, and no run goes across another
    word that occurs once, so several texts can be searched together."""
    order, common = suffix_order(words)
    listed = words.tolist()
    found: dict[tuple[int, int], int] = {}
    intervals: list[list[int]] = []
    shares: list[int] = []
    for place, shared in zip(order.tolist(), common.tolist()):
        while shares and shares[-1] >= shared:
            last = intervals.pop()
            intervals[-1] = _merge(last, intervals[-1], shares.pop(), listed, found)
        if shared:
            shares.append(shared)
        else:
            intervals = []
        intervals.append([place])
    while shares:
        last = intervals.pop()
        intervals[-1] = _merge(last, intervals[-1], shares.pop(), listed, found)
    rows = sorted((start, period, length) for (start, length), period in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _text_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and (start, length, period) of all runs. Starts count from the first word of all texts."""
    texts = texts_to_search(words, first)
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    size = np.diff(first)[texts]
    begin = np.concatenate([[0], np.cumsum(size + 1)])  # a mark stands before each text and at the end
    origin = np.append(np.arange(begin[-1]) + np.repeat(first[texts] - begin[:-1] - 1, size + 1), 0)
    joined = np.unique(words[np.maximum(origin, 0)], return_inverse=True)[1]
    joined[begin] = len(joined) + np.arange(len(begin))
    runs = find_runs(joined)
    which = np.searchsorted(begin, runs[:, 0], "right") - 1
    runs[:, 0] = origin[runs[:, 0]]
    return texts[which], runs


def collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words joined by one space without the repetitions."""
    data, offsets = text_buffers(texts)
    low = int(offsets[0])
    data, offsets = data[low : int(offsets[-1])], offsets - low
    starts, ends = word_spans(data, offsets[1:-1])
    first = np.searchsorted(starts, offsets)
    text, runs = _text_runs(word_ids(data, starts, ends), first)
    # A word is dropped if some run covers it after its first period.
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    length = (ends - starts)[kept]
    owner = (np.searchsorted(first, np.arange(len(starts)), "right") - 1)[kept]
    spaced = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    out_end = np.cumsum(length + spaced)
    out = np.full(int(out_end[-1]) if len(out_end) else 0, 32, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[kept]] += 1
    inside[ends[kept]] -= 1
    target = np.ones(len(out), bool)
    target[out_end[spaced] - 1] = False
    out[target] = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    bounds = np.append(0, out_end)[np.searchsorted(owner, np.arange(len(texts) + 1))]
    collapsed = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
    begins = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    values = [runs[:, 0] - first[text], runs[:, 1], runs[:, 2]]
    items = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["start", "length", "period"])
    return pa.ListArray.from_arrays(begins, items), collapsed.cast(pa.string())


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All ``runs`` of each text, and the ``collapsed`` text: its words joined by one space, without the
    words that a run holds after its first period.

    Runs are structs of start (number of the first word, from 0), length and period, by start and period.
    A null text counts as empty: it has no runs and stays empty. Repeated rows are handled one by one, other
    columns are left out, and an empty table gives no rows. Texts are read whole, in groups of a few megabytes.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffers(batch.column("text"))
            for low, high in chunks(offsets, CHUNK_BYTES):
                part = batch.slice(low, high - low)
                runs, collapsed = collapse(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("key"), runs, collapsed], ["key", "runs", "collapsed"])

    schema = f"key {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return rows.mapInArrow(search, schema).withColumnRenamed("key", key)
