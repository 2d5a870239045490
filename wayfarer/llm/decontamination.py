"""Benchmark decontamination with suffix arrays over the training documents.

Documents are read in shards of whole texts. Each shard's words get a suffix array, sorted to the
depth of the longest benchmark item. Every suffix of every item is then found by binary search. Its
neighbours in the array give the longest verbatim match, and the range of suffixes that share a whole
window gives all its locations in the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import LETTERS_AND_DIGITS, chunks, text_buffers, word_hashes

SHARD_BYTES = 2 << 20


@dataclass
class TestSuffixes:
    """Benchmark words end to end, with a 0 after each item, and one entry per suffix."""

    words: np.ndarray
    starts: np.ndarray  # of each suffix in ``words``
    window: np.ndarray  # words that must match from there on; 0 if the rest of the item is too short
    item: np.ndarray  # position of the suffix's item among the items
    names: pa.Array  # of the items, as strings
    depth: int  # words of the longest item

    @classmethod
    def build(cls, names: list[str | None], texts: list[str | None], window: int) -> TestSuffixes:
        data, offsets = text_buffers(pa.array(texts, pa.string()))
        hashes, first = word_hashes(data, offsets, LETTERS_AND_DIGITS)
        sizes = np.diff(first)
        item = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.arange(len(hashes)) + item
        words = np.zeros(len(hashes) + len(sizes) + 1, np.uint64)
        words[starts] = np.maximum(hashes, np.uint64(1))
        needed = np.minimum(window, sizes)[item]
        left = first[1:][item] - np.arange(len(hashes))
        return cls(words, starts, np.where(left >= needed, needed, 0), item, pa.array(names, pa.string()), int(sizes.max(initial=0)))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in the order of their first ``depth`` words (or a few more).

    Prefix doubling: once suffixes are ranked by ``k`` words, the rank ``k`` words on extends the
    order to ``2k``. Only suffixes that still share a rank are sorted again.
    """
    n = len(words)
    order = np.argsort(words)
    ordered = words[order]
    fresh = np.r_[True, ordered[1:] != ordered[:-1]]
    rank = np.zeros(n + 1, np.int64)  # rank 0: past the end
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(1, n + 1), 0))
    known = 1
    while known < depth:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        at = order[places]
        key = (rank[at] << 32) | rank[np.minimum(at + known, n)]
        by = np.argsort(key)
        order[places] = at = at[by]
        key = key[by]
        apart = np.r_[True, key[1:] != key[:-1]]
        fresh[places] = apart
        rank[at] = np.maximum.accumulate(np.where(apart, places + 1, 0))
        known *= 2
    return order


def _insertion(words: np.ndarray, order: np.ndarray, tests: TestSuffixes, suffixes: np.ndarray, depth: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: how many shard suffixes sort before each test suffix, both cut to ``depth``
    words. With ``after``, suffixes that agree on all of them count as before."""
    low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(order), np.int64)
    starts = tests.starts[suffixes]
    while True:
        live = np.flatnonzero(low < high)
        if not len(live):
            return low
        middle = (low[live] + high[live]) >> 1
        smaller = np.full(len(live), after)
        open_, k = np.arange(len(live)), 0
        while len(open_):
            ours = words[np.minimum(order[middle[open_]] + k, len(words) - 1)]
            theirs = tests.words[starts[live[open_]] + k]
            smaller[open_] = np.where((ours == theirs) | (theirs == 0), after, ours < theirs)
            k += 1
            open_ = open_[(ours == theirs) & (theirs != 0) & (k < depth[live[open_]])]
        low[live] = np.where(smaller, middle + 1, low[live])
        high[live] = np.where(smaller, high[live], middle)


def longest_matches(words: np.ndarray, order: np.ndarray, tests: TestSuffixes) -> np.ndarray:
    """For each test suffix the number of words of its longest verbatim match in the shard: the
    longer of the matches with its two neighbours in the suffix array."""
    every = np.arange(len(tests.starts))
    place = _insertion(words, order, tests, every, np.full(len(every), max(tests.depth, 1)), False)
    best = np.zeros(len(every), np.int64)
    for side in (place - 1, place):
        live, k = np.flatnonzero((side >= 0) & (side < len(order))), 0
        while len(live):
            theirs = tests.words[tests.starts[live] + k]
            same = (words[np.minimum(order[side[live]] + k, len(words) - 1)] == theirs) & (theirs != 0)
            live = live[same]
            k += 1
            best[live] = np.maximum(best[live], k)
    return best


def _search(tests_of: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests: TestSuffixes = tests_of.value
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for low, high in chunks(offsets, SHARD_BYTES):
                hashes, first = word_hashes(data, offsets[low : high + 1], LETTERS_AND_DIGITS)
                yield _shard_hits(batch.column(0).slice(low, high - low), hashes, first, tests)

    return search


def _distinct(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The different pairs of two columns, in order."""
    base = int(right.max(initial=0)) + 1
    pairs = np.unique(left.astype(np.int64) * base + right)
    return np.stack([pairs // base, pairs % base], axis=1)


def _through(owners: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The different (document, item) pairs that share a range, from (range, document) and (range, item)."""
    low, high = np.searchsorted(items[:, 0], owners[:, 0]), np.searchsorted(items[:, 0], owners[:, 0], "right")
    n = high - low
    return _distinct(np.repeat(owners[:, 1], n), items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()), 1])


def _shard_hits(ids: pa.Array, hashes: np.ndarray, first: np.ndarray, tests: TestSuffixes) -> pa.RecordBatch:
    n_docs = len(ids)
    doc = np.repeat(np.arange(n_docs), np.diff(first))
    words = np.zeros(len(hashes) + n_docs + 1, np.uint64)  # a 0 after each document ends its matches
    words[np.arange(len(hashes)) + doc] = np.maximum(hashes, np.uint64(1))
    order = suffix_array(words, tests.depth)
    found = np.flatnonzero((tests.window > 0) & (longest_matches(words, order, tests) >= tests.window))
    window = tests.window[found]
    begin = _insertion(words, order, tests, found, window, False)
    count = _insertion(words, order, tests, found, window, True) - begin
    # Equal windows share one range of the array. Ranges of one window length never overlap otherwise, so the
    # locations are at most as many as the words, once for each length.
    ranges, first_of, which = np.unique(begin * (window.max(initial=0) + 1) + window, return_index=True, return_inverse=True)
    begin, count, window = begin[first_of], count[first_of], window[first_of]
    place = np.repeat(np.arange(len(ranges)), count)
    at = order[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(len(place))]
    doc_starts = first[:-1] + np.arange(n_docs)
    owner = np.searchsorted(doc_starts, at, "right") - 1

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + window[place], -1)
    hit = np.r_[False, np.cumsum(change[:-1]) > 0, False]
    span_starts, span_ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(~hit[1:] & hit[:-1])
    span_owner = np.searchsorted(doc_starts, span_starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(span_starts - doc_starts[span_owner], pa.int64()), pa.array(span_ends - doc_starts[span_owner], pa.int64())], ["start", "end"]
    )
    pairs = _through(_distinct(place, owner), _distinct(which, tests.item[found]))
    edges = np.arange(n_docs + 1)
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(np.diff(first), pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(span_owner, edges), pa.int32()), spans),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], edges), pa.int32()), tests.names.take(pa.array(pairs[:, 1]))),
        ],
        names=["id", "n_words", "hits", "items"],
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """Words of documents that lie inside a verbatim occurrence of ``window`` words in a row of a
    benchmark item (``item_id``, ``text``); an item of fewer words counts as one window.

    Returns one row per document: the id, ``n_words``, ``n_hit``, ``hits`` (spans of word positions in
    order, end exclusive) and ``items`` (ids, as sorted strings, of the items found).

    The benchmark is read in blocks of about ``block_chars`` characters, each searched in all
    documents, so memory has a bound for any size of benchmark. Null and empty texts have no words and
    no hits, on either side. Rows equal in id and text count as one document. Items with equal text are
    searched once. Items without an id give hits but no entry in ``items``. Other columns are ignored,
    whatever their names.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    source = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("h")).alias("key"), text.alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<string>"

    items = benchmark.where("text is not null").select(F.md5("text").alias("passage"), F.col("item_id").cast("string").alias("item"), "text")
    texts = items.groupBy("passage").agg(F.first("text").alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    block = F.pmod(F.xxhash64("passage"), F.lit(blocks))
    found = None
    for k in range(blocks):
        passages = texts.where(block == k).collect()
        tests = spark.sparkContext.broadcast(TestSuffixes.build([x.passage for x in passages], [x.text for x in passages], window))
        part = source.mapInArrow(_search(tests), schema)
        found = part if found is None else found.unionByName(part)

    names = items.groupBy("passage").agg(F.collect_set("item").alias("names"))
    # One row per passage found; the first of them carries the spans.
    found = found.select("key", "n_words", "hits", F.posexplode_outer("items").alias("place", "passage"))
    found = found.withColumn("hits", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("hits")))
    merged = found.join(names, "passage", "left").groupBy("key").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("items"),
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("n"),
            F.greatest(a["end"], x["end"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    return merged.select(F.col("key.id").alias(id_column), "n_words", covered.alias("n_hit"), "hits", "items")


def benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """How much of every document repeats ``benchmark`` passages of ten words or more, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
