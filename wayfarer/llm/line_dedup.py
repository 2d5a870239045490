"""Near-duplicate lines, by an exact set-similarity join.

A line is the set of its words. Two lines match if the Jaccard similarity of their sets reaches the
threshold, and the later one goes. Words are ordered from rare to frequent, so two matching lines
must share one of their first few words, at positions and with sizes that leave room for the needed
overlap. Each line also carries 64 parity bits of its words: every bit in which two lines differ
stands for a word that only one of them has, so most chance meetings end in the join itself. What
passes these filters is verified on the full sets.

Groups of many variants of one line do not cost all pairs: every line is first compared with the
earliest line of each of its three buckets, the least hashes of its words. The join on rare words then
looks only for matches of lines that this leaves without one.

Texts are split into sets with numpy, inside Arrow batches; all joins and groupings are Spark's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import settled, stored
from wayfarer.llm.words import SPACE_SEPARATED, chunks, mix, set_keys, text_buffers, word_hashes

RARITY_SLOTS = 1 << 20  # words share slots by hash; a slot's count orders its words by rarity
FILTER_WORDS = 1 << 18  # 64-bit words of the membership filters
WORDS_AT_ONCE = 1 << 18  # words of lines that a task holds before it hands them on
CHUNK_BYTES = 1 << 15  # holds fewer than 2^16 lines, whose numbers fit above the 48 bits of a word
BUCKET_SEEDS = np.array([0x2545F4914F6CDD1D, 0x369DEA0F31A53F85, 0x5DEECE66D1234567], np.uint64)
SLICES = 4  # joins of rare words and of full sets run slice by slice, so a shuffle needs a quarter of the disk


def _slot(value: Column, slots: int) -> Column:
    return F.pmod(value, F.lit(slots)).cast("int")


def _members(values: DataFrame) -> DataFrame:
    """One row with a bit per hashed row of ``values``: rows that cannot join are dropped before they are shuffled."""
    h = F.xxhash64(*values.columns)
    bit = F.expr("shiftleft(1L, cast(b as int))")
    bits = values.select(_slot(h, FILTER_WORDS).alias("slot"), F.pmod(F.shiftright(h, 20), F.lit(64)).alias("b"))
    words = bits.groupBy("slot").agg(F.bit_or(bit).alias("value"))
    every = values.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("slot"))
    full = every.join(words, "slot", "left").select("slot", F.coalesce("value", F.lit(0).cast("bigint")).alias("value"))
    pairs = F.collect_list(F.struct("slot", "value"))
    return stored(full.agg(F.transform(F.array_sort(pairs), lambda x: x["value"]).alias("slots")), "members")


def _maybe(members: DataFrame, *values: str) -> Column:
    h = F.xxhash64(*values)
    word = F.element_at(members.scalar(), _slot(h, FILTER_WORDS) + 1)
    return word.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(h, 20), F.lit(64)).cast("int"))) != 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_SLOTS, np.int64)
    for batch in batches:
        data, offsets = text_buffers(batch.column(0))
        for low, high in chunks(offsets, CHUNK_BYTES):
            words, _ = word_hashes(data, offsets[low : high + 1], SPACE_SEPARATED)
            np.add.at(counts, (words % np.uint64(RARITY_SLOTS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["slot", "n"])


def _rarity(docs: DataFrame) -> np.ndarray:
    """Occurrences of words per slot over all documents, on a logarithmic scale of 0 to 127.
    The table has one byte per slot, whatever the size of the input."""
    counts = docs.select("text").mapInArrow(_count_words, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    scale = F.least(F.lit(127), F.round(3 * F.log2("n"))).cast("tinyint")
    found = counts.select("slot", scale.alias("level")).toArrow()
    levels = np.zeros(RARITY_SLOTS, np.uint8)
    levels[found["slot"].to_numpy()] = found["level"].to_numpy()
    return levels


def _line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line of each text starts, with the number of its text and its own number in it."""
    after = np.flatnonzero(data[offsets[0] : offsets[-1]] == 10) + offsets[0] + 1
    starts = np.concatenate([after, offsets[:-1]])
    order = np.argsort(starts, kind="stable")  # a text's empty last line comes before the next text
    opens = order >= len(after)
    text = np.cumsum(opens) - 1
    return starts[order], text, np.arange(len(order)) - np.flatnonzero(opens)[text]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


def _line_batch(parts: list[tuple], ids: pa.Array, text: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
    """Rows of the lines of some chunks."""
    lines, sizes, parity, words, buckets = (np.concatenate([part[i] for part in parts]) for i in range(5))
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(text[lines])),
            pa.array(number[lines].astype(np.int32)),
            pa.array(sizes.astype(np.int32)),
            pa.array(parity.view(np.int64)),
            pa.array([key for part in parts for key in part[5]], pa.binary()),
            _lists(buckets.ravel(), np.arange(len(lines) + 1) * len(BUCKET_SEEDS)),
            _lists(words, np.concatenate([[0], np.cumsum(sizes)])),
        ],
        names=["id", "line", "n", "parity", "key", "buckets", "words"],
    )


def _word_sets(levels):
    """Turns rows (``id``, ``text``) into one row per line with words, ordered from rare to frequent."""

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = levels.value.astype(np.uint64) << np.uint64(41)
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            if len(offsets) < 2:
                continue
            starts, text, number = _line_starts(data, offsets)
            edges = np.append(starts, offsets[-1])
            parts, held = [], 0
            for low, high in chunks(edges, CHUNK_BYTES):
                words, begins = word_hashes(data, edges[low : high + 1], SPACE_SEPARATED)
                if not len(words):
                    continue
                line = np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(begins)) << np.uint64(48)
                ranked = np.unique(line | rarity[words % np.uint64(RARITY_SLOTS)] | (words >> np.uint64(23)))
                line, ranked = (ranked >> np.uint64(48)).astype(np.int64), ranked & np.uint64((1 << 48) - 1)
                first = np.flatnonzero(np.diff(line, prepend=-1))
                parity = np.bitwise_xor.reduceat(np.uint64(1) << (ranked & np.uint64(63)), first)
                buckets = np.stack([np.minimum.reduceat(mix(ranked ^ seed), first) for seed in BUCKET_SEEDS], axis=1)
                parts.append((line[first] + low, np.diff(first, append=len(line)), parity, ranked, buckets, set_keys(ranked, first)))
                held += len(ranked)
                if held > WORDS_AT_ONCE:
                    yield _line_batch(parts, batch.column(0), text, number)
                    parts, held = [], 0
            if parts:
                yield _line_batch(parts, batch.column(0), text, number)

    return produce


def _can_match(percent: int) -> Column:
    """Whether the sizes and parity bits of lines ``a`` and ``b`` allow a match."""
    total = F.col("a.n") + F.col("b.n")
    differ = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    return (100 + percent) * F.least(F.least("a.n", "b.n"), (total - differ) / 2) >= percent * total


def _verified(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Places (``id``, ``line``) of the later lines of those ``pairs`` whose full sets match."""
    return settled(lambda: _matching(pairs, lines, percent), "late")


def _matching(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    wanted = pairs.select("late.*").union(pairs.select("early.*")).distinct()
    sets = stored(lines.where(_maybe(_members(wanted), "id", "line")).select(F.struct("id", "line").alias("late"), "words"), "wanted")
    early = sets.select(F.col("late").alias("early"), F.col("words").alias("early_words"))
    common = F.size(F.array_intersect("words", "early_words"))
    alike = (100 + percent) * common >= percent * (F.size("words") + F.size("early_words"))
    found = []
    for part in range(SLICES):
        mine = pairs.where(F.pmod(F.xxhash64("late"), F.lit(SLICES)) == part)
        found.append(stored(mine.join(sets, "late").join(early, "early").where(alike).select("late.*").distinct(), "matched"))
    return reduce(DataFrame.union, found)


def duplicate_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """Lines that match an earlier line of any document, in the order of ids and lines.

    Returns ``id`` and ``lines``, the positions (from 0) of the lines to remove, for documents that
    have any. A line matches if the Jaccard similarity of the two sets of lower-cased words is
    ``percent`` / 100 or more; whether the earlier line is itself removed plays no part. Lines without
    words never match. Null and empty texts and rows without an id have no lines to remove; rows that
    repeat an id count as one document.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    return settled(lambda: _later_copies(docs.where("id is not null and text <> ''"), percent), "gone")


def _later_copies(docs: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``lines`` of the documents with lines to remove."""
    levels = docs.sparkSession.sparkContext.broadcast(_rarity(docs))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, line int, n int, parity bigint, key binary, buckets array<bigint>, words array<bigint>"
    lines = stored(docs.mapInArrow(_word_sets(levels), schema), "lines")

    # Equal sets are one from here on, at the place of the first.
    prefix = F.slice("words", F.lit(1), (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")).alias("prefix")
    first = F.min(F.struct("id", "line", "n", "parity", prefix, "buckets")).alias("first")
    firsts = stored(lines.groupBy("key").agg(first, F.count(F.lit(1)).alias("copies")).select("key", "first.*", "copies"), "firsts")

    # Smaller sets match only if they are equal.
    sets = firsts.where(F.col("n") * (100 - percent) >= percent).select(F.struct("id", "line").alias("place"), "n", "parity", "prefix", "buckets")
    members = sets.select("place", "n", "parity", F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min(F.struct("place", "n", "parity")).alias("hub"), F.count(F.lit(1)).alias("lines"))
    hubs = hubs.where("lines > 1").select("bucket", "hub.*")
    near_hub = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.place") < F.col("b.place")) & _can_match(percent)
    stars = hubs.alias("a").join(members.alias("b"), near_hub).select(F.col("a.place").alias("early"), F.col("b.place").alias("late"))
    matched = _verified(stored(stars.distinct(), "stars"), lines, percent)

    done = matched.select(F.struct("id", "line").alias("place"), F.lit(True).alias("done"))
    sets = stored(sets.drop("buckets").join(done, "place", "left").withColumn("open", F.col("done").isNull()).drop("done"), "sets")
    words = sets.select("place", "n", "parity", "open", F.posexplode("prefix").alias("at", "word"))
    # The smaller set of a pair needs fewer words, because the larger one asks for more overlap.
    fewer = words.where((100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n"))
    room = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    fits = (F.col("a.n") <= F.col("b.n")) & ((100 + percent) * room >= percent * (F.col("a.n") + F.col("b.n"))) & _can_match(percent)
    late_open = F.when(F.col("a.place") < F.col("b.place"), F.col("b.open")).otherwise(F.col("a.open") & (F.col("a.place") != F.col("b.place")))
    rest = []
    for part in range(SLICES):
        mine = F.pmod("word", F.lit(SLICES)) == part
        pairs = fewer.where(mine).alias("a").join(words.where(mine).alias("b"), (F.col("a.word") == F.col("b.word")) & fits & late_open)
        pairs = pairs.select(F.least("a.place", "b.place").alias("early"), F.greatest("a.place", "b.place").alias("late"))
        rest.append(stored(pairs.distinct(), "pairs"))
    rest = stored(reduce(DataFrame.union, rest).distinct(), "pairs")
    matched = matched.union(_verified(rest, lines, percent)).withColumn("near", F.lit(True))

    first = firsts.select("key", "id", "line", "copies").join(matched, ["id", "line"], "left").where("copies > 1 or near")
    first = first.select("key", "near", F.struct("id", "line").alias("first"))
    gone = lines.select("key", "id", "line").join(first, "key").where(F.col("near") | (F.struct("id", "line") != F.col("first")))
    return gone.groupBy("id").agg(F.collect_set("line").alias("lines"))


def remove_duplicate_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` without the lines that match an earlier one (see ``duplicate_lines``), with all columns,
    and ``removed_lines``, their number, which takes the place of an input column of that name. A text that
    loses all its lines becomes empty."""
    gone = duplicate_lines(docs, id_column, text_column, percent)
    rows = docs.select(F.struct(docs.columns).alias("row"))
    touched = F.coalesce(_maybe(_members(gone.select("id")), f"row.{id_column}"), F.lit(False))

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lines")
        return F.array_join(F.transform(kept, lambda i: F.element_at(lines, i + 1)), "\n")

    # As the argument of a function the split text is kept; written out, it would be split again for each line.
    text = F.transform(F.array(F.split(f"row.{text_column}", "\n", -1)), rest)[0]
    changed = rows.where(touched).join(gone, F.col(f"row.{id_column}") == F.col("id"), "left")
    text = F.when(F.col("lines").isNull(), F.col(f"row.{text_column}")).otherwise(text)
    others = [c for c in docs.columns if c != "removed_lines"]
    changed = changed.select(*[text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in others], F.coalesce(F.size("lines"), F.lit(0)).alias("removed_lines"))
    return rows.where(~touched).select("row.*").select(*others, F.lit(0).alias("removed_lines")).unionByName(changed)


def documents_without_repeated_lines(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` without the lines that nearly repeat an earlier line of any document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_duplicate_lines(docs)
