"""What the words of reviews tell: gaps in the sentiment lexicon, and destinations whose reviews read alike."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.text import Lexicon, sentiment_score, tokenize
from wayfarer.operators.features import cleaned_reviews, destination_name_variants
from wayfarer.operators.ordering import global_row_number
from wayfarer.plans.preprocess import materialize
from wayfarer.sources.tables import spread_small_input

# Stands for the review itself among its words, so that one grouping counts words and reviews.
ANY_WORD = ""
BLOCK = 1_000
# Parts that the blocks are stored in, at least, and blocks in a part, at most.
BLOCK_PARTS = 16
BLOCKS_PER_PART = 32
WORDS_AT_ONCE = 4_096


def lexicon_suggestions(reviews: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    """Words missing from the lexicon that go with praise or complaint.

    Counts, for each word, the positive and negative reviews that use it, and the silent ones, in which no word
    has a polarity. ``lean`` is the logarithm of how much likelier positive reviews use the word than negative
    ones, ``strength`` the same in standard errors. A review delivered again counts once.
    """
    lexicon = Lexicon.from_table(lexicon_table)
    judged = sorted((lexicon.positive | lexicon.negative) - lexicon.negations)
    tokens = spread_small_input(reviews).select("review_id", tokenize("review").alias("tokens"))
    score = sentiment_score("tokens", lexicon)
    silent = ~F.exists("tokens", lambda t: t.isin(judged)) if judged else F.lit(True)
    kinds = tokens.select(
        "review_id", (score > 0).alias("positive"), (score < 0).alias("negative"), silent.alias("silent"),
        F.array_append(F.array_distinct("tokens"), F.lit(ANY_WORD)).alias("words"),
    ).dropDuplicates(["review_id"])
    counts = materialize(kinds.withColumn("word", F.explode("words")).groupBy("word").agg(
        *[F.count_if(kind).alias(f"{kind}_reviews") for kind in ("positive", "negative", "silent")]
    ))
    totals = counts.where(F.col("word") == ANY_WORD).select(F.col("positive_reviews").alias("all_positive"), F.col("negative_reviews").alias("all_negative"))
    missing = counts.where(F.col("word") != ANY_WORD).join(lexicon_table.select("word"), "word", "left_anti")
    p, n = F.col("positive_reviews") + 0.5, F.col("negative_reviews") + 0.5
    lean = F.log((p / (F.col("all_positive") + 1)) / (n / (F.col("all_negative") + 1)))
    return missing.crossJoin(F.broadcast(totals)).withColumn("lean", lean).select(
        "word", "positive_reviews", "negative_reviews", "silent_reviews", "lean", (F.col("lean") / F.sqrt(1 / p + 1 / n)).alias("strength")
    )


def destination_words(reviews: DataFrame) -> DataFrame:
    """How many reviews of a destination use a word. Spellings of one name count together."""
    rows = spread_small_input(cleaned_reviews(reviews).where("destination is not null"))
    words = rows.select("review_id", "destination", F.col("district_clean").alias("district"), F.array_distinct(tokenize("review")).alias("words"))
    counts = words.dropDuplicates(["review_id"]).withColumn("word", F.explode("words")).groupBy("destination", "district", "word").agg(F.count(F.lit(1)).alias("reviews"))
    spellings = destination_name_variants(reviews).select("destination", "district", "preferred")
    named = counts.join(spellings, ["destination", "district"], "left").withColumn("destination", F.coalesce("preferred", "destination"))
    return named.groupBy("destination", "district", "word").agg(F.sum("reviews").alias("reviews"))


class Block(NamedTuple):
    """The weighed words of some neighbouring destinations; ``row`` counts the destinations of the block."""

    block: int
    place: np.ndarray
    row: np.ndarray
    word: np.ndarray
    weight: np.ndarray

    @classmethod
    def unpacked(cls, block: int, *packed: bytes) -> Block:
        return cls(block, *[np.frombuffer(b, t) for b, t in zip(packed, ("int32", "int32", "int64", "float64"))])


BLOCK_SCHEMA = "block int, place binary, row binary, word binary, weight binary"


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    """All destinations of a block in one row."""
    group = group.sort_values("place")
    row = np.repeat(np.arange(len(group), dtype="int32"), group["words"].str.len())
    word, weight = (np.concatenate(group[c].to_numpy()) for c in ("words", "weights"))
    packed = (group["place"].to_numpy("int32"), row, word.astype("int64"), weight.astype("float64"))
    return pd.DataFrame([(group["block"].iloc[0], *[a.tobytes() for a in packed])], columns=list(Block._fields))


def _likeness(left: Block, right: Block) -> np.ndarray:
    """Dot products of all rows of two blocks, some thousand shared words at a time."""
    shared = np.intersect1d(left.word, right.word)
    total = np.zeros((len(left.place), len(right.place)))
    for start in range(0, len(shared), WORDS_AT_ONCE):
        part = shared[start:start + WORDS_AT_ONCE]
        dense = []
        for block in (left, right):
            at = np.minimum(np.searchsorted(part, block.word), len(part) - 1)
            used = part[at] == block.word
            table = np.zeros((len(block.place), len(part)))
            table[block.row[used], at[used]] = block.weight[used]
            dense.append(table)
        total += dense[0] @ dense[1].T
    return total


def _nearest(pairs: Iterable[tuple[Block, Block]], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` most similar places that each place meets in some pairs of blocks."""
    best: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for left, right in pairs:
        likeness = _likeness(left, right)
        if left.block == right.block:
            np.fill_diagonal(likeness, 0.0)
        for a, b, table in ((left, right, likeness), (right, left, likeness.T))[: 1 if left.block == right.block else 2]:
            order = np.argsort(-table.round(12), axis=1, kind="stable")[:, :k]
            other, similarity = b.place[order], np.take_along_axis(table, order, axis=1)
            if a.block in best:
                other, similarity = (np.hstack(both) for both in zip(best[a.block][1:], (other, similarity)))
                order = np.lexsort((other, -similarity.round(12)), axis=1)[:, :k]
                other, similarity = (np.take_along_axis(c, order, axis=1) for c in (other, similarity))
            best[a.block] = a.place, other, similarity
    for place, other, similarity in best.values():
        found = pd.DataFrame({"place": np.repeat(place, other.shape[1]), "other_place": other.ravel(), "similarity": similarity.ravel()})
        yield found[found["similarity"] > 0]


def similar_destinations(reviews: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` other destinations whose reviews read most like a destination's.

    A word weighs as many times as reviews of the destination use it, times the logarithm of how rare it is
    among destinations; likeness is the cosine of two destinations' weights. It is exact: destinations are cut
    into blocks, every pair of blocks is multiplied, and only the ``k`` best of each task go on. The work grows
    with the square of the number of destinations, not with that of reviews. What is shuffled does not: the
    blocks are stored once, and tasks read them from there. Equally similar destinations (to 12 decimals) come in
    order of name and district; those that share no telling word are left out.
    """
    counts = materialize(destination_words(reviews))
    places = materialize(global_row_number(counts.select("destination", "district").distinct(), [F.col("destination"), F.col("district")], "place"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("places"))
    words = global_row_number(spread, [F.col("word")], "word_no").crossJoin(F.broadcast(places.agg(F.count(F.lit(1)).alias("all_places"))))
    words = words.where("places < all_places").select("word", "word_no", F.log(F.col("all_places") / F.col("places")).alias("rarity"))
    weighed = counts.join(words, "word").join(places, ["destination", "district"]).select("place", "word_no", (F.col("reviews") * F.col("rarity")).alias("weight"))
    vectors = weighed.groupBy("place").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.collect_list(F.struct("word_no", "weight")).alias("entries"))
    vectors = vectors.select(
        "place", F.floor((F.col("place") - 1) / block).cast("int").alias("block"), F.col("entries.word_no").alias("words"),
        F.transform("entries.weight", lambda w: w / F.col("norm")).alias("weights"),
    )
    blocks = -(-(places.agg(F.max("place")).first()[0] or 1) // block)
    parts = min(blocks, max(BLOCK_PARTS, -(-blocks // BLOCKS_PER_PART)))
    packed = vectors.groupBy("block").applyInPandas(_pack, BLOCK_SCHEMA)
    packed = materialize(packed.repartitionById(parts, F.col("block") % parts))
    others = packed.select(*[F.col(c).alias(f"other_{c}") for c in packed.columns])
    # Each task multiplies the blocks of one part with those of another.
    pairs = packed.hint("shuffle_replicate_nl").join(others, F.col("block") <= F.col("other_block"))
    width = len(Block._fields)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for pdf in batches for row in pdf.itertuples(index=False, name=None))
        return _nearest(((Block.unpacked(*row[:width]), Block.unpacked(*row[width:])) for row in rows), k)

    near = pairs.mapInPandas(nearest, "place int, other_place int, similarity double")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc(F.round("similarity", 12)), "other_place"))
    top = near.withColumn("rank", rank).where(F.col("rank") <= k)
    others = places.select(F.col("destination").alias("other_destination"), F.col("district").alias("other_district"), F.col("place").alias("other_place"))
    return top.join(places, "place").join(others, "other_place").select(
        "destination", "district", F.col("rank").cast("int"), "other_destination", "other_district", F.least("similarity", F.lit(1.0)).alias("similarity")
    )
