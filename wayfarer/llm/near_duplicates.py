"""Near-duplicate documents by circulant MinHash with exact confirmation of every link.

1. Each text becomes its set of distinct word shingles. Equal sets share a 128-bit key and are one
   node from here on, so exact copies cost nothing.
2. A signature comes from two permutations only: the first scatters the shingles, the second, shifted
   by one more place for every coordinate, gives that coordinate's minimum.
3. Bands of the signature nominate candidates. Within a bucket each node is compared with the
   bucket's first node on the full sets. The nodes that this leaves apart elect a new first node, and so
   on until a round finds no link, which settles groups of copies in linear work a round.
4. Buckets that still hold several components may hide links between their other nodes. Those nodes
   are joined on their rarest shingles with the length and position filters of exact set-similarity
   joins, which lose no link and never pair nodes that are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.components import connected_components
from wayfarer.llm.tables import settled, stored
from wayfarer.llm.words import SPACE_SEPARATED, chunks, mix, set_keys, text_buffers, word_hashes

CHUNK_BYTES = 1 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin.
    A text with fewer words than ``width`` has its whole word sequence as its one shingle."""
    words, starts = word_hashes(data, offsets, SPACE_SEPARATED)
    sets, sizes = [], np.zeros(len(starts), np.int64)
    for i in range(len(starts) - 1):
        own = words[starts[i] : starts[i + 1]]
        if not len(own):
            continue
        take = min(width, len(own))
        rolled = np.full(len(own) - take + 1, take, np.uint64)
        for k in range(take):
            rolled = mix(rolled + own[k : k + len(rolled)])
        sets.append(np.unique(rolled))
        sizes[i + 1] = len(sets[-1])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)


def signatures(sets: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures, one row per coordinate, of non-empty sets that begin at ``starts``."""
    scattered = (mix(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(starts)), np.uint32)
    for k in range(coordinates):
        x = (scattered + np.uint32(k)) * np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[k] = np.minimum.reduceat(x, starts)
    return out


def _summaries(width: int, bands: int, rows: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for low, high in chunks(offsets, CHUNK_BYTES):
                sets, starts = shingle_sets(data, offsets[low : high + 1], width)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                keys, band_keys = np.full(high - low, None, object), np.full(high - low, None, object)
                if len(full):
                    signature = signatures(sets, starts[full], bands * rows).astype(np.uint64)
                    hashed = np.empty((len(full), bands), np.uint64)
                    for b in range(bands):
                        key = np.full(len(full), b, np.uint64)
                        for r in range(rows):
                            key = mix(key + signature[b * rows + r])
                        hashed[:, b] = key
                    keys[full] = set_keys(sets, starts[full])
                    for i, row in zip(full, hashed.view(np.int64)):
                        band_keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(band_keys, pa.list_(pa.int64())),
                    ],
                    names=["id", "size", "node", "bands"],
                )

    return summarise


def _full_sets(width: int):
    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for low, high in chunks(offsets, CHUNK_BYTES):
                sets, starts = shingle_sets(data, offsets[low : high + 1], width)
                starts = np.unique(starts)  # texts without words have no node
                if len(sets):
                    shingles = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(sets.view(np.int64)))
                    nodes = pa.array(set_keys(sets, starts[:-1]), pa.binary())
                    yield pa.RecordBatch.from_arrays([nodes, shingles], names=["node", "shingles"])

    return produce


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have ``100 * intersection >= percent * union``."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    alike = (100 + percent) * common >= percent * (F.size("sa") + F.size("sb"))
    return pairs.join(right, "b").join(left, "a").where(alike).select("a", "b")


def _open_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` (``node``, ``component``) in different components that can still reach
    the threshold: they share a shingle among their rarest ones, at positions and with sizes that
    leave enough room for the needed overlap."""
    shingles = sets.join(members, "node").select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    counts = shingles.groupBy("s").count().where("count > 1")
    ranked = (
        shingles.join(counts, "s", "left")
        .groupBy("node", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(1)).alias("c"), "s"))).alias("ranked"))
    )
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    index = ranked.select("node", "component", "n", F.posexplode(F.slice("ranked", F.lit(1), prefix.cast("int"))).alias("p", "e"))
    index = stored(index.where("e.c > 1").select("node", "component", "n", "p", F.col("e.s").alias("s")), "prefixes")
    a, b = index.alias("a"), index.alias("b")
    room = F.least(F.col("a.n") - F.col("a.p"), F.col("b.n") - F.col("b.p"))
    # The first shared shingle of a pair leaves the most room, so testing every shared one is safe.
    fits = (100 + percent) * room >= percent * (F.col("a.n") + F.col("b.n"))
    joined = a.join(b, (F.col("a.s") == F.col("b.s")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & fits)
    return joined.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = 25,
    rows: int = 5,
    exhaustive: bool = False,
) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, itself included) and ``kept`` (whether the row is that document). A pair exactly
    at 0.8 misses all 25 bands of 5 with a chance of 5 in 100,000. With ``exhaustive``, all documents go
    through the exact join of step 4, so that no link is missed.

    Null and empty texts, and texts without words, have no shingles and are linked with nothing.
    Rows that repeat an id are judged by their own texts. A null id never names a component unless
    no member has an id. Other columns are ignored, whatever their names.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    grouped = settled(lambda: _groups(source, width, percent, bands, rows, exhaustive), "groups")
    return grouped.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("component_id"),
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _bucket_links(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between nodes of the same bucket, and their components.

    Each round compares the nodes of a bucket with its first node. Those outside the first node's component
    go on to the next round."""
    links = found = None
    left = members.select("bucket", "node", F.col("node").alias("component"))
    while True:
        hubs = left.groupBy("bucket").agg(F.min(F.struct("node", "component")).alias("hub"))
        apart = stored(left.join(hubs, "bucket").where("component <> hub.component").select("bucket", "node", F.col("hub.node").alias("hub")), "apart")
        new = stored(_confirmed(apart.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), sets, percent), "links")
        none = new.isEmpty()
        links = new if links is None else links.unionByName(new)
        if found is None or not none:
            found = connected_components(links)
        if none:
            return links, found
        labelled = apart.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        hub_component = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
        rest = labelled.join(hub_component, "hub", "left").where("component <> coalesce(hub_component, hub)")
        left = stored(rest.select("bucket", "node", "component"), "left")


def _groups(source: DataFrame, width: int, percent: int, bands: int, rows: int, exhaustive: bool) -> DataFrame:
    """``id``, ``size`` (of the shingle set) and ``component_id`` of each row of ``source``."""
    schema = T.StructType(
        [
            T.StructField("id", source.schema["id"].dataType),
            T.StructField("size", T.LongType()),
            T.StructField("node", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    summary = stored(source.mapInArrow(_summaries(width, bands, rows), schema), "signatures")

    nodes = summary.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(buckets, "bucket"), "buckets")

    compared = nodes if exhaustive else members
    carriers = summary.join(compared.select("node").distinct(), "node").groupBy("node").agg(F.min("id").alias("id"))
    texts = source.join(carriers.select(F.col("id").alias("carrier")), F.col("id").eqNullSafe(F.col("carrier")), "left_semi")
    sets = texts.mapInArrow(_full_sets(width), "node binary, shingles array<bigint>")
    sets = stored(sets.groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")

    links, found = _bucket_links(members, sets, percent)
    if exhaustive:
        open_nodes = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    else:
        labelled = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
        unsettled = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        open_nodes = labelled.join(unsettled, "bucket", "left_semi").select("node", "component").distinct()
    open_nodes = stored(open_nodes, "open")
    more = stored(_confirmed(_open_pairs(open_nodes, sets, percent), sets, percent), "links")
    found = connected_components(links.unionByName(more))

    grouped = summary.select("id", "size", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return grouped.join(smallest, "component", "left").select("id", "size", component.alias("component_id"))


def word_pair_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near duplicates among all ``documents`` by the words they have in sequence, two at a time."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=2)
