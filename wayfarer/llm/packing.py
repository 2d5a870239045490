"""Packing documents into training sequences of several permitted lengths.

Best fit decreasing with bins of variable capacity: pieces are placed from long to short, each into
the open bin that it fills best. If none has room, a new bin opens in the size whose expected cost per
token is lowest, padding included, for the lengths still to come. At the end every bin shrinks to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_PIECES = 20_000


def _place(lengths: np.ndarray, capacities: Sequence[int], bin_cost: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each piece, and the tokens in each bin. New bins open in one of ``capacities``."""
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    negated, before = (-falling).tolist(), np.r_[0, np.cumsum(falling)].tolist()

    def fill(place: int, capacity: int) -> int:
        """Tokens that a bin gets from the pieces from ``place`` on if it always takes the longest that fits."""
        total = 0
        while (place := bisect_left(negated, total - capacity, place)) < len(negated):
            end = bisect_right(before, before[place] + capacity - total, place) - 1
            total += before[end] - before[place]
            place = end
        return total

    rooms: list[tuple[int, int]] = []  # (free room, bin), sorted
    used: list[int] = []
    bins = np.empty(len(lengths), np.int64)
    for place, piece in enumerate(order):
        length = int(lengths[piece])
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: ((c + bin_cost) / fill(place, c), c))
            chosen = len(used)
            used.append(0)
        bins[piece] = chosen
        used[chosen] += length
        rest = (room - length, chosen)
        rooms.insert(bisect_left(rooms, rest), rest)
    return bins, np.array(used, np.int64)


def pack(lengths: np.ndarray, capacities: Sequence[int], bin_cost: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each piece, and the final capacity of each bin.

    A bin costs its capacity plus ``bin_cost`` (the fixed cost of one more sequence). ``lengths`` must
    be positive and not exceed the largest capacity. Where short pieces are scarce, opening only the
    largest size can cost less, so that is tried too and the cheaper packing is returned.
    """
    sizes = np.array(sorted(capacities), np.int64)
    packings = []
    for opened in (sizes.tolist(), sizes[-1:].tolist()):
        bins, used = _place(lengths, opened, bin_cost)
        packings.append((bins, sizes[np.searchsorted(sizes, used)]))
    return min(packings, key=lambda x: int(x[1].sum()) + bin_cost * len(x[1]))


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacities: Sequence[int] = (4096, 8192, 16384, 32768),
    bin_cost: int = 64,
) -> DataFrame:
    """Packs documents, as byte tokens with one end-of-text token each, into sequences.

    Returns one row per piece: ``bin`` (string), ``capacity``, the id, ``piece_start`` and
    ``piece_tokens``. A document longer than the largest capacity is cut into full sequences and a
    rest, so the pieces of a document cover it without gaps. Documents are dealt by hash to shards of
    about 20,000 pieces, each packed by one task; a bin never spans shards. Null and empty texts are
    one end-of-text token. Repeated rows and rows without an id are packed like all others.
    """
    largest = max(capacities)
    tokens = F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0)).cast("bigint") + 1
    sized = docs.select(F.col(id_column).alias("id"), tokens.alias("tokens"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(largest).cast("bigint")))
    pieces = sized.select("id", "tokens", starts.alias("start"))
    pieces = pieces.select("id", "start", F.least(F.lit(largest), F.col("tokens") - F.col("start")).alias("length"))
    total = sized.agg(F.sum(F.ceil(F.col("tokens") / largest))).first()[0] or 0
    shards = int(total) // SHARD_PIECES + 1
    shard = F.pmod(F.xxhash64("id", "start", F.monotonically_increasing_id()), F.lit(shards))

    def pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "start"], ascending=[False, True, True], kind="stable")
        bins, sizes = pack(rows["length"].to_numpy(), capacities, bin_cost)
        rows["capacity"] = sizes[bins]
        rows["bin"] = [f"{key[0]}-{b}" for b in bins]
        return rows[["bin", "capacity", "id", "start", "length"]]

    schema = f"bin string, capacity bigint, id {sized.schema['id'].dataType.simpleString()}, start bigint, length bigint"
    packed = pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(pack_shard, schema)
    return packed.select("bin", "capacity", F.col("id").alias(id_column), F.col("start").alias("piece_start"), F.col("length").alias("piece_tokens"))


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of four permitted lengths."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
