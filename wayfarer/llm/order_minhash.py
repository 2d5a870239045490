"""Document fingerprints by Order MinHash, a hash for edit distance.

Every run of ``K`` characters is numbered by how often it has occurred before, so repeats differ. For
each coordinate of the fingerprint a random order of these items picks the smallest few; they are put
back into text order and hashed as one tuple. Two texts agree in a coordinate only if they share the
picked items in the same order, so moved passages lower the likeness as edits do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from wayfarer.llm.words import mix

K = 8  # characters of an item
PICKED = 2  # items per coordinate
COORDINATES = 64
DIGITS = 4  # hexadecimal digits of a coordinate
_TILE = 1 << 18  # items times coordinates handled at once
_RANKS = np.empty(_TILE, np.uint32)  # reused: fresh memory costs more than the work done in it
_MULTIPLIERS = np.random.default_rng(17).integers(0, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _items(text: str) -> np.ndarray:
    """Hashes of the text's runs of K characters, each with its occurrence number, in text order. A
    shorter text is one item."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rolled, width = (points + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    if len(points) < K:
        seed = np.uint64(len(points))
        for h in rolled:
            seed = mix(np.array([seed ^ h]))[0]
        return np.array([seed >> np.uint64(32)], np.uint32)
    while width < K:
        rolled = (rolled[:-width] ^ (rolled[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + rolled[width:]
        width *= 2
    rolled = mix(rolled)
    bits = np.uint64(len(rolled).bit_length())  # of a position; the hash keeps the bits above
    keys = np.sort((rolled >> bits << bits) | np.arange(len(rolled), dtype=np.uint64))
    order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = keys >> bits
    fresh = np.r_[True, ordered[1:] != ordered[:-1]]
    places = np.arange(len(ordered))
    occurrence = places - np.maximum.accumulate(np.where(fresh, places, 0))
    again = np.flatnonzero(occurrence)
    rolled[order[again]] = mix(rolled[order[again]] + occurrence[again].astype(np.uint64))
    return (rolled >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text, as hexadecimal digits; null counts as empty."""
    items = _items(text or "")
    coordinates = np.empty(COORDINATES, np.uint64)
    step = max(1, _TILE // len(items))
    for low in range(0, COORDINATES, step):
        own = _MULTIPLIERS[low : low + step]
        ranks = _RANKS if len(own) * len(items) <= _TILE else np.empty(len(items), np.uint32)
        ranks = ranks[: len(own) * len(items)].reshape(len(own), len(items))
        np.multiply(items[None, :], own[:, None], out=ranks)
        rows = np.arange(len(ranks))
        picked = np.empty((PICKED, len(ranks)), np.int64)
        for n in range(PICKED):
            picked[n] = ranks.argmin(axis=1)
            ranks[rows, picked[n]] = 0xFFFFFFFF
        picked.sort(axis=0)
        hashed = np.zeros(len(ranks), np.uint64)
        for places in picked:
            hashed = mix(hashed * np.uint64(3) + items[places] + np.uint64(1))
        coordinates[low : low + step] = hashed
    return (coordinates >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


@pandas_udf(StringType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint(text) for text in texts], dtype=object)


@pandas_udf(DoubleType())
def _likeness(first: pd.Series, second: pd.Series) -> pd.Series:
    both = first.notna() & second.notna()
    out = pd.Series(np.nan, first.index, dtype="float64")
    if both.any():
        cut = lambda x: np.frombuffer("".join(x[both]).encode(), f"S{DIGITS}").reshape(-1, COORDINATES)
        out[both] = (cut(first) == cut(second)).mean(axis=1)
    return out


def order_minhash(text: Column) -> Column:
    """Fingerprint of a whole text. Null is fingerprinted as the empty text; equal texts have equal
    fingerprints; texts of any length, even under K characters, have one."""
    return _fingerprints(text.cast("string"))


def likeness(first: Column, second: Column) -> Column:
    """Share of coordinates, 0 to 1, in which two fingerprints agree; null if either is null."""
    return _likeness(first, second)
