"""Words of UTF-8 text as 64-bit hashes, computed for many texts at once with numpy.

A word is a maximal run of word bytes after A-Z have been lower-cased. Every word gets a
hash of its bytes, so operators can sort, compare and intersect words as integers. Texts are
handled in chunks of whole texts, which bounds memory by the longest text, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash like a-z

SPACE_SEPARATED = np.ones(256, bool)  # everything but space, tab, line feed, \v, \f, \r
SPACE_SEPARATED[[9, 10, 11, 12, 13, 32]] = False

LETTERS_AND_DIGITS = np.zeros(256, bool)  # 0-9, A-Z, a-z and every byte of a non-ASCII character
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[65:91] = LETTERS_AND_DIGITS[97:123] = LETTERS_AND_DIGITS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about ``size`` bytes each, and at least one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def _powers(n: int, base: np.uint64, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    have = kept.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = kept[int(base)] = np.multiply.accumulate(have)
    return have[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the index at which each text's words start
    (one more entry than texts)."""
    low, high = int(offsets[0]), int(offsets[-1])
    data = data[low:high]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    cuts = offsets[1:-1] - low  # a text's edge also ends a word
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts_here[cuts] = inside[cuts]
    ends_here[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    sums = np.cumsum(_BYTE_CODES[data] * _powers(len(data), _BASE), dtype=np.uint64)
    before = sums[starts] - _BYTE_CODES[data[starts]] * _powers(len(data), _BASE)[starts]
    hashes = mix((sums[ends] - before) * _powers(len(data), _INVERSE)[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets - low)


def set_keys(sets: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """128-bit keys of non-empty sets: sums of two independent mixes of their members."""
    first = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts)
    second = np.add.reduceat(mix(sets + np.uint64(0x14057B7EF767814F)), starts)
    both = np.stack([first, second], axis=1).astype(">u8").tobytes()
    return [both[i : i + 16] for i in range(0, len(both), 16)]
