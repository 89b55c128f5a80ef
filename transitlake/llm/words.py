"""Hashing the words and word shingles of whole Arrow text columns with numpy.

Text is handled as UTF-8 bytes.  A word's hash is a polynomial over its bytes
modulo 2**64, taken from one running sum over a slice of texts, so the cost is
a few nanoseconds a byte.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _separators(codes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


#: Space and the control characters from tab to carriage return.
WHITESPACE = _separators([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
PUNCTUATION = _separators(c for c in range(128) if not chr(c).isalnum())


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_POWERS: dict[str, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(str(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, np.uint64)
        have[0] = 1
        have = _POWERS[str(base)] = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets of its texts) for runs of texts of about a megabyte; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hashed_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word, and each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[edges] = inside[1:-1][edges]
    closes[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends, np.searchsorted(starts, offsets)


def chained(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = np.full(n, length, np.uint64)
    for j in range(length):
        value = value * np.uint64(0xD6E8FEB86659FD93) + words[j : n + j]
    return mix(value)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted.

    A text of fewer than ``length`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    for data, offsets in slices(texts):
        words, _, _, first = hashed_words(data, offsets)
        shingles = chained(words, length)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= length:
                yield np.unique(shingles[a : b - length + 1])
            else:
                yield chained(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
