"""Range asymmetric numeral systems over numpy arrays.

Symbols are coded under one static frequency table for many blocks.  A block
has LANES coder states that take its symbols in turn; its first states and its
own stream of 32-bit words are all that is needed to decode it.
"""

from __future__ import annotations

import numpy as np

LANES, BLOCK = 256, 1 << 16
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)


def frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Positive counts scaled to a power of two, and that power."""
    scale = max(18, int(len(counts)).bit_length() + 2)
    scaled = 1 + (counts.astype(np.float64) * ((1 << scale) - len(counts)) / counts.sum()).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << scale) - scaled.sum()
    return scaled.astype(np.uint64), scale


def encoded(ranks: np.ndarray, table: np.ndarray, scale: int) -> list[tuple[int, bytes, bytes]]:
    """(symbols, first states, words) of each block of ``ranks``, positions in the frequency table."""
    bits, blocks = np.uint64(scale), -(-len(ranks) // BLOCK)
    steps = BLOCK // LANES if blocks > 1 else -(-len(ranks) // LANES)
    padded = np.full(blocks * steps * LANES, int(np.argmax(table)))
    padded[: len(ranks)] = ranks
    symbols = padded.reshape(blocks, steps, LANES)
    below = np.cumsum(table) - table
    state = np.full((blocks, LANES), _LOW)
    words, sent = np.zeros(symbols.shape, np.uint32), np.zeros(symbols.shape, bool)
    limit = table << (np.uint64(63) - bits)
    for step in range(steps - 1, -1, -1):
        s = symbols[:, step]
        f = table[s]
        full = state >= limit[s]
        sent[:, step], words[:, step] = full, state.astype(np.uint32)
        state = np.where(full, state >> _WORD, state)
        part = state // f
        state = (part << bits) + (state - part * f) + below[s]
    count = [min(BLOCK, len(ranks) - i * BLOCK) for i in range(blocks)]
    return [(count[i], state[i].tobytes(), words[i][sent[i]].tobytes()) for i in range(blocks)]


def decoded(blocks: list[tuple[int, bytes, bytes]], table: np.ndarray, scale: int) -> np.ndarray:
    """The ranks that ``encoded`` was given, or those of any choice of its blocks."""
    bits, mask = np.uint64(scale), np.uint64((1 << scale) - 1)
    slots = np.repeat(np.arange(len(table), dtype=np.int32), table.astype(np.int64))
    below = np.cumsum(table) - table
    state = np.array([np.frombuffer(b[1], np.uint64) for b in blocks])
    streams = [np.frombuffer(b[2], np.uint32) for b in blocks]
    words = np.concatenate([*streams, np.zeros(1, np.uint32)]).astype(np.uint64)
    at = np.cumsum([0, *map(len, streams[:-1])])[:, None]
    steps = -(-max(b[0] for b in blocks) // LANES)
    out = np.empty((len(blocks), steps, LANES), np.int32)
    for step in range(steps):
        slot = state & mask
        s = out[:, step] = slots[slot]
        state = table[s] * (state >> bits) + slot - below[s]
        low = state < _LOW
        taken = np.cumsum(low, axis=1)
        here = np.minimum(at + taken - 1, len(words) - 1)
        state = np.where(low, (state << _WORD) | words[here], state)
        at = at + taken[:, -1:]
    return np.concatenate([out[i].reshape(-1)[: b[0]] for i, b in enumerate(blocks)])
