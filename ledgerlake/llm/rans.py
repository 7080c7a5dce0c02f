"""Range asymmetric numeral systems over token ids: a static table of frequencies and interleaved blocks.

A segment of ids shares one table.  Its blocks are coded independently, each by
32 interleaved states, so a reader can begin at any block.  All states of a
segment advance together as numpy arrays.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 32
BLOCK_TOKENS = 16_384
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


@dataclass(frozen=True)
class Segment:
    symbols: np.ndarray  # distinct ids, ascending
    frequencies: np.ndarray  # of each, 2**SCALE_BITS together
    states: np.ndarray  # block x lane: where decoding starts
    words: np.ndarray  # 32-bit words of all blocks, one block after another
    word_counts: np.ndarray  # of each block
    checksums: np.ndarray  # CRC-32 of each block's ids
    n_tokens: int


def _block_length(n_tokens: int) -> tuple[int, int]:
    """Number of blocks and ids of each; the last is padded."""
    blocks = max(1, -(-n_tokens // BLOCK_TOKENS))
    return blocks, -(-n_tokens // (blocks * LANES)) * LANES


def _checksums(ids: np.ndarray, blocks: int) -> np.ndarray:
    return np.array([zlib.crc32(row.tobytes()) for row in ids.reshape(blocks, -1)], dtype=np.uint32)


def encode(ids: np.ndarray) -> Segment:
    ids = ids.astype("<u4")
    blocks, length = _block_length(len(ids))
    if not len(ids):
        empty = np.zeros(0, dtype=np.uint32)
        return Segment(empty, empty, np.zeros((1, LANES), dtype=np.uint64), empty, np.zeros(1, dtype=np.int64), _checksums(ids, 1), 0)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts).astype(np.uint32)
    place = (np.cumsum(counts > 0, dtype=np.int32) - 1)[ids]
    counts = counts[symbols]
    if len(symbols) >= 1 << (SCALE_BITS - 1):
        raise ValueError(f"{len(symbols)} distinct ids are too many for one table")
    frequencies = 1 + counts * ((1 << SCALE_BITS) - len(symbols)) // len(ids)
    common = counts.argmax()
    frequencies[common] += (1 << SCALE_BITS) - frequencies.sum()
    padded = np.full(blocks * length, common, dtype=np.int32)
    padded[: len(ids)] = place
    steps = padded.reshape(blocks, length // LANES, LANES).transpose(1, 0, 2).reshape(length // LANES, blocks * LANES)
    f = frequencies.astype(np.uint64)
    below = np.cumsum(f) - f
    state = np.full(blocks * LANES, _LOW)
    words, full = np.zeros(steps.shape, dtype=np.uint32), np.zeros(steps.shape, dtype=bool)
    for t in range(len(steps) - 1, -1, -1):
        own = f[steps[t]]
        full[t] = over = state >= own << np.uint64(63 - SCALE_BITS)
        words[t] = state
        state >>= over * _WORD
        whole = state // own
        state += whole * (np.uint64(1 << SCALE_BITS) - own) + below[steps[t]]
    by_block = lambda a: a.reshape(len(steps), blocks, LANES).transpose(1, 0, 2)
    full = by_block(full)
    return Segment(
        symbols, frequencies.astype(np.uint32), state.reshape(blocks, LANES), by_block(words)[full], full.sum(axis=(1, 2)), _checksums(symbols[padded], blocks), len(ids)
    )


def decode(segment: Segment, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of a segment from number ``start`` up to ``end``, its whole length by default.

    Only the blocks that hold them are decoded.  Raises ValueError if one does not match its checksum.
    """
    end = segment.n_tokens if end is None else end
    if start >= end:
        return np.zeros(0, dtype="<u4")
    _, length = _block_length(segment.n_tokens)
    part = slice(start // length, -(-end // length))
    blocks = part.stop - part.start
    f = segment.frequencies.astype(np.uint64)
    below, symbol_at = np.cumsum(f) - f, np.repeat(np.arange(len(f), dtype=np.int32), segment.frequencies)
    state, words = segment.states[part].astype(np.uint64).reshape(-1), np.append(segment.words, np.uint32(0))
    at = (np.cumsum(segment.word_counts) - segment.word_counts)[part]
    found = np.empty((length // LANES, blocks * LANES), dtype=np.int32)
    for t in range(len(found)):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        found[t] = symbol = symbol_at[slot.astype(np.int64)]
        state = f[symbol] * (state >> _SCALE) + slot - below[symbol]
        short = (state < _LOW).reshape(blocks, LANES)
        rank = np.cumsum(short, axis=1)
        take = np.minimum((at[:, None] + rank - 1)[short], len(words) - 1)  # a damaged block may ask for more
        short = short.reshape(-1)
        state[short] = (state[short] << _WORD) | words[take]
        at = at + rank[:, -1]
    ids = segment.symbols.astype("<u4")[found.reshape(-1, blocks, LANES).transpose(1, 0, 2).reshape(-1)]
    if (_checksums(ids, blocks) != segment.checksums[part]).any():
        raise ValueError("a block of token ids does not match its checksum")
    return ids[start - part.start * length : end - part.start * length]
