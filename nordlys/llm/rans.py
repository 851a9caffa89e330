"""Entropy coding of token ids with a range asymmetric numeral system (rANS).

1,024 interleaved coders share one static frequency table and work side by side, as one
numpy operation for each step. Their states are saved at regular checkpoints, so decoding
can start in the middle of a block.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 1024
BITS = 20  # frequencies add up to 2**BITS
CHECKPOINT = 256  # steps between saved states
_LOW = np.uint64(1 << 31)  # states stay from here up to 2**63
_WORD = np.uint64(32)


class Table(NamedTuple):
    """Token ids that occur, in order, with their scaled frequencies."""

    ids: np.ndarray
    frequencies: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies


class Block(NamedTuple):
    """``count`` ids as 32-bit words; ``states`` and ``offsets`` have a row for each checkpoint."""

    count: int
    words: bytes
    states: bytes
    offsets: bytes
    crc32: int


def make_table(ids: np.ndarray) -> Table:
    """Frequencies of the given ids, scaled to 2**BITS; every id that occurs keeps at least 1."""
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    counts = counts[known]
    if len(known) > 1 << BITS:
        raise ValueError(f"more than {1 << BITS} different token ids")
    spare = (1 << BITS) - len(known)
    scaled = 1 + counts * spare // max(1, counts.sum())
    scaled[np.argmax(scaled)] += (1 << BITS) - scaled.sum()
    return Table(known.astype(np.uint32), scaled.astype(np.uint64))


def encode(ids: np.ndarray, table: Table) -> Block:
    """Encodes ids that the table holds; the last ids go in first, so decoding runs forwards."""
    place = np.zeros((2, int(table.ids.max(initial=0)) + 1), np.uint64)
    place[:, table.ids] = table.frequencies, table.starts
    frequencies, starts = place[:, ids]
    state = np.full(LANES, _LOW)
    steps = -(-len(ids) // LANES)
    words, states, sizes = [], [], []
    for step in reversed(range(steps)):
        f, c = frequencies[step * LANES : (step + 1) * LANES], starts[step * LANES : (step + 1) * LANES]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - BITS)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[: len(f)] = (quotient << np.uint64(BITS)) + (x - quotient * f) + c
        sizes.append(len(words[-1]))
        if step % CHECKPOINT == 0:
            states.append(state.copy())
    read = np.concatenate([[0], np.cumsum(sizes[::-1])])[: max(1, steps) : CHECKPOINT]
    return Block(
        len(ids),
        b"".join(w.tobytes() for w in reversed(words)),
        b"".join(s.tobytes() for s in reversed(states)),
        read.astype(np.uint64).tobytes(),
        zlib.crc32(ids.astype("<u4").tobytes()),
    )


class Decoder:
    """Decodes blocks that share a table."""

    def __init__(self, table: Table):
        self._ids, self._frequencies, self._starts = table.ids, table.frequencies, table.starts.astype(np.uint64)
        self._symbol = np.repeat(np.arange(len(table.ids), dtype=np.uint32), table.frequencies.astype(np.int64))

    def decode(self, block: Block, checkpoint: int = 0) -> np.ndarray:
        """Ids from a checkpoint (every CHECKPOINT * LANES ids) to the end of the block.

        A whole block is checked against its checksum.
        """
        if not block.count:
            return np.empty(0, np.uint32)
        words = np.frombuffer(block.words, np.uint32)
        state = np.frombuffer(block.states, np.uint64).reshape(-1, LANES)[checkpoint].copy()
        at = int(np.frombuffer(block.offsets, np.uint64)[checkpoint])
        first = checkpoint * CHECKPOINT * LANES
        symbols = np.empty(block.count - first, np.uint32)
        for i in range(0, len(symbols), LANES):
            n = min(LANES, len(symbols) - i)
            x = state[:n]
            slot = x & np.uint64((1 << BITS) - 1)
            symbol = symbols[i : i + n] = self._symbol[slot]
            x = self._frequencies[symbol] * (x >> np.uint64(BITS)) + slot - self._starts[symbol]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            state[:n] = x
        ids = self._ids[symbols]
        if not checkpoint and zlib.crc32(ids.astype("<u4").tobytes()) != block.crc32:
            raise ValueError("a block of token ids does not match its checksum")
        return ids
