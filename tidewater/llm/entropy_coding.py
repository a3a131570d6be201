"""Static range asymmetric numeral coding of token ids, many interleaved states at a time.

A table shared by all blocks gives each id a share of 2**SCALE slots. A block is
coded from its last id to its first, so that it is decoded in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE = 20
LANES = 2048
LOW = np.uint64(1 << 31)


@dataclass(frozen=True)
class Table:
    """Slots of each id and the first of them; ``ids[slot]`` is the id that owns a slot."""

    slots: np.ndarray
    first: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray) -> Table:
        slots = slots.astype(np.uint64)
        return cls(slots, np.cumsum(slots) - slots, np.repeat(np.arange(len(slots), dtype=np.uint32), slots.astype(np.int64)))


def share_slots(counts: np.ndarray) -> np.ndarray:
    """Slots by how often each id occurs: at least one for an id that does, 2**SCALE in all."""
    counts = np.asarray(counts, np.float64)
    seen = counts > 0
    if not seen.any():
        return np.zeros(len(counts), np.int64)
    if seen.sum() > 1 << (SCALE - 1):
        raise ValueError(f"more than {1 << (SCALE - 1)} different ids")
    slots = seen + np.floor(counts * (((1 << SCALE) - seen.sum()) / counts.sum())).astype(np.int64)
    slots[np.argmax(slots)] += (1 << SCALE) - slots.sum()
    return slots


def encode(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """``(states, words)`` of a block of ids."""
    lanes = max(1, min(LANES, len(ids) // 64))
    states, written = np.full(lanes, LOW, np.uint64), []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        symbols = ids[at:at + lanes]
        slots, state = table.slots[symbols], states[:len(symbols)]
        full = state >= slots << np.uint64(63 - SCALE)
        written.append(state[full].astype(np.uint32))
        state = np.where(full, state >> np.uint64(32), state)
        turns = state // slots
        states[:len(symbols)] = (turns << np.uint64(SCALE)) + (state - turns * slots) + table.first[symbols]
    return states.tobytes(), b"".join(w.tobytes() for w in reversed(written))


def decode(states: bytes, words: bytes, length: int, table: Table) -> np.ndarray:
    """The ``length`` ids of a block; raises ValueError if the block is damaged."""
    states, words = np.frombuffer(states, np.uint64).copy(), np.frombuffer(words, np.uint32)
    ids, read, mask = np.empty(length, np.uint32), 0, np.uint64((1 << SCALE) - 1)
    for at in range(0, length, len(states)):
        state = states[:length - at]
        slot = state & mask
        symbols = ids[at:at + len(state)] = table.ids[slot]
        state = table.slots[symbols] * (state >> np.uint64(SCALE)) + slot - table.first[symbols]
        low = state < LOW
        more = int(low.sum())
        if read + more > len(words):
            raise ValueError("block ends early")
        state[low] = state[low] << np.uint64(32) | words[read:read + more]
        read += more
        states[:len(state)] = state
    if read != len(words) or (states != LOW).any():
        raise ValueError("block doesn't end where it should")
    return ids
