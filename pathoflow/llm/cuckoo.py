"""Cuckoo filter over 128-bit keys: a compact set that supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; a key may lie in either of two buckets.

    Answers are never wrong for keys it holds, and wrong for about one in
    8,000 others.  Keys are the 16 bytes of a uniform hash.
    """

    def __init__(self, capacity: int = 0, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * 0.8)))))
            self.slots = np.zeros(buckets * SLOTS, np.uint16)
        else:
            self.slots = np.frombuffer(table, np.uint16).copy()
        self.mask = len(self.slots) // SLOTS - 1

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of keys given as pairs of 64-bit numbers."""
        prints = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (keys[:, 0] & np.uint64(self.mask)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints):
        return (prints * np.int64(0x5BD1E995) >> 7) & self.mask

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        table = self.slots.reshape(-1, SLOTS)
        return ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the table is too full, after which it must be built anew."""
        slots = self.slots.tolist()
        prints, first, second = (x.tolist() for x in self._places(keys))
        for mark, a, b in zip(prints, first, second):
            for move in range(MAX_MOVES):
                for bucket in (a, b):
                    at = bucket * SLOTS
                    free = next((i for i in range(at, at + SLOTS) if not slots[i]), None)
                    if free is not None:
                        break
                if free is not None:
                    slots[free] = mark
                    break
                at = b * SLOTS + move % SLOTS
                slots[at], mark = mark, slots[at]
                a = b
                b = a ^ int(self._jump(np.int64(mark)))
            else:
                return False
        self.slots = np.array(slots, np.uint16)
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        prints, first, second = (x.tolist() for x in self._places(keys))
        for mark, a, b in zip(prints, first, second):
            for at in (*range(a * SLOTS, a * SLOTS + SLOTS), *range(b * SLOTS, b * SLOTS + SLOTS)):
                if self.slots[at] == mark:
                    self.slots[at] = 0
                    break


def build(keys: np.ndarray) -> CuckooFilter:
    """A filter of the given distinct keys."""
    capacity = len(keys)
    while not (built := CuckooFilter(capacity)).insert(keys):
        capacity *= 2
    return built


def as_pairs(keys: list[bytes]) -> np.ndarray:
    """16-byte keys as an array of two unsigned 64-bit numbers each."""
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
