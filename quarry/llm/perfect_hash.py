"""A minimal perfect hash table over 64-bit keys."""

from __future__ import annotations

import numpy as np


class PerfectHash:
    """Gives n distinct keys the places 0 to n - 1, and tells strangers apart by the stored keys.

    On each level, keys that are alone in their slot of a bit array stay there, and the rest go on to the
    next, smaller level.  A key's place is the number of bits set before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        rest, placed = keys.astype(np.int64), 0
        while len(rest):
            size = np.uint64(-(-2 * len(rest) // 64) * 64)
            slots = self.slots(rest, len(self.levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=int(size))[slots] == 1
            bits = np.zeros(int(size), np.uint8)
            bits[slots[alone]] = 1
            words = np.packbits(bits, bitorder="little").view(np.uint64)
            before = placed + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((size, words, before))
            placed += int(alone.sum())
            rest = rest[~alone]
        places = self.places(keys)
        self.keys = np.empty(len(keys), np.int64)
        self.keys[places] = keys

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: np.uint64) -> np.ndarray:
        mixed = keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (mixed ^ (mixed >> np.uint64(31))) % size

    def places(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            slots = self.slots(keys[open_], level, size)
            word, bit = slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63))
            held = words[word]
            here = (held & bit) != 0
            rank = before[word] + np.bitwise_count(held & (bit - np.uint64(1)))
            found[open_[here]] = rank[here]
            open_ = open_[~here]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 for keys that the table doesn't hold."""
        places = self.places(np.ascontiguousarray(keys, np.int64))
        known = places >= 0
        known[known] = self.keys[places[known]] == keys[known]
        return np.where(known, places, -1)
