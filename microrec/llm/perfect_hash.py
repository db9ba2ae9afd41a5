"""Minimal perfect hashing of 128-bit digests with one bit array per level.

On every level each remaining digest gets a place; digests alone at theirs keep it, the others
go on to the next level.  The number of set bits before a place is the digest's position in
arrays without gaps, so nothing but about three bits a digest is stored to find it.
"""

from __future__ import annotations

import numpy as np

#: Places for each remaining digest of a level.
ROOM = 1.5


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place for every digest (two unsigned 64-bit halves a row), unrelated between levels."""
    mixed = digests[:, 0] + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for half in (digests[:, 1], 0):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = mixed ^ (mixed >> np.uint64(29)) ^ half
    return (mixed % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Positions from 0 without gaps for a fixed set of distinct digests."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # bits of each level in 64-bit words
        sizes = [int(np.bitwise_count(words).sum()) for words in levels]
        self.first = np.cumsum([0, *sizes])
        self.before = [np.cumsum(np.bitwise_count(words), dtype=np.int64) for words in levels]

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            size = 64 * int(np.ceil(ROOM * len(digests) / 64))
            place = _place(digests, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            digests = digests[~alone[place]]
        return cls(levels)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Position of every digest; an unknown one gets -1 or any known one's position."""
        found = np.full(len(digests), -1, np.int64)
        rest = np.arange(len(digests))
        for level, words in enumerate(self.levels):
            place = _place(digests[rest], level, 64 * len(words))
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            here = (words[word] >> bit) & np.uint64(1) == 1
            later = np.bitwise_count(words[word] >> bit)  # set bits from this one to the word's end
            found[rest[here]] = self.first[level] + (self.before[level][word] - later)[here]
            rest = rest[~here]
        return found
