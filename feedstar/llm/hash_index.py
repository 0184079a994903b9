"""A minimal perfect hash over 128-bit keys with a fingerprint and a count for each key.

Keys are placed level by level: a key whose position at a level nobody else
takes sets its bit there, the others go on to the next level.  The number of
set bits before a key's own bit is its index in the fingerprint and count
arrays.  A key needs about four bits for its place, and looking up many keys is
a few numpy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD = 64


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """A new pseudo-random position in [0, size) for every level."""
    mixed = (high ^ np.uint64((level * 0x9E3779B97F4A7C15) % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    mixed = (mixed ^ (mixed >> np.uint64(33)) ^ low) * np.uint64(0xC4CEB9FE1A85EC53)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


@dataclass
class HashIndex:
    """Arrays of one index: bit words of all levels end to end, and per key its lower half and count."""

    level_words: np.ndarray
    words: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> HashIndex:
        """Index distinct keys."""
        sizes, words, order, left = [], [], [], np.arange(len(high))
        while len(left):
            size = -(-2 * len(left) // _WORD) * _WORD
            place = _place(high[left], low[left], len(sizes), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            bits = np.zeros(size, np.uint8)
            bits[place[alone]] = 1
            words.append(np.packbits(bits, bitorder="little").view("<u8"))
            sizes.append(size // _WORD)
            order.append(left[alone][np.argsort(place[alone])])
            left = left[~alone]
        places = np.concatenate(order) if order else left
        joined = np.concatenate(words) if words else np.zeros(0, "<u8")
        return cls(np.array(sizes, np.int64), joined, low[places], counts[places].astype(np.int64))

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for keys that are not in the index."""
        out = np.zeros(len(high), np.int64)
        open_, start = np.arange(len(high)), 0
        for level, size in enumerate(self.level_words.tolist()):
            place = _place(high[open_], low[open_], level, size * _WORD)
            word, bit = start + place // _WORD, (place % _WORD).astype(np.uint64)
            taken = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word[taken]] & ((np.uint64(1) << bit[taken]) - np.uint64(1))
            index = self.before[word[taken]] + np.bitwise_count(below)
            same = self.fingerprints[index] == low[open_[taken]]
            out[open_[taken][same]] = self.counts[index[same]]
            open_, start = open_[~taken], start + size
        return out
