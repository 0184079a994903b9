"""Byte-pair merging of many short symbol sequences at once with numpy.

Sequences lie end to end in one flat array.  In every round each sequence
merges its best pair wherever it occurs, all sequences in step; then the array
is compacted.  Sequences without a mergeable pair leave the flat array.

Merging every occurrence at once equals merging one by one from the left only
if the merged symbol cannot at once form a better pair with its neighbour.
Ranks where that can happen, and ranks shared by several pairs, are merged at
their leftmost place only.
"""

from __future__ import annotations

import numpy as np

NO_RANK = np.int32(np.iinfo(np.int32).max)


class PairTable:
    """Pairs of symbol ids with the rank and the result of their merge.

    Pairs are found by hashing with linear probing, many at a time.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray, size: int):
        self.size = size
        self.rank, self.merged = rank.astype(np.int32), merged.astype(np.int32)
        self.keys = left.astype(np.int64) * size + right
        bits = int(len(self.keys)).bit_length() + 2
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int64)
        self.entry = np.zeros(1 << bits, np.int32)
        waiting, slot = np.arange(len(self.keys)), self._slot(self.keys)
        while len(waiting):
            free = np.flatnonzero(self.slots[slot] == -1)
            taken, first = np.unique(slot[free], return_index=True)
            self.slots[taken], self.entry[taken] = self.keys[waiting[free[first]]], waiting[free[first]]
            waiting, slot = np.delete(waiting, free[first]), (np.delete(slot, free[first]) + 1) & self.mask
        self.one_by_one = self._careful_ranks()

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        """Fibonacci hashing: the upper bits of the product with 2**64 over the golden ratio."""
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _careful_ranks(self) -> np.ndarray:
        """Ranks (as a mask) that must be merged at one place at a time."""
        careful = np.zeros(int(self.rank.max(initial=0)) + 1, bool)
        best = np.full(self.size, NO_RANK, np.int32)
        np.minimum.at(best, (self.keys // self.size).astype(np.int64), self.rank)
        np.minimum.at(best, (self.keys % self.size).astype(np.int64), self.rank)
        careful[self.rank[best[self.merged] <= self.rank]] = True
        by_rank = np.bincount(self.rank)
        careful[by_rank > 1] = True
        return careful

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NO_RANK`` where there is none."""
        keys = left.astype(np.int64) * self.size + right
        slot = self._slot(keys)
        found = self.slots[slot]
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found[open_] = self.slots[slot[open_]]
            open_ = open_[(found[open_] != keys[open_]) & (found[open_] != -1)]
        entry = self.entry[slot]
        return np.where(found == keys, self.rank[entry], NO_RANK), self.merged[entry]


def merge_all(symbols: np.ndarray, lengths: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence until no pair is left; returns the flat symbols and the new lengths.

    All lengths must be positive.
    """
    symbols, owner = symbols.astype(np.int32), np.repeat(np.arange(len(lengths)), lengths)
    final_symbols, final_owner = [], []
    # The rank and result of merging each symbol with the next one of its sequence.
    rank, merged = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int32)
    stale = np.flatnonzero(owner[:-1] == owner[1:])
    while len(symbols):
        rank[stale], merged[stale] = pairs.find(symbols[stale], symbols[stale + 1])
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(first, len(symbols)))
        best = np.repeat(np.minimum.reduceat(rank, first), sizes)
        done = best == NO_RANK
        if done.any():
            final_symbols.append(symbols[done])
            final_owner.append(owner[done])
            active = ~done
            symbols, owner, rank, merged, best = symbols[active], owner[active], rank[active], merged[active], best[active]
            if not len(symbols):
                break
        places = np.flatnonzero(rank == best)
        # One place per sequence where the rank asks for it.
        again = np.append(False, owner[places[1:]] == owner[places[:-1]])
        places = places[~(again & pairs.one_by_one[rank[places]])]
        # In a run of overlapping places every other one merges, from the left.
        starts = np.append(True, np.diff(places) != 1)
        run_start = places[starts][np.cumsum(starts) - 1]
        places = places[(places - run_start) % 2 == 0]
        symbols[places] = merged[places]
        # What a merged symbol forms with the one after it.
        ends = np.append(owner[1:] != owner[:-1], True)
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        rank[places] = NO_RANK
        closed = ends[places + 1]
        position = np.cumsum(kept) - 1
        symbols, owner, rank, merged = symbols[kept], owner[kept], rank[kept], merged[kept]
        places = position[places]
        before = places[places > 0] - 1
        stale = np.concatenate([places[~closed], before[owner[before] == owner[before + 1]]])
    if not final_symbols:
        return symbols, lengths
    symbols, owner = np.concatenate(final_symbols), np.concatenate(final_owner)
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.bincount(owner, minlength=len(lengths))
