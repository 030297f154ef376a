"""Byte-pair merges of many words at a time, on ragged arrays."""

from __future__ import annotations

from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np

# Symbols of a word above which its merges are taken from a heap: in arrays, each
# step reads the whole word, and the number of steps grows with the word.
LONG_WORD = 256
# Bits of the index into the table of pairs; few pairs share a place in it.
_INDEX_BITS = 19
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Which pairs of symbols merge, in which order, and into what.

    ``merges`` has a row ``(left, right, rank, result)`` for each pair; symbols
    are numbers below ``width``. A lower rank merges first, equal ranks from
    the left.
    """

    def __init__(self, merges: list[tuple[int, int, int, int]], width: int):
        left, right, rank, result = np.array(merges, np.int64).reshape(-1, 4).T
        order = np.argsort(left * width + right)
        self.width = width
        self.pairs, self.ranks, self.results = (left * width + right)[order], rank[order], result[order]
        # the row of the only pair at each place, -1 without any, -2 if there are more
        places, first, n = np.unique(self._place(self.pairs), return_index=True, return_counts=True)
        self.index = np.full(1 << _INDEX_BITS, -1, np.int32)
        self.index[places] = np.where(n == 1, first, -2)
        # where a pair with the result of a merge can come before other places of that
        # merge, only the leftmost place is merged at a time
        least = np.full(width, _NO_RANK, np.int64)
        np.minimum.at(least, left, rank)
        np.minimum.at(least, right, rank)
        self.one_by_one = np.zeros(int(rank.max(initial=0)) + 1, bool)
        np.logical_or.at(self.one_by_one, rank, least[result] <= rank)

    @staticmethod
    def _place(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _INDEX_BITS)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the table, or -1; negative symbols never merge."""
        wanted = left * self.width + right
        at = self.index[self._place(wanted)]
        shared = np.flatnonzero(at == -2)
        at[shared] = np.minimum(np.searchsorted(self.pairs, wanted[shared]), len(self.pairs) - 1)
        return np.where((at >= 0) & (self.pairs[at] == wanted) & (left >= 0) & (right >= 0), at, -1)

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.results.tolist())))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Remaining symbols of one word, by the same merges as ``merge``."""
        symbols, find, width = list(symbols), self._by_pair.get, self.width
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]

        def pair(at: int, then: int):
            # negative symbols never merge, and no pair may be mistaken for another
            left, right = symbols[at], symbols[then]
            return find(left * width + right) if left >= 0 and right >= 0 else None

        heap = [(found[0], at, found[1]) for at in range(len(symbols) - 1) if (found := pair(at, at + 1))]
        heapify(heap)
        gone = bytearray(len(symbols))
        while heap:
            rank, at, result = heappop(heap)
            then = after[at]
            if gone[at] or then < 0 or pair(at, then) != (rank, result):
                continue
            symbols[at], gone[then], after[at] = result, 1, after[then]
            if after[at] >= 0:
                before[after[at]] = at
                if found := pair(at, after[at]):
                    heappush(heap, (found[0], at, found[1]))
            if before[at] >= 0 and (found := pair(before[at], at)):
                heappush(heap, (found[0], before[at], found[1]))
        return [s for s, g in zip(symbols, gone) if not g]

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word until none of its pairs has a rank.

        ``owner`` tells the word of each symbol, in ascending order. In each
        step every word applies its lowest-ranked pair. Returns the remaining
        symbols and their words, in order.
        """
        finished = [(symbols[:0], owner[:0])]
        sizes = np.bincount(owner) if len(owner) else owner
        for word in np.flatnonzero(sizes > LONG_WORD):
            left = self.merge_long(symbols[owner == word].tolist())
            finished.append((np.array(left, symbols.dtype), np.full(len(left), word)))
        if len(finished) > 1:
            short = sizes[owner] <= LONG_WORD
            symbols, owner = symbols[short], owner[short]
        row = np.full(len(symbols), -1)  # in the table, of each symbol and the next one
        row[:-1] = np.where(owner[1:] == owner[:-1], self._find(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            ranks = np.where(row < 0, _NO_RANK, self.ranks[row])
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(begins, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), sizes)
            active = lowest != _NO_RANK
            finished.append((symbols[~active], owner[~active]))
            symbols, owner, row, ranks, lowest = (x[active] for x in (symbols, owner, row, ranks, lowest))
            places = np.flatnonzero(ranks == lowest)
            if not len(places):
                break
            # of touching places every second one from the left, or the leftmost alone
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            nth = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
            first = np.diff(owner[places], prepend=-1) != 0
            places = places[np.where(self.one_by_one[ranks[places]], first, nth % 2 == 0)]
            symbols[places] = self.results[row[places]]
            stays, changed = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
            stays[places + 1], changed[places] = False, True
            symbols, owner, row, changed = symbols[stays], owner[stays], row[stays], changed[stays]
            fresh = np.flatnonzero(changed | np.append(changed[1:], False))
            after = np.minimum(fresh + 1, len(symbols) - 1)
            inside = (after > fresh) & (owner[after] == owner[fresh])
            row[fresh] = np.where(inside, self._find(symbols[fresh], symbols[after]), -1)
        symbols, owner = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]
