"""Bin packing over a length histogram, using large-item matching followed by best-fit decreasing.

Items of equal length are interchangeable, as are bins with identical contents, so the plan assigns ranges
of items to ranges of bins. The result is identical to packing the items one at a time, but the plan's size
and running time depend only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class _BinRange(NamedTuple):
    """A range of ``count`` consecutive bins starting at index ``first``, each with ``gap`` capacity left."""

    gap: int
    first: int
    count: int


class _Placement(NamedTuple):
    """Assigns items of ``length``, starting at ``rank``, to bins starting at ``first``, ``each`` per bin."""

    length: int
    rank: int
    first: int
    each: int
    offset: int


class PackingPlan:
    """Maps items to bins, given the item count for each length from 1 to ``capacity``.

    A bin holds at most two items longer than a third of the capacity. These are processed longest first,
    and each is paired with the longest item that fits in the same bin. Smaller items are then placed by
    best-fit decreasing: into the bin with the least sufficient free space, or a new bin if none fits.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity, self.n_bins = capacity, 0
        self._left = Counter(counts)
        self._placed = Counter()
        self._open: list[_BinRange] = []
        self._moves: list[_Placement] = []
        lengths = sorted(+self._left)
        self._match([length for length in lengths if 3 * length > capacity])
        for length in reversed(lengths):
            self._best_fit(length)
        # Index items by (length, rank) so that a single binary search finds an item's placement.
        self._shorter = np.cumsum(
            [0, *(self._placed[length] for length in range(capacity))]
        )
        self._table = np.array(sorted(self._moves), np.int64).reshape(
            -1, len(_Placement._fields)
        )
        self._starts = self._shorter[self._table[:, 0]] + self._table[:, 1]

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and offset, given its length and its zero-based rank within that length."""
        placement_indices = (
            np.searchsorted(self._starts, self._shorter[lengths] + ranks, "right") - 1
        )
        placement = _Placement(*self._table[placement_indices].T)
        relative_bins, rank_in_bin = np.divmod(ranks - placement.rank, placement.each)
        return placement.first + relative_bins, placement.offset + rank_in_bin * lengths

    def _match(self, large_lengths: list[int]) -> None:
        """Open a bin for each pair of large items or unpaired item. ``large_lengths`` must be ascending."""
        while large_lengths:
            length = large_lengths.pop()
            n_candidates = bisect_left(large_lengths, self.capacity - length + 1)
            if 2 * length <= self.capacity and self._left[length] > 1:
                bins = self._put(length, self._new_bins(self._left[length] // 2), 2)
            elif n_candidates:
                paired_length = large_lengths[n_candidates - 1]
                bins = self._new_bins(
                    min(self._left[length], self._left[paired_length])
                )
                bins = self._put(paired_length, self._put(length, bins, 1), 1)
                if not self._left[paired_length]:
                    del large_lengths[n_candidates - 1]
            else:
                bins = self._put(length, self._new_bins(self._left[length]), 1)
            insort(self._open, bins)
            if self._left[length]:
                large_lengths.append(length)

    def _best_fit(self, length: int) -> None:
        """Place all remaining items of ``length``. A bin stays the best fit until no more of them fit."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                bins = self._open.pop(best_index)
            else:
                bins = self._new_bins(max(remaining // (self.capacity // length), 1))
            items_per_bin = min(bins.gap // length, remaining)
            bins_used = min(bins.count, remaining // items_per_bin)
            insort(
                self._open,
                self._put(length, bins._replace(count=bins_used), items_per_bin),
            )
            if bins_used < bins.count:
                insort(
                    self._open,
                    _BinRange(bins.gap, bins.first + bins_used, bins.count - bins_used),
                )

    def _new_bins(self, count: int) -> _BinRange:
        self.n_bins += count
        return _BinRange(self.capacity, self.n_bins - count, count)

    def _put(self, length: int, bins: _BinRange, items_per_bin: int) -> _BinRange:
        """Add ``items_per_bin`` items of ``length`` to every bin in ``bins`` and return the updated range."""
        self._moves.append(
            _Placement(
                length,
                self._placed[length],
                bins.first,
                items_per_bin,
                self.capacity - bins.gap,
            )
        )
        self._placed[length] += items_per_bin * bins.count
        self._left[length] -= items_per_bin * bins.count
        return bins._replace(gap=bins.gap - items_per_bin * length)
