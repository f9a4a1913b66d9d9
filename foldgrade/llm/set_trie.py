"""Trie-based similarity join over one bounded-size tile of weighted sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from foldgrade.llm.arrays import lengths_to_offsets, segment_ids, run_offsets


class SetTrie:
    """An implicit trie over weighted sets whose elements are integer ids sorted in one global order.

    ``sizes`` holds each set's total weight, which may include elements that were omitted because they
    occur in no other set. With the sets sorted lexicographically, each subtree is a contiguous range, and
    a node's edge comes from the common prefix of the first and last set in that range.
    """

    def __init__(
        self,
        elements: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ):
        is_shared = np.bincount(elements)[elements] > 1
        unique_elements, self.elements = np.unique(
            elements[is_shared], return_inverse=True
        )
        self.weights = weights[is_shared]
        self.offsets = lengths_to_offsets(is_shared)[offsets]
        self.sizes = sizes
        self.before = lengths_to_offsets(self.weights)
        rows = segment_ids(self.offsets)
        self.keys = rows << 32 | self.elements
        self.has = np.zeros((len(unique_elements), len(sizes) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            self.has, (self.elements, rows >> 3), (128 >> (rows & 7)).astype(np.uint8)
        )

    def join(
        self,
        build_rows: np.ndarray,
        probe_rows: np.ndarray,
        component_ids: np.ndarray,
        threshold: Fraction,
    ) -> list[tuple[int, int]]:
        """Return (build row, probe row) pairs with a weighted Jaccard similarity of at least ``threshold``.

        The result may omit matching pairs, but is enough to put each one in the same connected component.
        All probes traverse the build-side trie together, so the overlap with a shared prefix is computed
        once. A probe is pruned from a subtree when the remaining weight on either side can't reach the
        required overlap, or when ``component_ids`` or the pairs found so far already connect it to every
        set in that subtree.
        """
        numerator, denominator = threshold.as_integer_ratio()
        sorted_rows = np.array(
            sorted(
                build_rows, key=lambda row: self._sequence(row).astype(">u4").tobytes()
            ),
            int,
        )
        component_ids, pairs = component_ids.copy(), []
        stack = (
            [(sorted_rows, 0, probe_rows, np.zeros(len(probe_rows), np.int64))]
            if len(sorted_rows)
            else []
        )
        while stack:
            subtree, depth, active_probes, overlap = stack.pop()
            if (component_ids[subtree] == component_ids[subtree[0]]).all():
                is_unconnected = (
                    component_ids[active_probes] != component_ids[subtree[0]]
                )
                active_probes = active_probes[is_unconnected]
                overlap = overlap[is_unconnected]
            if not len(active_probes):
                continue
            start = self.offsets[subtree[0]]
            edge = slice(
                start + depth,
                start + (depth := self._common_prefix(subtree[0], subtree[-1])),
            )
            overlap = (
                overlap
                + self.weights[edge]
                @ np.unpackbits(self.has[self.elements[edge]], axis=1)[:, active_probes]
            )
            positions = self.offsets[subtree] + depth
            ends = self.offsets[subtree + 1]
            for row in subtree[positions == ends]:
                matched_probes = active_probes[
                    overlap * (numerator + denominator)
                    >= numerator * (self.sizes[row] + self.sizes[active_probes])
                ]
                matched_components, first_indices = np.unique(
                    component_ids[matched_probes], return_index=True
                )
                pairs += [
                    (row, probe)
                    for probe in matched_probes[
                        first_indices[matched_components != component_ids[row]]
                    ]
                ]
                component_ids[np.isin(component_ids, matched_components)] = (
                    component_ids[row]
                )
            has_next = positions < ends
            subtree = subtree[has_next]
            positions = positions[has_next]
            ends = ends[has_next]
            next_elements = self.elements[positions]
            remaining_weights = self.before[ends] - self.before[positions]
            child_offsets = run_offsets(next_elements)
            for child in map(slice, child_offsets, child_offsets[1:]):
                overlap_upper_bound = overlap + np.minimum(
                    self._weight_from(active_probes, next_elements[child.start]),
                    remaining_weights[child].max(),
                )
                is_candidate = overlap_upper_bound * (
                    numerator + denominator
                ) >= numerator * (
                    self.sizes[subtree[child]].min() + self.sizes[active_probes]
                )
                stack.append(
                    (
                        subtree[child],
                        depth,
                        active_probes[is_candidate],
                        overlap[is_candidate],
                    )
                )
        return pairs

    def _sequence(self, row: int) -> np.ndarray:
        return self.elements[self.offsets[row] : self.offsets[row + 1]]

    def _common_prefix(self, left_row: int, right_row: int) -> int:
        left = self._sequence(left_row)
        right = self._sequence(right_row)
        length = min(len(left), len(right))
        return int(np.append(left[:length] != right[:length], True).argmax())

    def _weight_from(self, rows: np.ndarray, element: int) -> np.ndarray:
        """Return each set's suffix weight: the total weight of its elements at or after ``element``."""
        return (
            self.before[self.offsets[rows + 1]]
            - self.before[np.searchsorted(self.keys, rows << 32 | element)]
        )
