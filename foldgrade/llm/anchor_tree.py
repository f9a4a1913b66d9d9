"""Exact top-k inner product search within score windows, for a bounded block of anchors.

By the Cauchy-Schwarz inequality, a row's scores against two anchors differ by at most the anchors' distance
times the row's norm. The search builds a minimum spanning tree over the anchors and propagates each row's score
bounds down it. At each anchor, only rows whose bounds overlap an active window are scored, which makes their
bounds exact again; the other rows are pruned and their bounds just widen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from foldgrade.llm.arrays import flat, lengths_to_offsets, segment_ids, ranges

# Floats represent integer sums exactly up to this limit, and are much faster to multiply.
_MAX_EXACT_FLOAT = 2.0**52

# Each step widens the bounds by this fraction of the maximum possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorBatch:
    """Integer vectors stored as zero-padded matrix rows, with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch | pa.Table, width: int | None = None
    ) -> VectorBatch:
        """Build from the ``id``, ``label`` and ``vector`` columns, padding or truncating to ``width`` if given."""
        values, offsets = flat(batch["vector"])
        lengths = np.diff(offsets)
        width = int(lengths.max()) if width is None else width
        if (lengths == width).all():
            matrix = values.reshape(len(lengths), width)
        else:
            matrix = np.zeros((len(lengths), width), np.int64)
            row_idx = segment_ids(offsets)
            col_idx = np.arange(len(values)) - offsets[row_idx]
            matrix[row_idx[col_idx < width], col_idx[col_idx < width]] = values[
                col_idx < width
            ]
        return cls(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix)

    @cached_property
    def floats(self) -> np.ndarray:
        return self.matrix.astype(np.float64)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.floats, axis=1)


@dataclass(frozen=True)
class AnchorTree:
    """A minimum spanning tree rooted at anchor 0, with each anchor's ``children`` and distance to its parent."""

    anchors: VectorBatch
    children: list[list[int]]
    edges: np.ndarray

    @classmethod
    def span(cls, anchors: VectorBatch) -> AnchorTree:
        """Build the tree with Prim's algorithm, using memory linear in the number of anchors."""
        points = anchors.matrix.astype(np.float64)
        n_anchors = len(anchors.ids)
        sq_norms = np.square(points).sum(axis=1)
        min_sq_dists = np.full(n_anchors, np.inf)
        parents = np.zeros(n_anchors, np.int64)
        order = [0]
        unvisited = np.ones(n_anchors, bool)
        for _ in range(n_anchors - 1):
            current = order[-1]
            unvisited[current], min_sq_dists[current] = False, np.inf
            sq_dists = sq_norms + sq_norms[current] - 2 * (points @ points[current])
            is_closer = unvisited & (sq_dists < min_sq_dists)
            min_sq_dists[is_closer], parents[is_closer] = sq_dists[is_closer], current
            order.append(int(min_sq_dists.argmin()))
        subtree_sizes = np.ones(n_anchors, np.int64)
        children = [[] for _ in range(n_anchors)]
        for anchor in order[:0:-1]:
            subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        # The depth-first search pops the largest subtree last, so its stack holds bounds for few anchors at a time.
        for anchor in sorted(order[1:], key=subtree_sizes.__getitem__, reverse=True):
            children[parents[anchor]].append(anchor)
        return cls(anchors, children, np.linalg.norm(points - points[parents], axis=1))


class TopKBuffer:
    """One anchor's running top ``count`` rows per score window, with ties broken by smallest id.

    Once a window is full, its lower bound rises to its lowest retained score, so the search can prune more rows.
    """

    def __init__(self, windows: list[tuple[int, int]], count: int):
        self.floors, self.ceilings = np.array(windows, np.int64).reshape(-1, 2).T
        self.ids = self.scores = np.zeros(0, np.int64)
        self.count = count

    def overlaps(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return a mask of the score intervals that overlap any window."""
        floors, ceilings = (
            bounds.astype(lower.dtype)[:, None]
            for bounds in (self.floors, self.ceilings)
        )
        return ((upper >= floors) & (lower <= ceilings)).any(axis=0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge rows into the buffer, deduplicating on id and score."""
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))
        order = order[
            np.append(True, (np.diff(ids[order]) != 0) | (np.diff(scores[order]) != 0))
        ]
        starts = np.searchsorted(-scores[order], -self.ceilings)
        sizes = (np.searchsorted(-scores[order], -self.floors, "right") - starts).clip(
            0, self.count
        )
        is_full = sizes == self.count
        self.floors[is_full] = scores[order[starts[is_full] + self.count - 1]]
        top_indices = order[np.unique(ranges(starts, sizes))]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class TreeSearch:
    """Fills one :class:`TopKBuffer` per anchor from batches of rows, excluding the anchor itself.

    ``same_label`` selects rows with the same or a different label. ``n_scored`` counts inner products computed.
    """

    def __init__(
        self,
        tree: AnchorTree,
        windows: list[list[tuple[int, int]]],
        count: int,
        same_label: bool,
    ):
        self.tree = tree
        self.same_label = same_label
        self.n_scored = 0
        self.shortlists = [
            TopKBuffer(anchor_windows, count) for anchor_windows in windows
        ]

    def add(self, batch: VectorBatch) -> None:
        """Traverse the tree depth-first, adding matches from ``batch`` to each anchor's buffer."""
        anchors = self.tree.anchors
        max_anchor_norm = self.tree.anchors.norms.max()
        fits_float = max_anchor_norm * batch.norms.max() < _MAX_EXACT_FLOAT
        vectors, anchor_vectors = (
            (batch.floats, anchors.floats)
            if fits_float
            else (batch.matrix, anchors.matrix)
        )
        stack = [(0, np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf))]
        while stack:
            anchor, lower, upper = stack.pop()
            slack = (
                self.tree.edges[anchor] + _ROUNDING_TOLERANCE * max_anchor_norm
            ) * batch.norms
            lower, upper, top_k = lower - slack, upper + slack, self.shortlists[anchor]
            label_matches = batch.labels == anchors.labels[anchor]
            is_eligible = (label_matches == self.same_label) & (
                batch.ids != anchors.ids[anchor]
            )
            # Few rows share the anchor's label, so scoring them too is cheaper than filtering them out.
            to_score = np.flatnonzero(
                top_k.overlaps(lower, upper) & (is_eligible | (not self.same_label))
            )
            scores = (
                (vectors if len(to_score) == len(vectors) else vectors[to_score])
                @ anchor_vectors[anchor]
            ).astype(np.int64)
            lower[to_score] = upper[to_score] = scores
            self.n_scored += len(to_score)
            if (hits := is_eligible[to_score] & top_k.overlaps(scores, scores)).any():
                top_k.add(batch.ids[to_score[hits]], scores[hits])
            stack += [(child, lower, upper) for child in self.tree.children[anchor]]

    def found(self) -> pa.RecordBatch:
        """Return the top-k results as rows of ``anchor`` (its index in the block), ``id`` and ``score``."""
        ids, scores = np.hstack(
            [(top_k.ids, top_k.scores) for top_k in self.shortlists]
        )
        anchor_indices = segment_ids(
            lengths_to_offsets([len(top_k.ids) for top_k in self.shortlists])
        )
        return pa.record_batch({"anchor": anchor_indices, "id": ids, "score": scores})
