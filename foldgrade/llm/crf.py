"""A pairwise conditional random field with loopy belief propagation, vectorised over a batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ITERATIONS = 12

# Fraction of a message's previous value retained in each update, to prevent oscillation on cycles.
_DAMPING = 0.2

# Messages are float32, so log-odds are clipped to this minimum to stay well clear of underflow.
_MIN_LOG_ODDS = -40

_EDGES_AT_ONCE = 8_000


@dataclass(frozen=True)
class Graph:
    """Node features and edges. ``features`` holds feature indices, with shape (templates, nodes).

    ``edges`` has one array per edge type, with a row of source nodes and a row of target nodes.
    """

    features: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class Crf:
    """Log-potentials: ``unary`` is indexed by (label, feature) and ``pairwise`` by (edge type, label, label)."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int],
        steps: int = 100,
        ridge: float = 0.1,
    ) -> Crf:
        """Maximise the L2-regularised log-likelihood of ``labels`` with Adam, approximating marginals by beliefs.

        ``shape`` is ``(n_labels, n_features)``.
        """
        n_labels, n_features = shape
        model = cls(np.zeros(shape), np.zeros((len(graph.edges), n_labels, n_labels)))
        one_hot = np.eye(n_labels)[:, labels]
        observed_pairs = np.array(
            [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
        )
        moments = [
            np.zeros((2, *weights.shape)) for weights in (model.unary, model.pairwise)
        ]
        for step in range(1, steps + 1):
            beliefs, expected_pairs = model.infer(graph)
            residuals = one_hot - beliefs
            unary_grad = np.zeros(shape)
            for template in graph.features:
                _scatter_add(unary_grad, template, residuals)
            grads = unary_grad, observed_pairs - expected_pairs
            for weights, grad, (exp_avg, exp_avg_sq) in zip(
                (model.unary, model.pairwise), grads, moments
            ):
                grad -= ridge * weights
                exp_avg += 0.2 * (grad - exp_avg)
                exp_avg_sq += 0.1 * (grad**2 - exp_avg_sq)
                learning_rate = 0.2 * (1 - step / (steps + 1))
                weights += (
                    learning_rate
                    * exp_avg
                    / (1 - 0.8**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.9**step)) + 0.1)
                )
        return model

    def infer(
        self, graph: Graph, iterations: int = ITERATIONS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run sum-product and return the node beliefs by label and the pairwise beliefs summed per edge type.

        Messages are updated synchronously for a fixed number of iterations, so a node's beliefs don't
        depend on the other graphs in the batch.
        """
        potentials, scores = np.exp(self.pairwise).astype(np.float32), self._own_scores(
            graph
        )
        # One array of log-messages per edge type, indexed by (receiving endpoint, label, edge).
        messages = [
            np.zeros((2, len(scores), endpoints.shape[1]), np.float32)
            for endpoints in graph.edges
        ]
        for _ in range(iterations):
            next_scores = scores.copy()
            for edge_type, endpoints, incoming in _iter_edge_chunks(graph, messages):
                src_odds, dst_odds = _cavity_odds(scores, endpoints, incoming)
                new_messages = (
                    potentials[edge_type] @ dst_odds,
                    potentials[edge_type].T @ src_odds,
                )
                for nodes, old, new in zip(endpoints, incoming, new_messages):
                    delta = (1 - _DAMPING) * (np.log(new) - old)
                    old += delta
                    _scatter_add(next_scores, nodes, delta)
            scores = next_scores
        pair_beliefs = np.zeros(self.pairwise.shape)
        for edge_type, endpoints, incoming in _iter_edge_chunks(graph, messages):
            src_odds, dst_odds = _cavity_odds(scores, endpoints, incoming)
            normalisers = (src_odds * (potentials[edge_type] @ dst_odds)).sum(axis=0)
            pair_beliefs[edge_type] += potentials[edge_type] * (
                (src_odds / normalisers) @ dst_odds.T
            )
        odds = _relative_odds(scores).astype(np.float64)
        return odds / odds.sum(axis=0), pair_beliefs

    def _own_scores(self, graph: Graph) -> np.ndarray:
        """Return the unary scores: the sum of each node's feature weights, per label."""
        feature_weights = np.ascontiguousarray(self.unary.T, np.float32)
        scores = np.zeros((graph.features.shape[1], len(self.unary)), np.float32)
        for template in graph.features:
            scores += feature_weights.take(template, axis=0)
        return np.ascontiguousarray(scores.T)


def _iter_edge_chunks(
    graph: Graph, messages: list[np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the edge type, endpoints and messages of edge chunks small enough to fit in the CPU cache."""
    for edge_type, (endpoints, incoming) in enumerate(zip(graph.edges, messages)):
        for start in range(0, endpoints.shape[1], _EDGES_AT_ONCE):
            chunk = slice(start, start + _EDGES_AT_ONCE)
            yield edge_type, endpoints[:, chunk], incoming[:, :, chunk]


def _cavity_odds(
    scores: np.ndarray, endpoints: np.ndarray, incoming: np.ndarray
) -> list[np.ndarray]:
    """Return the label odds at both endpoints of each edge, excluding the message received along that edge."""
    return [
        _relative_odds(scores.take(nodes, axis=1) - message)
        for nodes, message in zip(endpoints, incoming)
    ]


def _relative_odds(scores: np.ndarray) -> np.ndarray:
    """Return the odds of each label relative to the most likely label."""
    log_odds = scores - scores.max(axis=0)
    return np.exp(np.maximum(log_odds, _MIN_LOG_ODDS, out=log_odds), out=log_odds)


def _scatter_add(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    for total, row in zip(totals, values):
        np.add.at(total, indices, row)
