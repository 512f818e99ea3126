"""A conditional random field on an arbitrary graph, with sum-product loopy belief propagation.

A chunk of documents is stored as one graph in flat arrays, so all its messages are updated at once. Each
document is iterated until its own messages converge and is then removed, so evidence propagates as far as needed
and results do not depend on the other documents in the chunk. Labels are the first axis of every array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from yieldframe.llm.arrays import HashIndex, lengths_to_offsets

# A document has converged when none of its log messages changes by more than this in one iteration.
TOLERANCE = 1e-3
NO_FEATURE = 0
_DAMPING = np.float32(0.25)
_MIN_FEATURE_COUNT = 4
_N_STEPS = 150
_RIDGE = 0.05


@dataclass(frozen=True)
class Graph:
    """Nodes with one 64-bit key per feature template (rows of ``features``), and edges grouped by type.

    ``owners`` holds each node's document index. Edges never cross documents.
    """

    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]
    owners: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return weights / weights.sum(axis=0)


class _BeliefPropagation:
    """Holds the log messages for both directions of every edge, with all forward messages before the backward ones."""

    def __init__(self, graph: Graph, n_labels: int) -> None:
        left, right = (np.concatenate(endpoints) for endpoints in zip(*graph.edges))
        self._sources = np.concatenate([left, right])
        self._targets = np.concatenate([right, left])
        self._bounds = lengths_to_offsets(
            [len(endpoints) for endpoints, _ in graph.edges] * 2
        )[1:-1]
        self._messages = np.zeros((n_labels, len(self._sources)), np.float32)

    def _log_beliefs(self, scores: np.ndarray) -> np.ndarray:
        incoming = [
            np.bincount(self._targets, row, scores.shape[1]) for row in self._messages
        ]
        return scores + np.array(incoming, np.float32)

    def _cavities(self, scores: np.ndarray) -> list[np.ndarray]:
        """Return each source's belief excluding the message from its target, split by direction and edge type."""
        reverse_messages = np.roll(self._messages, len(self._sources) // 2, axis=1)
        return np.split(
            _softmax(
                self._log_beliefs(scores).take(self._sources, axis=1) - reverse_messages
            ),
            self._bounds,
            1,
        )

    def _update(self, scores: np.ndarray, potentials: np.ndarray) -> None:
        factors = np.exp([*potentials.transpose(0, 2, 1), *potentials])
        new_messages = np.hstack(
            [
                np.einsum("ts,se->te", *pair)
                for pair in zip(factors, self._cavities(scores))
            ]
        )
        self._messages = _DAMPING * self._messages + (1 - _DAMPING) * np.log(
            new_messages
        )

    def _keep(self, node_mask: np.ndarray) -> None:
        """Keep and reindex only the nodes in ``node_mask``, which must select whole documents."""
        edge_mask = node_mask[self._sources]
        new_indices = node_mask.cumsum() - 1
        self._sources, self._targets = (
            new_indices[self._sources[edge_mask]],
            new_indices[self._targets[edge_mask]],
        )
        self._bounds, self._messages = lengths_to_offsets(edge_mask)[
            self._bounds
        ], self._messages.compress(edge_mask, axis=1)

    def sweep(
        self, scores: np.ndarray, potentials: np.ndarray, n_iterations: int
    ) -> np.ndarray:
        """Update all messages ``n_iterations`` times and return the node marginals."""
        for _ in range(n_iterations):
            self._update(scores, potentials)
        return _softmax(self._log_beliefs(scores))

    def settle(
        self,
        scores: np.ndarray,
        potentials: np.ndarray,
        doc_indices: np.ndarray,
        patience: int,
    ) -> np.ndarray:
        """Return each node's marginals from the iteration in which its document converges. Consumes the messages."""
        marginals = np.empty_like(scores)
        nodes = np.arange(len(doc_indices))
        for _ in range(patience):
            prev_messages = self._messages
            self._update(scores, potentials)
            changed = np.abs(self._messages - prev_messages).max(axis=0) > TOLERANCE
            active = (
                np.bincount(
                    doc_indices[self._sources[changed]],
                    minlength=doc_indices.max(initial=0) + 1,
                )
                > 0
            )[doc_indices]
            if not active.all():
                marginals[:, nodes[~active]] = _softmax(
                    self._log_beliefs(scores)[:, ~active]
                )
                scores = scores.compress(active, axis=1)
                nodes = nodes[active]
                doc_indices = doc_indices[active]
                self._keep(active)
            if not len(nodes):
                return marginals
        raise RuntimeError(
            f"The messages of a document did not settle in {patience} sweeps"
        )

    def edge_counts(self, scores: np.ndarray, potentials: np.ndarray) -> np.ndarray:
        """Return the expected count of each label pair for each edge type."""
        cavities, counts = self._cavities(scores), []
        for factor, left, right in zip(
            np.exp(potentials), cavities, cavities[len(potentials) :]
        ):
            totals = np.einsum("se,st,te->e", left, factor, right)
            counts.append(factor * np.einsum("se,te->st", left / totals, right))
        return np.array(counts)


@dataclass(frozen=True)
class ConditionalRandomField:
    """A CRF with one weight per label and known feature, and one shared log-potential matrix per edge type.

    The last column of ``weights`` is zero and is used for all unknown features.
    """

    known: HashIndex
    weights: np.ndarray
    potentials: np.ndarray

    def _columns(self, graph: Graph) -> np.ndarray:
        indices, found = self.known.find(graph.features.ravel())
        return np.where(found, indices, len(self.known.keys)).reshape(
            graph.features.shape
        )

    def _scores(self, feature_indices: np.ndarray) -> np.ndarray:
        return np.array([row.take(feature_indices).sum(axis=0) for row in self.weights])

    def marginals(self, graph: Graph, patience: int = 100_000) -> np.ndarray:
        """Return the probability of each label (rows) at each node (columns).

        Raises ``RuntimeError`` if the messages have not converged after ``patience`` iterations.
        """
        scores = self._scores(self._columns(graph))
        return _BeliefPropagation(graph, len(self.weights)).settle(
            scores, self.potentials, graph.owners, patience
        )

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        prior_penalties: Sequence[float],
    ) -> ConditionalRandomField:
        """Maximise the regularised likelihood with Adam, estimating expectations from warm-started messages.

        Edge potentials may only penalise disagreement, so edges propagate evidence without adding any.
        Otherwise, repetition alone could push a word towards a label. L2 regularisation shrinks the weights
        towards 0 and each edge type's penalties towards ``prior_penalties``.
        """
        keys, counts = np.unique(graph.features, return_counts=True)
        known_features = HashIndex(
            keys[(counts >= _MIN_FEATURE_COUNT) & (keys != NO_FEATURE)]
        )
        weights = np.zeros((n_labels, len(known_features.keys) + 1), np.float32)
        prior = -np.multiply.outer(prior_penalties, 1 - np.eye(n_labels))
        potentials = prior.astype(np.float32)
        model = cls(known_features, weights, potentials)
        propagation = _BeliefPropagation(graph, n_labels)
        feature_indices = model._columns(graph)
        one_hot = np.eye(n_labels)[:, labels]
        observed_counts = np.array(
            [
                np.einsum("se,te->st", one_hot[:, left], one_hot[:, right])
                for left, right in graph.edges
            ]
        )
        moments = [
            (np.zeros_like(params), np.zeros_like(params))
            for params in (weights, potentials)
        ]
        for step in range(1, _N_STEPS + 1):
            scores = model._scores(feature_indices)
            residuals = np.tile(
                one_hot - propagation.sweep(scores, potentials, 3), len(feature_indices)
            )
            weight_gradient = np.array(
                [
                    np.bincount(feature_indices.ravel(), row, weights.shape[1])
                    for row in residuals
                ]
            )
            weight_gradient[:, -1] = 0
            gradients = weight_gradient, observed_counts - propagation.edge_counts(
                scores, potentials
            )
            for params, prior_mean, gradient, (first_moment, second_moment) in zip(
                (weights, potentials), (0, prior), gradients, moments
            ):
                gradient = gradient - _RIDGE * (params - prior_mean)
                first_moment += 0.3 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                params += (
                    0.3
                    * (1 - step / _N_STEPS)
                    * first_moment
                    / (np.sqrt(second_moment) + 0.1)
                )
            potentials[:] = np.minimum(potentials, 0) * (1 - np.eye(n_labels))
        return model
