"""A NumPy feed-forward network that predicts a class and a hierarchical softmax path from two-sided context."""

import math
from typing import NamedTuple

import numpy as np

CONTEXT_RADIUS = 2

_CONTEXT_OFFSETS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]
_EMBEDDING_DIM = 12
_HIDDEN_DIM = 32
_TREE_NODE_DIM = 16
_LEARNING_RATE = np.float32(0.1)


class TreePaths(NamedTuple):
    """Binary decisions along tree paths, with one row per level and one column per entry of ``positions``.

    ``forks`` holds the internal node IDs, ``upper`` whether the upper branch is taken, and ``odds`` the prior
    log-odds of that branch. Short paths are padded with node 0.
    """

    positions: np.ndarray
    forks: np.ndarray
    upper: np.ndarray
    odds: np.ndarray


_EMPTY_PATHS = TreePaths(
    np.empty(0, np.int64),
    *(np.empty((0, 0), dtype) for dtype in (np.int32, bool, np.float32))
)


class ParameterTable(NamedTuple):
    """A matrix of ``weights`` with one AdaGrad squared-gradient accumulator per row in ``squares``."""

    weights: np.ndarray
    squares: np.ndarray


class _SparseGradient(NamedTuple):
    """A sparse table gradient that adds ``scales[i] * vectors[sources[i]]`` to row ``rows[i]``. Rows may repeat."""

    rows: np.ndarray
    scales: np.ndarray
    sources: np.ndarray
    vectors: np.ndarray


class WindowNetwork:
    """A context-window network trained with AdaGrad.

    ``state`` holds all weights followed by their AdaGrad accumulators. The three ``tables`` are views of it: tree
    node weights, symbol embeddings, and the dense weights, one per row. A training step updates only the node and
    embedding rows in use.

    The methods take a sequence of ``symbols`` with ``CONTEXT_RADIUS`` extra symbols at each end, and the ``targets``
    and ``paths`` of the positions in between. A negative target masks its position.
    """

    def __init__(
        self,
        n_symbols: int,
        n_classes: int,
        state: np.ndarray | None = None,
        n_forks: int = 0,
    ):
        input_dim = len(_CONTEXT_OFFSETS) * _EMBEDDING_DIM
        layer_shapes = [
            (_HIDDEN_DIM, input_dim + 1),
            (n_classes, _HIDDEN_DIM + 1),
            (_HIDDEN_DIM, _TREE_NODE_DIM),
        ]
        table_shapes = [
            (n_forks, _TREE_NODE_DIM),
            (n_symbols, _EMBEDDING_DIM),
            (sum(map(math.prod, layer_shapes)), 1),
        ]
        shapes = table_shapes + [shape[:1] for shape in table_shapes]
        self.state = (
            np.ones(sum(map(math.prod, shapes)), np.float32)
            if state is None
            else np.asarray(state, "f4")
        )
        views = _split_into_shapes(self.state, shapes)
        self._forks, self._embedding, self._dense = self.tables = list(
            map(ParameterTable, views[:3], views[3:])
        )
        # The last column of the first two layers is their bias.
        self._inner, self._outer, self._to_forks = _split_into_shapes(
            self._dense.weights.ravel(), layer_shapes
        )

    @classmethod
    def untrained(
        cls, n_symbols: int, priors: np.ndarray, n_forks: int = 0
    ) -> "WindowNetwork":
        """Initialise with small seeded random weights, so class and branch probabilities start near their priors."""
        network = cls(n_symbols, len(priors), n_forks=n_forks)
        rng = np.random.default_rng(0)
        for weights, _ in network.tables:
            weights[:] = 0.1 * rng.standard_normal(weights.shape, np.float32)
        network._outer[:, -1] = np.log(priors + 1e-9)
        return network

    def log_probabilities(
        self, symbols: np.ndarray, targets: np.ndarray, paths: TreePaths = _EMPTY_PATHS
    ) -> np.ndarray:
        """Return the joint log-probability of each unmasked target and its tree path."""
        _, hidden, logits = self._forward(symbols)
        log_probs = logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits, out=logits).sum(axis=0)
        )
        neg_margins = self._at_forks(hidden, paths)[-1] * (
            1 - 2 * paths.upper.astype(np.float32)
        )
        log_probs[paths.positions] -= (
            np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
        ).sum(axis=0)
        return log_probs[targets >= 0]

    def learn(
        self, symbols: np.ndarray, targets: np.ndarray, paths: TreePaths = _EMPTY_PATHS
    ) -> None:
        """Take one AdaGrad step on the cross-entropy loss, updating ``state`` in place."""
        sparse_grads, dense_grad = self._backward(symbols, targets, paths)
        self._dense.squares[:] += dense_grad * dense_grad
        self._dense.weights[:, 0] -= (
            _LEARNING_RATE * dense_grad / np.sqrt(self._dense.squares)
        )
        for (weights, squares), grad in zip(self.tables, sparse_grads):
            mean_squares = (
                np.einsum("ij,ij->i", grad.vectors, grad.vectors) / weights.shape[1]
            )
            np.add.at(
                squares,
                grad.rows,
                grad.scales * grad.scales * mean_squares.take(grad.sources),
            )
            _accumulate_gradient(
                weights,
                grad._replace(
                    scales=grad.scales
                    * -_LEARNING_RATE
                    / np.sqrt(squares.take(grad.rows))
                ),
            )

    def gradient(
        self, symbols: np.ndarray, targets: np.ndarray, paths: TreePaths = _EMPTY_PATHS
    ) -> np.ndarray:
        """Return the gradient of the summed cross-entropy, in the order of the weights in ``state``."""
        sparse_grads, dense_grad = self._backward(symbols, targets, paths)
        table_grads = [
            _accumulate_gradient(np.zeros_like(weights), grad)
            for (weights, _), grad in zip(self.tables, sparse_grads)
        ]
        return np.concatenate([*table_grads, dense_grad], axis=None)

    def _backward(
        self, symbols: np.ndarray, targets: np.ndarray, paths: TreePaths
    ) -> tuple[list[_SparseGradient], np.ndarray]:
        """Return sparse gradients for the tree nodes and embeddings in use, and the gradient of the dense weights."""
        inputs, hidden, logits = self._forward(symbols)
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= (targets >= 0) / grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= targets >= 0

        contexts, node_weights, log_odds = self._at_forks(hidden, paths)
        grad_log_odds = 0.5 + 0.5 * np.tanh(0.5 * log_odds) - paths.upper
        grad_contexts = np.zeros((len(targets), _TREE_NODE_DIM), np.float32)
        grad_contexts[paths.positions] = np.matmul(
            np.ascontiguousarray(grad_log_odds.T)[:, None], node_weights
        )[:, 0]
        non_padding = np.flatnonzero(paths.forks != 0)
        context_indices = np.tile(np.arange(len(contexts)), len(log_odds)).take(
            non_padding
        )
        node_grad = _SparseGradient(
            paths.forks.take(non_padding).astype(np.intp),
            grad_log_odds.take(non_padding),
            context_indices,
            contexts,
        )

        grad_hidden = self._outer[:, :-1].T @ grad_logits
        grad_hidden += self._to_forks @ grad_contexts.T
        grad_hidden *= hidden[:-1] > 0
        grad_embedded = np.zeros((_EMBEDDING_DIM, len(symbols)), np.float32)
        for offset, grad_input in zip(
            _CONTEXT_OFFSETS,
            (self._inner[:, :-1].T @ grad_hidden).reshape(
                len(_CONTEXT_OFFSETS), _EMBEDDING_DIM, -1
            ),
        ):
            grad_embedded[:, offset : offset + len(targets)] += grad_input
        # Frequent symbols repeat often in a sequence. Summing their gradients first bounds the update by the learning rate.
        unique_symbols, inverse = np.unique(symbols, return_inverse=True)
        grad_sums = _scatter_add_rows(
            np.zeros((len(unique_symbols), _EMBEDDING_DIM), np.float32),
            inverse,
            np.ascontiguousarray(grad_embedded.T),
        )
        embedding_grad = _SparseGradient(
            unique_symbols,
            np.ones(len(unique_symbols), np.float32),
            np.arange(len(unique_symbols)),
            grad_sums,
        )

        layer_grads = [
            grad_hidden @ inputs.T,
            grad_logits @ hidden.T,
            hidden[:-1] @ grad_contexts,
        ]
        return [node_grad, embedding_grad], np.concatenate(layer_grads, axis=None)

    def _forward(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs, hidden activations and logits, one column per position. Inputs exclude the centre symbol."""
        embedded = np.ascontiguousarray(self._embedding.weights.take(symbols, axis=0).T)
        n_positions = len(symbols) - 2 * CONTEXT_RADIUS
        ones = np.ones((1, n_positions), np.float32)
        inputs = np.concatenate(
            [
                *(
                    embedded[:, offset : offset + n_positions]
                    for offset in _CONTEXT_OFFSETS
                ),
                ones,
            ]
        )
        hidden = np.concatenate([self._inner @ inputs, ones])
        np.maximum(hidden, 0 * ones, out=hidden)
        logits = self._outer @ hidden
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _at_forks(
        self, hidden: np.ndarray, paths: TreePaths
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each path's projected context vector, its node weights, and the upper-branch log-odds per node."""
        contexts = (hidden[:-1].T @ self._to_forks).take(paths.positions, axis=0)
        node_weights = self._forks.weights.take(paths.forks.T, axis=0)
        return (
            contexts,
            node_weights,
            paths.odds + np.matmul(node_weights, contexts[:, :, None])[:, :, 0].T,
        )


def _split_into_shapes(
    values: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(values, ends[:-1]), shapes)
    ]


def _accumulate_gradient(table: np.ndarray, grad: _SparseGradient) -> np.ndarray:
    return _scatter_add_rows(
        table,
        grad.rows,
        np.einsum("ij,i->ij", grad.vectors.take(grad.sources, axis=0), grad.scales),
    )


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> np.ndarray:
    """Add ``updates[i]`` to ``table[row_indices[i]]`` in place."""
    # np.add.at is only fast on 1-D arrays. Viewing the data as complex64 processes two columns per call.
    for table_column, update_column in zip(
        table.view(np.complex64).T, updates.view(np.complex64).T
    ):
        np.add.at(table_column, row_indices, update_column)
    return table
