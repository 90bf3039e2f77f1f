"""Hierarchical softmax (Morin and Bengio, AISTATS 2005) with one leaf per vocabulary token.

Tokens are identified by frequency rank. Each class is a range of ranks, which internal nodes bisect until
a single rank remains. The tree is derived from the histogram of token counts, so it is never stored.
"""

from functools import cached_property

import numpy as np

from viewtide.llm.window_network import TreePaths

NUM_CLASSES = 64
UNSEEN_COUNT = 0.5


class TokenTree:
    """Hierarchical softmax tree for a vocabulary in which ``tokens_per_count[i]`` tokens each occur ``counts[i]`` times.

    Counts are in descending order. One extra rank, ``unseen``, is reserved for out-of-vocabulary tokens.
    Half of the classes hold a single token, and the rest are rank ranges of equal probability mass.
    """

    def __init__(self, counts: np.ndarray, tokens_per_count: np.ndarray):
        self.unseen = int(tokens_per_count.sum())
        self._ranks = np.cumsum([0, *tokens_per_count, 1], dtype=np.float64)
        self._masses = np.cumsum([0, *(counts * tokens_per_count), UNSEEN_COUNT])
        singleton_bounds = np.minimum(np.arange(NUM_CLASSES // 2 + 1), self.unseen + 1)
        mass_bounds = np.linspace(
            self._mass_before(singleton_bounds[-1]),
            self._masses[-1],
            NUM_CLASSES // 2 + 1,
        )[1:]
        self._bounds = np.append(
            singleton_bounds, np.ceil(np.interp(mass_bounds, self._masses, self._ranks))
        ).astype(np.int32)
        self._depths = np.array(
            [max(size - 1, 0).bit_length() for size in np.diff(self._bounds).tolist()]
        )

    @property
    def class_priors(self) -> np.ndarray:
        return np.diff(self._mass_before(self._bounds)) / self._masses[-1]

    def paths(self, ranks: np.ndarray) -> tuple[np.ndarray, TreePaths]:
        """Return each rank's class and the path from that class to its leaf. Rank -1 has class -1 and an empty path.

        An internal node is identified by the first rank in its upper half.
        """
        classes = self._class_of_rank[ranks]
        positions = np.flatnonzero(self._depths[classes] * (ranks >= 0))
        leaf_classes = classes[positions]
        leaves = ranks[positions].astype(np.int32)
        class_starts = self._bounds[leaf_classes]
        class_ends = self._bounds[leaf_classes + 1]
        bits = np.arange(self._depths.max(), dtype=np.int32)[:, None]
        nodes = class_starts + (((leaves - class_starts) >> bits | 1) << bits)
        is_upper_half = leaves >= nodes
        nodes *= nodes < class_ends
        return classes, TreePaths(
            positions, nodes, is_upper_half, self._odds.take(nodes)
        )

    @cached_property
    def _class_of_rank(self) -> np.ndarray:
        return np.append(self._classes(np.arange(self.unseen + 1)), -1).astype(np.int8)

    @cached_property
    def _odds(self) -> np.ndarray:
        """Count-based prior log-odds of each internal node's upper branch. No path takes the upper branch at node 0."""
        log_odds = np.full(self.unseen + 1, -np.inf, np.float32)
        nodes = np.setdiff1d(np.arange(len(log_odds)), self._bounds)
        classes = self._classes(nodes)
        offsets = nodes - self._bounds[classes]
        half_width = offsets & -offsets
        ends = np.minimum(nodes + half_width, self._bounds[classes + 1])
        low, middle, high = self._mass_before(
            np.stack([nodes - half_width, nodes, ends])
        )
        log_odds[nodes] = np.log((high - middle) / (middle - low))
        return log_odds

    def _classes(self, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, ranks, "right") - 1

    def _mass_before(self, ranks: np.ndarray) -> np.ndarray:
        return np.interp(ranks, self._ranks, self._masses)
