"""Vectorized forest evaluation using leaf bitmasks instead of tree traversal.

Each leaf is described by a value range and a null flag per feature. For each feature and bin
between two thresholds, a bitmask marks the matching leaves. The bitwise AND of a row's masks
has one set bit per tree (based on Lucchese et al., "QuickScorer", SIGIR 2015).
"""

from collections.abc import Iterator
from functools import reduce
from math import factorial
from operator import iand
from typing import NamedTuple

import numpy as np

from matchform.boosting.arrays import bin_indices
from matchform.boosting.forest import Forest
from matchform.boosting.settings import NUM_CLASSES, MAX_DEPTH

WORD_BITS = 64
# Mask size scales with thresholds x trees, so forests are indexed in groups of this many rounds.
ROUNDS_PER_GROUP = 50
# Rows per chunk, sized so that their masks fit in the CPU cache.
CHUNK_ROWS = 256


class _Boxes(NamedTuple):
    """The tree, end node, and per-feature bounds and null flags of each decision path."""

    tree: np.ndarray
    node: np.ndarray
    low: np.ndarray
    high: np.ndarray
    takes_null: np.ndarray

    def pick(self, index: np.ndarray) -> "_Boxes":
        return _Boxes(*(field[index] for field in self))


def _compute_leaf_bounds(
    forest: Forest, num_features: int
) -> tuple[_Boxes, np.ndarray]:
    """Traverse all trees breadth-first and return leaf bounds and values, sorted by tree."""
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in forest.trees.flatten().flatten()
    ]
    feature, threshold, if_less, if_not_less, if_null, leaf = fields
    offsets = forest.trees.offsets.to_numpy()
    roots = offsets[:-1] - offsets[0]
    root_bounds = [
        np.full((len(roots), num_features), bound) for bound in (-np.inf, np.inf, True)
    ]
    paths = _Boxes(np.arange(len(roots)), roots, *root_bounds)
    leaf_paths = []
    for _ in range(MAX_DEPTH + 1):
        is_split = np.isnan(leaf[paths.node])
        leaf_paths.append(paths.pick(~is_split))
        paths = paths.pick(is_split)
        less = if_less[paths.node]
        not_less = if_not_less[paths.node]
        null = if_null[paths.node]
        split_value = threshold[paths.node]
        infinity = np.full(len(null), np.inf)
        branches = []
        for position, low, high, accepts_null in (
            (less, -infinity, split_value, null == less),
            (not_less, split_value, infinity, (null == not_less) & (null != less)),
            (null, infinity, -infinity, (null != not_less) & (null != less)),
        ):
            active = np.flatnonzero((low < high) | accepts_null)
            child = paths.pick(active)
            split_index = np.arange(len(active)), feature[child.node].astype(int)
            child.low[split_index] = np.maximum(child.low[split_index], low[active])
            child.high[split_index] = np.minimum(child.high[split_index], high[active])
            child.takes_null[split_index] &= accepts_null[active]
            branches.append(
                child._replace(node=roots[child.tree] + position[active].astype(int))
            )
        paths = _Boxes(*map(np.concatenate, zip(*branches)))
    if len(paths.node):
        raise ValueError(f"Every walk must reach a leaf within {MAX_DEPTH} splits")
    bounds = _Boxes(*map(np.concatenate, zip(*leaf_paths)))
    bounds = bounds.pick(np.argsort(bounds.tree, kind="stable"))
    return bounds, leaf[bounds.node]


class _TreeGroup:
    """Leaf bitmasks for consecutive rounds, with one bit per leaf and word-aligned trees."""

    def __init__(self, forest: Forest, num_features: int):
        bounds, leaf_values = _compute_leaf_bounds(forest, num_features)
        leaf_offset = np.arange(len(leaf_values)) - bounds.tree.searchsorted(
            bounds.tree
        )
        words_per_tree = leaf_offset.max() // WORD_BITS + 1
        num_words = len(forest.trees) * words_per_tree
        bit = bounds.tree * words_per_tree * WORD_BITS + leaf_offset

        self.rounds = forest.rounds
        self.word_class = np.arange(num_words) // words_per_tree % NUM_CLASSES
        # The extra column holds the zero returned for a word with no set bit.
        self.values = np.zeros((num_words, WORD_BITS + 1))
        self.values[divmod(bit, WORD_BITS)] = leaf_values
        self.edges, self.masks = [], []
        for low, high, accepts_null in zip(
            bounds.low.T, bounds.high.T, bounds.takes_null.T
        ):
            edges = np.setdiff1d(np.union1d(low, high), [-np.inf, np.inf])
            bin_starts = np.append(-np.inf, edges)[:, None]
            accepts = np.zeros((len(edges) + 2, num_words * WORD_BITS), bool)
            accepts[:, bit] = np.vstack(
                [accepts_null, (low <= bin_starts) & (bin_starts < high)]
            )
            self.edges.append(edges)
            self.masks.append(
                np.packbits(accepts, axis=1, bitorder="little").view("<u8")
            )

    def accepting(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per feature, a (rows, words) bitmask of the leaves matching each row's value."""
        for masks, edges, column in zip(self.masks, self.edges, features):
            yield masks.take(bin_indices(column, edges), axis=0)

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return the values of the leaves each row reaches, with shape (rows, rounds, classes)."""
        leaf_masks = reduce(iand, self.accepting(features))
        word_offsets = np.arange(0, self.values.size, WORD_BITS + 1)
        word_values = self.values.take(
            word_offsets + np.bitwise_count(leaf_masks - np.uint64(1))
        )
        return word_values.reshape(len(word_values), self.rounds, NUM_CLASSES, -1).sum(
            axis=3
        )

    def shapley_values(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Sum the per-leaf Shapley values over the leaves of each row's class.

        A leaf is reached if the p features for which it rejects null are present and the n features
        whose value it rejects are absent. The leaf value, weighted by p! n! / (p + n)!, is split
        among the former as a positive contribution and among the latter as a negative one.
        """
        value_masks = np.stack(list(self.accepting(features)), axis=2)
        null_masks = np.stack([masks[0] for masks in self.masks], axis=1)
        reachable = np.bitwise_and.reduce(value_masks | null_masks, axis=2)
        reachable[self.word_class != classes[:, None]] = 0
        bits = np.unpackbits(reachable.view(np.uint8), axis=1, bitorder="little").view(
            bool
        )
        row, word, bit = np.unravel_index(
            np.flatnonzero(bits), (*reachable.shape, WORD_BITS)
        )
        flag = (np.uint64(1) << bit.astype(np.uint64))[:, None]
        required = (null_masks[word] & flag) == 0
        excluded = (value_masks[row, word] & flag) == 0
        present = required.sum(axis=1)
        absent = excluded.sum(axis=1)
        factorials = np.array(
            [factorial(count) for count in range(MAX_DEPTH + 1)], float
        )
        weighted = (
            self.values[word, bit]
            * factorials[present]
            * factorials[absent]
            / factorials[present + absent]
        )
        positive = weighted / np.maximum(present, 1)
        negative = weighted / np.maximum(absent, 1)
        contributions = required.T * positive - excluded.T * negative
        return np.stack(
            [np.bincount(row, weights, len(classes)) for weights in contributions]
        )


class LeafIndex:
    """A forest indexed for scoring (``num_features``, rows) matrices, with NaN as null."""

    def __init__(self, forest: Forest, num_features: int):
        self.rounds = forest.rounds
        self._groves = [
            _TreeGroup(forest.between(start, start + ROUNDS_PER_GROUP), num_features)
            for start in range(0, forest.rounds, ROUNDS_PER_GROUP)
        ]

    @staticmethod
    def chunks(features: np.ndarray) -> list[slice]:
        """Return row slices that split ``features`` into cache-sized chunks."""
        return [
            slice(i, i + CHUNK_ROWS) for i in range(0, features.shape[1], CHUNK_ROWS)
        ]

    def margins_by_round(self, features: np.ndarray) -> np.ndarray:
        """Return the cumulative margins after each round, with shape (rounds, classes, rows)."""
        leaves = np.concatenate(
            [group.leaf_values(features) for group in self._groves], axis=1
        )
        return leaves.cumsum(axis=1).transpose(1, 2, 0)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the raw margins (summed leaf values), with shape (classes, rows)."""
        margins = np.zeros((NUM_CLASSES, features.shape[1]))
        if self.rounds:
            for chunk in self.chunks(features):
                margins[:, chunk] = self.margins_by_round(features[:, chunk])[-1]
        return margins

    def shapley_values(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return (features, rows) Shapley values of each row's class margin (all-null baseline)."""
        contributions = np.zeros(features.shape)
        for chunk in self.chunks(features):
            for group in self._groves:
                contributions[:, chunk] += group.shapley_values(
                    features[:, chunk], classes[chunk]
                )
        return contributions
