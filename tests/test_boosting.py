import math
import random
import threading
import tracemalloc
from dataclasses import replace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from matchform.boosting import scoring
from matchform.boosting.forest import Forest
from matchform.boosting.leaves import LeafIndex
from matchform.boosting.settings import BoostingSettings
from tests.made_up import make_random_forest

INPUTS = ["a", "b", "c", "d"]
FAST_SETTINGS = BoostingSettings(max_rounds=4, max_depth=3, learning_rate=0.3)


def traverse_tree(nodes: list[dict], row) -> float:
    node = nodes[0]
    while node["leaf"] is None:
        value = row[node["feature"]]
        branch = "if_less" if value < node["threshold"] else "if_not_less"
        node = nodes[node["if_null" if math.isnan(value) else branch]]
    return node["leaf"]


def reference_margins(trees: list, row) -> list[float]:
    return [
        sum(traverse_tree(nodes, row) for nodes in trees[class_index::3])
        for class_index in range(3)
    ]


def random_values(num_rows: int) -> np.ndarray:
    choices = [np.nan, -3, 0, 0.25, 0.5, 1, 1.25, 1.5, 2, 8]
    return np.random.default_rng(0).choice(choices, size=(len(INPUTS), num_rows))


def make_examples(num_rows: int) -> pa.Table:
    """Generate rows whose label depends on the first feature and on whether the second is null."""
    values = random_values(num_rows)
    rng = np.random.default_rng(1)
    clean_labels = np.where(np.isnan(values[1]), 1, np.where(values[0] > 1, 0, 2))
    target = np.where(
        rng.random(num_rows) < 0.7, clean_labels, rng.integers(3, size=num_rows)
    )
    columns = {
        name: pa.array(column, from_pandas=True) for name, column in zip(INPUTS, values)
    }
    ids = np.arange(num_rows)
    return pa.table({"id": ids, **columns, "target": target, "held_out": ids % 4 == 0})


@pytest.mark.parametrize(("rounds", "depth"), [(60, 3), (2, 8)], ids=["long", "deep"])
def test_leaf_index_margins_match_tree_traversal(rounds, depth):
    forest = make_random_forest(random.Random(0), rounds, len(INPUTS), depth)
    values = random_values(300)
    trees = forest.trees.to_pylist()
    expected = [reference_margins(trees, row) for row in values.T]
    assert np.allclose(
        LeafIndex(forest, len(INPUTS)).margins(values).T, expected, atol=1e-12
    )


def test_contributions_match_brute_force_shapley_values(spark):
    forest = make_random_forest(random.Random(1), 4, len(INPUTS), depth=6)
    table = make_examples(25)
    explanations = sorted(
        scoring.explain(spark.createDataFrame(table), forest, INPUTS).collect()
    )
    trees = forest.trees.to_pylist()
    feature_orders = list(permutations(range(len(INPUTS))))
    for row, values in zip(explanations, random_values(25).T, strict=True):
        assert row.predicted == np.argmax(reference_margins(trees, values))
        contribution_sums = np.zeros(len(INPUTS))
        for order in feature_orders:
            masked_values = np.full(len(INPUTS), np.nan)
            margin = reference_margins(trees, masked_values)[row.predicted]
            assert row.base_margin == pytest.approx(margin)
            for feature_index in order:
                masked_values[feature_index] = values[feature_index]
                margin, previous_margin = (
                    reference_margins(trees, masked_values)[row.predicted],
                    margin,
                )
                contribution_sums[feature_index] += margin - previous_margin
        assert row.contributions == pytest.approx(
            contribution_sums / len(feature_orders), abs=1e-12
        )


def leaf_value(gradient, hessian, row_mask, settings) -> float:
    thresholded_gradient = np.sign(gradient[row_mask].sum()) * max(
        abs(gradient[row_mask].sum()) - settings.l1, 0
    )
    return -thresholded_gradient / (hessian[row_mask].sum() + settings.l2)


def find_best_split(values, gradient, hessian, row_mask, settings) -> np.ndarray | None:
    """Return the left-child mask (over all rows) of the node's best split, or None if no gain."""

    def node_score(mask):
        weight = hessian[mask].sum()
        loss_reduction = leaf_value(gradient, hessian, mask, settings) ** 2 * (
            weight + settings.l2
        )
        return loss_reduction if weight >= settings.min_child_weight else -np.inf

    candidate_masks = [
        (column < threshold) | (np.isnan(column) & null_left)
        for column in values
        for threshold in (*np.unique(column[~np.isnan(column)])[1:], np.inf)
        for null_left in (False, True)
    ]
    left_mask = max(
        candidate_masks,
        key=lambda mask: node_score(row_mask & mask) + node_score(row_mask & ~mask),
    )
    return (
        left_mask
        if node_score(row_mask & left_mask) + node_score(row_mask & ~left_mask)
        > node_score(row_mask) + 1e-6
        else None
    )


def compute_greedy_leaf_values(
    values, gradient, hessian, row_mask, depth, settings
) -> np.ndarray:
    """Return each row's leaf value in an exact greedy tree, or 0 outside ``row_mask``."""
    left_mask = (
        find_best_split(values, gradient, hessian, row_mask, settings)
        if depth
        else None
    )
    if left_mask is None:
        return (
            row_mask
            * settings.learning_rate
            * leaf_value(gradient, hessian, row_mask, settings)
        )
    return sum(
        compute_greedy_leaf_values(
            values, gradient, hessian, child_mask, depth - 1, settings
        )
        for child_mask in (row_mask & left_mask, row_mask & ~left_mask)
    )


@pytest.mark.parametrize(
    "setting", [{"max_depth": 0}, {"row_share": 2}, {"bins": 300}, {"l2": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        BoostingSettings(**setting)


def test_rejects_model_with_missing_tree():
    trees = make_random_forest(random.Random(0), 3, len(INPUTS)).to_arrow()
    with pytest.raises(ValueError, match="one tree per class"):
        Forest.from_arrow(trees.slice(3))
