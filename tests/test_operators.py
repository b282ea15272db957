"""Tests comparing the generic operators with brute-force results."""

import random
from functools import cache

import numpy as np
import pytest

from matchform.operators import similarity
from matchform.operators.bootstrap import bootstrap_means
from matchform.operators.components import connected_components
from matchform.operators.numbering import number_rows
from tests.support import override_settings, make_df, to_sorted_tuples


def test_row_numbers_are_contiguous_across_partitions(spark):
    values = random.Random(0).sample(range(10**6), 500)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            make_df(spark, "value int", zip(values)), ["value"], "n", start=7
        )
    assert len(numbered_df.inputFiles()) > 1
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        zip(sorted(values), range(7, 507))
    )


def test_connected_components_handles_long_chains(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(n, 1000) for n in range(1001, 1100)]
    edges_df = make_df(
        spark, "a int, b int", [*chain, *star, (-1, -2), (-2, -1), (-5, -5)]
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-2, -1], list(range(201)), list(range(1000, 1100))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


@cache
def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between the strings is at most ``max_edits``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return (
        a == b
        or max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )


@pytest.mark.parametrize(
    "sparse_bucket", [2, 1000], ids=["searched again", "paired off"]
)
def test_similar_strings_finds_all_pairs_within_edit_distance(
    spark, monkeypatch, sparse_bucket
):
    monkeypatch.setattr(similarity, "SPARSE_BUCKET", sparse_bucket)
    rng = random.Random(2)

    def make_random_word(max_length: int) -> str:
        return "".join(rng.choices("ab𠮷é", k=rng.randrange(max_length + 1)))

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + make_random_word(1)
                + text[position + rng.randrange(2) :]
            )
        return text

    known_names = [
        make_random_word(9) + rng.choice(["", " Harbour and Gasworks Association"])
        for _ in range(120)
    ]
    queries = [add_typos(name) for name in known_names]
    expected = {
        (
            query,
            name,
            min(n for n in range(3) if is_within_edit_distance(query, name, n)),
        )
        for query in queries
        for name in known_names
        if is_within_edit_distance(query, name, 2)
    }
    input_dfs = (
        make_df(spark, "text string", zip([*texts, None]))
        for texts in (queries, known_names)
    )
    assert to_sorted_tuples(similarity.similar_strings(*input_dfs)) == to_sorted_tuples(
        expected
    )


def test_bootstrap_bounds_match_normal_approximation_and_are_deterministic(spark):
    losses = np.random.default_rng(3).exponential(size=4000)
    rows = [
        *[("many", 7 * n, loss) for n, loss in enumerate(losses)],
        ("one", -1, 0.25),
    ]
    losses_df = make_df(spark, "model string, id bigint, loss double", rows)
    (large_group, single_row_group), (repartitioned_group, _) = (
        sorted(
            bootstrap_means(
                losses_df.repartition(num_partitions), "model", ["loss"], "id"
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    std_error = losses.std() / np.sqrt(len(losses))
    assert (large_group.row_count, large_group.estimate) == (
        4000,
        pytest.approx(losses.mean()),
    )
    assert large_group.lower_bound == pytest.approx(
        losses.mean() - 1.96 * std_error, abs=std_error / 2
    )
    assert large_group.upper_bound == pytest.approx(
        losses.mean() + 1.96 * std_error, abs=std_error / 2
    )
    assert (repartitioned_group.lower_bound, repartitioned_group.upper_bound) == (
        large_group.lower_bound,
        large_group.upper_bound,
    )
    assert single_row_group[2:] == (1, 0.25, 0.25, 0.25)
