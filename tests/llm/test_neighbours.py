import math

import numpy as np
import pytest

from matchform.llm import neighbours, queries
from matchform.llm.neighbours import NeighbourIndex
from tests.llm.support import read_table_rows
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], dimensions: int) -> list[tuple]:
    valid_rows = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id is not None and vector and len(vector) == dimensions
        if None not in vector and any(vector) and all(map(math.isfinite, vector))
    }
    result = []
    for query in (row for row in valid_rows if row[0] % 100 == 0):
        ranked = sorted(
            (math.dist(query[1], vector), n) for n, vector in valid_rows - {query}
        )[:10]
        result += [
            (query[0], rank, n, distance)
            for rank, (distance, n) in enumerate(ranked, 1)
        ]
    return result


def recall(result, expected: list[tuple]) -> float:
    pairs = {(row.query_id, row.vec_id) for row in result.collect()}
    assert len(pairs) == len(expected)
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = brute_force_neighbours(
        read_table_rows(data_dir, "embeddings", "vec_id", "embedding"), 64
    )
    assert recall(queries.nearest_embeddings(spark, data_dir), expected) >= 0.98


def test_matches_brute_force_on_edge_cases_ties_and_duplicates(spark, odd_corpus):
    expected = brute_force_neighbours(
        read_table_rows(odd_corpus, "embeddings", "vec_id", "embedding"), 6
    )
    result = queries.nearest_embeddings(spark, odd_corpus).drop("sample_recall")
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result.dtypes == list(expected_dtypes.items())
    assert_same_rows(result, expected)


def test_narrow_beam_achieves_high_recall_across_blocks_and_query_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_NODES", 1000)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 6)
    rng = np.random.default_rng(0)
    # Well-separated clusters, skewed so that one contains a third of the rows.
    centres = 20 * rng.normal(size=(20, 8))[rng.integers(-9, 20, 4000).clip(0)]
    rows = list(enumerate((centres + rng.normal(size=centres.shape)).tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    index = NeighbourIndex.build(vectors_df, degree=12)
    result = index.search(vectors_df.filter("vec_id % 100 = 0"), beam=12, min_recall=0)
    assert recall(result, brute_force_neighbours(rows, 8)) >= 0.95


def test_widens_beam_until_target_recall_is_reached(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(1000, 32)).tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    index = NeighbourIndex.build(vectors_df, 6, iterations=2)
    query_df = vectors_df.filter("vec_id % 100 = 0")
    narrow_df, widened_df = (
        index.search(query_df, beam=16, min_recall=target) for target in (0, 0.9)
    )
    sample_recalls = [df.first().sample_recall for df in (narrow_df, widened_df)]
    assert (
        sample_recalls[0]
        < 0.9
        <= sample_recalls[1]
        == pytest.approx(recall(widened_df, brute_force_neighbours(rows, 32)))
    )


def test_falls_back_to_exact_search_when_max_beam_misses_target_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_BEAM", 11)
    monkeypatch.setattr(neighbours, "MAX_BLOCK_NODES", 500)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 3)
    # Use hypercube vertices so that many rows tie at the top-k cutoff.
    rows = list(
        enumerate(np.random.default_rng(0).choice([-1.0, 1.0], (1000, 24)).tolist())
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    index = NeighbourIndex.build(vectors_df, 3, iterations=1)
    result = index.search(vectors_df.filter("vec_id % 100 = 0"), beam=11)
    assert_same_rows(result, [(*row, 1.0) for row in brute_force_neighbours(rows, 24)])


def test_returns_all_neighbours_when_fewer_than_k_exist(spark):
    index = NeighbourIndex.build(
        make_df(spark, VECTORS_SCHEMA, [(1, [3.0, 0.0]), (2, [3.0, -0.0])])
    )
    result = index.search(
        make_df(spark, VECTORS_SCHEMA, [(1, [3.0, 0.0]), (9, [0.0, 4.0])])
    )
    assert_same_rows(
        result.drop("sample_recall"), [(1, 1, 2, 0.0), (9, 1, 1, 5.0), (9, 2, 2, 5.0)]
    )
