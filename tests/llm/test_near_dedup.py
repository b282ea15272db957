from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import near_dedup, queries
from matchform.llm.arrays import mix64
from matchform.llm.bag_minhash import ShingleBags, shingle_bags, compute_signatures
from matchform.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from matchform.llm.overlap import pairwise_overlaps
from tests.llm.made_up import replace_random_words, random_text
from tests.llm.support import DOCS_SCHEMA, read_table_rows
from tests.support import make_df, to_sorted_tuples


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    bags = [count_shingles(text) for _, text in docs]
    sizes = [bag.total() for bag in bags]
    clusters = [{i} for i in range(len(docs))]
    for a, b in combinations(np.argsort(sizes), 2):
        overlap = (bags[a] & bags[b]).total() if sizes[a] > 0.7 * sizes[b] else 0
        if overlap / (sizes[a] + sizes[b] - overlap) >= 0.8:
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    representatives = [
        min(cluster, key=lambda i: (docs[i][0] is None, docs[i][0], i))
        for cluster in clusters
    ]
    return [
        (docs[i][0], docs[rep][0], len(clusters[i]), i == rep)
        for i, rep in enumerate(representatives)
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([3], [7]),
        ([5, 1, 1], [1, 1, 6]),
        ([1000, 1], [700, 90]),
        ([1] * 50, [2, 1] * 25),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard_similarity(one, other):
    trials, signature_size = 200, 128
    shingles = (
        mix64(np.arange(trials * len(one))).reshape(trials, 1, -1).repeat(2, axis=1)
    )
    doc_indices = np.arange(2 * trials).repeat(len(one))
    signatures = compute_signatures(
        ShingleBags(doc_indices, shingles.ravel(), np.tile(one + other, trials)),
        signature_size,
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert agreement.mean() == pytest.approx(jaccard, abs=0.012)
    assert agreement.var() == pytest.approx(
        jaccard * (1 - jaccard) / signature_size, rel=0.35
    )


def test_signatures_do_not_depend_on_batching():
    texts = [random_text(n, 7 * n) for n in range(40)] + ["la " * 300]
    unbatched_signatures = [
        compute_signatures(shingle_bags(pa.array([text]), 5), 64)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(shingle_bags(pa.array(texts), 5), 64), unbatched_signatures
    )


def test_overlaps_are_exact():
    texts = [
        replace_random_words(random_text(n % 2, 60), n, 2) + " la" * (n % 9)
        for n in range(50)
    ]
    texts += ["", "A b", "a B"]
    expected = np.array(
        [
            [(count_shingles(a) & count_shingles(b)).total() for b in texts]
            for a in texts
        ]
    )
    off_diagonal = ~np.eye(len(texts), dtype=bool)
    assert (pairwise_overlaps(shingle_bags(pa.array(texts), 5)) == expected)[
        off_diagonal
    ].all()


def test_query_matches_brute_force(spark, corpus):
    expected = brute_force_clusters(
        read_table_rows(corpus, "documents", "doc_id", "text")
    )
    assert max(size for _, _, size, _ in expected) > 1
    assert to_sorted_tuples(queries.near_duplicates(spark, corpus)) == to_sorted_tuples(
        expected
    )


def test_similarity_uses_shingle_counts_and_inclusive_threshold(spark):
    words = random_text(1, 104).split()
    texts = [" ".join(words[:size]) for size in (104, 84)] + [" ".join(words[21:])]
    texts += ["ho " * 50, "ho " * 500]
    result = near_duplicate_classes(
        make_df(spark, DOCS_SCHEMA, enumerate(texts))
    ).select("class_id")
    assert to_sorted_tuples(result) == [(0,), (0,), (2,), (3,), (4,)]


def test_clusters_match_brute_force_when_candidate_groups_span_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_LOAD", 9000)
    original = random_text(1, 150)
    shared_prefix = random_text(2, 100)
    texts = [replace_random_words(original, n, 1 + n % 5) for n in range(90)]
    texts += [f"{shared_prefix} {random_text(100 + n, 9 + n // 2)}" for n in range(70)]
    for step in range(30):
        texts.append(replace_random_words(texts[-1], step, 2))
    docs = list(enumerate(texts + texts[:1] * 40))
    result = near_duplicate_classes(make_df(spark, DOCS_SCHEMA, docs))
    assert to_sorted_tuples(result) == to_sorted_tuples(brute_force_clusters(docs))


def test_keeps_one_complete_row_per_cluster(spark, odd_corpus):
    docs = queries.read_corpus(spark, odd_corpus)
    deduplicated_rows = to_sorted_tuples(drop_near_duplicates(docs))
    clusters = brute_force_clusters(
        read_table_rows(odd_corpus, "documents", "doc_id", "text")
    )
    assert set(deduplicated_rows) < set(to_sorted_tuples(docs))
    assert to_sorted_tuples(row[:1] for row in deduplicated_rows) == to_sorted_tuples(
        row[:1] for row in clusters if row[3]
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
