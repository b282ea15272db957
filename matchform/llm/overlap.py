"""Exact multiset overlap and connected components within a bounded-size tile of texts."""

import numpy as np

from matchform.llm.arrays import mix64, positions_in_rows
from matchform.llm.bag_minhash import ShingleBags

# Occurrences shared by more than this many texts are counted by matrix multiplication.
_SMALL_GROUP_SIZE = 16
_COLUMNS_PER_CHUNK = 2048


def expand_occurrences(bags: ShingleBags) -> tuple[np.ndarray, np.ndarray]:
    """Expand bags into sets: return a bag index and hash per (shingle, occurrence number)."""
    occurrence_numbers = positions_in_rows(bags.weights)
    hashes = np.repeat(bags.shingles, bags.weights) ^ mix64(occurrence_numbers)
    return np.repeat(bags.owners, bags.weights), hashes.view(np.int64)


def pairwise_overlaps(bags: ShingleBags) -> np.ndarray:
    """Return the multiset intersection size for every pair of different bags."""
    bag_indices, hashes = expand_occurrences(bags)
    num_bags = bag_indices[-1] + 1
    order = np.argsort(hashes)
    _, doc_freqs = np.unique(hashes[order], return_counts=True)
    bag_indices = bag_indices[order]
    items = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    is_frequent = doc_freqs > _SMALL_GROUP_SIZE

    overlaps = np.zeros((num_bags, num_bags), np.int32)
    remaining_in_group = doc_freqs[items] - 1 - positions_in_rows(doc_freqs)
    positions = np.flatnonzero(~is_frequent[items])
    offset = 0
    while len(positions := positions[remaining_in_group[positions] > offset]):
        offset += 1
        np.add.at(
            overlaps.ravel(),
            bag_indices[positions] * num_bags + bag_indices[positions + offset],
            np.int32(1),
        )
    overlaps = overlaps + overlaps.T

    rows = bag_indices[is_frequent[items]]
    columns = np.repeat(np.arange(is_frequent.sum()), doc_freqs[is_frequent])
    for start in range(0, is_frequent.sum(), _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros((num_bags, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def find_component_roots(bags: ShingleBags, threshold: float) -> np.ndarray:
    """Return the smallest bag index in each bag's connected component.

    Two bags are adjacent if their weighted Jaccard similarity is at least ``threshold``.
    """
    sizes = np.bincount(bags.owners, bags.weights)
    overlaps = pairwise_overlaps(bags)
    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        stack = [root] if roots[root] < 0 else []
        roots[stack] = root
        while stack:
            bag = stack.pop()
            is_similar = (
                overlaps[bag] / (sizes[bag] + sizes - overlaps[bag]) >= threshold
            )
            unvisited = np.flatnonzero(is_similar & (roots < 0))
            roots[unvisited] = root
            stack += unvisited.tolist()
    return roots
