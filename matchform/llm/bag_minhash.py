"""BagMinHash signatures of shingle multisets (Ertl, KDD 2018).

Each shingle has one Poisson process per weight level, and a bag uses the levels up to the shingle's
count. Each point is assigned to a random signature component, which keeps its earliest point. The
probability that two signatures match in a component equals the bags' weighted Jaccard similarity.

The levels form a hierarchy of ranges. A range's process is only bisected while its point is early
enough to affect the signature, so the cost per shingle grows very slowly with its count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from matchform.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    positions_in_rows,
    split_words,
)

# The text index and the shingle hash are packed into one 64-bit key.
_SHINGLE_BITS = 50
MAX_TEXTS = 1 << (64 - _SHINGLE_BITS)
# The low bits of a random draw select the component; the remaining bits set the waiting time.
_COMPONENT_BITS = 20


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts for each text in a batch, sorted by text index."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count each text's lowercased word shingles. Short or empty texts are padded to one shingle."""
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"Takes at most {MAX_TEXTS} texts at once")
    words, offsets = split_words(pc.utf8_lower(texts))
    words = words.dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, unique_words), np.uint64)[
        words.indices.to_numpy()
    ]
    padding = np.maximum(shingle_size - np.diff(offsets), 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    bag_ids = offsets_to_row_indices(offsets + sizes_to_offsets(padding))

    num_windows = len(hashes) - shingle_size + 1
    window_hashes = np.zeros(num_windows, np.uint64)
    for shift in range(shingle_size):
        window_hashes = mix64(window_hashes) ^ hashes[shift : shift + num_windows]
    keys = bag_ids[:num_windows].astype(np.uint64) << _SHINGLE_BITS | window_hashes >> (
        64 - _SHINGLE_BITS
    )
    keys, weights = np.unique(
        keys[bag_ids[:num_windows] == bag_ids[shingle_size - 1 :]], return_counts=True
    )
    return ShingleBags(
        (keys >> _SHINGLE_BITS).astype(np.int64), keys << (64 - _SHINGLE_BITS), weights
    )


def _waiting_times(draws: np.ndarray) -> np.ndarray:
    high_bits = (draws >> _COMPONENT_BITS).view(np.int64)
    return -np.log((high_bits + 0.5) * 2.0 ** (_COMPONENT_BITS - 64))


def _first_points(
    bags: ShingleBags, horizons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag id, seed and first arrival time of each level with a point within the horizon.

    The root ranges are (0, 1], (1, 2], (2, 4] and so on, each with a rate equal to its width. On a
    split, either half inherits the point with equal probability; the other draws a new waiting time.
    """
    root_counts = 1 + np.ceil(np.log2(bags.weights)).astype(np.int64)
    items = np.repeat(np.arange(len(root_counts)), root_counts)
    low = (1 << positions_in_rows(root_counts)) >> 1
    width = np.maximum(low, 1)

    def compute_range_seeds() -> np.ndarray:
        return mix64(bags.shingles[items] ^ mix64(2 * low + width))

    times = _waiting_times(compute_range_seeds()) / width
    levels = []
    while len(items):
        is_active = (times <= horizons[bags.owners[items]]) & (
            low < bags.weights[items]
        )
        items, low, width, times = (
            items[is_active],
            low[is_active],
            width[is_active],
            times[is_active],
        )
        seeds, needs_split = compute_range_seeds(), width > 1
        levels.append(
            (bags.owners[items[~needs_split]], seeds[~needs_split], times[~needs_split])
        )

        items, low, width, times = (
            np.repeat(values[needs_split], 2) for values in (items, low, width, times)
        )
        upper_half = np.arange(len(items)) % 2
        width //= 2
        low += upper_half * width
        needs_draw = upper_half == np.repeat(seeds[needs_split] & 1, 2)
        times += needs_draw * _waiting_times(compute_range_seeds()) / width
    return tuple(map(np.concatenate, zip(*levels)))


def _points(
    bags: ShingleBags, horizons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag id, identifying draw and time of every point within its bag's horizon."""
    bag_ids, seeds, times = _first_points(bags, horizons)
    points = [(bag_ids, mix64(seeds), times)]
    num_drawn = 1
    while len(bag_ids):
        batch_size = 1 + num_drawn // 3
        draws = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        next_times = times + np.cumsum(_waiting_times(draws), axis=0)
        within_horizon = next_times <= horizons[bag_ids]
        accepted = np.flatnonzero(within_horizon)
        points.append(
            (
                np.tile(bag_ids, batch_size)[accepted],
                draws.take(accepted),
                next_times.take(accepted),
            )
        )
        active = np.flatnonzero(within_horizon[-1])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = next_times[-1, active]
        num_drawn += batch_size
    return tuple(map(np.concatenate, zip(*points)))


def compute_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Compute one signature row of ``signature_size`` components per bag.

    Points are sampled up to a time horizon that fills every component with high probability. If any
    component is still empty, the horizon is doubled, so the result matches the unbounded processes.
    """
    horizons = (
        signature_size
        * (np.log(signature_size) + 3)
        / np.bincount(bags.owners, bags.weights)
    )
    signatures = np.zeros(len(horizons) * signature_size, np.uint64)
    while len(bags.owners):
        bag_ids, draws, times = _points(bags, horizons)
        low_bits = (draws & (2**_COMPONENT_BITS - 1)).view(np.int64)
        slots = bag_ids * signature_size + (
            low_bits * signature_size >> _COMPONENT_BITS
        )
        min_times = np.full(len(signatures), np.inf)
        np.minimum.at(min_times, slots, times)
        min_indices = np.flatnonzero(times == min_times[slots])
        signatures[slots[min_indices]] = draws[min_indices]
        is_incomplete = (
            np.isinf(min_times).reshape(-1, signature_size).any(axis=1)[bags.owners]
        )
        bags, horizons = (
            ShingleBags(*(column[is_incomplete] for column in bags)),
            2 * horizons,
        )
    return signatures.reshape(-1, signature_size)
