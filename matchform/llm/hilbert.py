"""Map documents to Hilbert curve keys so that similar documents sort close together."""

import numpy as np

from matchform.llm.arrays import mix64, offsets_to_row_indices

DIMENSIONS = 4
BITS = 15


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert key for each row of grid coordinates (Skilling, 2004).

    The grid has 2 ** ``bits`` cells per axis. A row's coordinates must total at most 63 bits.
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)

    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def project(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Apply a hash-based random projection to each document's L2-normalized log token counts."""
    doc_tokens, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | token_ids, return_counts=True
    )
    doc_indices = doc_tokens >> 32
    weights = 1 + np.log(counts)
    # Split each token's 64-bit hash into four coordinates, which are scaled to unit variance below.
    directions = (
        mix64(doc_tokens & 0xFFFFFFFF).astype("<u8").view("<i2").reshape(-1, DIMENSIONS)
    )
    num_docs = len(offsets) - 1
    sums = [
        np.bincount(doc_indices, weights * direction, num_docs)
        for direction in directions.T
    ]
    norms = np.sqrt(np.bincount(doc_indices, weights**2, num_docs)).clip(1)
    return np.column_stack(sums) * (3**0.5 / 2**15) / norms[:, None]


def curve_positions(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the Hilbert key of each document in a ragged array of token ids."""
    unit_coordinates = (1 + np.tanh(project(token_ids, offsets))) / 2
    return hilbert_keys(np.rint(unit_coordinates * (2**BITS - 1)), BITS)
