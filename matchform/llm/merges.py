"""Vectorized application of BPE merges to batches of short fragments."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from matchform.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
)

# Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4
# Longer fragments are merged individually with a heap, which is O(n log n) instead of O(n^2).
LONG_FRAGMENT = 48


def bytes_to_unicode() -> str:
    """Return each byte's character in vocabulary files. Unprintable bytes map to 256 and above."""
    unprintable = [*range(33), *range(127, 161), 173]
    code_points = {byte: 256 + i for i, byte in enumerate(unprintable)}
    return "".join(chr(code_points.get(byte, byte)) for byte in range(256))


@dataclass(frozen=True)
class Merges:
    """BPE merge rules: token id pairs in priority order, and the merged id of each pair."""

    pairs: pd.Index
    merged_ids: np.ndarray

    @classmethod
    def from_model(cls, model: dict) -> "Merges":
        """Load merge rules from the ``model`` section of a tokenizer's JSON file."""
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            pairs, np.array([vocab[left + right] for left, right in merges], np.int64)
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply the merges to each row of a ragged array of token ids and return the packed ids."""
        row_indices = offsets_to_row_indices(offsets)
        is_long = np.diff(offsets) > LONG_FRAGMENT
        is_short = ~is_long[row_indices]
        parts = [
            (row_indices[:0], symbols[:0]),
            *self._merge_together(row_indices[is_short], symbols[is_short]),
        ]
        if is_long.any():
            ranks = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            for row in np.flatnonzero(is_long):
                ids = self._merge_by_heap(
                    symbols[offsets[row] : offsets[row + 1]], ranks
                )
                parts.append((np.full(len(ids), row), ids))

        row_indices, ids = map(np.concatenate, zip(*parts))
        ids = ids[np.argsort(row_indices, kind="stable")].astype(ID_TYPE)
        return to_binary_array(
            ids, sizes_to_offsets(np.bincount(row_indices, minlength=len(is_long)))
        )

    def _ranks(
        self, row_indices: np.ndarray, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair at each position, or ``len(self.pairs)`` if none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        has_next = (next_positions > positions) & (
            row_indices[next_positions] == row_indices[positions]
        )
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_positions]
        )
        return np.where(has_next & (ranks >= 0), ranks, len(self.pairs))

    def _merge_together(
        self, row_indices: np.ndarray, symbols: np.ndarray
    ) -> list[tuple]:
        """Repeatedly apply each fragment's lowest-rank merge. Return (row indices, ids) chunks."""
        ranks = self._ranks(row_indices, symbols, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            starts = np.flatnonzero(
                np.append(True, row_indices[1:] != row_indices[:-1])
            )
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            mergeable = best >> 32 < len(self.pairs)
            is_active = np.repeat(mergeable, np.diff(starts, append=len(symbols)))
            finished.append((row_indices[~is_active], symbols[~is_active]))

            positions = best[mergeable] & 0xFFFFFFFF
            symbols[positions], ranks[positions] = self.merged_ids[ranks[positions]], -1
            is_active[positions + 1] = False
            remaining = np.flatnonzero(is_active)
            row_indices = row_indices[remaining]
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero((ranks < 0) | np.roll(ranks < 0, -1))
            ranks[changed] = self._ranks(row_indices, symbols, changed)
        return finished

    def _merge_by_heap(self, fragment: np.ndarray, ranks: dict[int, int]) -> list[int]:
        # -1 is a sentinel for both ends and for symbols removed by a merge; it matches no pair.
        symbols = [-1, *fragment.tolist(), -1]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def rank_at(pos: int) -> int | None:
            return ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = [
            (rank, i)
            for i in range(1, len(fragment))
            if (rank := rank_at(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self.merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed in (prev_pos[pos], pos):
                if (rank := rank_at(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return [symbol for symbol in symbols if symbol >= 0]
