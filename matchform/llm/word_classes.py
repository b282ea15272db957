"""Distributed exchange clustering of words (Uszkoreit and Brants, 2008).

The items to cluster are called units and are numbered from 0. Unit 0 is the end-of-text marker and
the only member of class 0. Bigrams are counted in one pass over the corpus. The counts are
partitioned into blocks that each hold all neighbours of a subset of units, so a single task can
find the best classes for those units.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from matchform.llm.arrays import (
    Batches,
    mix64,
    sizes_to_offsets,
    to_binary_array,
    to_ragged_array,
)
from matchform.session import get_max_parallelism

# Approximate per-block limits on units and pairs, which determine the number of blocks.
UNITS_PER_BLOCK, PAIRS_PER_BLOCK = 4096, 1 << 19
MIN_BLOCKS = 32
# Number of pairs a task buffers before aggregating its counts.
PAIRS_PER_FLUSH = 1 << 20

COUNTS_SCHEMA = "block int, cells binary, counts binary"
_FOLLOWING, _PRECEDING = 0, 1


@dataclass(frozen=True)
class Grid:
    """Layout of the sparse count array, indexed by a unit's block and line, side and neighbour."""

    units: int
    blocks: int

    @classmethod
    def holding(cls, num_units: int, max_pairs: int) -> "Grid":
        """Create a grid sized for up to ``max_pairs`` distinct pairs."""
        required_blocks = max(
            -(-num_units // UNITS_PER_BLOCK), -(-max_pairs // PAIRS_PER_BLOCK)
        )
        return cls(num_units, max(min(required_blocks, num_units), MIN_BLOCKS))

    @property
    def lines(self) -> int:
        return -(-self.units // self.blocks)

    def cells(
        self, unit_ids: np.ndarray, side: int, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return flat cell indices for the ``neighbours`` on the given side of ``unit_ids``."""
        lines = unit_ids // self.blocks
        coordinates = unit_ids - lines * self.blocks, lines, side, neighbours
        return np.ravel_multi_index(
            coordinates, (self.blocks, self.lines, 2, self.units)
        )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array of non-negative integers as unsigned LEB128 varints."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 128
        remaining = np.flatnonzero(values > 127)
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
    data[byte_offsets[1:] - 1] &= 127
    return to_binary_array(data, byte_offsets[offsets])


def _decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = to_ragged_array(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    multibyte = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[multibyte] - 1
    while len(positions):
        values[multibyte] = values[multibyte] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        multibyte = multibyte[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(ends, byte_offsets)


def _serialize_blocks(
    cells: np.ndarray, counts: np.ndarray, grid: Grid
) -> pa.RecordBatch:
    """Serialize sorted cells as one row per block, delta-encoding the indices to save space."""
    blocks = cells // (grid.lines * 2 * grid.units)
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    deltas = np.diff(cells, prepend=0)
    deltas[starts] = cells[starts]
    encoded = [
        _encode_varints(values, np.append(starts, len(cells)))
        for values in (deltas, counts)
    ]
    return pa.record_batch(
        [blocks[starts].astype(np.int32), *encoded], ["block", "cells", "counts"]
    )


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = _decode_varints(batch["cells"])
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1])[:-1]
    return np.cumsum(deltas, out=deltas), _decode_varints(batch["counts"])[0]


def _iter_neighbour_blocks(
    batches: Batches, grid: Grid
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the unit, side, neighbour and count arrays of each block, sorted by unit."""
    for batch in batches:
        for row, block in enumerate(batch["block"].tolist()):
            cells, counts = _read(batch.slice(row, 1))
            unit_sides = cells // grid.units
            cells -= unit_sides * grid.units
            unit_ids = ((unit_sides >> 1) - block * grid.lines) * grid.blocks + block
            yield unit_ids, unit_sides & 1, cells, counts


def count_pairs(pairs: Iterable[tuple[np.ndarray, np.ndarray]], grid: Grid) -> Batches:
    """Yield partial bigram counts (``COUNTS_SCHEMA``) from arrays of units and their successors."""

    def flush(cells: list[np.ndarray]) -> pa.RecordBatch:
        return _serialize_blocks(
            *np.unique(np.concatenate(cells), return_counts=True), grid
        )

    pending = []
    for unit_ids, next_ids in pairs:
        pending.append(grid.cells(unit_ids, _FOLLOWING, next_ids))
        if sum(map(len, pending)) >= PAIRS_PER_FLUSH:
            yield flush(pending)
            pending = []
    if any(map(len, pending)):
        yield flush(pending)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts, returning the sorted distinct cells and their totals."""
    cells, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[starts], np.add.reduceat(counts[order], starts)


def build_neighbour_table(partial_counts: DataFrame, grid: Grid) -> DataFrame:
    """Aggregate the partial counts and index each bigram by both of its units."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            if sum(len(cells) for cells, _ in partials[1:]) >= PAIRS_PER_FLUSH:
                partials = [_merge_counts(partials)]
            partials.append(_read(batch))
        yield _serialize_blocks(*_merge_counts(partials), grid)

    def merge_and_add_reverse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = list(merge_batches(batches))
        yield from merged
        for unit_ids, _, neighbours, counts in _iter_neighbour_blocks(merged, grid):
            yield _serialize_blocks(
                *_merge_counts(
                    [(grid.cells(neighbours, _PRECEDING, unit_ids), counts)]
                ),
                grid
            )

    # Salt the first aggregation when the cluster's parallelism exceeds the number of blocks.
    num_salts = -(-get_max_parallelism(partial_counts.sparkSession) // grid.blocks)
    salted = partial_counts.withColumn("share", spark_partition_id() % num_salts)
    bidirectional = salted.groupBy("block", "share").applyInArrow(
        merge_and_add_reverse, COUNTS_SCHEMA
    )
    return bidirectional.groupBy("block").applyInArrow(merge_batches, COUNTS_SCHEMA)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def count_class_transitions(
    table: DataFrame, grid: Grid, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the matrix of class transition counts for the given class assignment."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(num_classes * num_classes)
        for unit_ids, sides, neighbours, counts in _iter_neighbour_blocks(
            batches, grid
        ):
            cells = (
                classes[unit_ids].astype(np.int64) * num_classes + classes[neighbours]
            )
            totals += np.bincount(
                cells, counts * (sides == _FOLLOWING), num_classes * num_classes
            )
        yield pa.record_batch({"totals": [totals]})

    partials = table.mapInArrow(count_partition, "totals array<double>").collect()
    return np.reshape(partials, (-1, num_classes, num_classes)).sum(axis=0)


def reassign_unit(
    transitions: np.ndarray,
    current_class: int,
    next_counts,
    prev_counts,
    self_count: float,
) -> int:
    """Move a unit from ``current_class`` to the maximum-likelihood class and return that class.

    ``next_counts`` and ``prev_counts`` count its successors and predecessors by class, excluding
    self-transitions, which are given by ``self_count``. ``transitions`` is updated in place.
    """

    def update_transitions(class_id: int, sign: int) -> None:
        transitions[class_id] += sign * next_counts
        transitions[:, class_id] += sign * prev_counts
        transitions[class_id, class_id] += sign * self_count

    update_transitions(current_class, -1)
    baseline = _n_log_n(transitions)
    class_totals = transitions.sum(axis=1) + prev_counts
    gains = (_n_log_n(transitions + next_counts) - baseline) + (
        _n_log_n(transitions.T + prev_counts) - baseline.T
    )
    diagonal_gains = (
        _n_log_n(transitions.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal()
    )
    np.fill_diagonal(gains, diagonal_gains)
    gains = gains.sum(axis=1) - 2 * (
        _n_log_n(class_totals + next_counts.sum() + self_count) - _n_log_n(class_totals)
    )
    best_class = 1 + int(gains[1:].argmax())
    update_transitions(best_class, 1)
    return best_class


def _exchange_sweep(
    table: DataFrame,
    grid: Grid,
    classes: np.ndarray,
    transitions: np.ndarray,
    movable: np.ndarray,
) -> np.ndarray:
    """Reassign movable units sequentially within each block, independently of other blocks."""
    num_classes = len(transitions)

    def reassign_partition(batches: Batches) -> Batches:
        for unit_ids, sides, neighbours, counts in _iter_neighbour_blocks(
            batches, grid
        ):
            local_classes = classes.copy()
            local_transitions = transitions.copy()
            starts = np.flatnonzero(np.diff(unit_ids, prepend=-1))
            units = unit_ids[starts]
            stops = np.append(starts[1:], len(unit_ids))
            non_self_counts = counts * (neighbours != unit_ids)
            self_counts = np.add.reduceat(counts - non_self_counts, starts) / 2
            for index in np.flatnonzero(movable[units]):
                unit = units[index]
                unit_slice = slice(starts[index], stops[index])
                cells = (
                    sides[unit_slice] * num_classes
                    + local_classes[neighbours[unit_slice]]
                )
                next_counts, prev_counts = np.bincount(
                    cells, non_self_counts[unit_slice], 2 * num_classes
                ).reshape(2, num_classes)
                current_class = local_classes[unit]
                local_classes[unit] = reassign_unit(
                    local_transitions,
                    current_class,
                    next_counts,
                    prev_counts,
                    self_counts[index],
                )
            units = units[local_classes[units] != classes[units]]
            yield pa.record_batch(
                {"unit": units, "class": local_classes[units].astype(np.int32)}
            )

    moves = table.mapInArrow(reassign_partition, "unit bigint, class int").toArrow()
    new_classes = classes.copy()
    new_classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
    return new_classes


def cluster_units(
    table: DataFrame, grid: Grid, class_count: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units into classes 1 to ``class_count``, returning assignments and transition counts.

    The end-of-text unit stays in class 0. Concurrent moves can conflict, so only half of the units
    may move in each sweep. A sweep that lowers the likelihood is discarded, and the fraction of
    movable units is halved for later sweeps.
    """
    num_units = grid.units
    # Every task receives the full class array, so use the smallest dtype that fits.
    class_dtype = np.min_scalar_type(class_count)
    classes = np.append(0, 1 + np.arange(num_units - 1) % class_count).astype(
        class_dtype
    )
    transitions = count_class_transitions(table, grid, classes, class_count + 1)
    num_subsets = 2
    for sweep in range(sweeps):
        movable = (
            mix64(np.arange(num_units) + sweep // num_subsets * num_units) % num_subsets
            == sweep % num_subsets
        )
        new_classes = _exchange_sweep(
            table, grid, classes, transitions, movable & (classes > 0)
        )
        new_transitions = count_class_transitions(
            table, grid, new_classes, class_count + 1
        )
        if log_likelihood(new_transitions) >= log_likelihood(transitions):
            classes = new_classes
            transitions = new_transitions
        else:
            num_subsets *= 2
    return classes, transitions
