"""Fitted tree ensemble with one tree per boosting round and class."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchform.boosting.settings import NUM_CLASSES

# Models are collected to the driver and sent to every task, so their size is checked on load.
MAX_TREES = 30_000
# Traversal starts at index 0 and ends at a node with a non-null `leaf`. Split nodes compare input
# `feature` with `threshold` to select the index of the next node.
NODE_TYPE = pa.struct(
    [
        ("feature", pa.int32()),
        ("threshold", pa.float64()),
        ("if_less", pa.int32()),
        ("if_not_less", pa.int32()),
        ("if_null", pa.int32()),
        ("leaf", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as one node list per tree, ordered by round, then class."""

    trees: pa.ListArray

    @classmethod
    def from_nodes(cls, trees: Sequence[Sequence[dict]]) -> Self:
        """Build a forest from lists of dictionaries matching ``NODE_TYPE``."""
        return cls(pa.array(trees, pa.list_(NODE_TYPE)))

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Self:
        """Build a forest from rows of ``round_no``, ``class_code`` and ``nodes``, in any order."""
        table = table.sort_by([("round_no", "ascending"), ("class_code", "ascending")])
        actual = table["round_no"].to_numpy(), table["class_code"].to_numpy()
        expected = divmod(np.arange(len(table)), NUM_CLASSES)
        if len(table) % NUM_CLASSES or not np.array_equal(actual, expected):
            raise ValueError("A model needs one tree per class in every round from 0")
        return cls(table["nodes"].combine_chunks().cast(pa.list_(NODE_TYPE)))

    @classmethod
    def load(cls, trees: DataFrame) -> Self:
        """Collect ``trees`` to the driver, raising ``ValueError`` if it exceeds ``MAX_TREES``."""
        table = (
            trees.select("round_no", "class_code", "nodes")
            .limit(MAX_TREES + 1)
            .toArrow()
        )
        if len(table) > MAX_TREES:
            raise ValueError(f"A model may have at most {MAX_TREES} trees")
        return cls.from_arrow(table)

    @property
    def rounds(self) -> int:
        return len(self.trees) // NUM_CLASSES

    def between(self, start_round: int, end_round: int) -> Self:
        """Return the rounds from ``start_round`` (inclusive) to ``end_round`` (exclusive)."""
        return type(self)(
            self.trees[start_round * NUM_CLASSES : end_round * NUM_CLASSES]
        )

    def followed_by(self, other: Self) -> Self:
        """Return a new forest with the rounds of ``other`` appended."""
        return type(self)(pa.concat_arrays([self.trees, other.trees]))

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table with one row per tree, using the ``model_trees`` schema."""
        tree_id = np.arange(len(self.trees), dtype=np.int64)
        round_no, class_code = divmod(tree_id.astype(np.int32), NUM_CLASSES)
        return pa.table(
            [tree_id, round_no, class_code, self.trees],
            names=["tree_id", "round_no", "class_code", "nodes"],
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the output of :meth:`to_arrow` as a Spark DataFrame."""
        return spark.createDataFrame(self.to_arrow())
