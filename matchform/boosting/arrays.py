"""Array helpers shared by the training and scoring tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from matchform.functions.probabilities import MIN_PROBABILITY


def input_struct(input_cols: Sequence[str]) -> Column:
    """Pack the model's input columns into a struct of doubles named ``inputs``."""
    return expr(
        f"struct({', '.join(f'double({name}) AS {name}' for name in input_cols)}) AS inputs"
    )


def input_matrix(inputs: pa.StructArray) -> np.ndarray:
    """Convert an :func:`input_struct` column to a features x rows matrix, with nulls as NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in inputs.flatten()]
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins of shape (..., classes, rows) to class probabilities."""
    weights = np.exp(margins - margins.max(axis=-2, keepdims=True))
    return weights / weights.sum(axis=-2, keepdims=True)


def log_losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the per-row log loss from margins of shape (..., classes, rows)."""
    true_class_probs = softmax(margins)[..., labels, np.arange(len(labels))]
    return -np.log(np.maximum(true_class_probs, MIN_PROBABILITY))


def bin_indices(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin: 0 for NaN, else 1 + the count of sorted ``edges`` at or below it."""
    return np.where(np.isnan(values), 0, edges.searchsorted(values, side="right") + 1)
