"""Expressions over the three outcome probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, get, greatest, lit, log

# The probability columns, in the order of the class codes.
PROBABILITY_COLUMNS = ["prob_h", "prob_d", "prob_a"]
# Probabilities are clipped to this minimum so a confident wrong prediction has finite log loss.
MIN_PROBABILITY = 1e-15


def most_probable(
    scores: Sequence[Column | str] = tuple(PROBABILITY_COLUMNS),
) -> Column:
    """Return the class code with the highest score (argmax), breaking ties by lowest code."""
    return (array_position(array(*scores), greatest(*scores)) - 1).cast("int")


def probability_of(
    code: Column | str,
    probabilities: Sequence[Column | str] = tuple(PROBABILITY_COLUMNS),
) -> Column:
    """Return the predicted probability of class ``code``."""
    return get(array(*probabilities), code)


def negative_log_likelihood(probability: Column | str) -> Column:
    """Return a forecast's log loss, given the ``probability`` it assigned to the actual outcome."""
    return -log(greatest(probability, lit(MIN_PROBABILITY)))
