"""Temperature scaling: fit the power (inverse temperature) that calibrates each model.

The log loss is convex and very smooth in the power. A single aggregation therefore evaluates its
gradient at fixed Chebyshev nodes for all models, and each model's optimal power is the root of the
interpolating polynomial. This avoids a separate pass over the data per model.
"""

import datetime
import math

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
)

from matchform.functions.matches import encode_result
from matchform.functions.probabilities import PROBABILITY_COLUMNS, probability_of
from matchform.sources.scratch import materialize

LOWEST_POWER, HIGHEST_POWER = 0.05, 5.0
# Probabilities are clipped to this minimum before they are raised to a power.
PROBABILITY_FLOOR = 0.0001
DEFAULT_TEST_START = datetime.date(2024, 7, 1)
_CHEBYSHEV_NODES = chebyshev.chebpts2(48)


def _power_at(points: np.ndarray) -> np.ndarray:
    """Map [-1, 1] onto the range of powers on a log scale."""
    return LOWEST_POWER * np.exp(
        (points + 1) / 2 * math.log(HIGHEST_POWER / LOWEST_POWER)
    )


def _best_powers(slope_lists: pa.Array) -> pa.Array:
    slopes = slope_lists.flatten().to_numpy().reshape(-1, len(_CHEBYSHEV_NODES)).T
    coefficients = chebyshev.chebfit(
        _CHEBYSHEV_NODES, slopes, len(_CHEBYSHEV_NODES) - 1
    )
    root = np.zeros(len(slope_lists))
    for bisection_step in range(1, 53):
        root -= (
            np.sign(chebyshev.chebval(root, coefficients, tensor=False))
            / 2**bisection_step
        )
    is_flat = ~slopes.any(axis=0)
    is_increasing = slopes[0] >= 0
    is_decreasing = slopes[-1] <= 0
    fallbacks = [1.0, LOWEST_POWER, HIGHEST_POWER]
    return pa.array(
        np.select([is_flat, is_increasing, is_decreasing], fallbacks, _power_at(root))
    )


def _loss(power: Column) -> Column:
    return log1p(exp(power * col("gap_1")) + exp(power * col("gap_2")))


def recalibrate(
    settled: DataFrame, test_start: datetime.date = DEFAULT_TEST_START
) -> DataFrame:
    """Fit each model's power on matches before ``test_start`` and evaluate it on the rest."""
    log_probs = [
        log(greatest(name, lit(PROBABILITY_FLOOR))) for name in PROBABILITY_COLUMNS
    ]
    target = encode_result("outcome")
    # The loss depends only on the log odds of the other two classes relative to the actual outcome.
    log_odds = [
        (
            probability_of((target + offset) % 3, log_probs)
            - probability_of(target, log_probs)
        ).alias(f"gap_{offset}")
        for offset in (1, 2)
    ]
    is_test = (col("match_day") >= test_start).alias("is_test")
    log_odds_df = materialize(settled.select("model_name", is_test, *log_odds))

    slopes = (
        log_odds_df.filter("NOT is_test")
        .withColumn("power", explode(lit(_power_at(_CHEBYSHEV_NODES))))
        .selectExpr("*", "exp(power * gap_1) AS odds_1", "exp(power * gap_2) AS odds_2")
        .groupBy("model_name", "power")
        .agg(
            count("*").alias("fit_rows"),
            expr(
                "avg((gap_1 * odds_1 + gap_2 * odds_2) / (1 + odds_1 + odds_2)) AS slope"
            ),
        )
    )
    curves = slopes.groupBy("model_name", "fit_rows").agg(
        expr("sort_array(collect_list(struct(power, slope))).slope AS slopes")
    )
    best_power = arrow_udf(_best_powers, "double")("slopes").alias("best_power")
    fitted = materialize(curves.select("model_name", "fit_rows", best_power))
    test_metrics = (
        log_odds_df.filter("is_test")
        .join(fitted, "model_name")
        .groupBy("model_name")
        .agg(
            count("*").alias("test_rows"),
            avg(_loss(lit(1.0))).alias("log_loss_before"),
            avg(_loss(col("best_power"))).alias("log_loss_after"),
        )
    )
    return fitted.join(test_metrics, "model_name", "left").selectExpr(
        "model_name",
        "fit_rows",
        "zeroifnull(test_rows) AS test_rows",
        "best_power",
        "log_loss_before",
        "log_loss_after",
    )
