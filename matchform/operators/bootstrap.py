"""Single-pass bootstrap confidence intervals for group means, without shuffling input rows.

Each row gets a Poisson(1) weight in each resample (Hanley and MacGibbon 2006), so a task can
resample its own partition and emit only partial sums.
"""

from collections.abc import Iterator, Sequence
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile, posexplode, xxhash64

# Values are summed in fixed point at this scale, so results don't depend on summation order.
FIXED_POINT_SCALE = 2**30
_CHUNK_ROWS = 256
# Inverse-CDF lookup table that maps 2^16 uniform draws to Poisson(1) counts.
_POISSON_CDF = np.cumsum([exp(-1) / factorial(count) for count in range(12)])
_COUNTS = _POISSON_CDF.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _poisson_weights(row_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a resamples x rows weight matrix derived deterministically from the row hashes."""
    return _COUNTS.take((salts[:, None] * row_hashes >> np.uint64(48)).view(np.int64))


def bootstrap_means(
    df: DataFrame,
    group_column: str,
    value_columns: Sequence[str],
    id_column: str,
    resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the row count, exact mean and confidence interval per group and ``metric``.

    Each of ``value_columns`` is one metric and must be non-null. Resampling is determined by
    ``id_column`` and ``seed``, so the bounds are reproducible.
    """
    salts = (
        np.random.default_rng(seed).integers(2**64, size=resamples, dtype=np.uint64) | 1
    )

    def sum_group(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.column_stack([batch[name].to_numpy() for name in value_columns])
        fixed_point = np.column_stack(
            [np.ones(len(batch)), np.rint(values * FIXED_POINT_SCALE)]
        )
        hashes = batch["row_hash"].to_numpy().view(np.uint64)
        sums = 0
        for start in range(0, len(batch), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            sums += (
                _poisson_weights(hashes[chunk], salts) @ fixed_point[chunk]
            ).astype(np.int64)
        unweighted_sums = values.sum(axis=0)
        return pa.record_batch(
            {
                group_column: pa.repeat(batch[group_column][0], len(value_columns)),
                "metric": list(value_columns),
                "n": [len(batch)] * len(value_columns),
                "plain": unweighted_sums,
                "draws": [sums[:, 0].copy()] * len(value_columns),
                "sums": list(sums[:, 1:].T.copy()),
            }
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (
                batch[group_column]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            for code in np.unique(codes):
                yield sum_group(batch.filter(codes == code))

    partial_sums = df.select(
        group_column,
        xxhash64(id_column).alias("row_hash"),
        *[col(v).cast("double") for v in value_columns],
    ).mapInArrow(
        sum_partition,
        f"{group_column} {dict(df.dtypes)[group_column]}, metric string, n bigint, plain double,"
        " draws array<bigint>, sums array<bigint>",
    )
    means = (
        partial_sums.select("*", posexplode("sums").alias("resample", "total"))
        .groupBy(group_column, "metric", "resample")
        .agg(
            F.sum("n").alias("n"),
            F.sum("plain").alias("plain"),
            expr(
                f"try_divide(double(sum(CAST(total AS DECIMAL(28)))) / {FIXED_POINT_SCALE},"
                " sum(draws[resample])) AS mean"
            ),
        )
    )
    return means.groupBy(group_column, "metric").agg(
        F.max("n").alias("row_count"),
        (F.max("plain") / F.max("n")).alias("estimate"),
        percentile("mean", (1 - confidence) / 2).alias("lower_bound"),
        percentile("mean", (1 + confidence) / 2).alias("upper_bound"),
    )
