"""Feature profiling: quantiles, correlations and drift."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    zeroifnull,
)

from matchform.boosting.arrays import input_matrix, input_struct

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# Drift bins are 0.25 wide. Out-of-range values are clipped to the outermost bins.
DRIFT_BINS_PER_UNIT, OUTERMOST_DRIFT_BIN = 4, 20


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = ", ".join(f"double({name})" for name in columns)
    return df.selectExpr(f"posexplode(array({values})) AS (feature_no, value)")


def _create_label_df(
    spark: SparkSession, index_col: str, **labels: Sequence[str]
) -> DataFrame:
    """Build indexed row labels so that a report also includes rows with no data."""
    table = pa.table(labels)
    return spark.createDataFrame(
        table.add_column(0, index_col, pa.array(range(len(table)), "int32"))
    )


def quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int = 64
) -> DataFrame:
    """Return approximate edges of ``num_bins`` quantile bins per column, skipping all-null ones."""
    percentiles = lit(np.arange(1, num_bins) / num_bins)
    values = _unpivot(df, columns).filter("value IS NOT NULL")
    summaries = values.groupBy("feature_no").agg(
        percentile_approx("value", percentiles, QUANTILE_ACCURACY).alias("edges"),
        count("*").alias("value_count"),
    )
    return summaries.select("*", posexplode("edges").alias("at", "edge")).select(
        get(lit(list(columns)), "feature_no").alias("feature"),
        (col("at") + 1).alias("edge_no"),
        "edge",
        "value_count",
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sums, minima and maxima per batch and column pair, over pairwise-complete rows."""
    for batch in batches:
        values = input_matrix(batch["inputs"])
        valid_mask = ~np.isnan(values)
        filled = np.where(valid_mask, values, 0.0)
        present = valid_mask.astype(float)
        a, b = np.triu_indices(len(values), 1)
        moments = {
            "pair_no": np.arange(len(a), dtype=np.int32),
            "n": (present @ present.T)[a, b],
            "ab": (filled @ filled.T)[a, b],
        }
        # Entry (i, j) of each matrix aggregates column j over the rows where column i is not null.
        subsets = [values[:, row_mask] for row_mask in valid_mask]
        for name, matrix in {
            "sum": present @ filled.T,
            "square": present @ (filled**2).T,
            "low": np.stack(
                [np.fmin.reduce(subset, axis=1, initial=np.inf) for subset in subsets]
            ),
            "high": np.stack(
                [np.fmax.reduce(subset, axis=1, initial=-np.inf) for subset in subsets]
            ),
        }.items():
            moments |= {f"{name}_a": matrix[b, a], f"{name}_b": matrix[a, b]}
        yield pa.record_batch(moments)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Uses a few matrix products per batch instead of several hundred aggregate expressions.
    """
    stat_cols = [
        f"{name}_{side}" for name in ("sum", "square", "low", "high") for side in "ab"
    ]
    schema = "pair_no int, " + ", ".join(
        f"{name} double" for name in ("n", "ab", *stat_cols)
    )
    moments = df.select(input_struct(columns)).mapInArrow(_pair_moments, schema)
    pair_stats = moments.groupBy("pair_no").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        expr("""IF(min(low_a) < max(high_a) AND min(low_b) < max(high_b),
                  try_divide(sum(n) * sum(ab) - sum(sum_a) * sum(sum_b),
                             sqrt(sum(n) * sum(square_a) - pow(sum(sum_a), 2))
                             * sqrt(sum(n) * sum(square_b) - pow(sum(sum_b), 2))),
                  NULL) AS correlation"""),
    )
    names_a, names_b = zip(*combinations(columns, 2))
    pairs = _create_label_df(
        df.sparkSession, "pair_no", feature_a=names_a, feature_b=names_b
    )
    return (
        pairs.join(pair_stats, "pair_no", "left")
        .drop("pair_no")
        .fillna({"row_count": 0})
    )


def _drift_bins(df: DataFrame, columns: Sequence[str], dataset: str) -> DataFrame:
    """Aggregate a dataset's row counts and sums by feature and bin. Nulls go in a null bin."""
    limit = OUTERMOST_DRIFT_BIN
    bin_expr = (
        f"greatest(-{limit}, least({limit}, floor({DRIFT_BINS_PER_UNIT} * value)))"
    )
    bins = _unpivot(df, columns).withColumn(
        "bin", expr(f"IF(value IS NULL, NULL, {bin_expr})")
    )
    # Integer parts sum exactly, avoiding precision loss when outliers of opposite sign cancel.
    return bins.groupBy("feature_no", "bin").agg(
        count("*").alias(f"{dataset}_rows"),
        expr(f"sum(rint(value)) AS {dataset}_wholes"),
        expr(f"sum(value - rint(value)) AS {dataset}_fractions"),
    )


def compute_drift(
    train: DataFrame, fixtures: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's null rate and mean per dataset, and its population stability index."""
    datasets = ("train", "fixture")
    combined = _drift_bins(train, columns, "train").unionByName(
        _drift_bins(fixtures, columns, "fixture"), allowMissingColumns=True
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in combined.columns[2:]]
    bins = combined.groupBy("feature_no", "bin").agg(*sums)
    # Additive smoothing (0.5 per bin) keeps the PSI finite when a bin is empty in one dataset.
    by_feature = Window.partitionBy("feature_no")
    smoothed = {name: col(f"{name}_rows") + 0.5 for name in datasets}
    bins = bins.withColumns(
        {name: n / F.sum(n).over(by_feature) for name, n in smoothed.items()}
    )

    null_share = (
        "try_divide(sum(IF(bin IS NULL, {0}_rows, 0)), sum({0}_rows)) AS {0}_null_share"
    )
    mean = """try_divide(sum({0}_wholes) + sum({0}_fractions), sum(IF(bin IS NULL, 0, {0}_rows)))
              AS {0}_mean"""
    psi = """IF(sum(train_rows) > 0 AND sum(fixture_rows) > 0,
                sum((fixture - train) * ln(fixture / train)), NULL) AS psi"""
    metric_exprs = [*map(null_share.format, datasets), *map(mean.format, datasets), psi]
    metrics = bins.groupBy("feature_no").agg(*map(expr, metric_exprs))
    features = _create_label_df(train.sparkSession, "feature_no", feature=columns)
    return features.join(metrics, "feature_no", "left").drop("feature_no")
