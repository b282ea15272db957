"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.functions.probabilities import PROBABILITY_COLUMNS
from matchform.sources.filesystem import create_text
from matchform.sources.tables import SCHEMAS

LINE_SCHEMA = "match_date string, home_team string, away_team string, fthg int, ftag int, ftr string"


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, padding short tuples with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def lines(spark: SparkSession, *rows) -> DataFrame:
    """Build a DataFrame of match lines with ``line_id`` starting at 1."""
    numbered_rows = [(line_id, *row) for line_id, row in enumerate(rows, 1)]
    return make_df(spark, f"line_id bigint, {LINE_SCHEMA}", numbered_rows)


def _sort_key(row: tuple):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable to tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the SQL result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return len(actual)


def checked_log_loss(scores) -> float:
    """Validate the probabilities in a pandas DataFrame of scores and return the log loss."""
    probabilities = scores[PROBABILITY_COLUMNS].to_numpy()
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    return -np.log(probabilities[np.arange(len(scores)), scores.target]).mean()


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def capture_write_plans(spark: SparkSession):
    """Capture each Parquet write's plan, with auto-broadcast and forced skew handling disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with override_settings(spark, conf_overrides), patch.object(
        DataFrameWriter, "parquet", write_spy
    ):
        yield plans


@contextmanager
def fail_before_publish(output: str, version: int):
    """Inject a failure after ``version`` of ``output`` is written but before it is published."""

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if path.endswith(f"/{output}/_versions/{version:08d}.json"):
            raise InterruptedError(path)
        create_text(spark, path, text)

    with patch("matchform.sources.versioned.create_text", create_text_or_fail):
        yield


@contextmanager
def override_settings(spark: SparkSession, settings: dict[str, str]):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
