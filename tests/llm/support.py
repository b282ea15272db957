"""Test helpers for reading and querying the corpus tables without Spark."""

import zlib

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_leading_columns_match_sql(
    result: DataFrame, sql: str, data_dir: str
) -> None:
    """Assert that the leading columns of ``result`` match the query's names, types and rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda t: zlib.crc32(t.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow().select(range(expected.num_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
