"""Shared helpers for reading query inputs and resolving output directories."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.results.resolve import resolve_match_results
from matchform.sources.scratch import new_scratch_path, materialize
from matchform.sources.tables import read_table, read_tables


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path on shared storage."""
    return out_dir or new_scratch_path(spark, "output")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw match history."""
    return read_table(spark, data_dir, "match_history")


def read_season_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw training and validation matches."""
    return read_tables(spark, data_dir, "train_matches", "validation_matches")


def read_history_and_fixtures(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw match history and the fixtures to predict."""
    return read_tables(spark, data_dir, "match_history", "fixtures")


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match history deduplicated to one result per match."""
    return resolve_match_results(read_history(spark, data_dir))


def materialize_results(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Materialize each result's line ID, match key, score and ``extra_cols`` for reuse."""
    return materialize(
        results(spark, data_dir).select(
            "line_id", *MATCH_KEY_COLUMNS, "fthg", "ftag", *extra_cols
        )
    )
