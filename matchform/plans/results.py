"""Ingestion, validation and maintenance of match data."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import maintain
from matchform.plans.common import (
    read_history,
    resolve_output_dir,
    results,
    read_season_lines,
)
from matchform.results import quality
from matchform.sources.season_files import check_folders
from matchform.sources.tables import read_table, read_tables


def load_season_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all season files into one typed match table, regardless of header layout."""
    files_df = read_table(spark, data_dir, "season_files")
    return maintain.load_season_files(files_df, resolve_output_dir(spark, out_dir))


def check_season_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files that are missing or lack a required column in each league folder."""
    return check_folders(read_table(spark, data_dir, "season_files"))


def validate_match_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid history lines and return the failed checks for each."""
    return maintain.quarantine_invalid_lines(
        read_history(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that appear in the history more than once on the same day."""
    return quality.find_schedule_clashes(read_history(spark, data_dir))


def missing_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches missing from otherwise complete home-and-away seasons."""
    return quality.find_missing_return_matches(results(spark, data_dir))


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that differ between the training data and the history used for prediction."""
    return quality.reconcile(
        read_history(spark, data_dir), *read_season_lines(spark, data_dir)
    )


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams, matches and pairings in the history."""
    return quality.estimate_season_coverage(read_history(spark, data_dir))


def resolve_team_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each team name in the history to its canonical name and write the updated history."""
    return maintain.resolve_team_names(
        read_history(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def publish_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one clean result per match, removing duplicates and applying corrections."""
    return maintain.publish_results(
        read_history(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def merge_result_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's results and corrections into the results table; delete voided matches."""
    input_dfs = read_tables(spark, data_dir, "match_history", "result_feed")
    return maintain.merge_result_feed(*input_dfs, resolve_output_dir(spark, out_dir))


def refresh_match_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored feature table from the feed and return the changed rows."""
    input_dfs = read_tables(spark, data_dir, "match_history", "result_feed")
    return maintain.refresh_match_features(
        *input_dfs, resolve_output_dir(spark, out_dir)
    )
