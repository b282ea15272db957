"""Feature tables built from the match history and fixtures."""

from pyspark.sql import DataFrame, SparkSession

from matchform.features import context, fixtures, form, lines, profiling
from matchform.features.form import DEFAULT_WINDOW, FORM_COLUMNS
from matchform.plans.common import (
    read_history,
    read_history_and_fixtures,
    resolve_output_dir,
    results,
    materialize_results,
)
from matchform.sources.tables import read_table
from matchform.sources.versioned import VersionedTable


def keyed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows with a valid date, adding a match key and chronological position."""
    return lines.keyed_matches(read_history(spark, data_dir))


def team_stats(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the score and pre-match form for each team and match."""
    return form.team_stats(read_history(spark, data_dir), window)


def match_features(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each played match with both teams' pre-match form."""
    return form.match_features(read_history(spark, data_dir), window)


def fixture_features(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each fixture with the pre-match form from each team's latest match."""
    return fixtures.fixture_features(
        *read_history_and_fixtures(spark, data_dir), window
    )


def asof_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of form for each side of each fixture, with the date it was recorded."""
    return fixtures.form_by_side(*read_history_and_fixtures(spark, data_dir))


def fresh_fixture_features(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each fixture with form that includes the latest results, consistent with training."""
    input_dfs = read_history_and_fixtures(spark, data_dir)
    return fixtures.fixture_features(*input_dfs, window, include_latest=True).drop(
        "match_key"
    )


def form_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each team's form with validity dates, for point-in-time lookups without the history."""
    table = VersionedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/form_intervals"
    )
    return table.replace(fixtures.form_intervals(read_history(spark, data_dir)))


def previous_match_and_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's numbered matches with previous score, rest days and recent match count."""
    return context.previous_match_and_rest(read_history(spark, data_dir))


def multi_window_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling form over the last 3, 10 and 38 matches as separate columns."""
    return context.multi_window_form(read_history(spark, data_dir))


def opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's recent points average and strength of schedule."""
    return context.opponent_strength(read_history(spark, data_dir))


def venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's recent home form and the away team's away form before each match."""
    return context.venue_form(materialize_results(spark, data_dir))


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for each match from the teams' previous meetings."""
    return context.head_to_head_form(results(spark, data_dir))


def decayed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially weighted form over a team's prior results, with a one-year half-life."""
    return context.decayed_form(results(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the form columns, to identify redundant features."""
    return profiling.correlations(match_features(spark, data_dir), FORM_COLUMNS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in the form features between the training set and fixtures."""
    train_features_df = form.match_features(
        read_table(spark, data_dir, "train_matches")
    )
    return profiling.compute_drift(
        train_features_df, fixture_features(spark, data_dir), FORM_COLUMNS
    )
