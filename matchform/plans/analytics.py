"""Standings, streaks and ratings computed from historical match results."""

from pyspark.sql import DataFrame, SparkSession

from matchform.analytics import elo, ratings, simulation, standings, streaks
from matchform.functions.matches import SEASON_KEY_COLUMNS
from matchform.jobs.model import OutcomeModel
from matchform.jobs.predict import score_fixtures
from matchform.plans.common import (
    read_history_and_fixtures,
    results,
    materialize_results,
)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each competition and season."""
    return standings.league_standings(results(spark, data_dir))


def table_position_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' points and position for each match, as of the start of the match day."""
    return standings.table_position_before_match(
        materialize_results(spark, data_dir, *SEASON_KEY_COLUMNS)
    )


def _load_results_and_open_fixtures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history_df, fixtures_df = read_history_and_fixtures(spark, data_dir)
    predictions_df = score_fixtures(
        OutcomeModel.from_tables(spark, data_dir), history_df, fixtures_df
    )
    predictions_df = predictions_df.join(
        fixtures_df.select("line_id", *SEASON_KEY_COLUMNS), "line_id"
    )
    results_df = materialize_results(spark, data_dir, *SEASON_KEY_COLUMNS)
    return results_df, standings.open_fixtures(results_df, predictions_df)


def projected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the final standings of each in-progress season using the saved model."""
    return standings.projected_standings(
        *_load_results_and_open_fixtures(spark, data_dir)
    )


def simulate_seasons(
    spark: SparkSession, data_dir: str, num_simulations: int = 10_000
) -> DataFrame:
    """Estimate each team's title, top-four and last-place probabilities for in-progress seasons."""
    results_df, open_fixtures_df = _load_results_and_open_fixtures(spark, data_dir)
    standings_df = standings.projected_standings(results_df, open_fixtures_df)
    return simulation.simulate_seasons(standings_df, open_fixtures_df, num_simulations)


def outcome_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home win, draw and away win rates by competition and season, with totals."""
    return standings.outcome_base_rates(results(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current streaks."""
    return streaks.team_streaks(materialize_results(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' Elo ratings before each competitive match."""
    return elo.elo_ratings(materialize_results(spark, data_dir, "competition"))


def goal_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares rating per team; rating differences are expected goal margins."""
    return ratings.goal_margin_ratings(results(spark, data_dir))


def attack_defence_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's scoring and conceding rates, adjusted for opponents and home advantage."""
    return ratings.attack_defence_ratings(results(spark, data_dir))


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of teams, linking those that have met both home and away."""
    return ratings.team_pools(results(spark, data_dir))
