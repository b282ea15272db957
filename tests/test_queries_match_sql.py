"""Tests that every batch query expressible in SQL matches its reference SQL."""

import pytest

from matchform.plans import (
    analytics,
    analytics_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    results,
    results_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

TIMELINE_QUERY_TO_SQL = {
    features.team_stats: features_sql.TEAM_STATS,
    features.match_features: features_sql.MATCH_FEATURES,
    features.fixture_features: features_sql.FIXTURE_FEATURES,
    features.fresh_fixture_features: features_sql.FRESH_FIXTURE_FEATURES,
    features.form_intervals: features_sql.FORM_INTERVALS,
    features.previous_match_and_rest: features_sql.PREVIOUS_MATCH_AND_REST,
    features.multi_window_form: features_sql.MULTI_WINDOW_FORM,
    features.opponent_strength: features_sql.OPPONENT_STRENGTH,
    features.venue_form: features_sql.VENUE_FORM,
    training.train_val_features: training_sql.TRAIN_VAL_FEATURES,
    results.refresh_match_features: results_sql.REFRESH_MATCH_FEATURES,
    analytics.league_standings: analytics_sql.LEAGUE_STANDINGS,
    analytics.table_position_before_match: analytics_sql.TABLE_POSITION_BEFORE_MATCH,
    analytics.projected_standings: analytics_sql.PROJECTED_STANDINGS,
    analytics.team_streaks: analytics_sql.TEAM_STREAKS,
    forecasts.forecast_auc: forecasts_sql.FORECAST_AUC,
}


@pytest.mark.parametrize("query", TIMELINE_QUERY_TO_SQL)
def test_query_matches_sql_without_hot_key_splitting(spark, small_dir, query):
    assert (
        assert_matches_sql(
            query(spark, small_dir), TIMELINE_QUERY_TO_SQL[query], small_dir
        )
        > 0
    )


def test_finds_missing_return_matches_in_sample_leagues(spark, small_dir):
    missing_df = results.missing_return_matches(spark, small_dir)
    assert (
        assert_matches_sql(missing_df, results_sql.MISSING_RETURN_MATCHES, small_dir)
        > 0
    )
