"""Tests comparing incremental form refresh with a full rebuild on years of synthetic results."""

import random
from datetime import date, timedelta

from matchform.features.refresh import feature_changes, result_features
from matchform.sources.scratch import materialize
from tests.support import make_df, to_sorted_tuples

RESULT_SCHEMA = "match_day date, home_team string, away_team string, fthg int, ftag int"


def test_refresh_includes_old_results_for_active_and_inactive_teams(
    spark, hot_keys_cut
):
    rng, initial_scores = random.Random(0), {}
    for week in range(150):
        teams = ["Ash", "Birch", "Cedar", "Yew"][: 4 if week < 30 else 3]
        for _ in range(2):
            match = (date(2020, 1, 1) + timedelta(weeks=week), *rng.sample(teams, 2))
            initial_scores[match] = rng.randrange(5), rng.randrange(5)
    score_updates = {
        sorted(initial_scores)[-9]: (9, 0),
        (date(2023, 1, 1), "Yew", "Ash"): (1, 1),
    }

    def build_features(scores: dict):
        rows = [(*match, *score) for match, score in scores.items()]
        return materialize(result_features(make_df(spark, RESULT_SCHEMA, rows)))

    messages = [(*match, *score, "result") for match, score in score_updates.items()]
    stored_df = build_features(initial_scores)
    changes_df = feature_changes(
        stored_df, make_df(spark, f"{RESULT_SCHEMA}, kind string", messages)
    )
    expected = set(
        to_sorted_tuples(build_features(initial_scores | score_updates))
    ) - set(to_sorted_tuples(stored_df))
    assert len(expected) > 2 and to_sorted_tuples(
        changes_df.select(*stored_df.columns)
    ) == to_sorted_tuples(expected)
