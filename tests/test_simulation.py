"""Tests comparing season simulations with an exhaustive enumeration of outcomes."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from matchform.analytics import simulation
from tests.support import (
    assert_same_rows,
    make_df,
    capture_write_plans,
    to_sorted_tuples,
)

STANDINGS_SCHEMA = (
    "competition string, season string, team string, points bigint, remaining bigint, "
    "projected_position bigint"
)
FIXTURES_SCHEMA = (
    "competition string, season string, match_day date, home_team string, away_team string, "
    "prob_h double, prob_d double"
)
POINTS = [6, 5, 5, 4, 3, 3, 4]
FIXTURE_PAIRS = [(0, 1), (2, 3), (4, 5), (1, 2), (5, 0), (3, 4)]
OUTCOME_PROBABILITIES = np.array([0.5, 0.3, 0.2])


def test_probabilities_match_enumeration_regardless_of_team_partitioning(
    spark, monkeypatch
):
    teams = [("L", "24", str(n), points, 2, n + 1) for n, points in enumerate(POINTS)]
    standings_df = make_df(
        spark, STANDINGS_SCHEMA, [*teams, ("Solo", "24", "0", 9, 0, 1)]
    )
    fixtures = [
        ("L", "24", date(2025, 5, 1), str(home), str(away), *OUTCOME_PROBABILITIES[:2])
        for home, away in FIXTURE_PAIRS
    ]
    unpartitioned_rows = to_sorted_tuples(
        simulation.simulate_seasons(
            standings_df, make_df(spark, FIXTURES_SCHEMA, fixtures)
        )
    )
    monkeypatch.setattr(simulation, "SLICE_TEAMS", 2)
    monkeypatch.setattr(simulation, "TASK_SIDES", 1)
    assert_same_rows(
        simulation.simulate_seasons(
            standings_df, make_df(spark, FIXTURES_SCHEMA, fixtures[::-1])
        ),
        unpartitioned_rows,
    )
    assert unpartitioned_rows.pop()[5:] == (1, 1, 1, 9, 9)

    exact_probabilities = np.zeros((len(POINTS), 3))
    points_pmf = np.zeros((len(POINTS), 13))
    for outcomes in product(range(3), repeat=len(FIXTURE_PAIRS)):
        points, probability = (
            np.array(POINTS),
            OUTCOME_PROBABILITIES[list(outcomes)].prod(),
        )
        for pair, outcome in zip(FIXTURE_PAIRS, outcomes):
            points[list(pair)] += [(3, 0), (1, 1), (0, 3)][outcome]
        for team, team_points in enumerate(points):
            ranks = np.arange(
                (points > team_points).sum(), (points >= team_points).sum()
            )
            exact_probabilities[team] += probability * np.mean(
                [ranks == 0, ranks < 4, ranks == 6], axis=1
            )
            points_pmf[team, team_points] += probability
    for row, expected, cdf in zip(
        unpartitioned_rows, exact_probabilities, points_pmf.cumsum(axis=1), strict=True
    ):
        assert (
            abs(row[5:8] - expected)
            <= 0.001 + 0.04 * np.sqrt(abs(expected * (1 - expected)))
        ).all()
        for level, quantile in zip(simulation.QUANTILES, row[8:]):
            assert cdf[quantile - 1] - 0.01 <= level <= cdf[quantile] + 0.01


def test_typical_league_is_simulated_without_materializing_runs(spark, monkeypatch):
    teams = [
        ("L", "24", str(n), 120 + points, 2, n + 1) for n, points in enumerate(POINTS)
    ]
    fixtures = [
        ("L", "24", date(2025, 5, 1), str(home), str(away), *OUTCOME_PROBABILITIES[:2])
        for home, away in FIXTURE_PAIRS
    ]
    input_dfs = make_df(spark, STANDINGS_SCHEMA, teams), make_df(
        spark, FIXTURES_SCHEMA, fixtures
    )
    with capture_write_plans(spark) as plans:
        unpartitioned_rows = to_sorted_tuples(simulation.simulate_seasons(*input_dfs))
    assert "gains" not in "".join(plans) and unpartitioned_rows[0][-2:] == (126, 132)
    monkeypatch.setattr(simulation, "TASK_SIDES", 5)
    assert (
        to_sorted_tuples(simulation.simulate_seasons(*input_dfs)) == unpartitioned_rows
    )
