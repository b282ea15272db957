"""Tests comparing metrics with hand-computed values and estimates with exact values."""

from datetime import date

import numpy as np
import pytest
from matchform.evaluation.recalibration import recalibrate
from matchform.functions.probabilities import PROBABILITY_COLUMNS, most_probable
from matchform.plans import forecasts, results, training
from matchform.plans.common_sql import HISTORY, RESULTS
from matchform.plans.features_sql import FIXTURE_FEATURES
from matchform.plans.forecasts_sql import settled_forecasts
from matchform.plans.training_sql import TRAINING_MATRIX
from tests.support import assert_same_rows, make_df, run_sql

PROBABILITY_SCHEMA = "prob_h double, prob_d double, prob_a double"


def scores(spark, *rows):
    return make_df(spark, f"target int, {PROBABILITY_SCHEMA}", rows).withColumn(
        "predicted", most_probable()
    )


def test_bin_edges_are_observed_values_near_exact_quantiles(spark, small_dir):
    matrix = run_sql(f"FROM ({TRAINING_MATRIX}) WHERE split = 'train'", small_dir)
    edges = training.feature_bin_edges(spark, small_dir).collect()
    assert len({(row.feature, row.edge_no) for row in edges}) == len(edges) == 18 * 63
    for feature, edge_no, edge, count in edges:
        values = matrix[feature].drop_null().to_numpy()
        assert count == len(values) and edge in values
        assert (values < edge).sum() <= (edge_no / 64 + 0.001) * count + 1
        assert (values <= edge).sum() >= (edge_no / 64 - 0.001) * count - 1


def test_coverage_estimates_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact_sql = f"""
        SELECT season, count(DISTINCT line_id), count(DISTINCT team),
               count(DISTINCT (match_day, home_team, away_team)),
               count(DISTINCT list_sort([home_team, away_team]))
        FROM (SELECT *, unnest([home_team, away_team]) AS team FROM {HISTORY})
        WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND season IS NOT NULL
        GROUP BY ROLLUP (season) ORDER BY season NULLS FIRST"""
    estimates = (
        results.approx_season_coverage(spark, data_dir).orderBy("season").collect()
    )
    for estimate, exact_row in zip(
        estimates, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        season, line_count, *counts = exact_row.values()
        assert estimate[:2] == (season, line_count)
        assert estimate[2:] == pytest.approx(counts, rel=0.05, abs=3)


def test_metric_intervals_match_normal_approximation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    settled_pdf = run_sql(f"FROM {settled_forecasts(RESULTS)}", data_dir).to_pandas()
    settled_pdf = settled_pdf.assign(
        accuracy=(settled_pdf.predicted_result == settled_pdf.outcome) * 1.0,
        log_loss=settled_pdf.loss,
    )
    intervals = forecasts.metric_intervals(spark, data_dir).collect()
    assert len(intervals) == 2 * settled_pdf.model_name.nunique()
    for model, metric, count, estimate, *bounds in intervals:
        values = settled_pdf[metric][settled_pdf.model_name == model].to_numpy()
        std_error = values.std() / np.sqrt(count)
        assert (count, estimate) == (len(values), pytest.approx(values.mean()))
        assert bounds == pytest.approx(
            [estimate + z * std_error for z in (-1.96, 1.96)], abs=std_error
        )


def compute_power_scaled_log_loss(settled_pdf, power: float) -> float:
    weights = np.maximum(settled_pdf[PROBABILITY_COLUMNS].to_numpy(), 0.0001) ** power
    outcome_weights = weights[
        np.arange(len(settled_pdf)), settled_pdf.outcome.map("HDA".index)
    ]
    return -np.log(outcome_weights / weights.sum(axis=1)).mean()


def test_recalibration_clamps_power_and_preserves_uniform_forecasts(spark):
    before_cutoff = date(2024, 6, 30)
    after_cutoff = date(2024, 7, 1)
    rows = [
        ("always right", before_cutoff, "H", 1.0, 0.0, 0.0),
        ("always wrong", before_cutoff, "A", 0.6, 0.3, 0.1),
        ("flat", before_cutoff, "D", 0.3, 0.3, 0.3),
        ("too new", after_cutoff, "D", 0.2, 0.5, 0.3),
    ]
    forecasts_df = make_df(
        spark,
        f"model_name string, match_day date, outcome string, {PROBABILITY_SCHEMA}",
        rows,
    )
    powers = {"always right": 5.0, "always wrong": 0.05, "flat": 1.0}
    expected = [(model, 1, 0, power, None, None) for model, power in powers.items()]
    assert_same_rows(recalibrate(forecasts_df), expected)
