"""Model quality tests for the built-in queries with default settings on the medium sample."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from matchform.features.form import FORM_COLUMNS
from matchform.features.training import train_val_features
from matchform.jobs.baselines import expected_goals, load_linear_model
from matchform.plans import features_sql, training, training_sql
from matchform.plans.common import read_season_lines
from tests.support import checked_log_loss, make_df, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def compute_class_prior_losses(train_pdf, test_pdf) -> np.ndarray:
    """Return each test row's log loss when predicting the training set's class priors."""
    return -np.log(np.bincount(train_pdf.target) / len(train_pdf))[test_pdf.target]


@pytest.mark.parametrize(
    "fit", [training.train_outcome_model, training.logistic_baseline]
)
def test_trained_model_beats_class_prior_baseline(spark, data_dir, fit):
    matrix = run_sql(training_sql.TRAINING_MATRIX, data_dir).to_pandas()
    train_pdf = matrix[matrix.split == "train"]
    validation_pdf = matrix[matrix.split == "validation"]

    scores = fit(spark, data_dir).toPandas()
    key_columns = ["origin", "line_id", "target"]
    assert to_sorted_tuples(scores[key_columns].to_numpy()) == to_sorted_tuples(
        validation_pdf[key_columns].to_numpy()
    )
    assert (
        checked_log_loss(scores)
        < compute_class_prior_losses(train_pdf, validation_pdf).mean() - 0.02
    )


def test_goals_model_beats_mean_baseline_and_handles_null_or_extreme_form(
    spark, data_dir, out_dir
):
    scores = training.expected_goals_model(spark, data_dir, out_dir).toPandas()
    goals = scores[["fthg", "ftag"]]
    predicted = scores[["expected_home", "expected_away"]].to_numpy()
    assert ((goals - predicted) ** 2).sum().sum() < 0.98 * (
        (goals - goals.mean()) ** 2
    ).sum().sum()

    outlier_win_form = (23.0, 0.0, 23.0, 3.0, 1.0, 23.0, 0.0, 3.0)
    schema = ", ".join(f"{name} double" for name in FORM_COLUMNS)
    edge_cases_df = make_df(spark, schema, [(), outlier_win_form, (2e9, -2e9) * 8])
    for row in (
        load_linear_model(spark, f"{out_dir}/goals_model")
        .transform(edge_cases_df)
        .collect()
    ):
        assert 0 < row.expected_home < 30 and 0 < row.expected_away < 30


def test_goals_model_is_robust_to_outlier_scores(spark, small_dir, out_dir):
    features_df = train_val_features(*read_season_lines(spark, small_dir))
    goals_with_outliers = expr(f"IF(pmod(hash(line_id), 200) = 0, {2**31 - 1}, fthg)")
    clean_predictions, noisy_predictions = (
        expected_goals(df, out_dir)
        .orderBy("origin", "line_id")
        .toPandas()
        .expected_home
        for df in (
            features_df,
            features_df.where("fthg >= 0").withColumn("fthg", goals_with_outliers),
        )
    )
    assert 0 < (noisy_predictions - clean_predictions).abs().mean() < 0.15


def test_every_tuned_window_beats_class_prior_baseline(spark, data_dir):
    matrix = run_sql(training_sql.TRAINING_MATRIX, data_dir).to_pandas()
    scores_by_window = (
        training.tune_form_window(spark, data_dir).toPandas().groupby("window_size")
    )
    assert list(scores_by_window.groups) == [3, 5, 10]
    for _, scores in scores_by_window:
        baseline_loss = compute_class_prior_losses(
            matrix[matrix.split == "train"], scores
        ).mean()
        assert checked_log_loss(scores) <= baseline_loss - 0.02


def test_backtest_beats_per_fold_class_prior_baseline(spark, data_dir):
    labels_sql = f"""SELECT year(match_day) AS year, instr('HDA', ftr) - 1 AS target
        FROM ({features_sql.MATCH_FEATURES})
        WHERE match_key IS NOT NULL AND ftr IN ('H', 'D', 'A')"""
    labels_pdf = run_sql(labels_sql, data_dir).to_pandas()
    years = sorted(set(labels_pdf.year))
    scores = training.walk_forward_backtest(spark, data_dir).toPandas()
    assert sorted(set(scores.test_year)) == years[-3:]
    baseline_losses = [
        compute_class_prior_losses(
            labels_pdf[labels_pdf.year < years[years.index(year) - 1]], test_pdf
        )
        for year, test_pdf in scores.groupby("test_year")
    ]
    assert checked_log_loss(scores) <= np.concatenate(baseline_losses).mean() - 0.02


def test_continued_training_improves_saved_model(spark, data_dir):
    (saved_model_loss,) = run_sql(training_sql.VALIDATION_METRICS, data_dir)[
        "log_loss"
    ].to_pylist()
    assert (
        checked_log_loss(training.continue_training(spark, data_dir).toPandas())
        <= saved_model_loss - 0.005
    )


def test_league_models_beat_uniform_baseline(spark, data_dir):
    scores = training.train_league_models(spark, data_dir).toPandas()
    assert len(scores) >= 1000 and checked_log_loss(scores) < 1.085
