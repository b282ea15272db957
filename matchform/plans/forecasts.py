"""Evaluation of published forecasts against actual results."""

from pyspark.sql import DataFrame, SparkSession

from matchform.evaluation import betting, forecasts
from matchform.evaluation.recalibration import recalibrate
from matchform.jobs import maintain
from matchform.plans.common import resolve_output_dir, results
from matchform.sources.tables import read_table, read_tables
from matchform.sources.versioned import VersionedTable


def _load_settled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_forecasts_df = forecasts.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_log")
    )
    return forecasts.settle(latest_forecasts_df, results(spark, data_dir))


def settle_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model's latest pre-match forecast joined to the match result."""
    input_dfs = read_tables(spark, data_dir, "forecast_log", "match_history")
    return maintain.settle_forecasts(*input_dfs, resolve_output_dir(spark, out_dir))


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, log loss and Brier score per model and month."""
    return forecasts.scorecard(_load_settled_forecasts(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed outcome frequencies."""
    return forecasts.calibration(_load_settled_forecasts(spark, data_dir))


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC for each model and outcome."""
    return forecasts.area_under_curve(_load_settled_forecasts(spark, data_dir))


def forecast_vs_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the pre-match odds on the same matches."""
    return forecasts.compare_with_market(_load_settled_forecasts(spark, data_dir))


def betting_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model's simulated bets and return its daily profit and drawdown."""
    bets_table = VersionedTable(spark, f"{resolve_output_dir(spark, out_dir)}/bets")
    return betting.daily_returns(
        bets_table.replace(betting.place_bets(_load_settled_forecasts(spark, data_dir)))
    )


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten results with the lowest predicted probability per model and competition."""
    return forecasts.biggest_upsets(_load_settled_forecasts(spark, data_dir))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bootstrap intervals for each model's accuracy and log loss to show sampling error."""
    return forecasts.metric_intervals(_load_settled_forecasts(spark, data_dir))


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the most frequently used model on the same matches."""
    return forecasts.paired_comparison(_load_settled_forecasts(spark, data_dir))


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sharpening factor for each model's probabilities and evaluate it on later matches."""
    return recalibrate(_load_settled_forecasts(spark, data_dir))
