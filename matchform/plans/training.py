"""Training set preparation, model training and evaluation on the validation set."""

from pyspark.sql import DataFrame, SparkSession

from matchform.boosting.settings import DEFAULT_SETTINGS, BoostingSettings
from matchform.evaluation import metrics
from matchform.features import teams, training
from matchform.features.form import DEFAULT_WINDOW
from matchform.features.profiling import quantile_edges
from matchform.jobs import baselines, experiments, leagues, train
from matchform.jobs.model import OutcomeModel
from matchform.plans.common import read_history, resolve_output_dir, read_season_lines
from matchform.sources.tables import read_table
from matchform.sources.versioned import VersionedTable


def _build_features(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    return training.train_val_features(*read_season_lines(spark, data_dir), window)


def _build_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary_df = teams.build_team_dictionary(*read_season_lines(spark, data_dir))
    return training.training_matrix(_build_features(spark, data_dir), dictionary_df)


def _load_model_and_validation(
    spark: SparkSession, data_dir: str
) -> tuple[OutcomeModel, DataFrame]:
    model = OutcomeModel.from_tables(spark, data_dir)
    return model, train.validation_rows(*read_season_lines(spark, data_dir), model)


def train_val_features(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Build training features from training lines only, plus walk-forward validation features."""
    return _build_features(spark, data_dir, window).drop("fthg", "ftag")


def team_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the training and validation teams alphabetically and write the mapping."""
    table = VersionedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/team_dictionary"
    )
    return table.replace(
        teams.build_team_dictionary(*read_season_lines(spark, data_dir))
    )


def training_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return features and labels for valid lines and write the rest to ``rejected_lines``."""
    rejected_table = VersionedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/rejected_lines"
    )
    rejected_table.replace(training.rejected_lines(*read_season_lines(spark, data_dir)))
    return _build_training_matrix(spark, data_dir)


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature over the training split."""
    return quantile_edges(
        _build_training_matrix(spark, data_dir).filter("split = 'train'"),
        training.MODEL_INPUTS,
    )


def train_outcome_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = DEFAULT_WINDOW,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit, save and evaluate the home/draw/away model; return its validation scores."""
    season_dfs = read_season_lines(spark, data_dir)
    return train.train_model(
        *season_dfs, resolve_output_dir(spark, out_dir), window, settings
    ).scores


def continue_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = train.CONTINUATION_SETTINGS,
) -> DataFrame:
    """Add boosting rounds to the saved model, keeping both versions; return validation scores."""
    out_dir = resolve_output_dir(spark, out_dir)
    model = OutcomeModel.from_tables(spark, data_dir).save(out_dir)
    return train.continue_training(
        model, *read_season_lines(spark, data_dir), out_dir, settings
    )


def train_league_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = DEFAULT_WINDOW,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save one model per folder of season files; return their validation scores."""
    files_df = read_table(spark, data_dir, "season_files")
    out_dir = resolve_output_dir(spark, out_dir)
    return leagues.train_league_models(files_df, out_dir, window, settings).scores


def tune_form_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare models with form windows of 3, 5 and 10 matches, and save the best."""
    season_dfs = read_season_lines(spark, data_dir)
    return experiments.tune_form_window(
        *season_dfs, resolve_output_dir(spark, out_dir), settings=settings
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest each of the history's last three years with a model trained only on earlier data."""
    history_df = read_history(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    return experiments.walk_forward_backtest(history_df, out_dir, settings=settings)


def logistic_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic regression baseline; return its validation scores."""
    return baselines.logistic_baseline(
        _build_features(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def expected_goals_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of home and away goals; return its validation predictions."""
    return baselines.expected_goals(
        _build_features(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation match's label and the saved model's probabilities and prediction."""
    model, validation_df = _load_model_and_validation(spark, data_dir)
    return model.score(validation_df).select(*train.SCORE_COLUMNS, "predicted")


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy and log loss on the validation set."""
    return metrics.accuracy_and_log_loss(validation_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved model's validation predictions by actual and predicted result."""
    return metrics.confusion_matrix(validation_scores(spark, data_dir))


def early_stopping_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return validation log loss per round and save the model truncated to its best round."""
    model = OutcomeModel.from_tables(spark, data_dir)
    season_dfs = read_season_lines(spark, data_dir)
    return train.cut_at_best_round(
        model, *season_dfs, resolve_output_dir(spark, out_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in the saved model's log loss when each is ablated."""
    model, validation_df = _load_model_and_validation(spark, data_dir)
    return metrics.feature_importance(validation_df, model.forest, model.inputs)
