"""CLI entry point: ``python -m matchform train|predict|train-leagues DATA_DIR ARTIFACTS_DIR``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matchform.features.form import DEFAULT_WINDOW
from matchform.jobs.leagues import train_league_models
from matchform.jobs.predict import predict_from_csv, predictions_folder
from matchform.jobs.train import train_from_csv
from matchform.session import build_session
from matchform.sources.season_files import read_season_files


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model on Train1.csv to Train5.csv, stopping early on Test.csv."""
    run = train_from_csv(spark, args.data_dir, args.artifacts_dir, args.window)
    for report in (run.metrics, run.confusion, run.rejected_counts):
        report.show(truncate=False)
    print(
        f"Model with {run.model.forest.rounds} boosting rounds: {args.artifacts_dir}/model"
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict Fixtures.csv from History.csv and the saved model."""
    dirs = args.data_dir, args.artifacts_dir
    predict_from_csv(spark, *dirs, args.window, args.strict, args.include_latest).show()
    print(
        f"Predictions: {predictions_folder(spark, args.artifacts_dir)}/predictions.csv"
    )


def _train_leagues(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model for every subfolder that holds the six season files."""
    files = read_season_files(spark, args.data_dir)
    run = train_league_models(files, args.artifacts_dir, args.window)
    for report in (run.metrics, run.skipped):
        report.show(truncate=False)
    print(f"Models: {args.artifacts_dir}/league_models")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchform")
    subparsers = parser.add_subparsers(required=True)
    for name, job in (
        ("train", _train),
        ("predict", _predict),
        ("train-leagues", _train_leagues),
    ):
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input files")
        command.add_argument(
            "artifacts_dir", help="the folder for models, reports and predictions"
        )
        if job is _predict:
            command.add_argument(
                "--window", type=int, help="default: that of the saved model"
            )
            command.add_argument(
                "--strict", action="store_true", help="stop at unknown teams"
            )
            command.add_argument(
                "--include-latest",
                action="store_true",
                help="count each team's latest result",
            )
        else:
            command.add_argument(
                "--window",
                type=int,
                default=DEFAULT_WINDOW,
                help="matches of rolling form",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, print the error and exit with status 1."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ValueError) as exc:
        sys.exit(f"matchform: {exc}")


if __name__ == "__main__":
    main()
