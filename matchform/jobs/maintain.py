"""Maintenance jobs for the results, features, quarantine and settled forecasts tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from matchform.evaluation.forecasts import FORECAST_KEY, settle, get_latest_forecasts
from matchform.features.form import DEFAULT_WINDOW, FORM_COLUMNS
from matchform.features.refresh import feature_changes, result_features
from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.results.identities import apply_identities, resolve_identities
from matchform.results.quality import find_invalid_lines
from matchform.results.resolve import (
    compute_changes_since,
    filter_incomplete_lines,
    get_latest_updates,
    resolve_match_results,
    filter_invalid_messages,
)
from matchform.sources.scratch import Workspace, materialize
from matchform.sources.season_files import parse_season_files
from matchform.sources.versioned import VersionedTable


def load_season_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``season_matches`` with the typed records parsed from ``files``."""
    table = VersionedTable(files.sparkSession, f"{out_dir}/season_matches")
    return table.replace(parse_season_files(files).drop("record_no"))


def publish_results(history: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``results`` with one row per match, and write ``incomplete_lines`` separately."""
    spark = history.sparkSession
    VersionedTable(spark, f"{out_dir}/incomplete_lines").replace(
        filter_incomplete_lines(history)
    )
    results = resolve_match_results(history).select(
        *MATCH_KEY_COLUMNS,
        "line_id",
        "fthg",
        "ftag",
        "outcome",
        "competition",
        "season",
        "versions",
    )
    return VersionedTable(spark, f"{out_dir}/results").replace(results)


def merge_result_feed(history: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Merge the feed into ``merged_results``, initializing the table from ``history`` if needed.

    Only changed rows are written, so the merge is idempotent. ``feed`` must contain all messages
    to date for the matches it covers; for a live feed, see ``streaming``.
    """
    spark = history.sparkSession
    table = VersionedTable(spark, f"{out_dir}/merged_results", key=MATCH_KEY_COLUMNS)
    VersionedTable(spark, f"{out_dir}/unusable_messages").replace(
        filter_invalid_messages(feed).distinct()
    )
    with Workspace(spark) as workspace:
        base_results = workspace.store(
            resolve_match_results(history).select(*MATCH_KEY_COLUMNS, "fthg", "ftag")
        )
        if not table.exists():
            table.replace(base_results.withColumn("change", lit("kept")))
        changes = compute_changes_since(
            base_results, table.read(), get_latest_updates(feed)
        )
        table.upsert(changes, delete_if=col("change") == "deleted")
    return table.read()


def refresh_match_features(
    history: DataFrame, feed: DataFrame, out_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Apply the feed to ``match_features`` and return the rows whose form changed.

    The table is initialized from ``history``. It stores each match's score, so later refreshes
    need only the table, the feed and the same ``window``.
    """
    table = VersionedTable(
        history.sparkSession, f"{out_dir}/match_features", key=MATCH_KEY_COLUMNS
    )
    if not table.exists():
        results = materialize(
            resolve_match_results(history).select(*MATCH_KEY_COLUMNS, "fthg", "ftag")
        )
        table.replace(
            result_features(results, window).withColumn("change", lit("insert"))
        )
    changes = feature_changes(table.read(), get_latest_updates(feed), window)
    applied_changes = table.upsert(changes, delete_if=col("change") == "delete")
    return applied_changes.filter("change != 'rescore'").select(
        *MATCH_KEY_COLUMNS, "change", *FORM_COLUMNS
    )


def quarantine_invalid_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``quarantine`` and ``problem_counts`` for invalid lines; return one row per problem."""
    spark = lines.sparkSession
    quarantine = VersionedTable(spark, f"{out_dir}/quarantine").replace(
        find_invalid_lines(lines)
    )
    problems = quarantine.selectExpr(
        "line_id",
        "explode(problems) AS problem",
        "match_date",
        "home_team",
        "away_team",
    )
    counts = problems.groupBy("problem").agg(count("*").alias("line_count"))
    VersionedTable(spark, f"{out_dir}/problem_counts").replace(counts)
    return problems


def settle_forecasts(
    forecasts: DataFrame, history: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert new and changed settlements into ``settled_forecasts``, keyed by model and match."""
    table = VersionedTable(
        history.sparkSession, f"{out_dir}/settled_forecasts", key=FORECAST_KEY
    )
    settled = settle(
        get_latest_forecasts(forecasts), resolve_match_results(history)
    ).select(
        "forecast_id",
        "model_name",
        *MATCH_KEY_COLUMNS,
        "line_id",
        "outcome",
        "predicted_result",
        "prob_outcome",
        "loss",
    )
    table.upsert(settled.subtract(table.read()) if table.exists() else settled)
    return table.read()


def resolve_team_names(history: DataFrame, out_dir: str) -> DataFrame:
    """Write ``team_identities`` and ``resolved_history``, with one canonical name per team."""
    spark = history.sparkSession
    identities = VersionedTable(spark, f"{out_dir}/team_identities").replace(
        resolve_identities(history)
    )
    VersionedTable(spark, f"{out_dir}/resolved_history").replace(
        apply_identities(history, identities)
    )
    return identities
