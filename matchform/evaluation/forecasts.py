"""Settle published forecasts against match results and compute evaluation reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    log,
    row_number,
    struct,
    trunc,
)

from matchform.functions.matches import (
    OUTCOME_LABELS,
    MATCH_KEY_COLUMNS,
    decode_result,
    encode_result,
    outcome,
)
from matchform.functions.probabilities import (
    PROBABILITY_COLUMNS,
    most_probable,
    probability_of,
    negative_log_likelihood,
)
from matchform.operators.bootstrap import bootstrap_means
from matchform.operators.latest import latest_per_key
from matchform.operators.timeline import Timeline
from matchform.sources.scratch import materialize

FORECAST_KEY = [*MATCH_KEY_COLUMNS, "model_name"]
ODDS_COLUMNS = ["odds_h", "odds_d", "odds_a"]
_IS_CORRECT_EXPR = "int(predicted_result = outcome)"


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast issued before the match day for each model and match."""
    pre_match = forecasts.filter("CAST(issued_at AS DATE) < match_day")
    return latest_per_key(pre_match, FORECAST_KEY, ["issued_at", "forecast_id"])


def settle(latest_forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Join :func:`get_latest_forecasts` output to results; add the prediction and log loss."""
    outcome_prob = probability_of(encode_result(outcome()))
    return latest_forecasts.join(results, MATCH_KEY_COLUMNS).withColumns(
        {
            "outcome": outcome(),
            "predicted_result": decode_result(most_probable()),
            "prob_outcome": outcome_prob,
            "loss": negative_log_likelihood(outcome_prob),
        }
    )


def _explode_by_outcome(settled: DataFrame) -> DataFrame:
    """Unpivot each forecast to one row per outcome with ``letter``, ``probability`` and ``hit``."""
    pairs = ", ".join(
        f"'{label}', {name}" for label, name in zip(OUTCOME_LABELS, PROBABILITY_COLUMNS)
    )
    unpivoted = settled.selectExpr(
        "*", f"stack({len(OUTCOME_LABELS)}, {pairs}) AS (letter, probability)"
    )
    return unpivoted.withColumn("hit", F.expr("letter = outcome"))


def scorecard(settled: DataFrame) -> DataFrame:
    """Compute accuracy, log loss, Brier score and cumulative log loss per model and month."""
    squared_errors = map(
        "pow({} - int(outcome = '{}'), 2)".format, PROBABILITY_COLUMNS, OUTCOME_LABELS
    )
    monthly = settled.groupBy(
        "model_name", trunc("match_day", "month").alias("month_start")
    ).agg(
        count("*").alias("forecasts"),
        F.expr(f"avg({_IS_CORRECT_EXPR}) AS accuracy"),
        avg("loss").alias("log_loss"),
        F.expr(f"avg({' + '.join(squared_errors)}) AS brier"),
    )
    running_window = Window.partitionBy("model_name").orderBy("month_start")
    loss = F.sum(F.expr("log_loss * forecasts")).over(running_window)
    return monthly.withColumn(
        "log_loss_to_date", loss / F.sum("forecasts").over(running_window)
    )


def calibration(settled: DataFrame, bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with observed frequency per model, outcome and bin."""
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return (
        _explode_by_outcome(settled)
        .groupBy("model_name", "letter", bin_index.alias("bin"))
        .agg(
            count("*").alias("forecasts"),
            count_if("hit").alias("hits"),
            avg("probability").alias("mean_prob"),
        )
        .withColumn("hit_rate", F.expr("hits / forecasts"))
    )


def area_under_curve(settled: DataFrame) -> DataFrame:
    """Compute exact ROC AUC per model and outcome from cumulative negatives by probability."""
    group_cols = ["model_name", "letter"]
    counts = materialize(
        _explode_by_outcome(settled)
        .groupBy(*group_cols, "probability")
        .agg(F.expr("count_if(hit) AS hits"), F.expr("count_if(NOT hit) AS misses"))
    )
    timeline = Timeline.measure(counts, group_cols, ["probability"])
    ranked = timeline.scan(counts, totals={"misses_below": col("misses")})
    return ranked.groupBy(*group_cols).agg(
        F.sum("hits").alias("positives"),
        F.sum("misses").alias("negatives"),
        F.expr(
            "try_divide(sum(hits * (misses_below + misses / 2)), double(sum(hits)) * sum(misses))"
        ).alias("auc"),
    )


def filter_valid_odds(settled: DataFrame) -> DataFrame:
    """Keep rows where all three odds are finite and greater than 1."""
    return settled.filter(
        " AND ".join(f"{c} > 1 AND {c} < double('inf')" for c in ODDS_COLUMNS)
    )


def compare_with_market(settled: DataFrame) -> DataFrame:
    """Compare each model with the betting market on matches where all three odds are valid."""
    implied = [1 / col(odds) for odds in ODDS_COLUMNS]
    market = filter_valid_odds(settled).withColumns(
        {
            "market_loss": -log(
                probability_of(encode_result("outcome"), implied) / sum(implied)
            ),
            "market_pick": decode_result(
                most_probable([-col(odds) for odds in ODDS_COLUMNS])
            ),
        }
    )
    return market.groupBy("model_name").agg(
        count("*").alias("matches"),
        avg("loss").alias("model_log_loss"),
        avg("market_loss").alias("market_log_loss"),
        F.expr(f"avg({_IS_CORRECT_EXPR}) AS model_accuracy"),
        F.expr("avg(int(market_pick = outcome)) AS market_accuracy"),
        F.expr("avg(int(market_pick = predicted_result)) AS agreement"),
    )


def biggest_upsets(settled: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` results with the lowest probability per model and competition."""
    # Spark applies the rank limit in each task before the shuffle, avoiding skew on large groups.
    rank_window = Window.partitionBy("model_name", "competition").orderBy(
        "prob_outcome", "forecast_id"
    )
    return settled.select(
        "model_name",
        "competition",
        row_number().over(rank_window).alias("position"),
        "forecast_id",
        *MATCH_KEY_COLUMNS,
        "fthg",
        "ftag",
        "prob_outcome",
    ).filter(col("position") <= top_n)


def metric_intervals(settled: DataFrame, resamples: int = 500) -> DataFrame:
    """Compute each model's accuracy and log loss with 95% bootstrap confidence intervals."""
    metrics_df = settled.selectExpr(
        "*", f"{_IS_CORRECT_EXPR} AS accuracy", "loss AS log_loss"
    )
    means = bootstrap_means(
        metrics_df, "model_name", ["accuracy", "log_loss"], "forecast_id", resamples
    )
    return means.withColumnRenamed("row_count", "forecasts")


def paired_comparison(settled: DataFrame, baseline: str | None = None) -> DataFrame:
    """Compute each model's accuracy and log loss minus those of ``baseline``, with 95% intervals.

    Only matches forecast by both models are used, so shared noise cancels and the intervals are
    much tighter than unpaired ones. The baseline defaults to the model with the most forecasts.
    """
    metrics = {"accuracy": _IS_CORRECT_EXPR, "log_loss": "loss"}
    metrics_struct = struct(
        *[F.expr(expr).alias(name) for name, expr in metrics.items()]
    )
    metrics_df = materialize(
        settled.select(*FORECAST_KEY, "forecast_id", metrics_struct.alias("own"))
    )
    if baseline is None:
        forecast_counts = metrics_df.groupBy("model_name").count()
        most_used = forecast_counts.orderBy(desc("count"), "model_name").first()
        baseline = most_used.model_name if most_used else ""
    is_baseline = col("model_name") == baseline
    baseline_df = metrics_df.filter(is_baseline).selectExpr(
        *MATCH_KEY_COLUMNS, "own AS base"
    )
    differences = (
        metrics_df.filter(~is_baseline)
        .join(baseline_df, MATCH_KEY_COLUMNS)
        .selectExpr("*", *[f"own.{name} - base.{name} AS {name}" for name in metrics])
    )
    means = bootstrap_means(differences, "model_name", list(metrics), "forecast_id")
    renamed = means.withColumnsRenamed(
        {"row_count": "matches", "estimate": "difference"}
    )
    return renamed.select(
        "model_name", lit(baseline).alias("baseline"), *renamed.columns[1:]
    )
