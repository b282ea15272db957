"""Backtest one-unit bets on forecasts with positive expected value at the market odds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from matchform.evaluation.forecasts import ODDS_COLUMNS, filter_valid_odds
from matchform.functions.matches import MATCH_KEY_COLUMNS, decode_result
from matchform.functions.probabilities import (
    PROBABILITY_COLUMNS,
    most_probable,
    probability_of,
)


def place_bets(settled: DataFrame) -> DataFrame:
    """Bet on the outcome with the highest expected payout (probability x odds) if it exceeds 1."""
    expected_payouts = [
        col(prob) * col(odds) for prob, odds in zip(PROBABILITY_COLUMNS, ODDS_COLUMNS)
    ]
    value_bets = filter_valid_odds(settled).filter(greatest(*expected_payouts) > 1)
    value_bets = value_bets.withColumn("pick", most_probable(expected_payouts))
    odds = probability_of(col("pick"), list(map(col, ODDS_COLUMNS)))
    label = decode_result("pick")
    return value_bets.select(
        "forecast_id",
        "model_name",
        *MATCH_KEY_COLUMNS,
        label.alias("letter"),
        odds.alias("odds"),
        when(label == col("outcome"), odds - 1).otherwise(-1.0).alias("gain"),
    )


def daily_returns(bets: DataFrame) -> DataFrame:
    """Compute each model's daily profit, cumulative return and drawdown."""
    daily = bets.groupBy("model_name", "match_day").agg(
        count("*").alias("bets"),
        count_if(col("gain") > 0).alias("wins"),
        F.sum("gain").alias("profit"),
    )
    # Each model has at most one row per day, which bounds the window partition size.
    running_window = Window.partitionBy("model_name").orderBy("match_day")
    daily = daily.withColumn("profit_to_date", F.sum("profit").over(running_window))
    profit = col("profit_to_date")
    return daily.withColumns(
        {
            "return_to_date": profit / F.sum("bets").over(running_window),
            "drawdown": greatest(F.max(profit).over(running_window), lit(0.0)) - profit,
        }
    )
