"""Model evaluation: holdout metrics and historical performance of published forecasts."""
