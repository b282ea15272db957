"""DuckDB SQL queries that evaluate published forecasts against match results."""

from matchform.plans.common_sql import MATCH_COLUMNS, OUTCOME, PREDICTED_RESULT, RESULTS


def settled_forecasts(results_sql: str) -> str:
    """Build a subquery joining each model's latest pre-match forecasts to ``results_sql``."""
    return f"""(
        SELECT *, {PREDICTED_RESULT} AS predicted_result,
               [prob_h, prob_d, prob_a][instr('HDA', {OUTCOME})] AS prob_outcome,
               -ln(greatest(prob_outcome, 1e-15)) AS loss
        FROM (FROM forecast_log WHERE issued_at < match_day::TIMESTAMP
              QUALIFY row_number() OVER (PARTITION BY model_name, {MATCH_COLUMNS}
                  ORDER BY issued_at DESC, forecast_id DESC) = 1)
        JOIN {results_sql} USING ({MATCH_COLUMNS}))"""


_SETTLED = settled_forecasts(RESULTS)
_PROBS_BY_OUTCOME = f"""(
    SELECT model_name, outcome, unnest(['H', 'D', 'A']) AS letter,
           unnest([prob_h, prob_d, prob_a]) AS p
    FROM {_SETTLED})"""

SETTLE_FORECASTS = f"""
SELECT forecast_id, model_name, {MATCH_COLUMNS}, line_id, outcome, predicted_result, prob_outcome, loss
FROM {_SETTLED}"""

FORECAST_SCORECARD = f"""
SELECT model_name, month_start, count(*) AS forecasts,
       avg((predicted_result = outcome)::INT) AS accuracy, avg(loss) AS log_loss,
       avg((prob_h - (outcome = 'H')::INT) ** 2 + (prob_d - (outcome = 'D')::INT) ** 2
           + (prob_a - (outcome = 'A')::INT) ** 2) AS brier,
       sum(sum(loss)) OVER to_date / sum(count(*)) OVER to_date AS log_loss_to_date
FROM (SELECT *, date_trunc('month', match_day)::DATE AS month_start FROM {_SETTLED})
GROUP BY model_name, month_start
WINDOW to_date AS (PARTITION BY model_name ORDER BY month_start)"""

FORECAST_CALIBRATION = f"""
SELECT model_name, letter, least(floor(10 * p), 9)::INT AS bin, count(*) AS forecasts,
       count(*) FILTER (outcome = letter) AS hits, avg(p) AS mean_prob,
       avg((outcome = letter)::INT) AS hit_rate
FROM {_PROBS_BY_OUTCOME} GROUP BY ALL"""

FORECAST_AUC = f"""
SELECT model_name, letter, count(*) FILTER (outcome = letter) AS positives,
       count(*) FILTER (outcome <> letter) AS negatives,
       (sum(mid_rank) FILTER (outcome = letter) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
      FROM {_PROBS_BY_OUTCOME} WINDOW w AS (PARTITION BY model_name, letter ORDER BY p))
GROUP BY model_name, letter"""

FORECAST_VS_ODDS = f"""
SELECT model_name, count(*) AS matches, avg(loss) AS model_log_loss,
       avg(ln(odds[instr('HDA', outcome)] * (1 / odds_h + 1 / odds_d + 1 / odds_a)))
           AS market_log_loss,
       avg((predicted_result = outcome)::INT) AS model_accuracy,
       avg((pick = outcome)::INT) AS market_accuracy,
       avg((pick = predicted_result)::INT) AS agreement
FROM (SELECT *, [odds_h, odds_d, odds_a] AS odds, 'HDA'[list_position(odds, list_min(odds))] AS pick
      FROM {_SETTLED})
WHERE len([o FOR o IN odds IF o > 1 AND isfinite(o)]) = 3
GROUP BY model_name"""

BETTING_BACKTEST = f"""
SELECT *, profit_to_date / sum(bets) OVER to_date AS return_to_date,
       greatest(max(profit_to_date) OVER to_date, 0) - profit_to_date AS drawdown
FROM (SELECT model_name, match_day, count(*) AS bets, count(*) FILTER (won) AS wins,
             sum(IF(won, odds[pick], 0) - 1) AS profit,
             sum(profit) OVER (PARTITION BY model_name ORDER BY match_day) AS profit_to_date
      FROM (SELECT *, [odds_h, odds_d, odds_a] AS odds,
                   [prob_h * odds_h, prob_d * odds_d, prob_a * odds_a] AS worth,
                   list_position(worth, list_max(worth)) AS pick, 'HDA'[pick] = outcome AS won
            FROM {_SETTLED})
      WHERE len([o FOR o IN odds IF o > 1 AND isfinite(o)]) = 3 AND list_max(worth) > 1
      GROUP BY model_name, match_day)
WINDOW to_date AS (PARTITION BY model_name ORDER BY match_day)"""

BIGGEST_UPSETS = f"""
SELECT model_name, competition, row_number() OVER (PARTITION BY model_name, competition
           ORDER BY prob_outcome, forecast_id)::INT AS position,
       forecast_id, {MATCH_COLUMNS}, fthg, ftag, prob_outcome
FROM {_SETTLED} QUALIFY position <= 10"""
