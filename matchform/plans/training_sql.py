"""DuckDB SQL queries for the training sets and the saved model's validation metrics."""

from matchform.plans.common_sql import (
    FORM_COLUMNS,
    LOG_LOSS,
    MARGINS,
    MATCH_COLUMNS,
    MATCH_KEY,
    MODEL_INPUTS,
    PREDICTED_CLASS,
    SOFTMAX,
    TARGET,
    filter_dated,
    format_each,
    encode_features,
    predict_leaves,
    score_rows,
    with_features,
)

_TRAIN_VAL_UNION = filter_dated(
    """(
    SELECT *, 'train_matches' AS origin FROM train_matches
    UNION ALL BY NAME SELECT *, 'validation_matches' AS origin FROM validation_matches)"""
)
_COLUMNS = f"origin, line_id, {MATCH_COLUMNS}, ftr, match_key, {format_each('{0}', FORM_COLUMNS)}"

TRAIN_VAL_FEATURES = f"""
WITH stack AS (SELECT *, {MATCH_KEY} AS match_key FROM {_TRAIN_VAL_UNION})
SELECT 'train' AS split, {_COLUMNS}
FROM {with_features("(FROM stack WHERE origin = 'train_matches')")}
UNION ALL
SELECT 'validation', {_COLUMNS}
FROM {with_features("stack", "origin, line_id", "match_day, origin, line_id, side DESC")}
WHERE match_key IN (SELECT match_key FROM stack WHERE origin = 'validation_matches')"""

TEAM_DICTIONARY = f"""
SELECT team, row_number() OVER (ORDER BY team) - 1 AS team_code
FROM (SELECT DISTINCT unnest([home_team, away_team]) AS team FROM {_TRAIN_VAL_UNION})
WHERE team IS NOT NULL"""

_LABELLED = f"(SELECT *, {TARGET} AS target FROM ({TRAIN_VAL_FEATURES}) WHERE target IS NOT NULL)"
_VALIDATION_ROWS = encode_features(f"(FROM {_LABELLED} WHERE split = 'validation')")

TRAINING_MATRIX = f"""
SELECT split, origin, line_id, {format_each("{0}", MODEL_INPUTS)}, target
FROM {encode_features(_LABELLED, f"({TEAM_DICTIONARY})")}"""

VALIDATION_SCORES = f"""
SELECT origin, line_id, target, prob_h, prob_d, prob_a, {PREDICTED_CLASS} AS predicted
FROM {score_rows(_VALIDATION_ROWS)}"""

VALIDATION_METRICS = f"""
SELECT count(*) AS matches, count(*) FILTER (predicted = target) AS correct,
       avg((predicted = target)::INT) AS accuracy, {LOG_LOSS} AS log_loss
FROM ({VALIDATION_SCORES})"""

CONFUSION_MATRIX = f"""
SELECT actual, count(*) FILTER (predicted = 0) AS predicted_h,
       count(*) FILTER (predicted = 1) AS predicted_d,
       count(*) FILTER (predicted = 2) AS predicted_a
FROM (VALUES (0, 'H'), (1, 'D'), (2, 'A')) classes(target, actual)
LEFT JOIN ({VALIDATION_SCORES}) USING (target)
GROUP BY actual"""

EARLY_STOPPING_CURVE = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {_VALIDATION_ROWS}),
margins AS (
    SELECT row_no, round_no, {format_each("sum(m{0}) OVER so_far AS m{0}", range(3))}
    FROM (SELECT row_no, round_no, {MARGINS} FROM {predict_leaves("numbered")} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY row_no ORDER BY round_no)
), losses AS MATERIALIZED (
    SELECT round_no, {LOG_LOSS} AS log_loss
    FROM (SELECT round_no, target, {SOFTMAX} FROM margins JOIN numbered USING (row_no))
    GROUP BY ALL
), curve AS (
    SELECT now.*, first(past.round_no ORDER BY past.log_loss, past.round_no) AS best_round
    FROM losses now JOIN losses past ON past.round_no <= now.round_no GROUP BY ALL
)
SELECT *, round_no = max(best_round) OVER () AS is_best
FROM curve
WHERE round_no <= ALL (SELECT round_no FROM curve WHERE round_no = best_round + 30)"""

_ABLATED_INPUTS = f"""(
    SELECT target, input_no,
           list_transform(inputs, lambda x, i: CASE WHEN i <> input_no + 1 THEN x END) AS inputs
    FROM {_VALIDATION_ROWS}, range(-1, 18) removed(input_no))"""

FEATURE_IMPORTANCE = f"""
WITH losses AS MATERIALIZED (
    SELECT input_no::INT AS input_no, {LOG_LOSS} AS loss
    FROM {score_rows(_ABLATED_INPUTS)} GROUP BY ALL)
SELECT input_no, {MODEL_INPUTS}[input_no + 1] AS feature, loss AS log_loss_without,
       (SELECT loss FROM losses WHERE input_no = -1) AS log_loss_full,
       row_number() OVER (ORDER BY round(loss, 9) DESC, input_no)::INT AS position
FROM losses WHERE input_no >= 0"""
