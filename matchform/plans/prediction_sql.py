"""DuckDB SQL queries for fixture predictions and unseen teams."""

from string import ascii_lowercase, ascii_uppercase

from matchform.plans.common_sql import (
    MATCH_COLUMNS,
    PREDICTED_RESULT,
    filter_dated,
    format_each,
    encode_features,
    score_rows,
    with_match_day,
)
from matchform.plans.features_sql import FIXTURE_FEATURES, FRESH_FIXTURE_FEATURES


def _predictions(features_sql: str) -> str:
    return f"""
        SELECT line_id, {MATCH_COLUMNS}, {PREDICTED_RESULT} AS predicted_result, prob_h, prob_d, prob_a
        FROM {score_rows(encode_features(f"({features_sql})"))}"""


PREDICT_FIXTURES = _predictions(FIXTURE_FEATURES)

PREDICTIONS_FILE = f"SELECT * EXCLUDE (line_id) FROM ({PREDICT_FIXTURES})"

STALE_FORM_IMPACT = f"""
SELECT line_id, {format_each("s.prob_{0} AS stale_prob_{0}", "hda")}, s.predicted_result AS stale_result,
       {format_each("f.prob_{0} AS fresh_prob_{0}", "hda")}, f.predicted_result AS fresh_result,
       stale_result <> fresh_result AS flipped
FROM ({PREDICT_FIXTURES}) s JOIN ({_predictions(FRESH_FIXTURE_FEATURES)}) f USING (line_id)"""

UNSCORED_FIXTURES = f"""
SELECT line_id, match_date, home_team, away_team, competition, season, CASE
           WHEN match_day IS NULL THEN 'bad_date'
           WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
           WHEN home_team NOT IN (SELECT team FROM model_teams)
             OR away_team NOT IN (SELECT team FROM model_teams) THEN 'unseen_team' END AS reason
FROM {with_match_day("fixtures")} WHERE reason IS NOT NULL"""

UNSEEN_TEAMS = f"""
SELECT team, row_number() OVER (ORDER BY team) AS position,
       count(DISTINCT line_id) AS fixture_lines, min(match_day) AS first_day
FROM (SELECT *, unnest([home_team, away_team]) AS team FROM {filter_dated("fixtures")})
ANTI JOIN model_teams USING (team)
WHERE team IS NOT NULL
GROUP BY team"""

_NORMALIZED_TEAM = (
    f"translate(trim(team, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)
# DuckDB computes edit distance in bytes, so remap each pair to single-byte characters first.
_REMAP_CHARS_TEMPLATE = """coalesce(array_to_string(
    [chr(instr(u.name || k.name, c)::INT) FOR c IN split({0}.name, '') IF c <> ''], ''), '')"""

UNSEEN_TEAM_SUGGESTIONS = f"""
WITH u AS (SELECT team, {_NORMALIZED_TEAM} AS name FROM ({UNSEEN_TEAMS})),
k AS (SELECT *, {_NORMALIZED_TEAM} AS name FROM model_teams),
pairs AS (
    SELECT u.team, k.team AS suggestion, team_code,
           levenshtein({format_each(_REMAP_CHARS_TEMPLATE, "uk")})::INT AS distance
    FROM u JOIN k ON abs(length(u.name) - length(k.name)) <= 2)
SELECT team, suggestion, team_code, distance
FROM u LEFT JOIN (FROM pairs WHERE distance <= 2) USING (team)
QUALIFY row_number() OVER (PARTITION BY team ORDER BY distance, team_code) = 1"""

EXTEND_TEAM_DICTIONARY = f"""
SELECT team, team_code, false AS is_new FROM model_teams
UNION ALL
SELECT team,
       (SELECT coalesce(max(team_code), -1) FROM model_teams) + row_number() OVER (ORDER BY team),
       true
FROM (SELECT DISTINCT unnest([home_team, away_team]) AS team
      FROM {filter_dated("(FROM match_history UNION ALL BY NAME FROM fixtures)")})
ANTI JOIN model_teams USING (team)
WHERE team IS NOT NULL"""
