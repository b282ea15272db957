"""DuckDB SQL queries for the streaming jobs' output after all available input is processed."""

from matchform.plans.common_sql import (
    FORM_METRICS,
    LATEST_MESSAGES,
    MATCH_COLUMNS,
    OUTCOME,
    IS_VALID_MESSAGE,
    format_each,
    team_form,
    with_match_day,
)
from matchform.plans.forecasts_sql import settled_forecasts
from matchform.plans.prediction_sql import PREDICT_FIXTURES
from matchform.plans.results_sql import LOAD_SEASON_FILES

_PLAYED_MATCHES = f"(FROM {LATEST_MESSAGES} WHERE kind = 'result')"

SEASON_FILE_LEDGER = f"""
SELECT folder, file_name, count(r.folder) AS records, count(match_day) AS dated_records,
       count(match_day) FILTER (fthg IS NOT NULL AND ftag IS NOT NULL) AS scored_records,
       min(match_day) AS first_day, max(match_day) AS last_day
FROM season_files LEFT JOIN {with_match_day(f"({LOAD_SEASON_FILES})")} r USING (folder, file_name)
GROUP BY folder, file_name"""

LIVE_RESULTS = f"""
SELECT {MATCH_COLUMNS}, CASE kind WHEN 'result' THEN 'played' ELSE 'void' END AS status,
       {format_each("CASE kind WHEN 'result' THEN {0} END AS {0}", ["fthg", "ftag"])},
       competition, season, message_id, messages
FROM {LATEST_MESSAGES}"""

CURRENT_TEAM_FORM = f"""
SELECT team, match_no AS matches, match_day AS last_day, {format_each("{0}", FORM_METRICS)}
FROM {team_form(_PLAYED_MATCHES, MATCH_COLUMNS, skip=0)}
QUALIFY match_no = max(match_no) OVER (PARTITION BY team)"""

FEED_HEALTH = f"""
SELECT sent_at::DATE AS sent_day, hour(sent_at)::INT AS sent_hour, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (NOT {IS_VALID_MESSAGE}) AS unusable,
       count(DISTINCT message_id) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM {with_match_day("result_feed")} GROUP BY ALL"""

CURRENT_PREDICTIONS = f"""
SELECT {MATCH_COLUMNS}, predicted_result, prob_h, prob_d, prob_a,
       count(*) OVER same_match AS announcements, line_id AS last_line_id
FROM ({PREDICT_FIXTURES})
WINDOW same_match AS (PARTITION BY {MATCH_COLUMNS})
QUALIFY line_id = max(line_id) OVER same_match"""

DAILY_SETTLEMENT = f"""
SELECT model_name, match_day, count(*) AS settled,
       count(*) FILTER (predicted_result = {OUTCOME}) AS correct, avg(loss) AS log_loss
FROM {settled_forecasts(_PLAYED_MATCHES)} GROUP BY ALL"""
