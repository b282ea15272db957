"""DuckDB SQL queries for ingesting, validating and maintaining match data."""

from matchform.plans.common_sql import (
    FORM_COLUMNS,
    HISTORY,
    LATEST_MESSAGES,
    MATCH_COLUMNS,
    OUTCOME,
    RESULTS,
    format_each,
    results,
    with_match_day,
    with_features,
)

_REQUIRED_HEADERS = ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
_EXPECTED_FILES = [
    "Train1.csv",
    "Train2.csv",
    "Train3.csv",
    "Train4.csv",
    "Train5.csv",
    "Test.csv",
]

_RECORDS = r"""(
    SELECT folder, file_name, record_no, [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^,"])*)', 1)] AS fields
    FROM (
        SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (SELECT folder, file_name, regexp_extract_all(
                  regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
              FROM season_files)))"""
_FIELD_TEMPLATE = "r.fields[list_position(h.fields, '{0}')] AS {0}"
_PARSE_GOALS_TEMPLATE = (
    r"nullif(regexp_extract({0}, '^(-?[0-9]{{1,9}})(\.0+)?$', 1), '')::INT AS {0}"
)

LOAD_SEASON_FILES = f"""
WITH records AS {_RECORDS}
SELECT folder, file_name, Date AS match_date, HomeTeam AS home_team, AwayTeam AS away_team,
       {format_each(_PARSE_GOALS_TEMPLATE, ["fthg", "ftag"])}, FTR AS ftr
FROM (SELECT folder, file_name, {format_each(_FIELD_TEMPLATE, _REQUIRED_HEADERS)}
      FROM records r JOIN records h USING (folder, file_name)
      WHERE r.record_no > 1 AND h.record_no = 1)"""

CHECK_SEASON_FOLDERS = f"""
SELECT folder,
       coalesce(string_agg(file_name, ', ' ORDER BY place) FILTER (file_id IS NULL), '')
           AS missing_files,
       coalesce(string_agg(file_name, ', ' ORDER BY place) FILTER (
           file_id IS NOT NULL AND list_has_all(fields, {_REQUIRED_HEADERS}) IS NOT TRUE), '')
           AS bad_headers,
       missing_files = '' AND bad_headers = '' AS ready
FROM (SELECT DISTINCT folder, unnest({_EXPECTED_FILES}) AS file_name, unnest(range(6)) AS place
      FROM season_files)
LEFT JOIN season_files USING (folder, file_name)
LEFT JOIN (FROM {_RECORDS} WHERE record_no = 1) USING (folder, file_name)
GROUP BY folder"""

VALIDATE_MATCH_LINES = f"""
SELECT line_id, problem, match_date, home_team, away_team
FROM (
    SELECT *, unnest([
        CASE WHEN match_day IS NULL THEN 'bad_date' END,
        CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team' END,
        CASE WHEN home_team = away_team THEN 'same_team' END,
        CASE WHEN home_team LIKE ' %' OR home_team LIKE '% '
               OR away_team LIKE ' %' OR away_team LIKE '% ' THEN 'padded_team' END,
        CASE WHEN fthg IS NULL OR ftag IS NULL THEN 'missing_score' END,
        CASE WHEN fthg < 0 OR ftag < 0 THEN 'negative_score' END,
        CASE WHEN ftr IS NULL OR ftr NOT IN ('H', 'D', 'A') THEN 'bad_result' END,
        CASE WHEN ftr IN ('H', 'D', 'A') AND ftr <> {OUTCOME} THEN 'result_mismatch' END,
        CASE WHEN match_day IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
              AND line_id < last_line THEN 'repeated_match' END]) AS problem
    FROM (SELECT *, max(line_id) OVER (PARTITION BY {MATCH_COLUMNS}) AS last_line
          FROM {with_match_day("match_history")}))
WHERE problem IS NOT NULL"""

SCHEDULE_CLASHES = f"""
SELECT team, match_day, count(*) AS line_count, count(DISTINCT (home_team, away_team)) AS matches,
       min(line_id) AS first_line_id, CASE WHEN matches = 1 THEN 'repeat' ELSE 'clash' END AS kind
FROM (SELECT *, unnest(list_distinct([home_team, away_team])) AS team
      FROM {HISTORY} WHERE home_team IS NOT NULL AND away_team IS NOT NULL)
GROUP BY team, match_day HAVING count(*) > 1"""

MISSING_RETURN_MATCHES = f"""
WITH met AS (
    SELECT competition, season, home_team, away_team, min(match_day) AS reverse_match_day
    FROM {RESULTS} GROUP BY ALL
), seasons AS (
    SELECT competition, season, count(DISTINCT list_sort([home_team, away_team])) AS pairs,
           (count(*) - pairs) / pairs AS returned_share
    FROM met GROUP BY competition, season)
SELECT expected.*, returned_share
FROM (SELECT * REPLACE (away_team AS home_team, home_team AS away_team) FROM met) expected
ANTI JOIN met USING (competition, season, home_team, away_team)
JOIN seasons USING (competition, season)
WHERE returned_share >= 0.9"""

RECONCILE_HISTORY = f"""
WITH later AS {results("validation_matches")},
s AS (FROM later UNION ALL BY NAME FROM {results("train_matches")} ANTI JOIN later USING ({MATCH_COLUMNS}))
SELECT {MATCH_COLUMNS},
       CASE WHEN h.fthg IS NULL THEN 'not_in_history' WHEN s.fthg IS NULL THEN 'not_in_seasons'
            ELSE 'score_differs' END AS issue,
       h.fthg AS history_fthg, h.ftag AS history_ftag, s.fthg AS season_fthg, s.ftag AS season_ftag
FROM {RESULTS} h FULL JOIN s USING ({MATCH_COLUMNS})
WHERE (h.fthg IS DISTINCT FROM s.fthg OR h.ftag IS DISTINCT FROM s.ftag)
  AND match_day BETWEEN (SELECT min(match_day) FROM s) AND (SELECT max(match_day) FROM s)"""

PUBLISH_RESULTS = f"""
SELECT {MATCH_COLUMNS}, line_id, fthg, ftag, outcome, competition, season, versions FROM {RESULTS}"""

MERGE_RESULT_FEED = f"""
SELECT {MATCH_COLUMNS}, coalesce(w.fthg, r.fthg) AS fthg, coalesce(w.ftag, r.ftag) AS ftag,
       CASE WHEN r.line_id IS NULL THEN 'inserted'
            WHEN w.fthg <> r.fthg OR w.ftag <> r.ftag THEN 'updated' ELSE 'kept' END AS change
FROM {RESULTS} r FULL JOIN {LATEST_MESSAGES} w USING ({MATCH_COLUMNS})
WHERE kind IS DISTINCT FROM 'void'"""

REFRESH_MATCH_FEATURES = f"""
SELECT {MATCH_COLUMNS},
       CASE WHEN old.fthg IS NULL THEN 'insert' WHEN new.fthg IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       {format_each("new.{0}", FORM_COLUMNS)}
FROM {with_features(RESULTS, MATCH_COLUMNS, MATCH_COLUMNS)} old
FULL JOIN {with_features(f"({MERGE_RESULT_FEED})", MATCH_COLUMNS, MATCH_COLUMNS)} new USING ({MATCH_COLUMNS})
WHERE old.fthg IS NULL OR new.fthg IS NULL
   OR [{format_each("old.{0}", FORM_COLUMNS)}] IS DISTINCT FROM [{format_each("new.{0}", FORM_COLUMNS)}]"""
