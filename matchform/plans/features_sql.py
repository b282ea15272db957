"""DuckDB reference queries for the feature tables."""

from itertools import combinations

from matchform.plans.common_sql import (
    FORM_METRICS,
    FORM_COLUMNS,
    HISTORY,
    LINE_ORDER,
    MATCH_COLUMNS,
    MATCH_KEY,
    RESULTS,
    SIDE_FORM_COLUMNS,
    filter_dated,
    format_each,
    team_form,
    team_rows,
    with_features,
)

KEYED_MATCHES = f"""
SELECT line_id, row_number() OVER (ORDER BY match_day, line_id) AS position, {MATCH_COLUMNS},
       fthg, ftag, ftr, {MATCH_KEY} AS match_key
FROM {HISTORY}"""

TEAM_STATS = f"""
SELECT line_id, side, match_day, team, goals_for, goals_against, goal_diff, points, win,
       {format_each("{0}", FORM_METRICS)}
FROM {team_form(HISTORY)}"""

MATCH_FEATURES = f"""
SELECT line_id, {MATCH_COLUMNS}, ftr, {MATCH_KEY} AS match_key, {format_each("{0}", FORM_COLUMNS)}
FROM {with_features(HISTORY)}"""


def _daily_form(skip: int) -> str:
    return f"""(
        SELECT team, match_day AS played_on, match_no, {format_each("{0}", FORM_METRICS)}
        FROM {team_form(HISTORY, skip=skip)}
        QUALIFY match_no = max(match_no) OVER (PARTITION BY team, match_day))"""


def _fixture_form(skip: int, after: str) -> str:
    return f"""
        WITH daily AS {_daily_form(skip)}
        SELECT line_id, {MATCH_COLUMNS}, {MATCH_KEY} AS match_key, {SIDE_FORM_COLUMNS}
        FROM {filter_dated("fixtures")} f
        ASOF LEFT JOIN daily h ON h.team = f.home_team AND f.match_day {after} h.played_on
        ASOF LEFT JOIN daily a ON a.team = f.away_team AND f.match_day {after} a.played_on"""


FIXTURE_FEATURES = _fixture_form(skip=1, after=">=")

LATEST_FORM_BY_SIDE = f"""
SELECT line_id, side, f.team, match_day, played_on AS recorded_on, {format_each("{0}", FORM_METRICS)}
FROM (SELECT *, unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS team
      FROM {filter_dated("fixtures")}) f
ASOF LEFT JOIN {_daily_form(skip=1)} d ON d.team = f.team AND match_day >= played_on"""

FRESH_FIXTURE_FEATURES = (
    f"SELECT * EXCLUDE (match_key) FROM ({_fixture_form(skip=0, after='>')})"
)

FORM_INTERVALS = f"""
SELECT team, played_on + 1 AS valid_from,
       lead(played_on) OVER (PARTITION BY team ORDER BY played_on) AS valid_to,
       match_no AS matches, {format_each("{0}", FORM_METRICS)}
FROM {_daily_form(skip=0)}"""

PREVIOUS_MATCH_AND_REST = f"""
SELECT line_id, side, team, match_day, row_number() OVER t AS match_no,
       {format_each("lag({0}) OVER t AS prev_{0}", ["goals_for", "goals_against", "points"])},
       (match_day - lag(match_day) OVER t)::INT AS rest_days,
       count(*) OVER (PARTITION BY team ORDER BY match_day
           RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS matches_14d
FROM {team_rows(HISTORY)}
WINDOW t AS (PARTITION BY team ORDER BY {LINE_ORDER})"""

_WINDOW_MEANS = """
    avg(goals_for) OVER w{0} AS gf_avg_{0}, avg(goals_against) OVER w{0} AS ga_avg_{0},
    avg(goal_diff) OVER w{0} AS gd_avg_{0}, avg(points) OVER w{0} AS pts_avg_{0},
    avg(win) OVER w{0} AS win_rate_{0}"""

MULTI_WINDOW_FORM = f"""
SELECT line_id, side, team, match_day, {format_each(_WINDOW_MEANS, [3, 10, 38])}
FROM {team_rows(HISTORY)}
WINDOW t AS (PARTITION BY team ORDER BY {LINE_ORDER}),
       {format_each("w{0} AS (t ROWS BETWEEN {0} PRECEDING AND 1 PRECEDING)", [3, 10, 38])}"""

OPPONENT_STRENGTH = f"""
WITH form AS {team_form(HISTORY)}
SELECT t.line_id, t.side, t.team, t.opponent, t.pts_avg, o.pts_cumu AS opponent_pts_cumu,
       avg(o.pts_cumu) OVER (PARTITION BY t.team ORDER BY t.match_no
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS schedule_strength
FROM form t LEFT JOIN form o ON o.line_id = t.line_id AND o.side <> t.side"""

VENUE_FORM = f"""
SELECT line_id, {MATCH_COLUMNS},
       avg(fthg) OVER host AS host_gf_avg, avg(ftag) OVER host AS host_ga_avg,
       avg(CASE outcome WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) OVER host AS host_pts_avg,
       avg(ftag) OVER guest AS guest_gf_avg, avg(fthg) OVER guest AS guest_ga_avg,
       avg(CASE outcome WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) OVER guest AS guest_pts_avg
FROM {RESULTS}
WINDOW host AS (PARTITION BY home_team ORDER BY match_day, line_id
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       guest AS (PARTITION BY away_team ORDER BY match_day, line_id
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

HEAD_TO_HEAD_FORM = f"""
SELECT line_id, {MATCH_COLUMNS}, count(met_on) AS meetings, max(met_on) AS last_meeting,
       avg(points) FILTER (age <= 5) AS h2h_pts_avg, avg(goal_diff) FILTER (age <= 5) AS h2h_gd_avg
FROM (
    SELECT r.*, e.match_day AS met_on, e.points, e.goal_diff, row_number() OVER (
               PARTITION BY r.line_id ORDER BY e.match_day DESC, e.line_id DESC) AS age
    FROM {RESULTS} r LEFT JOIN {team_rows(RESULTS)} e
      ON e.team = r.home_team AND e.opponent = r.away_team
     AND (e.match_day, e.line_id) < (r.match_day, r.line_id))
GROUP BY ALL"""

DECAYED_FORM = f"""
WITH sides AS {team_rows(RESULTS)}
SELECT team, match_day, coalesce(sum(weight), 0) AS weight_sum,
       sum(weight * goals_for) / sum(weight) AS gf_decayed,
       sum(weight * goals_against) / sum(weight) AS ga_decayed,
       sum(weight * points) / sum(weight) AS pts_decayed
FROM (
    SELECT d.*, goals_for, goals_against, points,
           pow(0.5, (d.match_day - e.match_day) / 365) AS weight
    FROM (SELECT DISTINCT team, match_day FROM sides) d
    LEFT JOIN sides e ON e.team = d.team AND e.match_day < d.match_day)
GROUP BY ALL"""

_CORRELATION = """
    SELECT '{0}' AS feature_a, '{1}' AS feature_b, count(*) AS row_count,
           CASE WHEN min({0}) < max({0}) AND min({1}) < max({1}) THEN corr({0}, {1}) END
               AS correlation
    FROM features WHERE {0} IS NOT NULL AND {1} IS NOT NULL"""

FEATURE_CORRELATIONS = f"""
WITH features AS MATERIALIZED ({MATCH_FEATURES})
{" UNION ALL ".join(_CORRELATION.format(*pair) for pair in combinations(FORM_COLUMNS, 2))}"""

_UNPIVOT_FEATURES = f"unnest({FORM_COLUMNS}) AS feature, unnest([{format_each('{0}', FORM_COLUMNS)}]) AS value"

# Compute means over scaled integers to avoid floating-point summation error.
FEATURE_DRIFT = f"""
WITH seen AS (
    SELECT true AS in_train, {_UNPIVOT_FEATURES} FROM {with_features(filter_dated("train_matches"))}
    UNION ALL SELECT false, {_UNPIVOT_FEATURES} FROM ({FIXTURE_FEATURES})
), bins AS (
    SELECT feature, count(*) FILTER (in_train) AS t_rows, count(*) FILTER (NOT in_train) AS f_rows
    FROM seen
    GROUP BY feature,
             CASE WHEN value IS NOT NULL THEN greatest(-20, least(20, floor(4 * value))) END
), shares AS (
    SELECT *, (t_rows + 0.5) / (sum(t_rows) OVER w + 0.5 * count(*) OVER w) AS t,
           (f_rows + 0.5) / (sum(f_rows) OVER w + 0.5 * count(*) OVER w) AS f
    FROM bins WINDOW w AS (PARTITION BY feature)
), stability AS (
    SELECT feature, sum((f - t) * ln(f / t)) AS psi
    FROM shares GROUP BY ALL HAVING sum(t_rows) > 0 AND sum(f_rows) > 0
)
SELECT feature, avg((value IS NULL)::INT) FILTER (in_train) AS train_null_share,
       avg((value IS NULL)::INT) FILTER (NOT in_train) AS fixture_null_share,
       avg((value * 2 ** 52)::HUGEINT) FILTER (in_train) / 2 ** 52 AS train_mean,
       avg((value * 2 ** 52)::HUGEINT) FILTER (NOT in_train) / 2 ** 52 AS fixture_mean, psi
FROM (SELECT unnest({FORM_COLUMNS}) AS feature)
LEFT JOIN seen USING (feature) LEFT JOIN stability USING (feature)
GROUP BY ALL"""
