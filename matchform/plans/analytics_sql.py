"""DuckDB reference queries for standings, streaks and ratings."""

from matchform.plans.common_sql import MATCH_COLUMNS, RESULTS, format_each, team_rows
from matchform.plans.prediction_sql import PREDICT_FIXTURES

_SEASON_TEAM_ROWS = team_rows(
    f"(FROM {RESULTS} WHERE competition IS NOT NULL AND season IS NOT NULL)"
)

LEAGUE_STANDINGS = f"""
SELECT *, rank() OVER (PARTITION BY competition, season
           ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS position
FROM (
    SELECT competition, season, team, count(*) AS played, count(*) FILTER (goal_diff > 0) AS won,
           count(*) FILTER (goal_diff = 0) AS drawn, count(*) FILTER (goal_diff < 0) AS lost,
           {format_each("sum({0})::BIGINT AS {0}", ["goals_for", "goals_against", "points"])}
    FROM {_SEASON_TEAM_ROWS} GROUP BY competition, season, team)"""

TABLE_POSITION_BEFORE_MATCH = f"""
WITH sides AS {_SEASON_TEAM_ROWS},
gains AS (SELECT competition, season, team, match_day, sum(points) AS won FROM sides GROUP BY ALL),
mornings AS (
    SELECT competition, season, team, match_day,
           coalesce(sum(won) OVER (PARTITION BY competition, season, team ORDER BY match_day
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS total
    FROM (SELECT DISTINCT competition, season, team FROM sides)
    JOIN (SELECT DISTINCT competition, season, match_day FROM sides) USING (competition, season)
    LEFT JOIN gains USING (competition, season, team, match_day)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY competition, season, match_day ORDER BY total DESC) AS place
    FROM mornings)
SELECT line_id, competition, season, match_day,
       {format_each("max(total) FILTER (side = '{0}') AS {0}_points", ["home", "away"])},
       {format_each("max(place) FILTER (side = '{0}') AS {0}_position", ["home", "away"])}
FROM sides JOIN ranked USING (competition, season, team, match_day)
GROUP BY ALL"""

PROJECTED_STANDINGS = f"""
WITH pending AS (
    FROM (SELECT p.*, competition, season FROM ({PREDICT_FIXTURES}) p JOIN fixtures USING (line_id)
          QUALIFY line_id = max(line_id) OVER (PARTITION BY match_day, p.home_team, p.away_team))
    ANTI JOIN {RESULTS} USING ({MATCH_COLUMNS})
    WHERE competition IS NOT NULL AND season IS NOT NULL AND home_team <> away_team
), to_come AS (
    SELECT competition, season, team, count(*) AS fixtures, sum(3 * prob_win + prob_d) AS expected
    FROM (SELECT *, unnest([home_team, away_team]) AS team, unnest([prob_h, prob_a]) AS prob_win
          FROM pending)
    GROUP BY ALL
), projected AS (
    SELECT competition, season, team, coalesce(s.points, 0) AS points,
           coalesce(fixtures, 0) AS remaining,
           coalesce(s.points, 0) + coalesce(expected, 0) AS projected_points
    FROM to_come FULL JOIN ({LEAGUE_STANDINGS}) s USING (competition, season, team))
SELECT *, row_number() OVER (PARTITION BY competition, season
           ORDER BY round(projected_points, 6) DESC, team) AS projected_position
FROM projected SEMI JOIN pending USING (competition, season)"""

OUTCOME_BASE_RATES = f"""
SELECT ['competition_season', 'competition', 'season', 'all'][1 + grouping(competition, season)]
           AS level,
       competition, season, count(*) AS matches, avg((outcome = 'H')::INT) AS home_share,
       avg((outcome = 'D')::INT) AS draw_share, avg((outcome = 'A')::INT) AS away_share,
       avg(fthg) AS home_goals_avg, avg(ftag) AS away_goals_avg
FROM {RESULTS} GROUP BY CUBE (competition, season) HAVING count(*) > 0"""

TEAM_STREAKS = f"""
WITH numbered AS (
    SELECT team, match_day, CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS kind,
           row_number() OVER (PARTITION BY team ORDER BY match_day, line_id) AS n
    FROM {team_rows(RESULTS)}
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY team, kind ORDER BY n) AS run,
           n - row_number() OVER (PARTITION BY team, kind = 'L' ORDER BY n) AS spell
    FROM numbered
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY team, kind, run) AS run_length,
           count(*) OVER (PARTITION BY team, kind = 'L', spell) AS spell_length
    FROM islands)
SELECT team, coalesce(max(run_length) FILTER (kind = 'W'), 0) AS longest_wins,
       first(match_day ORDER BY run_length DESC, n) FILTER (kind = 'W') AS longest_wins_from,
       coalesce(max(spell_length) FILTER (kind <> 'L'), 0) AS longest_unbeaten,
       coalesce(max(run_length) FILTER (kind = 'L'), 0) AS longest_losses,
       arg_max(kind, n) AS current_kind, arg_max(run_length, n) AS current_length
FROM runs GROUP BY team"""

_ITERATION_TEMPLATE = """
    attack_{1} AS MATERIALIZED (
        SELECT s.team, (5 + sum(goals_for)) / (5 + sum(own_base * rate)) AS rate
        FROM sides s JOIN defence_{0} o ON o.team = s.opponent GROUP BY ALL),
    defence_{1} AS MATERIALIZED (
        SELECT s.team, (5 + sum(goals_against)) / (5 + sum(other_base * rate)) AS rate
        FROM sides s JOIN attack_{1} o ON o.team = s.opponent GROUP BY ALL)"""

ATTACK_DEFENCE_RATINGS = f"""
WITH sides AS MATERIALIZED (
    SELECT *, avg(goals_for) OVER (PARTITION BY side) AS own_base,
           avg(goals_against) OVER (PARTITION BY side) AS other_base
    FROM {team_rows(RESULTS)}),
defence_0 AS (SELECT team, count(*) AS matches, 1 AS rate FROM sides GROUP BY team),
{", ".join(_ITERATION_TEMPLATE.format(iteration, iteration + 1) for iteration in range(10))}
SELECT team, matches, a.rate AS attack, d.rate AS defence
FROM defence_0 JOIN attack_10 a USING (team) JOIN defence_10 d USING (team)"""

TEAM_POOLS = f"""
WITH RECURSIVE sides AS {team_rows(RESULTS)},
linked AS (SELECT team, opponent FROM sides GROUP BY ALL HAVING count(DISTINCT side) = 2),
reach(team, other) AS (
    SELECT DISTINCT team, team FROM sides
    UNION SELECT reach.team, opponent FROM reach JOIN linked ON linked.team = reach.other)
SELECT team, min(other) AS pool, count(*) AS pool_size,
       (SELECT count(*) FROM linked WHERE linked.team = reach.team) AS links
FROM reach GROUP BY team"""
