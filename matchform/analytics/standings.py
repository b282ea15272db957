"""Final, pre-match and projected league standings.

Competition sizes are skewed (friendlies can include nearly every team), so ranking avoids shuffling
all of a competition's teams into a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, grouping_id, lit

from matchform.features.lines import pivot_sides, explode_sides, team_rows
from matchform.functions.matches import (
    SEASON_KEY_COLUMNS,
    DRAW_POINTS,
    MATCH_KEY_COLUMNS,
    WIN_POINTS,
)
from matchform.operators.latest import latest_per_key
from matchform.operators.timeline import Timeline
from matchform.sources.scratch import materialize


def _season_team_rows(results: DataFrame) -> DataFrame:
    return team_rows(results.dropna(subset=SEASON_KEY_COLUMNS))


def _season_records(results: DataFrame) -> DataFrame:
    agg_exprs = [
        "count(*) AS played",
        "count_if(goal_diff > 0) AS won",
        "count_if(goal_diff = 0) AS drawn",
        "count_if(goal_diff < 0) AS lost",
        *[
            f"sum({name}) AS {name}"
            for name in ("goals_for", "goals_against", "points")
        ],
    ]
    return (
        _season_team_rows(results)
        .groupBy(*SEASON_KEY_COLUMNS, "team")
        .agg(*map(F.expr, agg_exprs))
    )


def league_standings(results: DataFrame) -> DataFrame:
    """Rank teams in each competition and season by points, goal difference and goals scored.

    Only distinct sort keys are ranked, so tied teams share a position.
    """
    sort_keys = {
        "_points": -col("points"),
        "_difference": F.expr("goals_against - goals_for"),
        "_scored": -col("goals_for"),
    }
    teams = materialize(_season_records(results))
    records = teams.withColumns(sort_keys)
    ranked = Timeline.measure(
        records,
        SEASON_KEY_COLUMNS,
        list(sort_keys),
        draw_by=[*SEASON_KEY_COLUMNS, "team"],
    ).scan(
        records.groupBy(*SEASON_KEY_COLUMNS, *sort_keys).count(),
        totals={"ahead": col("count")},
    )
    joined = records.join(ranked, [*SEASON_KEY_COLUMNS, *sort_keys])
    return joined.select(*teams.columns, (col("ahead") + 1).alias("position"))


def table_position_before_match(results: DataFrame) -> DataFrame:
    """Return both teams' season points and position as of the start of each result's match day.

    Points never decrease, so the teams above a given total are those that passed it on an earlier
    day. Each side of a result emits a lookup event and, if it earned points, a gain event sorted
    after that day's lookups. A running sum per team gives its points, and a running sum per points
    total counts the teams that passed it, so the full standings are never materialized.
    ``results`` is read more than once.
    """
    order_by = ["match_day", "is_gain", "line_id", "is_away"]
    events_expr = "explode(IF(points > 0, array(false, true), array(false))) AS is_gain"
    events = _season_team_rows(results).selectExpr("*", events_expr)
    by_team = Timeline.measure(
        events, [*SEASON_KEY_COLUMNS, "team"], order_by, draw_by=["line_id"]
    )
    events = by_team.scan(events, totals={"held": F.expr("IF(is_gain, points, 0)")})
    events = materialize(
        events.select(*SEASON_KEY_COLUMNS, *order_by, "held", "points")
    )

    levels_expr = (
        "explode(sequence(held, IF(is_gain, held + points - 1, held))) AS points"
    )
    level_events = events.selectExpr(*SEASON_KEY_COLUMNS, *order_by, levels_expr)
    by_level = Timeline.measure(
        level_events, [*SEASON_KEY_COLUMNS, "points"], order_by, draw_by=["line_id"]
    )
    level_events = by_level.scan(level_events, totals={"above": F.expr("int(is_gain)")})
    pre_match = level_events.filter("NOT is_gain").withColumn(
        "position", col("above") + 1
    )
    return pivot_sides(pre_match, ["line_id"], ["points", "position"]).select(
        "line_id",
        *SEASON_KEY_COLUMNS,
        "match_day",
        "home_points",
        "away_points",
        "home_position",
        "away_position",
    )


def open_fixtures(results: DataFrame, predictions: DataFrame) -> DataFrame:
    """Materialize the unplayed fixtures, keeping the latest prediction per match by ``line_id``.

    ``predictions`` holds scored fixture lines with their competition and season.
    """
    lines = predictions.select(
        "line_id", *MATCH_KEY_COLUMNS, *SEASON_KEY_COLUMNS, "prob_h", "prob_d", "prob_a"
    )
    latest = latest_per_key(lines, MATCH_KEY_COLUMNS, ["line_id"]).dropna(
        subset=SEASON_KEY_COLUMNS
    )
    return materialize(
        latest.filter("home_team != away_team").join(
            results, MATCH_KEY_COLUMNS, "left_anti"
        )
    )


def projected_standings(results: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Rank teams in unfinished seasons by points earned plus expected in :func:`open_fixtures`."""
    expected = f"{WIN_POINTS} * IF(is_away, prob_a, prob_h) + {DRAW_POINTS} * prob_d AS expected"
    remaining = explode_sides(fixtures).selectExpr(
        *SEASON_KEY_COLUMNS, "team", "0 AS points", expected
    )
    active_results = results.join(
        materialize(fixtures.select(*SEASON_KEY_COLUMNS).distinct()),
        SEASON_KEY_COLUMNS,
        "left_semi",
    )
    played = team_rows(active_results).selectExpr(
        *SEASON_KEY_COLUMNS, "team", "points", "double(NULL) AS expected"
    )
    agg_exprs = [
        "sum(points) AS points",
        "count(expected) AS remaining",
        "sum(points) + zeroifnull(sum(expected)) AS projected_points",
    ]
    teams = (
        remaining.unionByName(played)
        .groupBy(*SEASON_KEY_COLUMNS, "team")
        .agg(*map(F.expr, agg_exprs))
    )
    # Round so that floating-point summation order doesn't affect the ranking of tied projections.
    standings = materialize(
        teams.withColumn("_behind", -F.round("projected_points", 6))
    )
    timeline = Timeline.measure(standings, SEASON_KEY_COLUMNS, ["_behind", "team"])
    return timeline.number(standings, "projected_position").drop("_behind")


def outcome_base_rates(results: DataFrame) -> DataFrame:
    """Compute outcome shares and mean goals by competition, by season, by both, and overall."""
    sums = {
        "home_share": "count_if(fthg > ftag)",
        "draw_share": "count_if(fthg = ftag)",
        "away_share": "count_if(fthg < ftag)",
        "home_goals_avg": "sum(fthg)",
        "away_goals_avg": "sum(ftag)",
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into four.
    season_totals = results.groupBy(*SEASON_KEY_COLUMNS).agg(
        count("*").alias("matches"),
        *[F.expr(expr).alias(name) for name, expr in sums.items()],
    )
    levels = lit(["competition_season", "competition", "season", "all"])
    rates = season_totals.cube(*SEASON_KEY_COLUMNS).agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("matches").alias("matches"),
        *[(F.sum(name) / F.sum("matches")).alias(name) for name in sums],
    )
    return rates.select("level", *SEASON_KEY_COLUMNS, "matches", *sums)
