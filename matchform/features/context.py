"""Additional leakage-free pre-match features: rest, multi-window form, venue and opponents.

Functions that take ``results`` expect one complete line per match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from matchform.features.form import (
    DEFAULT_WINDOW,
    ROLLING_FEATURES,
    validate_window,
    dated_team_rows,
    team_timeline,
    with_form,
)
from matchform.features.lines import pivot_sides, side_name, team_rows
from matchform.functions.matches import MATCH_KEY_COLUMNS, goal_diff, points
from matchform.operators.timeline import Timeline

_SCORES = {"gf": "goals_for", "ga": "goals_against", "pts": "points"}


def _non_null_team_rows(lines: DataFrame) -> DataFrame:
    return dated_team_rows(lines).filter("team IS NOT NULL")


def previous_match_and_rest(lines: DataFrame) -> DataFrame:
    """Compute match number, previous score, rest days and prior 14-day match count per team row."""

    def build_lag_features(window_spec: WindowSpec) -> dict[str, Column]:
        rest_days = datediff("match_day", lag("match_day").over(window_spec))
        scores = {
            f"prev_{name}": lag(name).over(window_spec) for name in _SCORES.values()
        }
        return scores | {"rest_days": rest_days}

    team_df = _non_null_team_rows(lines)
    numbered = team_timeline(lines).scan(
        team_df, totals={"match_no": lit(1)}, inclusive=True, recent=build_lag_features
    )
    window_14d = (
        Window.partitionBy("team").orderBy(unix_date("match_day")).rangeBetween(-14, -1)
    )
    match_counts = (
        team_df.groupBy("team", "match_day")
        .count()
        .withColumn("matches_14d", zeroifnull(F.sum("count").over(window_14d)))
    )
    return numbered.join(match_counts, ["team", "match_day"]).select(
        "line_id",
        side_name(),
        "team",
        "match_day",
        "match_no",
        *[f"prev_{name}" for name in _SCORES.values()],
        "rest_days",
        "matches_14d",
    )


def multi_window_form(
    lines: DataFrame, windows: Sequence[int] = (3, 10, 38)
) -> DataFrame:
    """Compute the five rolling features for each size in ``windows`` with one shuffle and sort."""
    validate_window(min(windows))

    def build_rolling_means(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{size}": avg(source).over(window_spec.rowsBetween(-size, -1))
            for size in windows
            for name, source in ROLLING_FEATURES.items()
        }

    scanned = team_timeline(lines).scan(
        _non_null_team_rows(lines), recent=build_rolling_means, lookback=max(windows)
    )
    feature_cols = [f"{name}_{size}" for size in windows for name in ROLLING_FEATURES]
    return scanned.select("line_id", side_name(), "team", "match_day", *feature_cols)


def opponent_strength(lines: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute recent points, opponent points per game and strength of schedule per team row."""
    timeline = team_timeline(lines)
    line_window = Window.partitionBy("line_id").orderBy("is_away")
    opponent_points = coalesce(
        lead("pts_cumu").over(line_window), lag("pts_cumu").over(line_window)
    )
    team_df = with_form(_non_null_team_rows(lines), timeline, window)
    team_df = team_df.withColumn("opponent_pts_cumu", opponent_points)

    def build_schedule_strength(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(-window, -1)
        return {"schedule_strength": avg("opponent_pts_cumu").over(frame)}

    return timeline.scan(
        team_df, recent=build_schedule_strength, lookback=window
    ).select(
        "line_id",
        side_name(),
        "team",
        "opponent",
        "pts_avg",
        "opponent_pts_cumu",
        "schedule_strength",
    )


def venue_form(results: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute the home team's recent home form and the away team's recent away form per result.

    ``results`` is read more than once.
    """
    validate_window(window)
    feature_cols = [f"{name}_avg" for name in _SCORES]

    def build_rolling_means(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(-window, -1)
        return {
            name: avg(source).over(frame)
            for name, source in zip(feature_cols, _SCORES.values())
        }

    team_df = team_rows(results)
    timeline = Timeline.measure(
        team_df, ["team", "is_away"], ["match_day", "line_id"], ["line_id"]
    )
    pivoted = pivot_sides(
        timeline.scan(team_df, recent=build_rolling_means, lookback=window),
        ["line_id"],
        feature_cols,
    )
    return pivoted.selectExpr(
        "line_id",
        *MATCH_KEY_COLUMNS,
        *[f"home_{name} AS host_{name}" for name in feature_cols],
        *[f"away_{name} AS guest_{name}" for name in feature_cols],
    )


def head_to_head_form(results: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Summarize prior meetings and the home team's recent head-to-head form for each result."""
    validate_window(window)
    # A pair of teams has at most two results per day, which bounds the window partition size.
    pair_window = Window.partitionBy(
        least(*MATCH_KEY_COLUMNS[1:]), greatest(*MATCH_KEY_COLUMNS[1:])
    )
    window_spec = pair_window.orderBy("match_day", "line_id")
    frame = window_spec.rowsBetween(-window, -1)
    first_is_home = expr("home_team < away_team")
    home_margin = goal_diff(col("fthg"), col("ftag"))
    first_margin = when(first_is_home, home_margin).otherwise(-home_margin)
    zero = lit(0)

    def average_for_home(first_team_stat: Column, second_team_stat: Column) -> Column:
        means = avg(first_team_stat).over(frame), avg(second_team_stat).over(frame)
        return when(first_is_home, means[0]).otherwise(means[1])

    return results.select(
        "line_id",
        *MATCH_KEY_COLUMNS,
        (row_number().over(window_spec) - 1).cast("bigint").alias("meetings"),
        lag("match_day").over(window_spec).alias("last_meeting"),
        average_for_home(points(first_margin, zero), points(zero, first_margin)).alias(
            "h2h_pts_avg"
        ),
        average_for_home(first_margin, -first_margin).alias("h2h_gd_avg"),
    )


def decayed_form(results: DataFrame) -> DataFrame:
    """Compute exponentially weighted means of prior results per team and day (365-day half-life).

    Each weight is a ratio of two exponentials that each depend on a single date, so the weighted
    sums reduce to running sums. These stay well within the double range for all supported years.
    """
    daily = team_rows(results).groupBy("team", "match_day")
    daily = daily.agg(
        count("*").alias("played"), *[F.sum(c).alias(c) for c in _SCORES.values()]
    )
    history_window = Window.partitionBy("team").orderBy("match_day")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    date_weight = F.pow(2.0, unix_date("match_day") / 365)

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * date_weight).over(history_window)

    total_weight = weighted_sum("played")
    return daily.select(
        "team",
        "match_day",
        zeroifnull(total_weight / date_weight).alias("weight_sum"),
        *[
            (weighted_sum(source) / total_weight).alias(f"{name}_decayed")
            for name, source in _SCORES.items()
        ],
    )
