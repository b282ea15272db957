"""Column expressions for match keys, points, outcome labels and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from matchform.functions.dates import date_key

# The columns that identify a match.
MATCH_KEY_COLUMNS = ["match_day", "home_team", "away_team"]
# The columns that identify a league table.
SEASON_KEY_COLUMNS = ["competition", "season"]
# Home win, draw and away win, in the order of their class codes 0, 1 and 2.
OUTCOME_LABELS = ["H", "D", "A"]
# League points for each result.
WIN_POINTS, DRAW_POINTS, LOSS_POINTS = 3, 1, 0


def match_key() -> Column:
    """Concatenate the date, home team and away team with ``|``; null if any of them is null."""
    separator = lit("|")
    return concat(date_key("match_day"), separator, "home_team", separator, "away_team")


def points(scored: Column, conceded: Column) -> Column:
    """Return the league points for a score. A missing score counts as a draw."""
    return (
        when(scored > conceded, WIN_POINTS)
        .when(scored < conceded, LOSS_POINTS)
        .otherwise(DRAW_POINTS)
    )


def win_flag(scored: Column, conceded: Column) -> Column:
    """Return 1 for a win and 0 otherwise, including when the score is missing."""
    return when(scored > conceded, 1).otherwise(0)


def goal_diff(scored: Column, conceded: Column) -> Column:
    """Return goals scored minus conceded, as a bigint to avoid overflow on extreme scores."""
    return scored.cast("bigint") - conceded


def outcome() -> Column:
    """Derive the outcome label from ``fthg`` and ``ftag``; null if either is missing."""
    return expr(
        "CASE WHEN fthg > ftag THEN 'H' WHEN fthg = ftag THEN 'D' WHEN fthg < ftag THEN 'A' END"
    )


def encode_result(label: Column | str) -> Column:
    """Map an outcome label to its class code, or to null if the label is invalid."""
    codes = map_from_arrays(lit(OUTCOME_LABELS), lit(list(range(len(OUTCOME_LABELS)))))
    return try_element_at(codes, label)


def decode_result(code: Column | str) -> Column:
    """Map a class code to its outcome label."""
    return get(lit(OUTCOME_LABELS), code)


def has_both_teams() -> Column:
    """Return true if neither team is null."""
    return expr("home_team IS NOT NULL AND away_team IS NOT NULL")


def match_key_error() -> Column:
    """Return the match key's error code (``bad_date``, ``missing_team``), or null if valid."""
    return when(isnull("match_day"), "bad_date").when(~has_both_teams(), "missing_team")


def pairing_error() -> Column:
    """Extend :func:`match_key_error` with ``same_team`` for identical home and away teams."""
    return match_key_error().when(expr("home_team = away_team"), "same_team")


def score_error() -> Column:
    """Return the score's error code (``missing_score``, ``negative_score``), or null if valid."""
    return expr(
        "CASE WHEN fthg IS NULL OR ftag IS NULL THEN 'missing_score' "
        "WHEN fthg < 0 OR ftag < 0 THEN 'negative_score' END"
    )
