"""Parse match line dates and reshape between one row per line and one row per side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, expr, lead, struct

from matchform.functions.dates import date_key, parse_day
from matchform.functions.matches import (
    MATCH_KEY_COLUMNS,
    goal_diff,
    match_key,
    points,
    win_flag,
)
from matchform.operators.numbering import number_rows


def _parse_match_day(lines: DataFrame) -> Column:
    is_string = dict(lines.dtypes)["match_date"] == "string"
    return parse_day(col("match_date") if is_string else date_key("match_date"))


def with_match_day(lines: DataFrame) -> DataFrame:
    """Add ``match_day`` parsed from ``match_date`` (string, date or timestamp); null if invalid."""
    return lines.withColumn("match_day", _parse_match_day(lines))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid ``match_date`` and add the parsed ``match_day``."""
    # The generator blocks predicate pushdown, so each date is parsed once, not once per filter.
    parsed = lines.withColumn("match_day", explode(array(_parse_match_day(lines))))
    return parsed.filter("match_day IS NOT NULL")


def keyed_matches(lines: DataFrame) -> DataFrame:
    """Return the dated lines with their match key and chronological row number."""
    dated_lines = filter_dated_lines(lines).select(
        "line_id", *MATCH_KEY_COLUMNS, "fthg", "ftag", "ftr"
    )
    return number_rows(dated_lines, ["match_day", "line_id"], "position").select(
        "line_id",
        "position",
        *MATCH_KEY_COLUMNS,
        "fthg",
        "ftag",
        "ftr",
        match_key().alias("match_key"),
    )


def explode_sides(lines: DataFrame) -> DataFrame:
    """Explode each line into two rows with ``is_away``, ``team`` and ``opponent``, in one scan."""
    return lines.selectExpr("*", "explode(array(false, true)) AS is_away").selectExpr(
        "*",
        "IF(is_away, away_team, home_team) AS team",
        "IF(is_away, home_team, away_team) AS opponent",
    )


def side_name() -> Column:
    """Return the ``side`` column (``home`` or ``away``) for :func:`explode_sides` rows."""
    return expr("IF(is_away, 'away', 'home') AS side")


def team_rows(lines: DataFrame) -> DataFrame:
    """Apply :func:`explode_sides` and add the score from each team's perspective."""
    return with_team_score(explode_sides(lines))


def team_score_columns(is_away: str = "is_away") -> dict[str, Column]:
    """Return the goal, points and win expressions for the side selected by ``is_away``."""
    scored = expr(f"IF({is_away}, ftag, fthg)")
    conceded = expr(f"IF({is_away}, fthg, ftag)")
    return {
        "goals_for": scored,
        "goals_against": conceded,
        "goal_diff": goal_diff(scored, conceded),
        "points": points(scored, conceded),
        "win": win_flag(scored, conceded),
    }


def with_team_score(df: DataFrame) -> DataFrame:
    """Add the columns from :func:`team_score_columns`."""
    return df.withColumns(team_score_columns())


def pivot_sides(
    df: DataFrame, line_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot :func:`explode_sides` rows to one per line, with ``home_`` and ``away_`` ``columns``.

    Rows are partitioned by ``line_key`` rather than by team, so duplicate matches never fan out.
    """
    # If ``team`` is present, rebuild both team names from it instead of carrying them on both rows.
    pivot_cols = ["team", *columns] if "team" in df.columns else columns
    line_window = Window.partitionBy(*line_key).orderBy("is_away")
    pivoted = df.withColumn(
        "_away", lead(struct(*pivot_cols)).over(line_window)
    ).filter("NOT is_away")
    home_cols = {f"home_{name}": col(name) for name in pivot_cols}
    away_cols = {f"away_{name}": col(f"_away.{name}") for name in pivot_cols}
    return pivoted.withColumns(home_cols | away_cols).drop(
        "_away", "is_away", *pivot_cols
    )
