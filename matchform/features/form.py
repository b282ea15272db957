"""Team form features: rolling and cumulative means over each team's previous matches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, lit, nvl2

from matchform.features.lines import (
    filter_dated_lines,
    pivot_sides,
    side_name,
    explode_sides,
    team_rows,
    with_match_day,
)
from matchform.functions.matches import MATCH_KEY_COLUMNS, match_key
from matchform.operators.timeline import Timeline

DEFAULT_WINDOW = 5
# Maps each form feature to the team-row column it averages, in model input order.
ROLLING_FEATURES = {
    "gf_avg": "goals_for",
    "ga_avg": "goals_against",
    "gd_avg": "goal_diff",
    "pts_avg": "points",
    "win_rate": "win",
}
CUMULATIVE_FEATURES = {
    "gf_cumu": "goals_for",
    "ga_cumu": "goals_against",
    "pts_cumu": "points",
}
FORM_FEATURES = [*ROLLING_FEATURES, *CUMULATIVE_FEATURES]
FORM_COLUMNS = [f"{side}_{name}" for side in ("home", "away") for name in FORM_FEATURES]
# Sort order within a team. If the same team is on both sides, its home row sorts first.
LINE_ORDER = ("match_day", "line_id", "is_away")


def validate_window(window: int) -> None:
    """Raise ``ValueError`` if the window size is less than 1."""
    if window < 1:
        raise ValueError(f"The form window must be at least 1, not {window}")


def team_timeline(
    lines: DataFrame,
    scope_cols: Sequence[str] = (),
    order_cols: Sequence[str] = LINE_ORDER,
) -> Timeline:
    """Build a team timeline from raw ``lines``, keeping undated ones to parse only the sample."""
    team_df = explode_sides(with_match_day(lines))
    return Timeline.measure(
        team_df, [*scope_cols, "team"], order_cols, draw_by=[*scope_cols, "line_id"]
    )


def with_form(
    df: DataFrame,
    timeline: Timeline,
    window: int = DEFAULT_WINDOW,
    include_current: bool = False,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the eight form features to team rows.

    The current row is excluded unless ``include_current`` is set. A missing score counts toward
    the rolling window size but is not averaged, and makes the cumulative goal means null for one
    row. Rows with a null team get null features.

    Also adds ``matches``, the number of rows the features cover, and ``next_day``, a pruning hint
    holding the date of the team's next row, or null if unknown.

    To keep rows narrow, pass ``match_day`` and the ``team_score_columns`` as ``derived``
    expressions. A ``matches`` entry gives the match count a row represents in cumulative means.
    """
    validate_window(window)
    offset = 0 if include_current else 1
    goal_cols = ("goals_for", "goals_against")
    inputs = {name: col(name) for name in ("match_day", *ROLLING_FEATURES.values())}
    inputs |= {"matches": lit(1), **(derived or {})}

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(1 - offset - window, -offset)
        return {
            **{
                name: avg(inputs[source]).over(frame)
                for name, source in ROLLING_FEATURES.items()
            },
            **{
                f"_last_{name}": lag(inputs[name], offset).over(window_spec)
                for name in goal_cols
            },
            "next_day": lead(inputs["match_day"]).over(window_spec),
        }

    totals = {
        "matches": inputs["matches"],
        **{f"_all_{name}": inputs[name] for name in CUMULATIVE_FEATURES.values()},
        **{
            f"_known_{name}": nvl2(inputs[name], inputs["matches"], lit(0))
            for name in goal_cols
        },
    }
    feature_exprs = {name: name for name in ROLLING_FEATURES} | {
        name: (
            f"IF(_last_{source} IS NULL, NULL, _all_{source} / _known_{source})"
            if source in goal_cols
            else f"_all_{source} / nullifzero(matches)"
        )
        for name, source in CUMULATIVE_FEATURES.items()
    }
    scanned = timeline.scan(
        df,
        totals=totals,
        inclusive=include_current,
        recent=build_window_columns,
        lookback=window,
    )
    form_cols = [
        F.expr(f"IF(team IS NULL, NULL, {expr}) AS {name}")
        for name, expr in feature_exprs.items()
    ]
    return scanned.select(*df.columns, *form_cols, "matches", "next_day")


def dated_team_rows(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return team rows for ``lines`` with a valid date, keeping match columns and ``extra_cols``."""
    return team_rows(
        filter_dated_lines(lines).select(
            "line_id", *MATCH_KEY_COLUMNS, "fthg", "ftag", *extra_cols
        )
    )


def team_stats(lines: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return one row per dated line and non-null team, with score and form features."""
    form_df = with_form(dated_team_rows(lines), team_timeline(lines), window).filter(
        "team IS NOT NULL"
    )
    return form_df.select(
        "line_id",
        side_name(),
        "match_day",
        "team",
        *ROLLING_FEATURES.values(),
        *FORM_FEATURES,
    )


def match_features(lines: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return one row per dated line, with both teams' pre-match form features."""
    form_df = with_form(dated_team_rows(lines, "ftr"), team_timeline(lines), window)
    return pivot_sides(form_df, ["line_id"], FORM_FEATURES).select(
        "line_id",
        *MATCH_KEY_COLUMNS,
        "ftr",
        match_key().alias("match_key"),
        *FORM_COLUMNS,
    )
