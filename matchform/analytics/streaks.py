"""Winning, drawing, losing and unbeaten streaks per team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from matchform.features.lines import team_rows
from matchform.operators.timeline import Timeline

# The condition a result must meet to extend each streak type (win, draw, loss, unbeaten).
_STREAK_CONDITIONS = {
    "W": "goal_diff > 0",
    "D": "goal_diff = 0",
    "L": "goal_diff < 0",
    "U": "goal_diff >= 0",
}


def team_streaks(results: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak.

    Uses gaps and islands: a streak's id is the running count of earlier results that failed its
    condition. ``results`` is read more than once.
    """
    team_results = team_rows(results)
    break_flags = {
        f"broke_{kind}": expr(f"int(NOT {condition})")
        for kind, condition in _STREAK_CONDITIONS.items()
    }
    timeline = Timeline.measure(
        team_results, ["team"], ["match_day", "line_id"], draw_by=["line_id"]
    )
    scanned = timeline.scan(team_results, totals={"match_no": lit(1), **break_flags})
    stack_args = ", ".join(
        f"'{kind}', {condition}, broke_{kind}"
        for kind, condition in _STREAK_CONDITIONS.items()
    )
    streaks = (
        scanned.selectExpr(
            "*",
            f"stack({len(_STREAK_CONDITIONS)}, {stack_args}) AS (kind, extends, run)",
        )
        .filter("extends")
        .groupBy("team", "kind", "run")
        .agg(
            count("*").alias("length"),
            F.min("match_day").alias("began"),
            F.max("match_no").alias("ended"),
        )
    )
    agg_exprs = [
        "max(IF(kind = 'W', length, 0)) AS longest_wins",
        "min_by(began, struct(-length, ended)) FILTER (WHERE kind = 'W') AS longest_wins_from",
        "max(IF(kind = 'U', length, 0)) AS longest_unbeaten",
        "max(IF(kind = 'L', length, 0)) AS longest_losses",
        "max_by(kind, ended) FILTER (WHERE kind != 'U') AS current_kind",
        "max_by(length, ended) FILTER (WHERE kind != 'U') AS current_length",
    ]
    return streaks.groupBy("team").agg(*map(expr, agg_exprs))
