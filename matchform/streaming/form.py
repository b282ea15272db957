"""Incrementally update each team's form features from the result feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    inline,
    row_number,
    struct,
    try_divide,
)

from matchform.features.form import (
    CUMULATIVE_FEATURES,
    DEFAULT_WINDOW,
    FORM_FEATURES,
    ROLLING_FEATURES,
    validate_window,
)
from matchform.features.lines import with_team_score
from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.sources.scratch import Workspace
from matchform.streaming.job import StreamJob
from matchform.streaming.team_results import TEAM, TeamResults, in_buckets_of

_TOTAL_COLUMNS = ["matches", *CUMULATIVE_FEATURES.values()]
_RECENT_COLUMNS = [*MATCH_KEY_COLUMNS, *ROLLING_FEATURES.values()]


def get_latest_matches(df: DataFrame, window: int) -> DataFrame:
    """Return the latest ``window`` matches for each team.

    Spark applies the rank limit within each task before the shuffle, which avoids skew from hot
    team keys, provided that ``df`` hasn't already been joined by team.
    """
    recency_rank = row_number().over(
        Window.partitionBy(*TEAM).orderBy(*map(desc, MATCH_KEY_COLUMNS))
    )
    return (
        df.withColumn("age", recency_rank)
        .filter(col("age") <= window)
        .select(*TEAM, *_RECENT_COLUMNS)
    )


def _compute_total_deltas(changes: DataFrame) -> DataFrame:
    """Return signed deltas to team totals that add each new score and retract the old one."""
    scores = (
        "array(struct(1L AS sign, fthg, ftag), struct(-1L AS sign, was.fthg, was.ftag))"
    )
    signed = changes.selectExpr(*TEAM, "is_away", f"inline({scores})").filter(
        "fthg IS NOT NULL"
    )
    delta_exprs = [f"sign * {name} AS {name}" for name in CUMULATIVE_FEATURES.values()]
    return with_team_score(signed).selectExpr(*TEAM, "sign AS matches", *delta_exprs)


def _add_up(df: DataFrame) -> DataFrame:
    return df.groupBy(*TEAM).agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])


class LiveForm(StreamJob):
    """Maintains each team's current ``form`` and its underlying running totals and recent matches.

    Each batch updates only the affected teams. Older results are read only to backfill a team's
    rolling window after a match is voided.
    """

    def __init__(self, spark: SparkSession, out_dir: str, window: int = DEFAULT_WINDOW):
        super().__init__(spark, out_dir)
        validate_window(window)
        self.window = window
        self.results = TeamResults(self)
        self.form = self.table("form", key=TEAM)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.results.apply(self.results.hear(batch, batch_id), batch_id)
        totals = _add_up(_compute_total_deltas(changes))
        recent = with_team_score(changes.filter("fthg IS NOT NULL")).select(
            *TEAM, *_RECENT_COLUMNS
        )
        with Workspace(self.spark) as workspace:
            if self.form.exists():
                previous_form = self.form.read().filter(in_buckets_of(changes))
                previous_form = workspace.store(
                    previous_form.join(totals, TEAM, "left_semi")
                )
                totals = _add_up(
                    totals.unionByName(previous_form.select(*totals.columns))
                )
                unchanged = previous_form.select(*TEAM, inline("recent"))
                unchanged = unchanged.join(
                    changes, [*TEAM, *MATCH_KEY_COLUMNS], "left_anti"
                )
                recent = (
                    recent.unionByName(unchanged)
                    .unionByName(self._refills(changes))
                    .distinct()
                )
            rolling = (
                get_latest_matches(recent, self.window)
                .groupBy(*TEAM)
                .agg(
                    collect_list(struct(*_RECENT_COLUMNS)).alias("recent"),
                    F.max("match_day").alias("last_day"),
                    *[
                        avg(source).alias(name)
                        for name, source in ROLLING_FEATURES.items()
                    ],
                )
            )
            means = {
                name: try_divide(source, "matches")
                for name, source in CUMULATIVE_FEATURES.items()
            }
            updated_form = workspace.store(
                totals.join(rolling, TEAM, "left").withColumns(means)
            )
            self.form.upsert(
                updated_form.orderBy(*TEAM), batch_id, delete_if=col("matches") == 0
            )

    def _refills(self, changes: DataFrame) -> DataFrame:
        """Return the latest remaining matches for teams that had a match voided."""
        affected_teams = changes.filter("fthg IS NULL").select(*TEAM).distinct()
        stored = with_team_score(
            self.results.table.read().filter(in_buckets_of(affected_teams))
        )
        return get_latest_matches(stored, self.window).join(affected_teams, TEAM)

    def result(self) -> DataFrame:
        return self.form.read().select("team", "matches", "last_day", *FORM_FEATURES)
