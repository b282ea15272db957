"""Build a feature table with one row per result, and refresh it for late-arriving results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from matchform.features.form import (
    CUMULATIVE_FEATURES,
    DEFAULT_WINDOW,
    FORM_FEATURES,
    FORM_COLUMNS,
    with_form,
)
from matchform.features.lines import team_score_columns, pivot_sides, explode_sides
from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.operators.sieve import BloomFilter
from matchform.operators.timeline import Timeline
from matchform.results.resolve import compute_result_changes
from matchform.sources.scratch import materialize

# Number of team hash buckets, which caps the size of the broadcast of earliest change dates.
TEAM_BUCKETS = 2**20
# Most teams fill their form window within this many days per match. Only affects performance.
DAYS_PER_MATCH = 40

_RESULT_COLUMNS = [*MATCH_KEY_COLUMNS, "fthg", "ftag"]
# Sorted by (home team, away team), a team's same-day matches form three groups: away at opponents
# that sort before it, home, and all other away matches. One integer encodes the date and group.
_SORT_KEY_EXPR = (
    "4 * unix_date(match_day) + IF(is_away, IF(opponent < team, 0, 2), 1) AS turn"
)
_DAY = "date_from_unix_date(shiftright(turn, 2))"
_IS_AWAY = "(turn & 1) = 0"


def _explode_compact_sides(results: DataFrame) -> DataFrame:
    """Explode results into home and away rows, with no redundant columns to limit shuffle size."""
    return explode_sides(results).selectExpr(
        "team", "opponent", _SORT_KEY_EXPR, "fthg", "ftag"
    )


def _add_form(sides: DataFrame, timeline: Timeline, window: int) -> DataFrame:
    """Add form features to :func:`_explode_compact_sides` rows, allowing ``folded`` aggregates."""
    derived = {
        "match_day": expr(_DAY),
        "matches": lit(1),
        **team_score_columns(_IS_AWAY),
    }
    if "folded" in sides.columns:
        sum_fields = sides.schema["folded"].dataType.names
        derived |= {
            name: coalesce(f"folded.{name}", derived[name]) for name in sum_fields
        }
    # Repartition first so that Spark doesn't add the derived score columns before the shuffle.
    sides = sides.repartition("team") if timeline.cuts is None else sides
    return with_form(sides, timeline, window, derived=derived)


def _restore_match_columns(form: DataFrame) -> DataFrame:
    """Restore the match key columns and ``is_away`` on the output of :func:`_add_form`."""
    return form.selectExpr(
        f"{_DAY} AS match_day",
        f"IF({_IS_AWAY}, opponent, team) AS home_team",
        f"IF({_IS_AWAY}, team, opponent) AS away_team",
        f"{_IS_AWAY} AS is_away",
        "fthg",
        "ftag",
        *FORM_FEATURES,
    )


def result_timeline(results: DataFrame) -> Timeline:
    """Build the team timeline. Results have no line ID, so same-day matches sort by team name."""
    return Timeline.measure(
        _explode_compact_sides(results), ["team"], ["turn", "opponent"]
    )


def result_features(results: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return each result's match key, score and form columns. Reads ``results`` more than once."""
    form = _add_form(_explode_compact_sides(results), result_timeline(results), window)
    return pivot_sides(
        _restore_match_columns(form), MATCH_KEY_COLUMNS, FORM_FEATURES
    ).select(*_RESULT_COLUMNS, *FORM_COLUMNS)


def _aggregate_old_sides(sides: DataFrame, window: int) -> DataFrame:
    """Pre-aggregate each team's rows from well before ``earliest`` into one row of ``folded`` sums.

    A team with too few matches between the cutoff and ``earliest`` to fill its window keeps all rows.
    """
    score_cols = team_score_columns(_IS_AWAY)
    is_old = expr(f"{_DAY} < earliest - {DAYS_PER_MATCH * window}")
    sums = {
        name: F.sum(when(is_old, score_cols[name]))
        for name in CUMULATIVE_FEATURES.values()
    }
    sums["matches"] = count_if(is_old)
    old_totals = struct(*(total.alias(name) for name, total in sums.items())).alias(
        "folded"
    )
    teams = sides.filter(f"{_DAY} < earliest").groupBy("team")
    teams = materialize(teams.agg(old_totals, count_if(~is_old).alias("newer")))
    teams = teams.filter("folded.matches > 0")
    idle_filter = BloomFilter.of(teams.filter(col("newer") < window), ["team"])
    detail_rows = idle_filter.mark(sides, ["team"], "idle").filter(
        col("idle") | ~is_old
    )
    summary_rows = idle_filter.held_back(teams, ["team"]).select(
        "team", lit(-(2**31)).alias("turn"), "folded"
    )
    return detail_rows.drop("idle", "earliest").unionByName(
        summary_rows, allowMissingColumns=True
    )


def _form_since(
    results: DataFrame, affected_teams: DataFrame, timeline: Timeline, window: int
) -> DataFrame:
    """Compute form for ``affected_teams`` from each team's ``since`` date onward.

    Rows are pruned before the shuffle, using the earliest ``since`` in their team's hash bucket.
    """
    bucket = pmod(xxhash64("team"), TEAM_BUCKETS).alias("bucket")
    earliest_dates = materialize(
        affected_teams.groupBy(bucket).agg(F.min("since").alias("earliest"))
    )

    def with_earliest(df: DataFrame) -> DataFrame:
        return (
            df.select("*", bucket)
            .join(broadcast(earliest_dates), "bucket")
            .drop("bucket")
        )

    sides = _aggregate_old_sides(with_earliest(_explode_compact_sides(results)), window)
    recent_form = with_earliest(_add_form(sides, timeline, window)).filter(
        f"{_DAY} >= earliest"
    )
    return _restore_match_columns(
        timeline.join(recent_form, affected_teams).filter(f"{_DAY} >= since")
    )


def feature_changes(
    stored: DataFrame, updates: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the rows to ``insert``, ``update`` or ``delete`` in stored :func:`result_features`.

    ``updates`` holds the latest feed update per match. Form is recomputed only for teams with
    changed results, and compared only from their earliest change date; unaffected opponents keep
    their stored values. A corrected match whose own form is unchanged is returned as a ``rescore``.

    Bloom filters reduce ``stored`` to candidate rows before each join.
    """
    updates = materialize(updates)
    update_filter = BloomFilter.of(updates, MATCH_KEY_COLUMNS)
    candidates = materialize(
        update_filter.passing(stored.select(*_RESULT_COLUMNS), MATCH_KEY_COLUMNS)
    )
    changes = materialize(compute_result_changes(candidates, updates))
    upserts = changes.filter("change != 'deleted'").select(*_RESULT_COLUMNS)
    merged = materialize(
        candidates.join(changes, MATCH_KEY_COLUMNS, "left_anti").unionByName(upserts)
    )
    updated_results = update_filter.held_back(
        stored.select(*_RESULT_COLUMNS), MATCH_KEY_COLUMNS
    ).unionByName(merged)
    affected_teams = materialize(
        explode_sides(changes).groupBy("team").agg(F.min("match_day").alias("since"))
    )
    form = materialize(
        _form_since(updated_results, affected_teams, result_timeline(stored), window)
    )

    def build_form_struct(prefix: str) -> str:
        return f"struct({', '.join(f'{prefix}{name} AS {name}' for name in FORM_FEATURES)})"

    new_features = form.groupBy(*MATCH_KEY_COLUMNS).agg(
        expr("struct(first(fthg) AS fthg, first(ftag) AS ftag) AS score"),
        expr(f"first({build_form_struct('')}) FILTER (WHERE NOT is_away) AS home"),
        expr(f"first({build_form_struct('')}) FILTER (WHERE is_away) AS away"),
    )
    filtered_stored = BloomFilter.of(form, MATCH_KEY_COLUMNS).passing(
        stored, MATCH_KEY_COLUMNS
    )
    old_features = filtered_stored.selectExpr(
        *MATCH_KEY_COLUMNS,
        "struct(fthg, ftag) AS old_score",
        f"{build_form_struct('home_')} AS old_home",
        f"{build_form_struct('away_')} AS old_away",
    )
    joined = new_features.join(old_features, MATCH_KEY_COLUMNS, "left").withColumns(
        {side: coalesce(side, f"old_{side}") for side in ("home", "away")}
    )
    changed = joined.selectExpr(
        *MATCH_KEY_COLUMNS,
        """CASE WHEN old_score IS NULL THEN 'insert'
                WHEN home != old_home OR away != old_away THEN 'update'
                WHEN score != old_score THEN 'rescore' END AS change""",
        "score.*",
        *[
            f"{side}.{name} AS {side}_{name}"
            for side in ("home", "away")
            for name in FORM_FEATURES
        ],
    )
    deleted = changes.filter("change = 'deleted'").selectExpr(
        *MATCH_KEY_COLUMNS, "'delete' AS change"
    )
    return changed.filter("change IS NOT NULL").unionByName(
        deleted, allowMissingColumns=True
    )
