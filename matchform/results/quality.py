"""Data quality checks for lines that feature building would silently drop, miscount or mislabel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    least,
    lit,
    split,
    when,
    zeroifnull,
)

from matchform.features.lines import filter_dated_lines, explode_sides, with_match_day
from matchform.functions.matches import (
    SEASON_KEY_COLUMNS,
    MATCH_KEY_COLUMNS,
    encode_result,
    has_both_teams,
    outcome,
)
from matchform.results.resolve import filter_complete_lines
from matchform.sources.scratch import materialize

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid lines with all their columns and a ``problems`` array of failed checks."""
    grouped_by_match = (
        filter_dated_lines(lines_df)
        .filter(has_both_teams())
        .groupBy(*MATCH_KEY_COLUMNS)
    )
    duplicates_df = grouped_by_match.agg(
        F.max("line_id").alias("last_line"), count("*").alias("lines")
    )
    # Materialize so the join can broadcast this side when small and split skewed keys otherwise.
    duplicates_df = materialize(duplicates_df.filter("lines > 1").drop("lines"))
    checks = {
        "bad_date": isnull("match_day"),
        "missing_team": ~has_both_teams(),
        "same_team": expr("home_team = away_team"),
        "padded_team": expr(
            "home_team != trim(home_team) OR away_team != trim(away_team)"
        ),
        "missing_score": expr("fthg IS NULL OR ftag IS NULL"),
        "negative_score": expr("fthg < 0 OR ftag < 0"),
        "bad_result": encode_result("ftr").isNull(),
        "result_mismatch": encode_result("ftr") != encode_result(outcome()),
        "repeated_match": expr("line_id < last_line"),
    }
    failed_checks = concat_ws(
        ",", *[when(condition, name) for name, condition in checks.items()]
    )
    return (
        with_match_day(lines_df)
        .join(duplicates_df, MATCH_KEY_COLUMNS, "left")
        .filter(failed_checks != "")
        .select(*lines_df.columns, split(failed_checks, ",").alias("problems"))
    )


def find_schedule_clashes(lines_df: DataFrame) -> DataFrame:
    """Find the days on which a team appears in multiple lines.

    ``kind`` is ``repeat`` for duplicates of one match and ``clash`` for different matches.
    """
    matches = (
        filter_dated_lines(lines_df)
        .filter(has_both_teams())
        .groupBy(*MATCH_KEY_COLUMNS)
    )
    matches = matches.agg(count("*").alias("lines"), F.min("line_id").alias("line_id"))
    return (
        explode_sides(matches)
        .filter("NOT is_away OR team != opponent")
        .groupBy("team", "match_day")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("matches"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter("line_count > 1")
        .withColumn("kind", expr("IF(matches = 1, 'repeat', 'clash')"))
    )


def find_missing_return_matches(
    results_df: DataFrame, min_completeness: float = 0.9
) -> DataFrame:
    """Find return matches missing from the results of finished home-and-away seasons.

    A missing match distorts both teams' subsequent form, and row-level checks cannot detect it. A
    season counts as finished once the fraction of its team pairs that have played at both venues
    reaches ``min_completeness``, which excludes cups, friendlies and seasons in progress.
    """
    pairs = results_df.dropna(subset=SEASON_KEY_COLUMNS).groupBy(
        *SEASON_KEY_COLUMNS,
        least(*MATCH_KEY_COLUMNS[1:]).alias("one"),
        greatest(*MATCH_KEY_COLUMNS[1:]).alias("other"),
    )
    pairs = pairs.agg(
        expr("any(home_team < away_team) AS one_hosted"),
        expr("any(home_team > away_team) AS other_hosted"),
        F.min("match_day").alias("reverse_match_day"),
    )
    pairs = materialize(pairs)
    has_return_match = expr("one_hosted AND other_hosted")
    seasons_df = pairs.groupBy(*SEASON_KEY_COLUMNS).agg(
        avg(has_return_match.cast("int")).alias("returned_share")
    )
    finished_seasons_df = materialize(
        seasons_df.filter(col("returned_share") >= min_completeness)
    )
    return (
        pairs.filter(~has_return_match)
        .join(finished_seasons_df, SEASON_KEY_COLUMNS)
        .selectExpr(
            *SEASON_KEY_COLUMNS,
            "IF(one_hosted, other, one) AS home_team",
            "IF(one_hosted, one, other) AS away_team",
            "reverse_match_day",
            "returned_share",
        )
    )


def reconcile(
    history_df: DataFrame, train_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Return matches that differ between the history and the season files, with both scores.

    Validation lines take precedence over training lines. Only the date range covered by the season
    files is compared. A single aggregation deduplicates and aligns all three inputs.
    """
    history_df, train_df, validation_df = (
        filter_complete_lines(df).select(
            *MATCH_KEY_COLUMNS, "line_id", "fthg", "ftag", lit(name).alias("source")
        )
        for name, df in (
            ("history", history_df),
            ("train", train_df),
            ("validation", validation_df),
        )
    )
    seasons_df = train_df.unionByName(validation_df)
    start_date, end_date = seasons_df.agg(
        F.min("match_day"), F.max("match_day")
    ).first()
    combined_df = seasons_df.unionByName(
        history_df.filter(col("match_day").between(start_date, end_date))
    )

    def get_latest_goals(goal_col: str, *sources: str) -> Column:
        """Return the latest ``goal_col`` value from the first of ``sources`` that has the match."""
        expr_template = f"max_by({goal_col}, line_id) FILTER (WHERE source = '{{}}')"
        return coalesce(*[expr(expr_template.format(source)) for source in sources])

    goal_cols = ("fthg", "ftag")
    scores_df = combined_df.groupBy(*MATCH_KEY_COLUMNS).agg(
        *[
            get_latest_goals(goal_col, "history").alias(f"history_{goal_col}")
            for goal_col in goal_cols
        ],
        *[
            get_latest_goals(goal_col, "validation", "train").alias(
                f"season_{goal_col}"
            )
            for goal_col in goal_cols
        ],
    )
    issue = expr("""CASE WHEN history_fthg IS NULL THEN 'not_in_history'
                WHEN season_fthg IS NULL THEN 'not_in_seasons'
                WHEN history_fthg != season_fthg OR history_ftag != season_ftag THEN 'score_differs'
           END AS issue""")
    return scores_df.select(
        *MATCH_KEY_COLUMNS, issue, *scores_df.columns[len(MATCH_KEY_COLUMNS) :]
    ).filter("issue IS NOT NULL")


def estimate_season_coverage(lines_df: DataFrame) -> DataFrame:
    """Count lines and estimate distinct teams, matches and pairings, per season and overall.

    Only fixed-size HyperLogLog sketches are shuffled. The overall row has a null season and is
    computed by merging the per-season sketches.
    """
    sketch_exprs = {
        "hosts": "home_team",
        "guests": "away_team",
        "matches": "match_day, home_team, away_team",
        "pairings": "least(home_team, away_team), greatest(home_team, away_team)",
    }
    valid_df = filter_dated_lines(
        lines_df.filter(has_both_teams()).filter("season IS NOT NULL")
    )
    seasons_df = valid_df.groupBy("season").agg(
        count("*").alias("line_count"),
        *[
            hll_sketch_agg(expr(f"xxhash64({columns})"), SKETCH_BITS).alias(name)
            for name, columns in sketch_exprs.items()
        ],
    )
    overall_df = seasons_df.agg(
        zeroifnull(F.sum("line_count")).alias("line_count"),
        *[hll_union_agg(name).alias(name) for name in sketch_exprs],
    )
    return seasons_df.unionByName(overall_df, allowMissingColumns=True).select(
        "season",
        "line_count",
        hll_sketch_estimate(hll_union("hosts", "guests")).alias("teams"),
        hll_sketch_estimate("matches").alias("matches"),
        hll_sketch_estimate("pairings").alias("pairings"),
    )
