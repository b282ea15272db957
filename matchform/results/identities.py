"""Entity resolution for team names: map alternate spellings to a canonical name."""

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    lower,
    min_by,
    regexp_replace,
    struct,
    translate,
    trim,
)

from matchform.features.lines import explode_sides, with_match_day
from matchform.functions.matches import SEASON_KEY_COLUMNS
from matchform.operators.sieve import BloomFilter
from matchform.operators.similarity import similar_strings
from matchform.sources.scratch import materialize

# A canonical name must be at least this many times as frequent as its misspelling.
MIN_FREQUENCY_RATIO = 4
# Minimum fraction of a misspelling's lines in the canonical team's competitions and seasons.
MIN_SHARED_FRACTION = 0.5
# Maximum fraction of a misspelling's match days on which the canonical team has another opponent.
MAX_CLASH_FRACTION = 0.25


def suggest_known_teams(unseen_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Suggest the closest dictionary name within two edits, if any, for each unseen ``team``.

    Matching ignores leading and trailing spaces and ASCII case. Ties go to the lowest team code.
    """
    normalized_team = translate(trim("team"), ascii_uppercase, ascii_lowercase)
    queries_df = materialize(unseen_df.select("team", normalized_team.alias("query")))
    known_df = dictionary_df.groupBy(normalized_team.alias("known")).agg(
        F.min("team_code").alias("team_code"),
        min_by("team", "team_code").alias("suggestion"),
    )
    nearest_df = (
        similar_strings(queries_df.select("query"), known_df.select("known"))
        .join(known_df, "known")
        .groupBy("query")
        .agg(F.min(struct("distance", "team_code", "suggestion")).alias("best"))
    )
    return queries_df.join(nearest_df, "query", "left").select(
        "team", "best.suggestion", "best.team_code", "best.distance"
    )


def normalize_name(name: Column | str) -> Column:
    """Apply NFKD normalization, strip accents, collapse and trim whitespace, and lowercase."""

    @arrow_udf("string")
    def normalize_nfkd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    unaccented = regexp_replace(normalize_nfkd(name), r"\p{Mn}", "")
    return lower(trim(regexp_replace(unaccented, r"\s+", " ")))


def _find_similar_names(names_df: DataFrame, team_seasons_df: DataFrame) -> DataFrame:
    """Find pairs of normalized names within two edits, pruning those that cannot be merged.

    Competition is the blocking key. A misspelling has at least ``MIN_SHARED_FRACTION`` of its lines
    in the canonical team's competitions, so it is enough to search its competitions from smallest
    to largest until the remainder hold less than that fraction. Competitions in which no name is
    at least ``MIN_FREQUENCY_RATIO`` times as frequent are also skipped.
    """
    counts_df = (
        team_seasons_df.dropna()
        .groupBy("team", "competition")
        .agg(F.sum("count").alias("count"))
    )
    team_competitions_df = materialize(counts_df.join(names_df, "team"))
    competition_stats_df = team_competitions_df.groupBy("competition").agg(
        count("*").alias("entrants"), F.max("lines").alias("most_lines")
    )
    size_window = Window.partitionBy("team").orderBy(desc("entrants"), "competition")
    cumulative_fraction = F.sum("count").over(size_window) / F.sum("count").over(
        Window.partitionBy("team")
    )
    queries_df = (
        team_competitions_df.join(competition_stats_df, "competition")
        .withColumn("share", cumulative_fraction)
        .filter(
            f"share >= {MIN_SHARED_FRACTION} AND lines * {MIN_FREQUENCY_RATIO} <= most_lines"
        )
    )
    blocking_keys = ["competition"]
    fuzzy_df = similar_strings(
        queries_df.select("plain", *blocking_keys),
        team_competitions_df.select("plain", *blocking_keys),
        blocking_keys,
    )
    exact_df = names_df.selectExpr(
        "plain AS query", "plain AS known", "0 AS distance"
    ).distinct()
    return fuzzy_df.filter("distance > 0").unionByName(exact_df)


def _find_alias_candidates(
    names_df: DataFrame, team_seasons_df: DataFrame
) -> DataFrame:
    """Pair each ``team`` with similar, more frequent names as ``canonical_team`` candidates."""
    most_frequent = min_by(struct("team", "lines"), struct(-col("lines"), "team"))
    canonical_df = names_df.groupBy(col("plain").alias("known")).agg(
        most_frequent.alias("club")
    )
    return (
        names_df.join(
            _find_similar_names(names_df, team_seasons_df), expr("plain = query")
        )
        .join(canonical_df, "known")
        .filter(
            f"team != club.team AND (distance = 0 OR lines * {MIN_FREQUENCY_RATIO} <= club.lines)"
        )
        .select("team", "lines", "distance", col("club.team").alias("canonical_team"))
    )


def _with_schedule_evidence(
    candidates_df: DataFrame, appearances_df: DataFrame, team_seasons_df: DataFrame
) -> DataFrame:
    """Add columns that compare the schedules of each candidate pair.

    ``shared`` is the fraction of the alias's lines in the canonical team's competitions and
    seasons, ``clashing`` is the fraction of its match days on which that team has a different
    opponent, and ``met`` is whether the two played each other.
    """
    pair_keys = ["team", "canonical_team"]
    day_keys = ["team", "match_day"]
    alias_appearances_df = materialize(
        BloomFilter.of(candidates_df, ["team"]).passing(appearances_df, ["team"])
    )

    canonical_seasons_df = team_seasons_df.selectExpr(
        "team AS canonical_team", "competition", "season", "1 AS entered"
    )
    overlap_df = (
        candidates_df.join(team_seasons_df.dropna(), "team")
        .join(canonical_seasons_df, ["canonical_team", "competition", "season"], "left")
        .groupBy(*pair_keys)
        .agg(expr("sum(count * zeroifnull(entered)) / sum(count) AS shared"))
    )
    # A duplicate line under another spelling has the same opponent, so it is not a clash.
    alias_days_df = alias_appearances_df.groupBy(*day_keys).agg(
        F.min("opponent").alias("opponent")
    )
    alias_days_df = materialize(
        candidates_df.select(*pair_keys).join(alias_days_df, "team")
    )
    canonical_days_df = (
        BloomFilter.of(alias_days_df, ["canonical_team", "match_day"])
        .passing(appearances_df, day_keys)
        .groupBy(col("team").alias("canonical_team"), "match_day")
        .agg(F.min("opponent").alias("other"))
    )
    clash_rates_df = (
        alias_days_df.join(canonical_days_df, ["canonical_team", "match_day"], "left")
        .groupBy(*pair_keys)
        .agg(expr("count_if(opponent != other) / count(*) AS clashing"))
    )
    head_to_head_df = alias_appearances_df.selectExpr(
        "team", "opponent AS canonical_team", "true AS met"
    ).distinct()
    evidence_df = (
        candidates_df.join(overlap_df, pair_keys, "left")
        .join(clash_rates_df, pair_keys, "left")
        .join(head_to_head_df, pair_keys, "left")
    )
    return evidence_df.fillna({"shared": 0.0, "clashing": 0.0, "met": False})


def resolve_identities(lines_df: DataFrame) -> DataFrame:
    """Map each team name in ``lines_df`` to its ``canonical_team``, with a ``reason``.

    A ``variant`` differs from a more frequent name only in case, accents or whitespace. A
    ``misspelling`` is within two edits of a much more frequent name, appears in that team's
    competitions and rarely clashes with its schedule. Teams that played each other are never
    merged. All other names are ``canonical`` and map to themselves.
    """
    team_seasons_df = materialize(
        explode_sides(lines_df)
        .filter("team IS NOT NULL")
        .groupBy("team", *SEASON_KEY_COLUMNS)
        .count()
    )
    team_counts_df = team_seasons_df.groupBy("team").agg(F.sum("count").alias("count"))
    names_df = materialize(
        team_counts_df.select(
            "team", col("count").alias("lines"), normalize_name("team").alias("plain")
        )
    )
    appearances_df = explode_sides(with_match_day(lines_df)).select(
        "team", "opponent", "match_day"
    )
    candidates_df = materialize(_find_alias_candidates(names_df, team_seasons_df))
    candidates_df = _with_schedule_evidence(
        candidates_df, appearances_df, team_seasons_df
    )
    alias_condition = f"distance = 0 OR shared >= {MIN_SHARED_FRACTION} AND clashing <= {MAX_CLASH_FRACTION}"
    accepted_df = materialize(candidates_df.filter(f"NOT met AND ({alias_condition})"))
    # Drop mappings whose target is itself an alias, so one lookup resolves any name.
    direct_mappings_df = accepted_df.join(
        accepted_df.selectExpr("team AS canonical_team"), "canonical_team", "anti"
    )
    best_mappings_df = direct_mappings_df.groupBy("team").agg(
        expr("min(struct(distance, -shared AS unshared, canonical_team)) AS best")
    )
    return names_df.join(best_mappings_df, "team", "left").selectExpr(
        "team",
        "coalesce(best.canonical_team, team) AS canonical_team",
        "CASE WHEN best IS NULL THEN 'canonical' WHEN best.distance = 0 THEN 'variant'"
        " ELSE 'misspelling' END AS reason",
        "lines AS appearances",
    )


def apply_identities(lines_df: DataFrame, identities_df: DataFrame) -> DataFrame:
    """Replace each team name in ``lines_df`` with its ``canonical_team``.

    Nearly all lines contain no alias; a Bloom filter lets them skip the joins and avoid a shuffle.
    """
    aliases_df = identities_df.filter("team != canonical_team")
    bloom_filter = BloomFilter.of(aliases_df, ["team"])
    flagged_df = bloom_filter.mark(
        bloom_filter.mark(lines_df, ["home_team"], "_home"), ["away_team"], "_away"
    )
    renamed_df = flagged_df.filter("_home OR _away")
    unchanged_df = flagged_df.filter("NOT (_home OR _away)")
    for team_col in ("home_team", "away_team"):
        lookup_df = aliases_df.selectExpr(
            f"team AS {team_col}", "canonical_team AS _usual"
        )
        renamed_df = renamed_df.join(lookup_df, team_col, "left")
        renamed_df = renamed_df.withColumn(team_col, coalesce("_usual", team_col)).drop(
            "_usual"
        )
    return unchanged_df.unionByName(renamed_df).select(*lines_df.columns)
