"""The team dictionary, which encodes team names as integer model inputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from matchform.features.lines import filter_dated_lines, explode_sides
from matchform.operators.numbering import number_rows
from matchform.operators.timeline import Timeline
from matchform.sources.scratch import Materializer, materialize


def team_names(*tables: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct home and away teams in the dated lines of all ``tables``."""
    columns = [*scope, "match_day", "home_team", "away_team"]
    lines = reduce(
        DataFrame.unionByName,
        [filter_dated_lines(table).select(*columns) for table in tables],
    )
    return (
        explode_sides(lines)
        .select(*scope, "team")
        .filter("team IS NOT NULL")
        .distinct()
    )


def assign_team_codes(
    names: DataFrame, scope: Sequence[str] = (), store: Materializer = materialize
) -> DataFrame:
    """Assign distinct names a zero-based ``team_code`` in code point order within each ``scope``."""
    if not scope:
        return number_rows(names, ["team"], "team_code", start=0, store=store)
    names = store(names)
    return Timeline.measure(names, scope, ["team"]).scan(
        names, totals={"team_code": lit(1)}
    )


def build_team_dictionary(
    *tables: DataFrame, scope: Sequence[str] = (), store: Materializer = materialize
) -> DataFrame:
    """Assign each team in ``tables`` one code, shared by its home and away matches."""
    return assign_team_codes(team_names(*tables, scope=scope), scope, store)


def add_teams(
    dictionary: DataFrame, names: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Append new teams from distinct ``names`` after the highest code, keeping existing codes."""
    existing = dictionary.select("team", "team_code")
    (max_code,) = existing.agg(F.max("team_code")).first()
    names = names.join(existing, "team", "left_anti")
    new_teams = number_rows(
        names, ["team"], "team_code", 0 if max_code is None else max_code + 1, store
    )
    return existing.withColumn("is_new", lit(False)).unionByName(
        new_teams.withColumn("is_new", lit(True))
    )


def encode_teams(
    lines: DataFrame,
    dictionary: DataFrame,
    scope: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Add ``home_code`` and ``away_code``. Use a left join to keep lines with an unknown team.

    There is no broadcast hint because the dictionary grows with the data. Spark broadcasts it
    while it is small, and otherwise shuffles and splits skewed partitions.
    """
    encoded = lines
    for side in ("home", "away"):
        codes = dictionary.selectExpr(
            *scope, f"team AS {side}_team", f"team_code AS {side}_code"
        )
        encoded = encoded.join(codes, [*scope, f"{side}_team"], how)
    return encoded.select(*lines.columns, "home_code", "away_code")


def unseen_teams(fixtures: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the dated fixture count and first date of each team missing from the dictionary."""
    appearances = explode_sides(filter_dated_lines(fixtures)).filter(
        "team IS NOT NULL AND NOT (is_away AND team <=> opponent)"
    )
    teams = appearances.groupBy("team").agg(
        count("*").alias("fixture_lines"), F.min("match_day").alias("first_day")
    )
    return teams.join(dictionary, "team", "left_anti")
