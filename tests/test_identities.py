"""Tests for team name entity resolution. All names and typos are synthetic."""

from matchform.operators import sieve
from matchform.operators.similarity import similar_strings
from matchform.results.identities import apply_identities, resolve_identities
from tests.support import make_df, to_sorted_tuples

SCHEMA = "match_date string, home_team string, away_team string, competition string, season string"


def test_merges_spellings_only_when_schedules_are_consistent(spark):
    canonical_rows = [
        (f"{day}/8/20", "Örnby Rovers", "Cedar Town", "North") for day in range(1, 21)
    ]
    rare_names = {
        " örnby  rovers": ("21/8/20", "Birch", "North", "variant"),
        "O\u0308rnby Rovers": ("22/8/20", "Birch", "North", "variant"),
        "Örnby Rovres": ("23/8/20", "Birch", "North", "misspelling"),
        "Örnby Rovrs": ("1/8/20", "Cedar Town", "North", "misspelling"),
        "Örnbo Rovers": ("2/8/20", "Birch", "North", "canonical"),
        "Arnby Movers": ("24/8/20", "Birch", "South", "canonical"),
        "Örnby Rovers B": ("25/8/20", "Örnby Rovers", "North", "canonical"),
    }
    rows = canonical_rows + [
        (day, name, away_team, league)
        for name, (day, away_team, league, _) in rare_names.items()
    ]
    history_df = make_df(
        spark, SCHEMA, [(*row, "2020") for row in rows] + [(None, None, "Birch")]
    )

    identities_df = resolve_identities(history_df)
    expected = {
        name: (name, "canonical") for name in ("Örnby Rovers", "Cedar Town", "Birch")
    }
    for name, (*_, reason) in rare_names.items():
        expected[name] = (name if reason == "canonical" else "Örnby Rovers", reason)
    assert {
        row.team: (row.canonical_team, row.reason) for row in identities_df.collect()
    } == expected

    home_teams = [
        row.home_team for row in apply_identities(history_df, identities_df).collect()
    ]
    assert (
        len(home_teams),
        home_teams.count("Örnby Rovers"),
        home_teams.count(None),
    ) == (28, 24, 1)


def test_fuzzy_lookup_is_limited_to_rare_names_within_their_competition(
    spark, monkeypatch
):
    captured_queries = []

    def similar_strings_spy(queries, *args):
        captured_queries.extend(to_sorted_tuples(queries))
        return similar_strings(queries, *args)

    monkeypatch.setattr(
        "matchform.results.identities.similar_strings", similar_strings_spy
    )
    rows = [(f"{day}/8/20", "Alder Town", "Cedar", "Cup") for day in range(1, 13)]
    rows += [
        ("20/8/20", "Alder Twon", "Cedar", "Cup"),
        ("21/8/20", "Alder Twon", "Yew", "West"),
    ]
    history_df = make_df(spark, SCHEMA, [(*row, "2020") for row in rows])
    merged_df = resolve_identities(history_df).filter("team != canonical_team")
    assert to_sorted_tuples(merged_df) == [
        ("Alder Twon", "Alder Town", "misspelling", 2)
    ]
    assert captured_queries == [("alder twon", "Cup")]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(3000)
    keys_df = spark.range(0, 3000, 10)
    assert to_sorted_tuples(
        sieve.BloomFilter.of(keys_df, ["id"]).passing(df, ["id"])
    ) == to_sorted_tuples(keys_df)
    monkeypatch.setattr(sieve, "WORDS", 8)
    saturated_filter = sieve.BloomFilter.of(keys_df, ["id"])
    positives = to_sorted_tuples(saturated_filter.passing(df, ["id"]))
    negatives = to_sorted_tuples(saturated_filter.held_back(df, ["id"]))
    assert set(to_sorted_tuples(keys_df)) < set(positives) and to_sorted_tuples(
        positives + negatives
    ) == to_sorted_tuples(df)
