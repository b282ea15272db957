"""Tests comparing form features for a few matches with hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from matchform.features.form import FORM_FEATURES, match_features, team_stats
from matchform.features.teams import add_teams, build_team_dictionary, team_names
from matchform.features.training import (
    rejected_lines,
    train_val_features,
    training_matrix,
)
from tests.support import assert_same_rows, lines, to_sorted_tuples

NULL_FORM_FEATURES = (None,) * 8
PLAYED_MATCHES = [
    ("22/08/2020", "Birch", "Ash", 1, 0, "H"),
    ("01/08/2020", "Ash", "Birch", 2, 0, "H"),
    ("08/08/2020", "Cedar", "Ash", 1, 1, "D"),
    ("not-a-date", "Ash", "Birch", 9, 9, "D"),
    ("15/08/2020", "Birch", "Cedar", 3, 1, "H"),
    ("29/08/2020", "Ash", "Cedar", 1, 4, "A"),
]


@pytest.fixture
def history(spark):
    return lines(spark, *PLAYED_MATCHES)


def test_form_uses_only_earlier_matches(history):
    stats_df = team_stats(history, window=2).select(
        "team", F.day("match_day"), *FORM_FEATURES
    )
    assert_same_rows(
        stats_df,
        [
            ("Ash", 1, *NULL_FORM_FEATURES),
            ("Ash", 8, 2.0, 0.0, 2.0, 3.0, 1.0, 2.0, 0.0, 3.0),
            ("Ash", 22, 1.5, 0.5, 1.0, 2.0, 0.5, 1.5, 0.5, 2.0),
            ("Ash", 29, 0.5, 1.0, -0.5, 0.5, 0.0, 1.0, 2 / 3, 4 / 3),
            ("Birch", 1, *NULL_FORM_FEATURES),
            ("Birch", 15, 0.0, 2.0, -2.0, 0.0, 0.0, 0.0, 2.0, 0.0),
            ("Birch", 22, 1.5, 1.5, 0.0, 1.5, 0.5, 1.5, 1.5, 1.5),
            ("Cedar", 8, *NULL_FORM_FEATURES),
            ("Cedar", 15, 1.0, 1.0, 0.0, 1.0, 0.0, 1.0, 1.0, 1.0),
            ("Cedar", 29, 1.0, 2.0, -1.0, 0.5, 0.0, 1.0, 2.0, 0.5),
        ],
    )


def test_null_score_occupies_window_row_and_nulls_next_cumulative_mean(spark):
    goals_by_date = {"1/8/20": 2, "2/8/20": None, "3/8/20": 4, "4/8/20": 0}
    matches = [(day, "Ash", None, goals, 0) for day, goals in goals_by_date.items()]
    stats_df = team_stats(lines(spark, *matches), window=2).orderBy("line_id")
    expected = [(None, None, None), (2, 2, 3), (2, None, 2), (4, 3, 7 / 3)]
    assert stats_df.select("gf_avg", "gf_cumu", "pts_cumu").collect() == expected


@pytest.mark.parametrize("build", [team_stats, match_features])
def test_rejects_zero_window_size(history, build):
    with pytest.raises(ValueError, match="at least 1"):
        build(history, window=0)


def test_match_features_returns_one_row_per_line(spark):
    history_df = lines(
        spark,
        ("1/8/20", "Ash", "Birch", 2, 0),
        ("1/8/20", "Ash", "Cedar", 0, 0),
        ("1/8/20", "Ash", "Birch", 2, 0),
        ("2/8/20", None, None, 1, 0),
        ("3/8/20", None, "Ash", 1, 0),
    )
    features_df = match_features(history_df).select(
        "line_id", "home_pts_avg", "away_pts_avg"
    )
    expected = [
        (1, None, None),
        (2, 3, None),
        (3, 2, 0),
        (4, None, None),
        (5, None, 7 / 3),
    ]
    assert to_sorted_tuples(features_df) == expected


def test_score_does_not_leak_into_same_or_earlier_match_features(history):
    modified_df = history.withColumn("fthg", expr("IF(line_id = 5, 0, fthg)"))
    before_df, after_df = (
        match_features(df).orderBy("match_day") for df in (history, modified_df)
    )
    row_changed = [a != b for a, b in zip(before_df.collect(), after_df.collect())]
    assert row_changed == [False, False, False, True, True]


def test_validation_lines_do_not_leak_into_training_features(spark):
    train_df = lines(spark, *PLAYED_MATCHES[:2], *PLAYED_MATCHES[3:])
    validation_df = lines(spark, PLAYED_MATCHES[2])
    features_df = train_val_features(train_df, validation_df, window=2)
    away_df = features_df.filter("away_team = 'Ash'").select(
        "split", "match_day", "away_pts_avg"
    )
    assert to_sorted_tuples(away_df) == [
        ("train", date(2020, 8, 22), 3),
        ("validation", date(2020, 8, 8), 3),
    ]


def test_invalid_lines_are_rejected_but_count_toward_form_if_dated(spark):
    train_df = lines(
        spark,
        ("1/8/20", "Ash", "Birch", 2, 0, "h"),
        ("2/8/20", "Ash", None, 4, 0, "H"),
        ("never", "Ash", "Birch", 9, 0, "H"),
    )
    validation_df = lines(spark, ("3/8/20", "Birch", "Ash", None, None, "A"))
    dictionary_df = build_team_dictionary(train_df, validation_df)
    (row,) = training_matrix(
        train_val_features(train_df, validation_df), dictionary_df
    ).collect()
    assert (row.away_gf_avg, row.home_code, row.away_code, row.target) == (3, 1, 0, 2)
    rejected_df = rejected_lines(train_df, validation_df).select("line_id", "reason")
    assert to_sorted_tuples(rejected_df) == [
        (1, "bad_result"),
        (2, "missing_team"),
        (3, "bad_date"),
    ]


def test_add_teams_preserves_existing_codes_and_is_idempotent(spark, history):
    fixtures_df = lines(
        spark, ("5/9/20", "alder", "Ash"), ("5/9/20", "Oak", None), ("", "Yew")
    )
    names_df = team_names(fixtures_df)
    extended_df = add_teams(build_team_dictionary(history), names_df)
    codes = [("Ash", 0), ("Birch", 1), ("Cedar", 2), ("Oak", 3), ("alder", 4)]
    assert to_sorted_tuples(extended_df) == [
        (team, code, code > 2) for team, code in codes
    ]
    assert to_sorted_tuples(add_teams(extended_df, names_df)) == [
        (team, code, False) for team, code in codes
    ]
