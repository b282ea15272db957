from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from matchform.features.lines import filter_dated_lines
from matchform.functions.dates import parse_day
from matchform.functions.matches import (
    decode_result,
    encode_result,
    goal_diff,
    match_key,
    outcome,
    points,
    win_flag,
)
from tests.support import override_settings, make_df

VALID_DATES = {
    "03/04/2021": date(2021, 4, 3),
    "3/4/21": date(2021, 4, 3),
    "2021-04-03": date(2021, 4, 3),
    "2021-4-3": date(2021, 4, 3),
    "14/08/93": date(1993, 8, 14),
    "1/1/69": date(1969, 1, 1),
    "31/12/68": date(2068, 12, 31),
    "29/2/00": date(2000, 2, 29),
    "1/1/1678": date(1678, 1, 1),
    "2261-12-31": date(2261, 12, 31),
}
# Synthetic inputs that must not parse as dates.
INVALID_DATES = [
    *(None, "", "junk", "31/02/2021", "04/13/2021", "29/2/1900", "0/1/2021", "1/1/202"),
    *(
        " 1/1/2021",
        "1/1/2021\n",
        "2021-04-03 15:00",
        "2021-04",
        "001/1/2021",
        "٣/٤/٢٠٢١",
    ),
    *("31/12/1677", "2262-1-1", "1/1/0021"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_is_strict_and_day_first(spark, ansi):
    df = make_df(
        spark, "text string", [(text,) for text in (*VALID_DATES, *INVALID_DATES)]
    )
    with override_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = dict(df.select("text", parse_day(col("text"))).collect())
    assert parsed == VALID_DATES | dict.fromkeys(INVALID_DATES)


@pytest.mark.parametrize(
    ("kind", "value"),
    [("date", date(2021, 4, 3)), ("timestamp_ntz", datetime(2021, 4, 3, 23, 59))],
)
def test_accepts_date_and_timestamp_columns(spark, kind, value):
    (line,) = filter_dated_lines(
        make_df(spark, f"match_date {kind}", [(value,), (None,)])
    ).collect()
    assert line.match_day == date(2021, 4, 3)


def test_match_key_is_null_when_any_component_is_null(spark):
    day = date(2021, 4, 3)
    rows = [
        (day, "Ash ", "B|C"),
        (day, "", ""),
        (day, None, "Ash"),
        (None, "Ash", "Birch"),
    ]
    df = make_df(spark, "match_day date, home_team string, away_team string", rows)
    expected = ["2021-04-03|Ash |B|C", "2021-04-03||", None, None]
    assert [key for (key,) in df.select(match_key()).collect()] == expected


def test_null_score_counts_as_draw_with_null_goal_diff_and_outcome(spark):
    scores = [(2, 0), (1, 1), (0, 3), (None, 1), (2**31 - 1, -1)]
    goals = col("fthg"), col("ftag")
    columns = points(*goals), win_flag(*goals), goal_diff(*goals), outcome()
    assert make_df(spark, "fthg int, ftag int", scores).select(*columns).collect() == [
        (3, 1, 2, "H"),
        (1, 0, 0, "D"),
        (0, 0, -3, "A"),
        (1, 0, None, None),
        (3, 1, 2**31, "H"),
    ]


def test_encodes_only_valid_result_labels(spark):
    labels_df = make_df(
        spark, "ftr string", [("H",), ("D",), ("A",), ("h",), ("",), ("HD",), (None,)]
    )
    actual = labels_df.select(
        encode_result("ftr"), decode_result(encode_result("ftr"))
    ).collect()
    assert actual == [(0, "H"), (1, "D"), (2, "A"), *[(None, None)] * 4]
