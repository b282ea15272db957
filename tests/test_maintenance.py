"""Tests for table maintenance jobs: rejected records and rerun behavior."""

from datetime import datetime

import pytest
from matchform.jobs.maintain import merge_result_feed
from matchform.plans import forecasts, results
from matchform.sources.tables import SCHEMAS, read_table
from matchform.sources.versioned import VersionedTable
from tests.support import (
    make_df,
    lines,
    to_sorted_tuples,
)


def test_incremental_merge_classifies_changes_against_original_history(spark, tmp_path):
    history_df = lines(
        spark, ("1/8/24", "Ash", "Birch", 1, 0), ("1/8/24", "Ash", "Cedar", 2, 0)
    )
    first_batch = [
        ("result", "Birch", 5),
        ("void", "Cedar", None),
        ("result", "Elm", 3),
    ]
    second_batch = [
        ("result", "Birch", 1),
        ("result", "Cedar", 2),
        ("result", "Elm", 4),
    ]
    sent_at = datetime(2024, 9, 1)
    messages = [
        (
            message_id,
            sent_at,
            sent_at,
            kind,
            "1/8/24",
            "Ash",
            away_team,
            None,
            None,
            goals,
            0,
        )
        for message_id, (kind, away_team, goals) in enumerate(
            first_batch + second_batch
        )
    ]

    def run_merge(num_messages: int, table_name: str) -> list[tuple]:
        feed_df = make_df(spark, SCHEMAS["result_feed"], messages[:num_messages])
        merged_df = merge_result_feed(history_df, feed_df, f"{tmp_path}/{table_name}")
        return to_sorted_tuples(merged_df.select("away_team", "fthg", "change"))

    assert run_merge(3, "steps") == [("Birch", 5, "updated"), ("Elm", 3, "inserted")]
    expected = [("Birch", 1, "kept"), ("Cedar", 2, "kept"), ("Elm", 4, "inserted")]
    assert run_merge(6, "steps") == run_merge(6, "once") == expected
