"""Streaming results match the equivalent SQL regardless of batching, stops and restarts."""

import os
import random
from datetime import date, datetime
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from matchform.sources.tables import SCHEMAS
from matchform.sources.versioned import VersionedTable
from matchform.streaming.form import LiveForm
from matchform.streaming.settlement import LiveSettlement, union_forecasts_and_results
from tests.support import make_df, to_sorted_tuples


def write_source_batch(
    source_dir: str, landing_dir: Path, table_names: list[str], batch_id: int
) -> None:
    """Write each table's even (batch 0) or odd (batch 1) rows to the landing directory."""
    for name in table_names:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            table.take(list(range(batch_id, len(table), 2))),
            table_dir / f"{batch_id}.parquet",
        )


def create_feed_messages(spark, *rows):
    """Build a result feed of Ash's home matches from (id, kind, August day, away team, home goals)."""
    sent_at = datetime(2024, 9, 1)
    feed_rows = [
        (
            message_id,
            sent_at,
            sent_at,
            kind,
            f"{day}/8/24",
            "Ash",
            away_team,
            None,
            None,
            goals,
            0,
        )
        for message_id, kind, day, away_team, goals in rows
    ]
    return make_df(spark, SCHEMAS["result_feed"], feed_rows)


def test_voiding_match_restores_older_match_to_form_window(spark, out_dir):
    job = LiveForm(spark, out_dir, window=1)
    job.apply(
        create_feed_messages(
            spark, (1, "result", 1, "Birch", 4), (2, "result", 8, "Cedar", 1)
        ),
        0,
    )
    job.apply(create_feed_messages(spark, (4, "void", 8, "Cedar", None)), 1)
    job.apply(create_feed_messages(spark, (3, "result", 8, "Cedar", 2)), 2)
    form_df = job.result().select("team", "matches", "gf_avg")
    assert to_sorted_tuples(form_df) == [("Ash", 1, 4), ("Birch", 1, 0)]


def test_form_stays_correct_across_batches_of_corrections_and_voids(spark, out_dir):
    rng, job, messages = random.Random(0), LiveForm(spark, out_dir, window=2), []
    for batch_id in range(4):
        kinds, away_teams = rng.choices(["result", "void"], k=12), ["Birch", "Cedar"]
        batch = [
            (
                rng.getrandbits(40),
                kind,
                rng.randint(1, 6),
                rng.choice(away_teams),
                goals,
            )
            for goals, kind in enumerate(kinds)
        ]
        job.apply(create_feed_messages(spark, *batch), batch_id)
        messages += batch
        latest_by_match = {
            (day, away_team): (kind, goals)
            for _, kind, day, away_team, goals in sorted(messages)
        }
        goals = [
            goals
            for _, (kind, goals) in sorted(latest_by_match.items())
            if kind == "result"
        ]
        ash_form_df = (
            job.result().filter("team = 'Ash'").select("matches", "gf_avg", "gf_cumu")
        )
        assert to_sorted_tuples(ash_form_df) == [
            (len(goals), fmean(goals[-2:]), fmean(goals))
        ]


def test_voiding_match_reverts_settlement(spark, out_dir):
    forecast = (
        1,
        datetime(2024, 7, 1),
        "short",
        date(2024, 8, 1),
        "Ash",
        "Birch",
        1.0,
        0.0,
        0.0,
    )
    forecast_df = make_df(spark, SCHEMAS["forecast_log"], [forecast])
    job = LiveSettlement(spark, out_dir)
    job.apply(
        union_forecasts_and_results(
            forecast_df, create_feed_messages(spark, (1, "result", 1, "Birch", 4))
        ),
        0,
    )
    assert to_sorted_tuples(job.result()) == [("short", date(2024, 8, 1), 1, 1, 0)]
    void_df = create_feed_messages(spark, (2, "void", 1, "Birch", None))
    job.apply(union_forecasts_and_results(forecast_df.limit(0), void_df), 1)
    assert job.result().isEmpty()
