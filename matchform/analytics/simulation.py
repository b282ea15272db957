"""Monte Carlo simulation of in-progress seasons to estimate finishing-position probabilities.

A typical league is simulated in a single task, so its per-run data is never shuffled. Large
competitions are split into slices. Each fixture is seeded by a hash of its match key, so its two
teams can be simulated separately with consistent outcomes. Ranking a team then only requires each
run's extremes (the few highest point totals and the lowest), which can be merged across slices.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from matchform.features.lines import explode_sides
from matchform.functions.matches import (
    SEASON_KEY_COLUMNS,
    DRAW_POINTS,
    MATCH_KEY_COLUMNS,
    WIN_POINTS,
)
from matchform.session import get_max_parallelism, repartition_across_cluster
from matchform.sources.scratch import materialize

TOP_PLACES = 4
QUANTILES = (0.05, 0.95)
# Task sizing: teams whose runs are held in memory, and target number of (fixture, team) rows.
SLICE_TEAMS = 128
TASK_SIDES = 100_000

_TEAM_KEY = [*SEASON_KEY_COLUMNS, "team"]
_EMPTY_LEVEL = np.array([[np.iinfo(np.int64).min], [0]])
_SEASON_KEY_SCHEMA = "competition string, season string"
_SIMULATION_SCHEMA = (
    f"{_SEASON_KEY_SCHEMA}, team string, points bigint, remaining bigint, prob_first double, "
    "prob_top4 double, prob_last double, points_low bigint, points_high bigint"
)


def _simulate_fixture(fixture: dict, num_runs: int) -> list[np.ndarray]:
    """Return the simulated points earned by the home and away teams in each run."""
    samples = np.random.default_rng(fixture["seed"] % 2**64).random(num_runs)
    wins = samples < fixture["prob_h"], samples >= fixture["prob_h"] + fixture["prob_d"]
    draw_points = (~(wins[0] | wins[1])).view(np.int8) * DRAW_POINTS
    return [won.view(np.int8) * WIN_POINTS + draw_points for won in wins]


def _starting_points(teams: pa.Table, max_gain: int, num_runs: int) -> np.ndarray:
    """Return current points as teams x runs, in the smallest dtype safe for adding ``max_gain``."""
    points = teams["points"].to_numpy()
    dtype = np.min_scalar_type(-int(np.abs(points).max()) - max_gain - 1)
    return np.repeat(points.astype(dtype)[:, None], num_runs, axis=1)


def _simulate_points_gained(fixtures: DataFrame, num_runs: int) -> DataFrame:
    """Simulate each team's ``gains`` per run. A team spanning partitions gets multiple rows."""

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for team_key, team_fixtures in groupby(rows, itemgetter(*_TEAM_KEY)):
            gains = np.zeros(num_runs, np.int64)
            for fixture in team_fixtures:
                gains += _simulate_fixture(fixture, num_runs)[fixture["is_away"]]
            packed = gains.astype(np.min_scalar_type(gains.max())).tobytes()
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_TEAM_KEY, team_key), gains=packed)]
            )

    sides = explode_sides(fixtures)
    num_partitions = max(
        get_max_parallelism(sides.sparkSession), sides.count() // TASK_SIDES
    )
    return (
        sides.select(*_TEAM_KEY, "seed", "is_away", "prob_h", "prob_d")
        .repartitionByRange(num_partitions, *_TEAM_KEY, "seed")
        .sortWithinPartitions(*_TEAM_KEY)
        .mapInArrow(
            simulate_partition, f"{_SEASON_KEY_SCHEMA}, team string, gains binary"
        )
    )


def _final_points(rows: pa.Table, num_runs: int) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct teams in a slice and their final points in each run."""
    _, first_indices, team_ids = np.unique(
        rows["team"], return_index=True, return_inverse=True
    )
    teams = rows.select([*_TEAM_KEY, "points", "remaining"]).take(first_indices)
    team_gains = []
    max_gains = np.zeros(len(teams), np.int64)
    for team_id, packed in zip(team_ids, rows["gains"].to_pylist()):
        if packed is not None:
            gains = np.frombuffer(packed, f"u{len(packed) // num_runs}")
            team_gains.append((team_id, gains))
            max_gains[team_id] += int(gains.max())
    points = _starting_points(teams, int(max_gains.max()), num_runs)
    for team_id, gains in team_gains:
        points[team_id] += gains.astype(points.dtype)
    return teams, points


def _top_distinct_values(
    values: np.ndarray, weights: np.ndarray | None, k: int
) -> list[np.ndarray]:
    """Return the top ``k`` distinct values per run, each with its team count.

    ``weights`` is the number of teams each entry represents, or ``None`` for one team per entry.
    """
    levels = []
    sentinel = np.iinfo(values.dtype).min
    values = values.copy()
    for _ in range(k):
        max_values = values.max(axis=0)
        is_max = values == max_values
        count = (
            is_max.sum(axis=0, dtype=np.int32)
            if weights is None
            else (weights * is_max).sum(0)
        )
        levels.append(
            np.where(max_values > sentinel, [max_values, count], _EMPTY_LEVEL)
        )
        values.flat[np.flatnonzero(is_max)] = sentinel
    return levels


def _stack_extremes(top: tuple, bottom: tuple) -> np.ndarray:
    """Stack the highest distinct point totals and the negated lowest total, with team counts."""
    return np.stack(
        _top_distinct_values(*top, TOP_PLACES) + _top_distinct_values(*bottom, 1)
    )


def _serialize_extremes(group_key: tuple, top: tuple, bottom: tuple) -> pa.RecordBatch:
    extremes = _stack_extremes(top, bottom).tobytes()
    return pa.record_batch(
        [*([key] for key in group_key[:2]), [extremes]], [*SEASON_KEY_COLUMNS, "ends"]
    )


def _deserialize_extremes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int64).reshape(TOP_PLACES + 1, 2, -1)


def _merge_extremes(
    season_key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = []
    for value in (value for batch in batches for value in batch["ends"]):
        parts = np.split(
            np.stack([*merged, _deserialize_extremes(value)]), [TOP_PLACES], axis=1
        )
        top, bottom = (np.concatenate(part).swapaxes(0, 1) for part in parts)
        row = _serialize_extremes(season_key, top, bottom)
        merged = [_deserialize_extremes(row["ends"][0])]
    yield row


def _chance(points: np.ndarray, levels: np.ndarray, k: int) -> np.ndarray:
    """Return each team's probability of a top-``k`` finish. Tied teams share places equally."""
    probs, places_left = np.zeros(len(points)), k
    for level, team_counts in levels:
        team_ids, run_ids = divmod(
            np.flatnonzero((points == level) & (places_left > 0)), points.shape[1]
        )
        share = np.clip(places_left / team_counts.clip(1), 0, 1)
        probs += np.bincount(team_ids, share[run_ids], len(points)) / points.shape[1]
        places_left = places_left - team_counts
    return probs


def _summarize_runs(
    teams: pa.Table, points: np.ndarray, extremes: np.ndarray
) -> pa.Table:
    """Add finishing probabilities and points quantiles to ``teams`` from the simulated runs."""
    ranks = np.quantile(np.arange(points.shape[1]), QUANTILES, method="inverted_cdf")
    low, high = np.sort(points, axis=1, kind="stable")[:, ranks].T.astype(np.int64)
    metrics = {
        "prob_first": _chance(points, extremes[:1], 1),
        "prob_top4": _chance(points, extremes[:-1], TOP_PLACES),
        "prob_last": _chance(-points, extremes[-1:], 1),
        "points_low": low,
        "points_high": high,
    }
    return pa.table(dict(zip(teams.column_names, teams.columns)) | metrics)


def _simulate_per_season(
    table: DataFrame, fixtures: DataFrame, num_runs: int
) -> DataFrame:
    """Simulate each competition and season in a single task, sampling each fixture once per run."""

    def simulate_season(teams: pa.Table, matches: pa.Table) -> pa.Table:
        points = _starting_points(teams, 2 * WIN_POINTS * len(matches), num_runs)
        points_by_team = dict(zip(teams["team"].to_pylist(), points))
        for fixture in matches.to_pylist():
            for side, gains in zip(
                MATCH_KEY_COLUMNS[1:], _simulate_fixture(fixture, num_runs)
            ):
                if fixture[side] in points_by_team:
                    points_by_team[fixture[side]] += gains
        return _summarize_runs(
            teams, points, _stack_extremes((points, None), (-points, None))
        )

    columns = [*SEASON_KEY_COLUMNS, *MATCH_KEY_COLUMNS[1:], "seed", "prob_h", "prob_d"]
    matches = (
        fixtures.join(table, SEASON_KEY_COLUMNS, "left_semi")
        .select(*columns)
        .toDF(*columns)
    )
    teams = table.select(*_TEAM_KEY, "points", "remaining")
    teams, matches = (
        repartition_across_cluster(df, *SEASON_KEY_COLUMNS, waves=2).groupBy(
            *SEASON_KEY_COLUMNS
        )
        for df in (teams, matches)
    )
    return teams.cogroup(matches).applyInArrow(simulate_season, _SIMULATION_SCHEMA)


def _simulate_in_slices(
    table: DataFrame, fixtures: DataFrame, num_runs: int
) -> DataFrame:
    """Compute the same metrics as :func:`_simulate_per_season`, in slices of teams.

    No task needs to hold an entire competition or all of a team's fixtures.
    """

    def compute_slice_extremes(key: tuple, rows: pa.Table) -> pa.Table:
        _, points = _final_points(rows, num_runs)
        return pa.table(_serialize_extremes(key, (points, None), (-points, None)))

    def summarize_slice(rows: pa.Table, extremes: pa.Table) -> pa.Table:
        return _summarize_runs(
            *_final_points(rows, num_runs), _deserialize_extremes(extremes["ends"][0])
        )

    table = table.withColumn(
        "slice", expr(f"(projected_position - 1) DIV {SLICE_TEAMS}")
    )
    simulated = materialize(
        table.join(_simulate_points_gained(fixtures, num_runs), _TEAM_KEY, "left")
    )
    key = [*SEASON_KEY_COLUMNS, "slice"]
    schema = f"{_SEASON_KEY_SCHEMA}, ends binary"
    extremes = simulated.groupBy(*key).applyInArrow(compute_slice_extremes, schema)
    extremes = extremes.groupBy(*SEASON_KEY_COLUMNS).applyInArrow(
        _merge_extremes, schema
    )
    # Re-alias the columns to avoid ambiguous references, as both cogroup inputs share a lineage.
    extremes = (
        simulated.select(*key)
        .distinct()
        .join(extremes, SEASON_KEY_COLUMNS)
        .toDF(*key, "ends")
    )
    return (
        simulated.groupBy(*key)
        .cogroup(extremes.groupBy(*key))
        .applyInArrow(summarize_slice, _SIMULATION_SCHEMA)
    )


def simulate_seasons(
    table: DataFrame, fixtures: DataFrame, num_runs: int = 10_000
) -> DataFrame:
    """Estimate each team's title, top-four and last-place probabilities and its points interval.

    ``table`` holds the projected standings and ``fixtures`` the unplayed matches with their outcome
    probabilities. Tied teams share places equally, as under a uniform random tie-break. The result
    is independent of row order.
    """
    table, fixtures = materialize(table), fixtures.withColumn(
        "seed", xxhash64(*MATCH_KEY_COLUMNS)
    )
    over_team_limit = table.filter(col("projected_position") > SLICE_TEAMS)
    over_fixture_limit = (
        fixtures.groupBy(*SEASON_KEY_COLUMNS)
        .count()
        .filter(2 * col("count") > TASK_SIDES)
    )
    large_seasons = materialize(
        over_team_limit.select(*SEASON_KEY_COLUMNS)
        .union(over_fixture_limit.select(*SEASON_KEY_COLUMNS))
        .distinct()
    )

    def filter_inputs(join_type: str) -> list[DataFrame]:
        return [
            df.join(large_seasons, SEASON_KEY_COLUMNS, join_type)
            for df in (table, fixtures)
        ]

    if large_seasons.isEmpty():
        return _simulate_per_season(table, fixtures, num_runs)
    sliced = _simulate_in_slices(*filter_inputs("left_semi"), num_runs)
    return _simulate_per_season(*filter_inputs("left_anti"), num_runs).unionByName(
        sliced
    )
