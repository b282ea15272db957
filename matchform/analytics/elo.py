"""Elo ratings, computed independently per competition.

Each update depends on the previous ratings, so connected results must be processed in order. Spark
sorts the results, and each task applies vectorized updates to all results whose teams have no
earlier unprocessed match. A competition too large for one task is split into connected components
of teams, which are rated in parallel. A component that is still too large is processed in
sequential slices, with ratings checkpointed between slices.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from matchform.features.lines import explode_sides
from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.operators.components import connected_components
from matchform.operators.latest import latest_per_key
from matchform.operators.timeline import Timeline
from matchform.sources.scratch import Workspace, new_scratch_path
from matchform.sources.versioned import VersionedTable

# Initial rating, home advantage, rating difference for 10:1 odds, and K-factor.
START = 1500.0
HOME_BONUS = 60.0
SCALE = 400.0
STAKE = 20.0
UNRATED_COMPETITION = "FRIENDLY"
# Maximum results per competition in a single task (about one minute of processing).
MAX_SEQUENCE = 10_000_000
# Number of Arrow batches processed together, so each vectorized step covers many competitions.
MAX_BUFFERED_BATCHES = 32

_ORDER_COLUMNS = ["match_day", "line_id"]
_INPUT_COLUMNS = ["line_id", "competition", *MATCH_KEY_COLUMNS, "score"]
_RATING_COLUMNS = ["home_elo", "away_elo", "home_expected"]


def _update_ratings(
    ratings: np.ndarray, team_ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Update ``ratings`` in place and return each result's pre-match ratings and expected score.

    ``team_ids`` has one (home, away) row per result, in match order. Each iteration processes all
    results with no pending earlier match for either team, so no team is updated twice in one step.
    """
    order = np.argsort(team_ids.ravel(), kind="stable")
    has_next = np.diff(team_ids.ravel()[order]) == 0
    next_result = np.full(team_ids.shape, -1)
    next_result.flat[order[:-1][has_next]] = order[1:][has_next] // 2
    in_degree = np.bincount(next_result[next_result >= 0], minlength=len(scores))

    rated = np.empty((len(_RATING_COLUMNS), len(scores)))
    ready = np.flatnonzero(in_degree == 0)
    while len(ready):
        home_ids, away_ids = team_ids[ready].T
        home_elo = ratings[home_ids]
        away_elo = ratings[away_ids]
        expected = 1 / (1 + 10 ** ((away_elo - home_elo - HOME_BONUS) / SCALE))
        delta = STAKE * (scores[ready] - expected)
        ratings[home_ids], ratings[away_ids] = home_elo + delta, away_elo - delta
        rated[:, ready] = home_elo, away_elo, expected
        successors, counts = np.unique(next_result[ready], return_counts=True)
        successors, counts = successors[successors >= 0], counts[successors >= 0]
        in_degree[successors] -= counts
        ready = successors[in_degree[successors] == 0]
    return rated


def _rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute Elo ratings for a partition sorted by competition.

    Only the last competition's ratings are carried over from one chunk of batches to the next.
    """
    carried_keys = pa.array([], pa.string())
    carried_ratings = np.zeros(0)
    for buffered in batched(batches, MAX_BUFFERED_BATCHES):
        chunk = pa.concat_batches(buffered)
        # Length-prefix the competition so concatenated (competition, team) keys cannot collide.
        lengths = pc.binary_length(chunk["competition"]).cast(pa.string())
        prefixes = pc.binary_join_element_wise(lengths, chunk["competition"], " ")
        keys = [
            pc.binary_join_element_wise(prefixes, chunk[side], "")
            for side in MATCH_KEY_COLUMNS[1:]
        ]
        encoded_keys = pa.concat_arrays([carried_keys, *keys]).dictionary_encode()
        team_ids = encoded_keys.indices.to_numpy()[len(carried_keys) :].reshape(2, -1).T
        ratings = np.empty(len(encoded_keys.dictionary))
        ratings[team_ids] = np.column_stack([chunk["home_start"], chunk["away_start"]])
        ratings[: len(carried_keys)] = carried_ratings

        rated = _update_ratings(ratings, team_ids, chunk["score"].to_numpy())
        yield pa.record_batch(
            [*chunk.select(_INPUT_COLUMNS).columns, *rated],
            names=_INPUT_COLUMNS + _RATING_COLUMNS,
        )
        carry_ids = np.flatnonzero(
            pc.starts_with(encoded_keys.dictionary, prefixes[-1].as_py())
        )
        carried_keys = encoded_keys.dictionary.take(carry_ids)
        carried_ratings = ratings[carry_ids]


def _rate_results(results: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """Rate results in order per competition and ``division``, resuming from ``ratings`` if set."""
    for side in ("home", "away"):
        team_col = f"{side}_team"
        start_col = f"{side}_start"
        if ratings is None:
            results = results.withColumn(start_col, lit(START))
        else:
            previous = ratings.selectExpr(
                "competition", f"team AS {team_col}", f"rating AS {start_col}"
            )
            results = results.join(previous, ["competition", team_col], "left").fillna(
                {start_col: START}
            )
    ordered = (
        results.select(*_INPUT_COLUMNS, "division", "home_start", "away_start")
        .repartition("competition", "division")
        .sortWithinPartitions("competition", "division", *_ORDER_COLUMNS)
    )
    schema = results.selectExpr(
        *_INPUT_COLUMNS, *[f"double(NULL) AS {name}" for name in _RATING_COLUMNS]
    ).schema
    return ordered.mapInArrow(_rate_partition, schema)


def _get_latest_ratings(
    rated: DataFrame, previous_ratings: DataFrame | None
) -> DataFrame:
    delta = STAKE * expr("score - home_expected")
    rating = when(col("is_away"), col("away_elo") - delta).otherwise(
        col("home_elo") + delta
    )
    ratings = explode_sides(rated).select(
        "competition", "team", *_ORDER_COLUMNS, rating.alias("rating")
    )
    if previous_ratings is not None:
        ratings = ratings.unionByName(previous_ratings)
    return latest_per_key(ratings, ["competition", "team"], _ORDER_COLUMNS)


def _assign_divisions(results: DataFrame, large_competitions: DataFrame) -> DataFrame:
    """Assign one ``division`` per connected component to results in ``large_competitions``."""
    home_node, away_node = (
        expr(f"struct(competition, {team} AS team)") for team in MATCH_KEY_COLUMNS[1:]
    )
    large_results = results.join(large_competitions, "competition", "left_semi")
    components = connected_components(
        large_results.select(home_node.alias("a"), away_node.alias("b"))
    )
    joined = results.join(components, home_node == col("node"), "left")
    return joined.select(*_INPUT_COLUMNS, xxhash64("component").alias("division"))


def _rate_in_slices(results: DataFrame, workspace: Workspace) -> DataFrame:
    timeline = Timeline.measure(
        results, ["competition", "division"], _ORDER_COLUMNS, draw_by=["line_id"]
    )
    numbered = timeline.scan(results, totals={"earlier": lit(1)})
    sliced = numbered.withColumn("slice", expr(f"earlier DIV {MAX_SEQUENCE}"))
    sliced, metrics = workspace.save(sliced, "slice", last=F.max("slice"))
    output = VersionedTable(
        results.sparkSession, new_scratch_path(results.sparkSession, "elo")
    )
    ratings = None
    for slice_id in range(metrics["last"] + 1):
        rated = output.append(
            _rate_results(sliced.filter(col("slice") == slice_id), ratings)
        )
        ratings, _ = workspace.save(_get_latest_ratings(rated, ratings))
    return output.read()


def elo_ratings(results: DataFrame) -> DataFrame:
    """Compute both teams' pre-match ratings and the expected home score per competitive result.

    ``results`` is read more than once.
    """
    competitive = results.filter(col("competition") != UNRATED_COMPETITION)
    inputs = competitive.withColumn(
        "score", expr("(sign(fthg - ftag) + 1) / 2")
    ).select(*_INPUT_COLUMNS)
    large_competitions = (
        inputs.groupBy("competition").count().filter(col("count") > MAX_SEQUENCE)
    )
    if large_competitions.isEmpty():
        return _rate_results(inputs.withColumn("division", lit(0))).drop("score")
    with Workspace(results.sparkSession) as workspace:
        large_competitions, _ = workspace.save(large_competitions)
        with_divisions, _ = workspace.save(
            _assign_divisions(inputs, large_competitions)
        )
        return _rate_in_slices(with_divisions, workspace).drop("score")
