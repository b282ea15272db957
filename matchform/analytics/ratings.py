"""Strength ratings over the team-opponent graph. Teams are never collected to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from matchform.features.lines import team_rows
from matchform.operators.components import connected_components
from matchform.operators.laplacian import solve_ridge_laplacian
from matchform.sources.scratch import Workspace, materialize

MEAN_RATING = 100.0


def aggregate_team_pairs(results: DataFrame) -> DataFrame:
    """Aggregate and materialize match and goal totals per ``team`` and ``opponent``."""
    agg_exprs = [
        "count_if(NOT is_away) AS hosted",
        "count_if(is_away) AS visited",
        "sum(goals_for) AS scored",
        "sum(goals_against) AS conceded",
        "sum(IF(is_away, 0, goals_for)) AS scored_at_home",
    ]
    return materialize(
        team_rows(results).groupBy("team", "opponent").agg(*map(expr, agg_exprs))
    )


def _mean_goals(pairs: DataFrame) -> tuple[float, float]:
    """Return the mean home and away goals per match."""
    home_avg, away_avg = pairs.selectExpr(
        "sum(scored_at_home) / sum(hosted)",
        "sum(scored - scored_at_home) / sum(hosted)",
    ).first()
    return home_avg or 0.0, away_avg or 0.0


def _count_matches(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("team").agg(expr("sum(hosted + visited) AS matches"))


def goal_margin_ratings(
    results: DataFrame, ridge: float = 10.0, tolerance: float = 0.0009
) -> DataFrame:
    """Fit least-squares ratings whose differences, plus home advantage, predict goal margins.

    ``ridge`` shrinks ratings towards 100. Each is within ``tolerance`` of the exact solution.
    """
    pairs = aggregate_team_pairs(results)
    home_avg, away_avg = _mean_goals(pairs)
    edges = pairs.select(
        col("team").alias("node"),
        col("opponent").alias("neighbour"),
        expr("hosted + visited AS weight"),
        (
            expr("scored - conceded") - expr("hosted - visited") * (home_avg - away_avg)
        ).alias("load"),
    )
    solution = solve_ridge_laplacian(edges, ridge, tolerance / 2)
    # The exact solution has zero mean, so centring adds at most another tolerance / 2 of error.
    (offset,) = solution.agg(avg("x")).first()
    rating = (col("x") - lit(offset) + MEAN_RATING).alias("rating")
    return _count_matches(pairs).join(
        solution.select(col("node").alias("team"), rating), "team"
    )


def attack_defence_ratings(
    results: DataFrame, iterations: int = 10, prior: float = 5.0
) -> DataFrame:
    """Rate each team's goals scored and conceded relative to expectation by opponent and venue.

    Each iteration refits attack ratings with defence fixed, then defence with the updated attack.
    ``prior`` is a pseudocount of goals added to the numerator and denominator, which shrinks the
    ratings of teams with few results towards 1.
    """
    pairs = aggregate_team_pairs(results)
    home_avg, away_avg = _mean_goals(pairs)
    n_home, n_away = col("hosted"), col("visited")

    def refit(
        goals_col: str, baseline_goals: Column, opponent_rates: DataFrame
    ) -> DataFrame:
        joined = pairs.join(
            opponent_rates.withColumnRenamed("team", "opponent"), "opponent"
        )
        rate = (F.sum(goals_col) + prior) / (
            F.sum(baseline_goals * col("rate")) + prior
        )
        return joined.groupBy("team").agg(rate.alias("rate"))

    teams = _count_matches(pairs)
    attack = defence = teams.select("team", lit(1.0).alias("rate"))
    with Workspace(results.sparkSession) as workspace:
        for _ in range(iterations):
            attack, _ = workspace.save(
                refit("scored", n_home * home_avg + n_away * away_avg, defence)
            )
            defence, _ = workspace.save(
                refit("conceded", n_home * away_avg + n_away * home_avg, attack)
            )
        rated = teams.join(attack.withColumnRenamed("rate", "attack"), "team")
        return materialize(
            rated.join(defence.withColumnRenamed("rate", "defence"), "team")
        )


def team_pools(results: DataFrame) -> DataFrame:
    """Assign teams to pools: connected components over pairs that have played home and away."""
    pairs = aggregate_team_pairs(results)
    is_linked = expr("hosted > 0 AND visited > 0")
    edges = (
        pairs.filter(is_linked)
        .filter("team < opponent")
        .selectExpr("team AS a", "opponent AS b")
    )
    components = connected_components(edges).withColumnRenamed("node", "team")
    pools = materialize(
        components.groupBy("component").agg(
            F.min("team").alias("pool"), count("*").alias("size")
        )
    )
    teams = pairs.groupBy("team").agg(count_if(is_linked).alias("links"))
    return teams.join(components.join(pools, "component"), "team", "left").selectExpr(
        "team",
        "coalesce(pool, team) AS pool",
        "coalesce(size, 1) AS pool_size",
        "links",
    )
