"""Ridge least squares over the edges of a graph, solved by conjugate gradients on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from matchform.sources.scratch import Workspace, materialize

MAX_ITERATIONS = 2_000
# Per-node state: matrix diagonal, estimate, residual, search direction and matrix times direction.
_STATE_COLUMNS = ["diagonal", "x", "residual", "direction", "image"]


def _with_matvec_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``product``, the matrix times the preconditioned residual (``residual / diagonal``)."""
    preconditioned = state.selectExpr(
        "node AS neighbour", "residual / diagonal AS value"
    )
    off_diagonal_terms = edges.join(preconditioned, "neighbour").selectExpr(
        "node", "-weight * value AS product"
    )
    diagonal_terms = state.selectExpr("node", *_STATE_COLUMNS, "residual AS product")
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    return terms.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "product")]
    )


def solve_ridge_laplacian(
    edges: DataFrame, ridge: float, tolerance: float
) -> DataFrame:
    """Solve ``(L + ridge * I) x = b`` for every ``node``, to within ``tolerance``.

    ``edges`` holds ``node``, ``neighbour``, ``weight`` and ``load`` for both directions of each
    edge, and is read once per iteration. ``L`` is its Laplacian and ``b`` sums ``load`` per node.

    Uses the Chronopoulos and Gear (1989) recurrence, so the inner products are collected as
    observed metrics of the job that writes each iteration. Jacobi preconditioning keeps high-degree
    nodes from slowing convergence.
    """
    state = edges.groupBy("node").agg(
        (F.sum("weight") + float(ridge)).alias("diagonal"),
        F.sum("load").cast("double").alias("residual"),
        *[lit(0.0).alias(name) for name in ("x", "direction", "image")],
    )
    with Workspace(edges.sparkSession) as workspace:
        prev_norm = alpha = None
        for _ in range(MAX_ITERATIONS):
            state, metrics = workspace.save(
                _with_matvec_product(state, edges),
                worst=expr("max(abs(residual))"),
                norm=expr("sum(residual * residual / diagonal)"),
                curvature=expr("sum(product * residual / diagonal)"),
            )
            # The matrix is diagonally dominant by `ridge`, which bounds the error of every node.
            if not metrics["rows"] or metrics["worst"] / ridge <= tolerance:
                return materialize(state.select("node", "x"))
            norm = metrics["norm"]
            beta = norm / prev_norm if prev_norm else 0.0
            alpha = norm / (
                metrics["curvature"] - (beta * norm / alpha if beta else 0.0)
            )
            prev_norm = norm
            direction = expr("residual / diagonal") + col("direction") * beta
            direction_product = col("product") + col("image") * beta
            state = state.withColumns(
                {
                    "direction": direction,
                    "image": direction_product,
                    "x": col("x") + direction * alpha,
                    "residual": col("residual") - direction_product * alpha,
                }
            )
    raise ArithmeticError(
        f"No solution within {tolerance} after {MAX_ITERATIONS} steps"
    )
