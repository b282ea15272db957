"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from matchform.sources.scratch import Workspace, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    return edges.filter("a != b").selectExpr(both_directions).distinct()


def connected_components(edges: DataFrame, max_files: int | None = None) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, given undirected edges ``a``-``b``.

    A component is identified by one of its nodes. Each iteration contracts every node into the
    lowest-hash node among itself and its neighbours. This removes a constant fraction of the nodes,
    so the iteration count is logarithmic in component size, even for a long chain.
    """
    with Workspace(edges.sparkSession, max_files) as workspace:
        edges, metrics = workspace.save(_symmetrize_edges(edges))
        mappings = []
        while metrics["rows"] or not mappings:
            candidates = edges.selectExpr("a AS node", "explode(array(a, b)) AS choice")
            representative = min_by("choice", xxhash64(lit(len(mappings)), "choice"))
            mapping, _ = workspace.save(
                candidates.groupBy("node").agg(representative.alias("component"))
            )
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                joined = edges.join(
                    mapping.withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
            edges, metrics = workspace.save(_symmetrize_edges(edges))

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.selectExpr("node AS component", "component AS final")
            labels = mapping.join(final_labels, "component", "left").selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels)
