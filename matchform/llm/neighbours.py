"""Approximate nearest neighbours by Euclidean distance: an NN-descent graph and greedy search."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, xxhash64

from matchform.llm.blocks import BlockLayout, partition_points
from matchform.llm.graph_search import search_exhaustively, search_graph
from matchform.llm.nn_descent import build_graph
from matchform.operators.numbering import number_rows
from matchform.session import get_max_parallelism
from matchform.sources.scratch import materialize

# Maximum nodes and vector components per block. A task also receives the vectors of all the
# block's neighbours, which is about 100 MB when no two nodes share a neighbour.
MAX_BLOCK_NODES = 8192
MAX_BLOCK_COMPONENTS = 1 << 19
# Blocks shrink, down to this size, until there are enough to use the cluster's full parallelism.
MIN_BLOCK_NODES = 1024
# Queries run in batches of this many per block, capped at MAX_WAVE, so that no task is overloaded
# even if every query visits the same nodes.
QUERIES_PER_BLOCK = 256
MAX_WAVE = 1 << 18
# Recall is measured on this many queries, sampled by hash. The beam is widened up to MAX_BEAM;
# if recall is still too low, the search falls back to brute force.
RECALL_SAMPLE = 128
MAX_BEAM = 1 << 14


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, vector_type: str
) -> DataFrame:
    vectors = rows.select(col(id_column), col(vector_column).cast(vector_type))
    return vectors.toDF("id", "vector").filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour graph index with one node per distinct vector in ``rows``."""

    rows: DataFrame
    nodes: DataFrame
    points: DataFrame
    edges: DataFrame
    layout: BlockLayout

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        degree: int = 24,
        iterations: int | None = None,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "NeighbourIndex":
        """Index ``rows``. By default, ``iterations`` grows logarithmically with the node count.

        A row is skipped if its id is null, or if its vector is null, empty, all zeros, not of the
        most common length, or has a null or non-finite component. Other columns are ignored.
        """
        is_float32 = rows.select(vector_column).dtypes[0][1] == "array<float>"
        vector_type = "array<float>" if is_float32 else "array<double>"
        rows = _filter_valid_vectors(rows, id_column, vector_column, vector_type)
        length_counts = rows.groupBy(F.size("vector").alias("length")).count()
        dimensions, _ = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
        rows = rows.filter(F.size("vector") == dimensions)

        vectors = rows.select("vector").distinct().withColumn("lot", xxhash64("vector"))
        nodes = number_rows(vectors, ["lot", "vector"], "node", start=0).drop("lot")
        count = nodes.count()
        max_block_size = min(
            MAX_BLOCK_NODES, max(MAX_BLOCK_COMPONENTS // dimensions, 1)
        )
        parallelism = min(
            get_max_parallelism(rows.sparkSession), count // MIN_BLOCK_NODES
        )
        layout = BlockLayout(
            nodes=count,
            blocks=max(math.ceil(count / max_block_size), parallelism, 1),
            dimensions=dimensions,
            number_type="<i4" if count < 2**31 else "<i8",
            float_type="<f4" if is_float32 else "<f8",
        )

        def serialize_points(block, points, _):
            yield block, "points", points.tobytes()

        points = materialize(
            partition_points(nodes, layout, layout.blocks, serialize_points)
        )
        if iterations is None:
            iterations = 2 + math.ceil(math.log(count + 1, max(degree, 2)))
        return cls(
            rows, nodes, points, build_graph(points, layout, degree, iterations), layout
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 384,
        min_recall: float = 0.95,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank`` (from 1), the id, ``score`` and ``sample_recall``.
        The score is the exact distance in double precision, and ties go to the smaller id. The row
        with the query's own id and vector is excluded, and rows are deduplicated by id and vector.
        Queries that would be invalid for indexing return no rows, as does searching an empty index.

        A sample of the queries is also answered by brute force. ``beam`` is doubled until recall
        on that sample, reported as ``sample_recall``, reaches ``min_recall``. If the maximum beam
        width is not enough, all queries fall back to exact search and ``sample_recall`` is 1.
        """
        queries = _filter_valid_vectors(
            queries, id_column, vector_column, dict(self.rows.dtypes)["vector"]
        )
        queries = queries.filter(F.size("vector") == self.layout.dimensions).distinct()
        entry_points = self.nodes.withColumnRenamed("node", "entry")
        queries = queries.join(entry_points, "vector", "left").withColumn(
            "lot", xxhash64("id")
        )
        queries = number_rows(queries, ["lot", "id", "vector"], "query", start=0)
        neighbours, recall = self._nearest_nodes(queries, k + 1, beam, min_recall)

        # Among rows with the same vector, only the smallest ids can appear in the top k.
        by_id = Window.partitionBy("vector").orderBy("id")
        node_rows = self.rows.distinct().withColumn("place", row_number().over(by_id))
        node_rows = node_rows.filter(col("place") <= k + 1).join(self.nodes, "vector")
        query_vectors = queries.selectExpr("query", "id AS query_id", "vector AS asked")
        squared_diffs = (
            "zip_with(vector, asked, (a, b) -> pow(double(a) - double(b), 2))"
        )
        by_distance = Window.partitionBy("query").orderBy("score", "id")
        return (
            neighbours.join(node_rows, "node")
            .join(query_vectors, "query")
            .filter("id != query_id OR vector != asked")
            .withColumn(
                "score",
                expr(f"sqrt(aggregate({squared_diffs}, 0D, (total, x) -> total + x))"),
            )
            .withColumn("rank", row_number().over(by_distance))
            .filter(col("rank") <= k)
            .select("query_id", "rank", col("id").alias(id_column), "score")
            .withColumn("sample_recall", lit(recall))
        )

    def _nearest_nodes(
        self, queries: DataFrame, wanted: int, beam: int, min_recall: float
    ) -> tuple[DataFrame, float]:
        """Return (``query``, ``node``) pairs and the recall sampled from the first batch."""
        count = queries.count()
        if not count or not self.layout.nodes:
            return queries.selectExpr("query", "query AS node").filter(lit(False)), 1.0
        size = min(QUERIES_PER_BLOCK * self.layout.blocks, MAX_WAVE)
        graph = self.points, self.edges, self.layout

        def search_batch(offset: int) -> DataFrame:
            batch = queries.withColumn("node", col("query") - offset)
            batch = batch.filter(col("node").between(0, size - 1))
            nearest = search_graph(
                *graph, batch, size // QUERIES_PER_BLOCK, beam, wanted
            )
            return nearest.withColumn("query", col("query") + offset)

        in_sample = col("query") < min(RECALL_SAMPLE, size)
        sample = dict(queries.filter(in_sample).select("query", "vector").collect())
        ground_truth = search_exhaustively(self.points, self.layout, sample, wanted)
        ground_truth = set(
            ground_truth.filter("distance > 0").select("query", "node").collect()
        )
        while True:
            results = search_batch(0)
            recall = 1 - len(
                ground_truth - set(results.filter(in_sample).collect())
            ) / max(len(ground_truth), 1)
            if recall >= min_recall:
                remaining_results = map(search_batch, range(size, count, size))
                return reduce(DataFrame.unionByName, remaining_results, results), recall
            if beam >= min(self.layout.nodes, MAX_BEAM):
                return self._truly_nearest_nodes(queries, count, size, wanted), 1.0
            beam *= 2

    def _truly_nearest_nodes(
        self, queries: DataFrame, count: int, size: int, wanted: int
    ) -> DataFrame:
        """Find exact (``query``, ``node``) pairs, in batches no larger than a full block."""
        size = min(
            size,
            MAX_BLOCK_NODES,
            max(MAX_BLOCK_COMPONENTS // self.layout.dimensions, 1),
        )

        def search_batch(offset: int) -> DataFrame:
            batch = queries.filter(col("query").between(offset, offset + size - 1))
            vectors = dict(batch.select("query", "vector").collect())
            nearest = search_exhaustively(
                self.points, self.layout, vectors, wanted, with_ties=True
            )
            return materialize(nearest.select("query", "node"))

        return reduce(DataFrame.unionByName, map(search_batch, range(0, count, size)))
