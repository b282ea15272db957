"""Near-duplicate detection with BagMinHash, LSH banding and exact multiset overlap verification.

Identical texts collapse into one node. Nodes that share a band are candidates, but candidate pairs
are never materialized. Each LSH bucket is assigned to the group of its most central node, the
pivot. Groups are verified in bounded-size tiles, which emit only the edges of a spanning forest.

When a group spans several tiles, its pivot is replicated to each, so a very large group of near
duplicates takes linear work. Members left outside the pivot's component are unmatched (the
``stray`` column). Those that share enough shingles with other components to reach the threshold
are verified against the whole group, so no candidate pair is missed.
"""

from dataclasses import dataclass
from itertools import batched, groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
)

from matchform.llm import joins
from matchform.llm.arrays import Batches, chunks, map_chunks, mix64, sizes_to_offsets
from matchform.llm.bag_minhash import shingle_bags, compute_signatures
from matchform.llm.columns import text_or_empty
from matchform.llm.joins import Lookup, with_key_counts
from matchform.llm.overlap import find_component_roots, expand_occurrences
from matchform.operators.components import connected_components
from matchform.session import get_max_parallelism
from matchform.sources.scratch import Workspace, materialize

# Fixed overhead added to each text's byte size. It limits a tile to about 1,000 texts.
TEXT_LOAD = 2048
TILE_LOAD = 2 << 20
# Intermediate tables need at most one file per this many documents.
DOCUMENTS_PER_FILE = 5000
# Texts with few shared bands are pruned only if the probability of missing a match is below this.
MAX_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    The default banding misses fewer than one in 100,000 pairs that are exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 4

    def __post_init__(self):
        sizes = self.shingle_words, self.bands, self.rows_per_band
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                f"{self} needs a threshold above 0 and up to 1, and positive sizes"
            )

    def least_shared_bands(self) -> int:
        """Return the minimum number of bands that matching texts share with high probability."""
        p_band = self.threshold**self.rows_per_band
        p_miss = 0.0
        for shared in range(self.bands):
            p_miss += (
                comb(self.bands, shared)
                * p_band**shared
                * (1 - p_band) ** (self.bands - shared)
            )
            if p_miss > MAX_FALSE_NEGATIVE_RATE:
                return max(shared, 1)
        return self.bands

    def band_keys(self, texts: pa.Array) -> pa.Array:
        """Return one hash per LSH band of each text's signature."""
        signatures = compute_signatures(
            shingle_bags(texts, self.shingle_words), self.bands * self.rows_per_band
        )
        keys = (
            mix64(signatures).reshape(-1, self.rows_per_band).sum(axis=1).view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, self.bands, np.int32), keys
        )

    def items(self, texts: pa.Array) -> pa.Array:
        """Return one hash per shingle occurrence in each text."""
        text_indices, hashes = expand_occurrences(
            shingle_bags(texts, self.shingle_words)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_indices)).astype(np.int32), hashes
        )


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _key_count() -> Column:
    return F.count("*").alias("uses")


def _num_tiles(load: Column) -> Column:
    return ceil(F.sum(load) / TILE_LOAD)


def _find_candidates(
    workspace: Workspace,
    nodes: DataFrame,
    count: int,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the nodes that share enough bands, with their shared ``bands`` and their ``text``.

    ``count`` is the number of rows in ``nodes``.
    """
    node_bands = nodes.select("node", explode("bands").alias("band"))
    candidates, metrics = workspace.save(
        with_key_counts(node_bands, count * similarity.bands, "band", "node")
        .filter("uses > 1")
        .groupBy("node")
        .agg(collect_list("band").alias("bands"), F.sum("uses").alias("centrality"))
        .filter(size("bands") >= similarity.least_shared_bands())
        .join(nodes.select("node", "digest"), "node")
    )
    if metrics["rows"] <= joins.MAX_BROADCAST_ROWS:
        texts = texts.join(
            broadcast(candidates.select("digest")), "digest", "left_semi"
        )
    with_texts = (
        texts.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
    )
    load = least(octet_length("text") + TEXT_LOAD, lit(TILE_LOAD))
    return workspace.store(with_texts.withColumn("load", load))


@dataclass(frozen=True)
class _CandidateClusterer:
    """Finds the connected components of the candidates using exact similarity."""

    workspace: Workspace
    suspects: DataFrame
    similarity: SimilarityConfig

    def components(self) -> DataFrame:
        members = self._members()
        groups = members.groupBy("pivot").agg(
            _key_count(), _num_tiles(col("load")).alias("parts")
        )
        groups = Lookup.store(self.workspace, groups, "pivot")
        tiles = expr(
            "IF(node = pivot, sequence(0, parts - 1), array(pmod(hash(node), parts)))"
        )
        edges = self._check(groups.attach_to(members, "node"), tiles)
        labels = connected_components(edges, self.workspace.max_files)

        split_groups = groups.table.filter("parts > 1")
        if split_groups.isEmpty():
            return labels
        labelled_members, metrics = self.workspace.save(
            self._labelled(members, split_groups, labels), strays=count_if("stray")
        )
        if not metrics["strays"]:
            return labels
        edges = self._check_strays(labelled_members).union(labels.toDF("a", "b"))
        return connected_components(edges, self.workspace.max_files)

    def _members(self) -> DataFrame:
        """Return the distinct members of each pivot's group."""
        node_bands = self.suspects.withColumn("band", explode("bands"))
        most_central = max_by("node", struct("centrality", "digest")).alias("pivot")
        pivots = (
            node_bands.groupBy("band")
            .agg(_key_count(), most_central)
            .filter("uses > 1")
        )
        with_pivots = Lookup.store(self.workspace, pivots, "band").attach_to(
            node_bands, "node"
        )
        return self.workspace.store(
            with_pivots.select("pivot", "node", "load").distinct()
        )

    def _check(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Shuffle members to their ``tiles`` and return the verified edges as (``a``, ``b``)."""
        similarity = self.similarity

        def find_tile_edges(batches: Batches):
            rows = (
                row
                for chunk in chunks(batches)
                for row in zip(*chunk.to_pydict().values())
            )
            for _, tile in groupby(rows, itemgetter(0, 1)):
                _, _, nodes, texts = zip(*tile)
                bags = shingle_bags(pa.array(texts), similarity.shingle_words)
                roots = find_component_roots(bags, similarity.threshold)
                yield from (
                    (node, nodes[root])
                    for node, root in zip(nodes, roots)
                    if node != nodes[root]
                )

        def verify_partition(batches: Batches) -> Batches:
            for edges in batched(find_tile_edges(batches), 10_000):
                yield pa.record_batch(list(zip(*edges)), names=["a", "b"])

        return (
            members.join(self.suspects.select("node", "text"), "node")
            .select("pivot", explode(tiles).alias("tile"), "node", "text")
            .repartition("pivot", "tile")
            .sortWithinPartitions("pivot", "tile", col("node") != col("pivot"), "node")
            .mapInArrow(verify_partition, "a bigint, b bigint")
        )

    def _labelled(
        self, members: DataFrame, groups: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Label members of ``groups`` by component and flag those not connected to the pivot."""
        pivots = groups.join(labels.toDF("pivot", "home"), "pivot", "left")
        pivots = Lookup.store(self.workspace, pivots, "pivot")
        label = coalesce("component", "node")
        return (
            pivots.attach_to(members, "node")
            .join(labels, "node", "left")
            .withColumns({"label": label, "stray": label != coalesce("home", "pivot")})
            .select("pivot", "node", "load", "label", "stray")
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Flag unmatched nodes that share enough shingles with other components for a match."""
        items = map_chunks(col("text"), self.similarity.items, "array<bigint>")
        occurrences = self.workspace.store(
            members.groupBy("node", "label")
            .agg(F.max("stray").alias("stray"))
            .join(self.suspects, "node")
            .select("node", "label", "stray", items.alias("items"))
        )
        occurrences = occurrences.select(
            "*", size("items").alias("size"), explode("items").alias("item")
        )
        item_stats = occurrences.groupBy("item").agg(
            count_if("stray").alias("uses"),
            (F.min("label") < F.max("label")).alias("crosses"),
        )
        item_stats = Lookup.store(self.workspace, item_stats.filter("uses > 0"), "item")
        shared_fraction = count_if("crosses") / F.max("size")
        return (
            item_stats.attach_to(occurrences.filter("stray"), "node")
            .groupBy("node")
            .agg((shared_fraction >= self.similarity.threshold).alias("linkable"))
        )

    def _check_strays(self, members: DataFrame) -> DataFrame:
        """Verify unmatched nodes against their whole group using a grid of tiles.

        Each member is replicated across one grid column, and each unmatched node also across a row.
        """
        members = members.join(self._linkable(members), "node", "left")
        members = self.workspace.store(members.filter("linkable OR NOT stray"))
        grids = members.groupBy("pivot").agg(
            _key_count(),
            _num_tiles(col("load")).alias("width"),
            _num_tiles(when(col("stray"), col("load"))).alias("height"),
        )
        with_grids = Lookup.store(self.workspace, grids, "pivot").attach_to(
            members, "node"
        )
        column_tiles = "sequence(pmod(hash(node), width), width * height - 1, width)"
        row_tiles = "transform(sequence(0, width - 1), x -> x + width * pmod(xxhash64(node), height))"
        tiles = expr(f"array_union({column_tiles}, IF(stray, {row_tiles}, array()))")
        return self._check(with_grids.filter("height > 0"), tiles)


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Materialize ``id``, ``digest``, ``class_id``, ``class_size`` and ``kept`` per document."""
    text = text_or_empty(text_column)
    texts = docs.select(col(id_column), _digest(text), text).toDF(
        "id", "digest", "text"
    )
    bands = map_chunks(col("text"), similarity.band_keys, "array<bigint>").alias(
        "bands"
    )
    sort_key = struct(col("id").isNull().alias("nameless"), "id", "digest", "row")
    unique_id = monotonically_increasing_id()

    with Workspace(docs.sparkSession) as workspace:
        rows, metrics = workspace.save(
            texts.select("id", "digest", bands).withColumn("row", unique_id)
        )
        parallelism = get_max_parallelism(docs.sparkSession)
        workspace.max_files = max(
            2 * parallelism, metrics["rows"] // DOCUMENTS_PER_FILE
        )
        nodes = rows.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            first("bands").alias("bands"),
        )
        nodes, metrics = workspace.save(nodes.withColumn("node", unique_id))
        candidates = _find_candidates(
            workspace, nodes, metrics["rows"], texts, similarity
        )
        labels = _CandidateClusterer(workspace, candidates, similarity).components()

        duplicates = workspace.store(
            nodes.join(labels, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select(
                "digest",
                "copies",
                "first",
                coalesce("component", "node").alias("class"),
            )
        )
        classes = duplicates.groupBy("class").agg(
            _key_count(),
            F.sum("copies").alias("class_size"),
            F.min("first").alias("winner"),
        )
        by_digest = Lookup.store(workspace, classes, "class").attach_to(
            duplicates, "digest"
        )
        by_digest = by_digest.selectExpr(
            "digest", "copies AS uses", "class_size", "winner"
        )
        classified = Lookup.store(workspace, by_digest, "digest").attach_to(
            rows, "row", "left"
        )
        representative = coalesce("winner", sort_key)
        return materialize(
            classified.select(
                "id",
                "digest",
                representative["id"].alias("class_id"),
                coalesce("class_size", lit(1)).alias("class_size"),
                (representative["row"] == col("row")).alias("kept"),
            )
        )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``class_id``, ``class_size`` and ``kept`` flag for every input row.

    A class is a connected component of matching texts. Its ``class_id`` is its smallest id, and
    that row is kept. Null ids sort last, and exactly one row per class is kept even if rows are
    duplicated.

    Words are split on whitespace and compared case-insensitively. A text shorter than one shingle
    matches only texts with the same words. Null, empty and blank texts form one class, and long
    texts are not truncated. Other columns are ignored, and empty input gives empty output.
    """
    classified = _assign_duplicate_classes(docs, similarity, id_column, text_column)
    return classified.select(
        col("id").alias(id_column), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` marks as kept, with all their columns."""
    representatives = _assign_duplicate_classes(
        docs, similarity, id_column, text_column
    ).filter("kept")
    digest = _digest(text_or_empty(text_column))
    join_key = struct(col(id_column).alias("id"), digest.alias("digest"))
    return (
        docs.select(struct("*").alias("record"), join_key.alias("identity"))
        .dropDuplicates(["identity"])
        .join(
            representatives.select(struct("id", "digest").alias("identity")),
            "identity",
            "left_semi",
        )
        .select("record.*")
    )
