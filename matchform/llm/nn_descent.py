"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour's neighbour is likely to be a neighbour too. Starting from random edges, each iteration
compares every node's neighbours pairwise (the local join), and each node keeps its nearest
candidates. An iteration is four cogroups by block; each step below processes a single block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from matchform.llm.arrays import mix64
from matchform.llm.blocks import (
    Inbox,
    BlockLayout,
    Message,
    distinct,
    top_k_per_node,
    cogroup_blocks,
    select_nearest_links,
    emit_messages,
    rank_within_node,
    make_records,
)
from matchform.sources.scratch import Workspace, materialize

# Maximum number of candidates a node receives from each neighbourhood it belongs to.
LOCAL_JOIN_CANDIDATES = 3
# NN-descent has converged once no block replaces more than this fraction of its edges.
CONVERGENCE_THRESHOLD = 0.02

_MAX_CHUNK_FLOATS = 1 << 20


@dataclass(frozen=True)
class _NNDescent:
    layout: BlockLayout
    degree: int

    def _home(self, nodes: np.ndarray) -> np.ndarray:
        return nodes % self.layout.blocks

    def _some(self, pairs: np.ndarray) -> np.ndarray:
        """Sample at most ``degree`` incoming edges per node, so that hubs don't become hot keys."""
        hashes = mix64(mix64(pairs["node"]) ^ pairs["other"].astype(np.uint64))
        return pairs.take(top_k_per_node(pairs, hashes, self.degree))

    def _publish(self, block: int, edges: np.ndarray) -> Iterator[Message]:
        yield block, "links", edges.tobytes()
        reverse_edges = make_records(
            self.layout.pair, edges["other"], other=edges["node"], fresh=edges["fresh"]
        )
        reverse_edges = self._some(reverse_edges)
        yield from emit_messages(
            "back", reverse_edges, self._home(reverse_edges["node"])
        )
        if edges["fresh"].sum() > CONVERGENCE_THRESHOLD * len(edges):
            yield block, "improving", b""

    def _neighbourhoods(self, inbox: Inbox) -> np.ndarray:
        edges = inbox("links", self.layout.link)
        pair_dtype = self.layout.pair
        forward_edges = make_records(
            pair_dtype, edges["node"], other=edges["other"], fresh=edges["fresh"]
        )
        return distinct(
            np.concatenate([forward_edges, self._some(inbox("back", pair_dtype))])
        )

    def start(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Initialize each node with random neighbours, without computing their distances."""
        nodes = np.repeat(inbox("points", self.layout.point)["node"], self.degree)
        hashes = mix64(
            nodes.astype(np.int64) * self.degree + np.arange(len(nodes)) % self.degree
        )
        neighbours = hashes % self.layout.nodes
        edges = make_records(
            self.layout.link, nodes, other=neighbours, fresh=True, distance=np.inf
        )
        return self._publish(block, distinct(edges[edges["other"] != nodes]))

    def ask(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Collect each node's forward and reverse neighbours, and request each vector once."""
        members = self._neighbourhoods(inbox)
        yield block, "members", members.tobytes()
        neighbours = np.unique(members["other"])
        requests = make_records(self.layout.pair, neighbours, other=block)
        yield from emit_messages("wanted", requests, self._home(neighbours))

    def answer(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Send the requested vectors, each with its distance cutoff for new neighbours."""
        points = inbox("points", self.layout.point)
        edges = inbox("links", self.layout.link)
        farthest = edges[rank_within_node(edges["node"]) == self.degree - 1]
        points["reach"][farthest["node"] // self.layout.blocks] = farthest["distance"]
        requests = inbox("wanted", self.layout.pair)
        local_indices = requests["node"] // self.layout.blocks
        yield from emit_messages(
            "points", points.take(local_indices), requests["other"]
        )
        yield block, "members", inbox("members", self.layout.pair).tobytes()

    def introduce(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Run the local join on each neighbourhood and emit each member's nearest candidates."""
        members = inbox("members", self.layout.pair)
        points = inbox("points", self.layout.point)
        if not len(members):
            return
        order = np.argsort(points["node"])
        point_indices = order[np.searchsorted(points["node"][order], members["other"])]
        _, starts, sizes = np.unique(
            members["node"], return_index=True, return_counts=True
        )
        candidates = []
        for size in np.unique(sizes):
            member_indices = starts[sizes == size][:, None] + np.arange(size)
            num_chunks = -(
                -member_indices.size
                * max(size, self.layout.dimensions)
                // _MAX_CHUNK_FLOATS
            )
            for chunk in np.array_split(member_indices, num_chunks):
                candidates += self._compare(
                    points.take(point_indices[chunk]), members["fresh"][chunk]
                )
        edges = select_nearest_links(np.concatenate(candidates), self.degree)
        yield from emit_messages("links", edges, self._home(edges["node"]))

    def _compare(self, points: np.ndarray, is_new: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate edges within each neighbourhood (one row of ``points``).

        Pairs in which neither member is new have already been compared and are skipped.
        """
        vectors = points["vector"].astype(np.float64)
        vectors -= vectors[:, :1].copy()
        sq_norms = np.einsum("ijk,ijk->ij", vectors, vectors)
        scores = -2 * vectors @ vectors.transpose(0, 2, 1) + sq_norms[:, None, :]
        scores[
            ~(is_new[:, :, None] | is_new[:, None, :])
            | np.eye(is_new.shape[1], dtype=bool)
        ] = np.inf
        for _ in range(LOCAL_JOIN_CANDIDATES):
            best = scores.argmin(axis=2, keepdims=True)
            distances = np.sqrt(
                np.maximum(np.take_along_axis(scores, best, 2)[..., 0] + sq_norms, 0)
            )
            np.put_along_axis(scores, best, np.inf, 2)
            is_closer = distances < points["reach"]
            neighbours = np.take_along_axis(points["node"], best[..., 0], 1)[is_closer]
            nodes = points["node"][is_closer]
            distances = distances[is_closer]
            yield make_records(
                self.layout.link,
                nodes,
                other=neighbours,
                fresh=True,
                distance=distances,
            )

    def update(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Keep each node's nearest neighbours, clearing the ``fresh`` flag on existing edges."""
        existing = inbox("held", self.layout.link)
        candidates = inbox("links", self.layout.link)
        existing["fresh"] = False
        has_distance = np.isfinite(existing["distance"])
        edges = np.concatenate(
            [existing[has_distance], candidates, existing[~has_distance]]
        )
        return self._publish(block, select_nearest_links(edges, self.degree))

    def finish(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Emit forward and reverse edges, since searches traverse both directions."""
        yield block, "edges", self._neighbourhoods(inbox).tobytes()


def build_graph(
    points: DataFrame, layout: BlockLayout, degree: int, iterations: int
) -> DataFrame:
    """Build and materialize each block's ``edges``, with up to ``2 * degree`` per node."""
    descent = _NNDescent(layout, degree)
    improving_count = count_if(col("kind") == "improving")
    empty_df = points.filter(lit(False))
    with Workspace(points.sparkSession) as workspace:
        state = workspace.store(cogroup_blocks(points, empty_df, descent.start))
        for _ in range(iterations):
            edges = state.filter("kind = 'links'")
            requests = cogroup_blocks(edges, state.filter("kind = 'back'"), descent.ask)
            responses = cogroup_blocks(points.union(edges), requests, descent.answer)
            candidates = cogroup_blocks(empty_df, responses, descent.introduce)
            updated = cogroup_blocks(
                edges.withColumn("kind", lit("held")), candidates, descent.update
            )
            state, metrics = workspace.save(updated, improving=improving_count)
            if not metrics["improving"]:
                break
        edges, reverse_edges = state.filter("kind = 'links'"), state.filter(
            "kind = 'back'"
        )
        return materialize(cogroup_blocks(edges, reverse_edges, descent.finish))
