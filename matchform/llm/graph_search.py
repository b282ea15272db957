"""Greedy search of a neighbour graph that is spread over blocks, for many queries at once.

Each query keeps a beam of the nearest nodes that it has met. In a hop it visits the nearest of them
that it hasn't visited yet, and measures their neighbours. It stops once it has visited them all.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, nth_value, row_number

from matchform.llm.arrays import Batches, mix64, positions_in_rows
from matchform.llm.blocks import (
    Inbox,
    BlockLayout,
    Message,
    partition_points,
    distinct,
    top_k_per_node,
    cogroup_blocks,
    select_nearest_links,
    emit_messages,
    rank_within_node,
    make_records,
    find_node_spans,
    split_by_block,
)
from matchform.sources.scratch import Workspace, materialize

# A query visits this many nodes in its first hop, and several times as many in each later one.
FIRST_STRIDE, MAX_STRIDE = 16, 512
STRIDE_GROWTH = 3

_MAX_CHUNK_FLOATS = 1 << 20
# Distances within this factor may be equal but for the order in which their squares were added.
_TIE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class _BeamSearch:
    """In every pair and link here, ``node`` is a query and ``other`` a node of the graph."""

    layout: BlockLayout
    query_blocks: int
    beam: int
    stride: int = FIRST_STRIDE

    def _send(self, pairs: np.ndarray, queries: np.ndarray) -> Iterator[Message]:
        """Send pairs to the blocks of their graph nodes, with their points from ``queries``."""
        for block, own in split_by_block(pairs["other"] % self.layout.blocks, pairs):
            yield block, "pairs", own.tobytes()
            yield block, "asking", queries[
                np.isin(queries["node"], own["node"])
            ].tobytes()

    def _receive(self, inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
        queries = inbox("asking", self.layout.point)
        queries = queries.take(np.unique(queries["node"], return_index=True)[1])
        return distinct(inbox("pairs", self.layout.pair)), queries

    def enter(
        self, block: int, queries: np.ndarray, rows: pa.Table
    ) -> Iterator[Message]:
        """Start at random nodes, and at the query's own vector if the graph holds it."""
        asking = np.repeat(queries["node"].astype(np.int64), self.stride)
        draws = mix64(asking * self.stride + np.arange(len(asking)) % self.stride)
        starts = draws % self.layout.nodes
        starts[:: self.stride] = rows["entry"].fill_null(0).to_numpy()
        yield block, "queries", queries.tobytes()
        yield from self._send(
            make_records(self.layout.pair, asking, other=starts), queries
        )

    def visit(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Pass queries on to the visited nodes' neighbours.

        Each node also leads to itself and to the next number, which keeps the graph connected.
        """
        visits, queries = self._receive(inbox)
        edges = inbox("edges", self.layout.pair)
        first, stop = find_node_spans(edges["node"], visits["other"])
        sizes = stop - first
        neighbours = edges["other"][np.repeat(first, sizes) + positions_in_rows(sizes)]
        asking = [np.repeat(visits["node"], sizes), visits["node"], visits["node"]]
        met = [neighbours, visits["other"], (visits["other"] + 1) % self.layout.nodes]
        pairs = make_records(
            self.layout.pair, np.concatenate(asking), other=np.concatenate(met)
        )
        return self._send(pairs, queries)

    def measure(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Tell the queries of the nodes here that are near enough for their beams."""
        pairs, queries = self._receive(inbox)
        if not len(pairs):
            return
        points = inbox("points", self.layout.point)
        askers = np.searchsorted(queries["node"], pairs["node"])
        links = make_records(
            self.layout.link, pairs["node"], other=pairs["other"], fresh=True
        )
        at_once = max(_MAX_CHUNK_FLOATS // self.layout.dimensions, 1)
        for first in range(0, len(pairs), at_once):
            part = slice(first, first + at_once)
            gaps = points["vector"][pairs["other"][part] // self.layout.blocks].astype(
                np.float64
            )
            gaps -= queries["vector"][askers[part]]
            links["distance"][part] = np.sqrt(np.einsum("ij,ij->i", gaps, gaps))
        links = select_nearest_links(
            links[links["distance"] <= queries["reach"][askers]], self.beam
        )
        yield from emit_messages("beam", links, links["node"] % self.query_blocks)

    def choose(self, block: int, inbox: Inbox) -> Iterator[Message]:
        """Update the beams, and set out for the nearest nodes that haven't been visited."""
        queries = inbox("queries", self.layout.point)
        beams = select_nearest_links(inbox("beam", self.layout.link), self.beam)
        last = beams[rank_within_node(beams["node"]) == self.beam - 1]
        queries["reach"][last["node"] // self.query_blocks] = last["distance"]
        fresh = np.flatnonzero(beams["fresh"])
        chosen = fresh[top_k_per_node(beams.take(fresh), fresh, self.stride)]
        beams["fresh"][chosen] = False
        yield block, "queries", queries.tobytes()
        yield block, "beam", beams.tobytes()
        visits = make_records(
            self.layout.pair, beams["node"][chosen], other=beams["other"][chosen]
        )
        yield from self._send(visits, queries)


def search_graph(
    points: DataFrame,
    edges: DataFrame,
    layout: BlockLayout,
    queries: DataFrame,
    query_blocks: int,
    beam: int,
    wanted: int,
) -> DataFrame:
    """Each ``query`` with the ``wanted`` nearest ``node``s found, and any that tie with the last.

    ``queries`` has a gapless number ``node``, a ``vector`` and, if known, an ``entry`` to start at.
    """
    search = _BeamSearch(layout, query_blocks, max(beam, wanted))

    def best_of_beams(batches: Batches) -> Batches:
        for data in (data for batch in batches for data in batch["data"]):
            beams = np.frombuffer(data.as_buffer(), layout.link)
            first, stop = find_node_spans(beams["node"], beams["node"])
            limits = beams["distance"][np.minimum(first + wanted, stop) - 1]
            best = beams[beams["distance"] <= limits]
            columns = [best[name].astype(np.int64) for name in ("node", "other")]
            yield pa.record_batch(columns, names=["query", "node"])

    with Workspace(points.sparkSession) as workspace:
        state = partition_points(queries, layout, query_blocks, search.enter)
        while True:
            state, seen = workspace.save(
                state, under_way=count_if(col("kind") == "pairs")
            )
            if not seen["under_way"]:
                beams = state.filter("kind = 'beam'")
                return materialize(
                    beams.mapInArrow(best_of_beams, "query bigint, node bigint")
                )
            search = replace(
                search, stride=min(search.stride * STRIDE_GROWTH, MAX_STRIDE)
            )
            at_home = col("kind").isin("queries", "beam")
            met = cogroup_blocks(edges, state.filter(~at_home), search.visit)
            measured = cogroup_blocks(points, met, search.measure)
            state = cogroup_blocks(state.filter(at_home), measured, search.choose)


def search_exhaustively(
    points: DataFrame,
    layout: BlockLayout,
    sample: dict[int, list[float]],
    wanted: int,
    with_ties: bool = False,
) -> DataFrame:
    """The true ``wanted`` nearest nodes of a few queries, and if asked, all ties of the last."""

    def measure_all(batches: Batches) -> Batches:
        for data in (data for batch in batches for data in batch["data"]):
            block = np.frombuffer(data.as_buffer(), layout.point)
            vectors = block["vector"].astype(np.float64)
            nodes = block["node"].astype(np.int64)
            for query, vector in sample.items():
                distances = np.linalg.norm(vectors - vector, axis=1)
                best = np.argsort(distances, kind="stable")[:wanted]
                if with_ties:
                    best = np.flatnonzero(
                        distances <= distances[best[-1]] * _TIE_FACTOR
                    )
                columns = [np.full(len(best), query), nodes[best], distances[best]]
                yield pa.record_batch(columns, names=["query", "node", "distance"])

    measured = points.mapInArrow(
        measure_all, "query bigint, node bigint, distance double"
    )
    by_distance = Window.partitionBy("query").orderBy("distance", "node")
    kept = row_number().over(by_distance) <= wanted
    if with_ties:
        kept |= (
            col("distance")
            <= nth_value("distance", wanted).over(by_distance) * _TIE_FACTOR
        )
    return measured.withColumn("kept", kept).filter("kept").drop("kept")
