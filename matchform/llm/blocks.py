"""Joins over a block-partitioned graph, with each block's records packed into binary messages.

Nodes are numbered from 0 and partitioned into blocks of bounded size. A join cogroups a block's state
with its incoming messages, so a vector is shuffled to a block once, however many edges need it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MESSAGE_SCHEMA = "block int, kind string, data binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "kind": pa.string(), "data": pa.binary()}
)

Message = tuple[int, str, bytes]
Inbox = Callable[[str, np.dtype], np.ndarray]


@dataclass(frozen=True)
class BlockLayout:
    """Node and block counts, and the dtypes of the records exchanged between blocks."""

    nodes: int
    blocks: int
    dimensions: int
    number_type: str
    float_type: str

    @property
    def pair(self) -> np.dtype:
        """Record dtype for two node ids and a flag marking the pair as not yet processed."""
        return np.dtype(
            [("node", self.number_type), ("other", self.number_type), ("fresh", "?")]
        )

    @property
    def link(self) -> np.dtype:
        """Record dtype for a node pair and its distance."""
        return np.dtype([*self.pair.descr, ("distance", self.float_type)])

    @property
    def point(self) -> np.dtype:
        """Record dtype for a node's vector and its distance threshold for candidate neighbours."""
        vector_field = ("vector", self.float_type, (self.dimensions,))
        return np.dtype(
            [("node", self.number_type), ("reach", self.float_type), vector_field]
        )


def make_records(dtype: np.dtype, node: np.ndarray, **fields) -> np.ndarray:
    """Build a structured array from its columns."""
    records = np.zeros(len(node), dtype)
    for name, values in {"node": node, **fields}.items():
        records[name] = values
    return records


def find_node_spans(
    nodes: np.ndarray, query_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop index of each query node's run in the sorted ``nodes``."""
    return np.searchsorted(nodes, query_nodes, "left"), np.searchsorted(
        nodes, query_nodes, "right"
    )


def rank_within_node(nodes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run in the sorted ``nodes``."""
    return np.arange(len(nodes)) - np.searchsorted(nodes, nodes)


def top_k_per_node(pairs: np.ndarray, priority: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each node's ``k`` pairs with the smallest ``priority``, stably sorted."""
    order = np.lexsort((priority, pairs["node"]))
    return order[rank_within_node(pairs["node"][order]) < k]


def distinct(pairs: np.ndarray) -> np.ndarray:
    """Deduplicate and sort by ``(node, other)``, keeping the first record for each key."""
    other_ids = pairs["other"].astype(np.int64)
    node_ranks = np.unique(pairs["node"], return_inverse=True)[1]
    return pairs.take(
        np.unique(
            node_ranks * (other_ids.max(initial=0) + 1) + other_ids, return_index=True
        )[1]
    )


def select_nearest_links(links: np.ndarray, k: int) -> np.ndarray:
    """Return each node's ``k`` nearest distinct links, sorted by ``(node, distance, other)``."""
    links = distinct(links)
    return links.take(top_k_per_node(links, links["distance"], k))


def split_by_block(
    block_ids: np.ndarray, records: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group records by block id."""
    order = np.argsort(block_ids, kind="stable")
    unique_ids, starts = np.unique(block_ids[order], return_index=True)
    return zip(unique_ids.tolist(), np.split(records.take(order), starts[1:]))


def emit_messages(
    kind: str, records: np.ndarray, block_ids: np.ndarray
) -> Iterator[Message]:
    """Serialize records into one message per destination block."""
    return (
        (block_id, kind, group.tobytes())
        for block_id, group in split_by_block(block_ids, records)
    )


def _messages_to_table(messages: Iterable[Message]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_MESSAGE_ARROW_SCHEMA.names, message)) for message in messages],
        _MESSAGE_ARROW_SCHEMA,
    )


def cogroup_blocks(
    state_df: DataFrame,
    messages_df: DataFrame,
    process_block: Callable[[int, Inbox], Iterable[Message]],
) -> DataFrame:
    """Cogroup two message DataFrames by block and return the messages ``process_block`` emits.

    The callback's inbox returns the records of a given kind, with those from ``state_df`` first.
    Record order is independent of shuffle order, so task retries are deterministic.
    """

    def process_cogroup(key: tuple, state: pa.Table, messages: pa.Table) -> pa.Table:
        def read_inbox(kind: str, dtype: np.dtype) -> np.ndarray:
            sides = (
                zip(side["kind"].to_pylist(), side["data"])
                for side in (state, messages)
            )
            parts = (
                sorted(
                    data.as_py() for message_kind, data in side if message_kind == kind
                )
                for side in sides
            )
            return np.frombuffer(
                bytearray().join(data for part in parts for data in part), dtype
            )

        return _messages_to_table(process_block(key[0].as_py(), read_inbox))

    # Re-alias the columns to avoid self-join ambiguity when both sides derive from one DataFrame.
    left, right = (
        side.toDF(*_MESSAGE_ARROW_SCHEMA.names).groupBy("block")
        for side in (state_df, messages_df)
    )
    return left.cogroup(right).applyInArrow(process_cogroup, MESSAGE_SCHEMA)


def partition_points(
    nodes_df: DataFrame,
    layout: BlockLayout,
    num_blocks: int,
    process_block: Callable[[int, np.ndarray, pa.Table], Iterable[Message]],
) -> DataFrame:
    """Partition rows with a ``node`` and a ``vector`` into blocks and return each block's messages.

    ``process_block`` receives the block id, its points and its rows, both sorted by node.
    """

    def process_group(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        vectors = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        points = make_records(
            layout.point, rows["node"].to_numpy(), reach=np.inf, vector=vectors
        )
        return _messages_to_table(process_block(key[0].as_py(), points, rows))

    assigned_df = nodes_df.withColumn("block", nodes_df["node"] % num_blocks)
    return assigned_df.groupBy("block").applyInArrow(process_group, MESSAGE_SCHEMA)
