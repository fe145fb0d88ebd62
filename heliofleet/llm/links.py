"""Tiled pairwise comparison within large groups, and connected components over the resulting edges."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import checkpoint_with_stats
from heliofleet.scaling.graphs import connected_components

EDGE_SCHEMA = "a bigint, b bigint"


def assign_tiles(
    members: DataFrame,
    hash_key: str,
    n_blocks: str,
    is_resolved: str = "false",
    n_resolved_blocks: str = "0",
) -> DataFrame:
    """Replicate each group's members across tiles of bounded size, so each pair is compared in exactly one ``tile``.

    Members are hash-partitioned into blocks, and a tile is one block or a pair of blocks; see :func:`get_tile_sides`.
    Members matching ``is_resolved`` are not compared with each other, so the cost is linear for a group in which
    nearly all members are resolved.

    Args:
        hash_key: SQL expression that varies within a group and is deterministic across task retries.
        n_blocks, n_resolved_blocks: SQL expressions for the group's numbers of unresolved and resolved blocks.
    """
    row_hash = f"xxhash64({hash_key})"
    block = f"if({is_resolved}, {n_blocks} + pmod({row_hash}, {n_resolved_blocks}), pmod({row_hash}, {n_blocks}))"
    return (
        members.selectExpr(
            "*",
            f"{block} AS _block",
            f"{n_blocks} + if({is_resolved}, 0, {n_resolved_blocks}) AS _partners",
        )
        .filter("_partners > 0")
        .withColumn("_partner", expr("explode(sequence(0L, _partners - 1))"))
        .withColumn(
            "tile",
            expr("shiftleft(least(_block, _partner), 32) + greatest(_block, _partner)"),
        )
        .withColumn("side", expr("CAST(sign(_block - _partner) AS TINYINT)"))
        .drop("_block", "_partner", "_partners")
    )


def get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the two sets of rows to compare. In a single-block tile, both sets contain every row."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def find_spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = nodes[
        label_components(len(nodes), endpoints[: len(a)], endpoints[len(a) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the integer edges ``(a, b)``; the component is the smallest reachable node ID.

    Each task first contracts bounded batches of edges to star graphs, which avoids most passes over the full graph.
    """
    rows_per_task = limits.group_rows(edges.sparkSession)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered_rows += batch.num_rows
            if n_buffered_rows >= 2 * rows_per_task:
                yield _contract_to_stars(buffer)
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield _contract_to_stars(buffer)

    checkpoint = checkpoint_with_stats(edges.select("a", "b"))
    n_partitions = max(1, math.ceil(checkpoint.n_rows / rows_per_task))
    return connected_components(
        checkpoint.rows.coalesce(n_partitions).mapInArrow(
            contract_partition, EDGE_SCHEMA
        )
    )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return pa.record_batch(
        list(find_spanning_edges(edges["a"].to_numpy(), edges["b"].to_numpy())),
        ["a", "b"],
    )
