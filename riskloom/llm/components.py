"""Connected components of a graph represented as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from riskloom.llm.arrays import find_runs
from riskloom.llm.tables import stored
from riskloom.llm.tasks import Batches, Columns, map_batches, align_batches_to_groups

EDGE_SCHEMA = "node long, other long"
LINKS_PER_PART = 250_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node with an edge to another. A component's ID is its smallest node ID.

    Nodes are hash-partitioned. In each iteration, every partition runs union-find on its incident edges and replaces
    them with shallow trees: each node points to the smallest connected node in its own partition, and only that node
    points to the smallest connected node overall. This avoids skew, as even the edges of a giant component are never
    collected in a single task. The algorithm has converged when no partition changes.
    """
    edges_df = stored(_normalize_edges(edges_df))
    parts = 1 + edges_df.count() // LINKS_PER_PART
    converged = parts == 1
    while not converged:
        rewired_df = stored(
            map_batches(
                _partition_edges(edges_df, parts),
                _rewire_edges,
                f"{EDGE_SCHEMA}, changed boolean",
            )
        )
        converged = rewired_df.where("changed").isEmpty()
        edges_df = _normalize_edges(rewired_df)
    return stored(
        map_batches(
            _partition_edges(edges_df, parts),
            _label_components,
            "node long, component long",
        )
    )


def compute_spanning_edges(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest node in its component."""
    node_ids, roots = find_component_roots(src_ids, dst_ids)
    return node_ids[node_ids != roots], roots[node_ids != roots]


def find_component_roots(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node IDs in ascending order, and the smallest node ID in each node's component."""
    node_ids, endpoint_indices = np.unique(
        np.concatenate((src_ids, dst_ids)), return_inverse=True
    )
    left = endpoint_indices[: len(src_ids)]
    right = endpoint_indices[len(src_ids) :]
    parent = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return node_ids, node_ids[parent]


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return ordered_df.where("node != other").distinct()


def _partition_edges(edges_df: DataFrame, parts: int) -> DataFrame:
    assigned_df = edges_df.withColumns(
        {
            f"{endpoint}_part": pmod(xxhash64(endpoint), lit(parts))
            for endpoint in ("node", "other")
        }
    )
    replicated_df = assigned_df.withColumn(
        "part", explode(array_distinct(array("node_part", "other_part")))
    )
    return replicated_df.repartition("part").sortWithinPartitions("part")


def _iter_local_components(
    batches: Batches,
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """For each partition, yield its edges, their distinct node IDs, and each node's component root and partition ID."""
    for batch, starts, sizes in align_batches_to_groups(batches, ["part"]):
        for start, size in zip(starts, sizes):
            edges = {
                name: batch[name].to_numpy()[start : start + size]
                for name in batch.column_names
            }
            node_ids, roots = find_component_roots(edges["node"], edges["other"])
            partition_ids = np.empty_like(node_ids)
            for endpoint in ("node", "other"):
                partition_ids[np.searchsorted(node_ids, edges[endpoint])] = edges[
                    f"{endpoint}_part"
                ]
            yield edges, node_ids, roots, partition_ids


def _rewire_edges(batches: Batches) -> Iterator[Columns]:
    for edges, node_ids, roots, partition_ids in _iter_local_components(batches):
        order = np.lexsort((partition_ids, roots))
        starts, sizes = find_runs(roots[order], partition_ids[order])
        parents = np.empty_like(node_ids)
        parents[order] = np.repeat(node_ids[order[starts]], sizes)
        parents = np.where(parents == node_ids, roots, parents)
        changed = (
            parents[np.searchsorted(node_ids, edges["node"])] != edges["other"]
        ).any()
        has_parent = parents != node_ids
        yield node_ids[has_parent], parents[has_parent], np.full(
            has_parent.sum(), changed
        )


def _label_components(batches: Batches) -> Iterator[Columns]:
    for edges, node_ids, roots, partition_ids in _iter_local_components(batches):
        is_local = partition_ids == edges["part"][0]
        yield node_ids[is_local], roots[is_local]
