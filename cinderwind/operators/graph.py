"""Connected components and tree roots for graphs whose edges are mostly local.

Both algorithms first contract each region's edges within a task, then recurse on the edges that remain
between regions. On spatial data the first pass does nearly all the work, and on any data the number of
passes grows only logarithmically. Each pass is materialized to shared storage. Node ids are longs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lit, row_number, when, xxhash64

from cinderwind.operators.chunks import map_chunks
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize

# Contracting a chunk takes many times the memory of its edges, and each executor core holds one chunk.
_WORKING_BYTES = 2**25
_WORKING_BYTES_PER_EDGE = 2**8
_CHUNK_EDGES = _WORKING_BYTES // _WORKING_BYTES_PER_EDGE


def connected_components(
    edges: DataFrame, region: Column, chunk_rows: int = _CHUNK_EDGES
) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its ``component``, identified by one of its node ids.

    ``region`` should be equal for nearby edges; it affects only performance.
    """
    return _contract_components(_by_region(edges, region, "a", "b"), 0, chunk_rows)


def find_tree_roots(
    edges: DataFrame, region: Column, chunk_rows: int = _CHUNK_EDGES
) -> DataFrame:
    """Return the tree ``root``, and the number of ``steps`` to it, for each ``node`` that has a ``parent``."""
    hops = _by_region(edges, region, "node", "parent").withColumn(
        "steps", lit(1).cast("long")
    )
    return _resolve_roots(hops, chunk_rows).withColumnRenamed("parent", "root")


def label_components(n_nodes: int, ends: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the lowest node in its component. ``ends`` has one column per edge."""
    labels = np.arange(n_nodes)
    while ends.size:
        np.minimum.at(labels, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        ends = labels[ends]
        ends = ends[:, ends[0] != ends[1]]
    return labels


def _by_region(edges: DataFrame, region: Column, *ends: str) -> DataFrame:
    """Partition and sort edges by region. The sort order is total, so a retried task produces the same chunks."""
    partitioned = edges.select(*ends, region.alias("_region")).repartition("_region")
    return partitioned.sortWithinPartitions("_region", *ends).drop("_region")


def _contract_components(
    edges: DataFrame, depth: int, chunk_rows: int, is_last: bool = False
) -> DataFrame:
    ranked = edges.select(
        "a",
        "b",
        _hash_rank("a", depth).alias("rank_a"),
        _hash_rank("b", depth).alias("rank_b"),
    )
    members = map_chunks(ranked, _label_chunk, "node long, component long", chunk_rows)
    if is_last:
        return materialize(members, "components")

    # A node that appears in several chunks gets a label from each, so those labels are in the same component.
    by_node = Window.partitionBy("node").orderBy("component")
    members = members.withColumns(
        {"first": first("component").over(by_node), "nth": row_number().over(by_node)}
    )
    members = materialize(members, "components")
    labels = members.filter(col("nth") == 1).select("node", "component")
    label_edges = members.filter(col("component") != col("first"))
    n_partitions = math.ceil(label_edges.count() / chunk_rows)
    if not n_partitions:
        return labels

    # With all of a node's edges to lower-ranked nodes in one partition, each pass is expected to eliminate
    # a constant fraction of the nodes (Boegeholz et al., "In-database connected component analysis").
    is_descending = _hash_rank("component", depth + 1) > _hash_rank("first", depth + 1)
    label_edges = label_edges.select(
        when(is_descending, col("component")).otherwise(col("first")).alias("a"),
        when(is_descending, col("first")).otherwise(col("component")).alias("b"),
    )
    partitioned = (
        label_edges.distinct()
        .repartitionByRange(n_partitions, "a", "b")
        .sortWithinPartitions("a", "b")
    )
    merged = _contract_components(
        partitioned, depth + 1, chunk_rows, is_last=n_partitions == 1
    )
    relabelled = salted_join(
        labels, merged.toDF("component", "merged"), ["component"], ["node"], "left"
    )
    return relabelled.select("node", coalesce("merged", "component").alias("component"))


def _hash_rank(node: str, depth: int) -> Column:
    """Return a pseudorandom node rank, reseeded on each pass so that no input is consistently a worst case."""
    return xxhash64(lit(depth), node)


def _label_chunk(
    a: np.ndarray, b: np.ndarray, rank_a: np.ndarray, rank_b: np.ndarray
) -> dict[str, np.ndarray]:
    """Label each node with the lowest-ranked node it is connected to within this chunk."""
    nodes, first_index, ends = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.concatenate([rank_a, rank_b])[first_index])
    nodes = nodes[rank_order]
    ends = np.argsort(rank_order)[ends].reshape(2, -1)
    return {"node": nodes, "component": nodes[label_components(len(nodes), ends)]}


def _resolve_roots(
    hops: DataFrame, chunk_rows: int, is_last: bool = False
) -> DataFrame:
    hops = materialize(
        map_chunks(
            hops, _resolve_chunk_roots, "node long, parent long, steps long", chunk_rows
        ),
        "roots",
    )
    if is_last:
        return hops

    # A boundary node is a local root in one chunk that has a parent in another chunk.
    boundary = materialize(
        hops.join(hops.select(col("parent").alias("node")).distinct(), "node", "semi"),
        "relays",
    )
    n_partitions = math.ceil(boundary.count() / chunk_rows)
    if not n_partitions:
        return hops
    if n_partitions > 1:
        # Path halving bounds the number of passes even if no chunk contains two adjacent boundary nodes.
        boundary = _extend_hops(boundary, boundary)
    return _extend_hops(
        hops,
        _resolve_roots(
            boundary.repartitionByRange(n_partitions, "node"),
            chunk_rows,
            is_last=n_partitions == 1,
        ),
    )


def _extend_hops(hops: DataFrame, next_hops: DataFrame) -> DataFrame:
    """Extend each hop with the row of ``next_hops`` that starts at its parent, if there is one."""
    joined = salted_join(
        hops,
        next_hops.toDF("parent", "further", "more_steps"),
        ["parent"],
        ["node"],
        "left",
    )
    return joined.select(
        "node",
        coalesce("further", "parent").alias("parent"),
        (col("steps") + coalesce("more_steps", lit(0))).alias("steps"),
    )


def _resolve_chunk_roots(
    node: np.ndarray, parent: np.ndarray, steps: np.ndarray
) -> dict[str, np.ndarray]:
    """Resolve each node to its local root within this chunk by pointer jumping."""
    order = np.argsort(node)
    node = node[order]
    parent = parent[order]
    steps = steps[order]
    active = np.arange(len(node))
    while active.size:
        parent_index = np.searchsorted(node, parent[active]).clip(max=len(node) - 1)
        in_chunk = node[parent_index] == parent[active]
        active = active[in_chunk]
        parent_index = parent_index[in_chunk]
        steps[active] += steps[parent_index]
        parent[active] = parent[parent_index]
    return {"node": node, "parent": parent, "steps": steps}
