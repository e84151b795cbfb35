"""Connected components of a graph of any size, by repeated local contraction.

See Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions", 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.skew import lookup_join
from flowsieve.llm.texts import splitmix64
from flowsieve.runtime import materialize, ship_package

EDGES_PER_TASK = 500_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its component."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest random rank in its partition-local component."""
    edges = [np.column_stack(batch.columns) for batch in batches]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    ranks, first_idx, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    root = find_component_roots(len(ranks), inverse[0::2], inverse[1::2])
    yield pa.record_batch({"node": nodes, "leader": nodes[root], "rank": ranks[root]})


def _map_nodes_to_components(
    df: DataFrame, column: str, components: DataFrame, salt_col: str
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = lookup_join(df, mapping, column, salt_col, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in ``left`` or ``right`` with its ``component``, a representative node.

    Edges are partitioned evenly regardless of node degree, and each node is contracted into the
    lowest-ranked node it is connected to within any partition. This shrinks the graph by at least
    a constant factor, and is repeated recursively until the remaining edges fit in one task.
    """
    ship_package(edges.sparkSession)
    edges = materialize(
        edges.select("left", "right").filter(F.col("left") != F.col("right"))
    )
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    roots = materialize(
        edges.repartition(n_tasks)
        .mapInArrow(
            partial(_find_local_roots, seed=seed), "node long, leader long, rank long"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("component"))
    )
    if n_tasks == 1:
        return roots
    contracted = _map_nodes_to_components(
        _map_nodes_to_components(edges, "left", roots, "right"), "right", roots, "left"
    )
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    labels = connected_components(
        contracted.select(*endpoints).distinct(), edges_per_task, seed + 1
    )
    return materialize(
        _map_nodes_to_components(roots, "component", labels, "node").select(
            "node", "component"
        )
    )


def assign_component_ids(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``leads`` to groups of identical rows, given edges between them.

    ``groups`` has ``node``, ``digest`` and ``first_id``, the group's smallest row id. The group
    with the smallest id represents its component (``leads``) and supplies the ``component_id``.
    Null ids sort last, and digests break ties.
    """
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    members = groups.select("node", sort_key.alias("claim")).join(
        connected_components(edges), "node"
    )
    members = materialize(members)
    min_keys = members.groupBy("component").agg(F.min("claim").alias("winner"))
    labels = lookup_join(members, min_keys, "component", "node").select(
        "node", "winner"
    )
    min_key = F.coalesce("winner", sort_key)
    return groups.join(labels, "node", "left").select(
        *groups.columns,
        min_key["first_id"].alias("component_id"),
        (min_key == sort_key).alias("leads"),
    )
