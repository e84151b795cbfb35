"""Assign rows to shards using consistent hashing with bounded loads.

Keys and each shard's virtual nodes are hashed onto a ring. A row is assigned to the next virtual
node clockwise whose shard is not full. No shard exceeds its capacity, and adding a shard or a few
rows reassigns few existing rows (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with
bounded loads", 2018).

Rows on the arc between two virtual nodes share a probe sequence, so overflow is resolved from one
count per arc and partition. All per-row work uses built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import array_literal, bucket_index, unpack_row, pack_row
from flowsieve.runtime import materialize


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring."""

    position: int
    replica: int
    shard: int


class _RowRange(NamedTuple):
    """A range of consecutively numbered rows pending assignment at a virtual node."""

    node: int
    first_serial: int
    n_rows: int


class _Placement(NamedTuple):
    """Maps rows starting at ``first_serial`` to a shard's slots starting at ``first_slot``."""

    first_serial: int
    shard: int
    first_slot: int


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return all virtual nodes in ring order. A shard's positions do not depend on ``n_shards``."""
    ring = []
    for shard in range(n_shards):
        for replica in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}:{replica}".encode()).digest()
            ring.append(
                VirtualNode(
                    int.from_bytes(digest[:8], "big", signed=True), replica, shard
                )
            )
    return sorted(ring)


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(n_rows + math.ceil(slack * n_rows), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _place(
    row_ranges: list[_RowRange], ring: list[VirtualNode], capacities: list[int]
) -> list[_Placement]:
    """Assign row ranges to shards, deferring overflow to the next round to displace fewest rows."""
    pending = sorted(
        row_ranges, key=lambda row_range: (ring[row_range.node].replica, row_range)
    )
    loads, placements = [0] * len(capacities), []
    while pending:
        overflow = []
        for node, first_serial, n_rows in pending:
            shard = ring[node].shard
            n_assigned = min(n_rows, capacities[shard] - loads[shard])
            if n_assigned:
                placements.append(_Placement(first_serial, shard, loads[shard]))
                loads[shard] += n_assigned
            if n_assigned < n_rows:
                next_node = (node + 1) % len(ring)
                overflow.append(
                    _RowRange(next_node, first_serial + n_assigned, n_rows - n_assigned)
                )
        pending = overflow
    return sorted(placements)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    group: str | None = None,
    *,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up. With zero slack, counts
    differ by at most one; more slack displaces fewer rows. If ``group`` is set, it is hashed
    instead of ``key``, so a group's rows are co-located unless their shard reaches capacity.

    The result is independent of the input partitioning. Null is a valid key. Rows with the same
    group and key get adjacent slots in non-deterministic order. All columns are shuffled once, so
    pass only those needed. Output columns overwrite existing columns of the same name. Empty input
    returns an empty DataFrame.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_hash_ring(n_shards, virtual_nodes)
    arc = bucket_index([node.position for node in ring], F.col("position"), "long")
    numbered = materialize(
        df.select(
            pack_row(),
            F.xxhash64(group or key).alias("position"),
            F.col(key).alias("key"),
        )
        # The source partition id lets range partitioning split rows with the same group and key.
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange("position", "key", "origin")
        .sortWithinPartitions("position", "key")
        .select(
            "row",
            arc.alias("arc"),
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    # Partitions cover contiguous ring ranges, so at most (virtual nodes + partitions) rows result.
    arc_counts = (
        numbered.groupBy("task", "arc").agg(F.min("serial"), F.count("*")).drop("task")
    )
    row_ranges = [
        _RowRange(arc % len(ring), *fields) for arc, *fields in arc_counts.collect()
    ]
    placements = _place(
        row_ranges,
        ring,
        _shard_capacities(
            sum(row_range.n_rows for row_range in row_ranges), n_shards, slack
        ),
    )

    serial = F.col("serial")
    placement_lookup = array_literal(
        [placement._asdict() for placement in placements],
        "struct<first_serial: long, shard: int, first_slot: long>",
    )
    bucket = bucket_index(
        [placement.first_serial for placement in placements], serial, "long"
    )
    assigned = numbered.withColumn("placement", F.get(placement_lookup, bucket - 1))
    slot = serial - F.col("placement.first_serial") + F.col("placement.first_slot")
    return unpack_row(
        assigned.select("row", "placement.shard", slot.alias("slot")), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new ``shard=<n>`` Parquet directory per shard. File name order matches slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
