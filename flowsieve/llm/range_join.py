"""Find near-duplicate embeddings with an exact metric range join.

Unit vectors with cosine similarity at least ``c`` are within distance ``sqrt(2 - 2c)`` of each
other. Each vector is assigned to the Voronoi cell of its nearest pivot, and is replicated to
another cell (flagged ``guest``) only if the triangle inequality cannot rule out a neighbour
there. Cells are joined independently, with large cells split into tiles. Each tile emits
neighbour counts and a spanning forest instead of all matching pairs.

Where the sample contains a dense cluster, vectors within half that distance of its centre form a
separate cell called a core. By the triangle inequality they all match each other and can only
match vectors near the centre, so large near-duplicate groups need no pairwise comparison.

Pivot choice affects only performance. Pruning works well on clustered data; uniformly distributed
high-dimensional vectors are near most cell boundaries, so the cost approaches an all-pairs join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.components import assign_component_ids, find_component_roots
from flowsieve.llm.skew import Tile, into_tiles, lookup_join, salted_join
from flowsieve.runtime import materialize, ship_package, store

# Floating-point tolerance: rounding may add a replica to a cell but must never omit one.
_ROUNDING_ROOM = 1e-6
_ROWS_AT_ONCE = 512
# Minimum number of sampled vectors that must match one of them to form a dense cluster.
_CROWD = 8


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize same-dimension vectors into matrix rows. Pre-scaling avoids over/underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, ...]:
    """Return the row index, cell index and replica flag of every vector-to-cell assignment."""
    radius = _cosine_to_euclidean(min_cosine) + _ROUNDING_ROOM
    cosines = unit_vectors @ pivots.T
    primary_cell = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1, keepdims=True)
    # For a neighbour y in the cell of q: d(x, q) <= r + d(y, q) <= r + d(y, p) <= 2r + d(x, p).
    is_candidate = (
        _cosine_to_euclidean(cosines) - _cosine_to_euclidean(max_cosine) <= 2 * radius
    )
    # The segment from x to y crosses the hyperplane bisecting p and q, which is thus within r of x.
    is_candidate &= (
        max_cosine - cosines
        <= radius * _cosine_to_euclidean(pivots[primary_cell] @ pivots.T)
        + _ROUNDING_ROOM
    )
    # Replicate in only one direction per pair of cells, alternating by parity to balance the load.
    offset = np.arange(len(pivots)) - primary_cell[:, None]
    row, cell = np.nonzero(
        (offset == 0) | is_candidate & ((offset > 0) == (offset % 2 == 0))
    )
    return row, cell, cell != primary_cell[row]


class _Landmarks(NamedTuple):
    """Randomly ordered pivots, plus the core centres, for vectors of a given dimension."""

    pivots: np.ndarray
    centres: np.ndarray


def _find_core_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return dense cluster centroids, largest first, spaced so that no match spans two cores."""
    chunks = np.array_split(sample, math.ceil(len(sample) / _ROWS_AT_ONCE))
    adjacency = np.vstack([chunk @ sample.T >= min_cosine for chunk in chunks])
    sizes, centres = adjacency.sum(axis=1), sample[:0]

    def is_well_separated(point: np.ndarray) -> bool:
        return (
            _cosine_to_euclidean(centres @ point) > 2 * _cosine_to_euclidean(min_cosine)
        ).all()

    for row in np.argsort(-sizes)[: np.count_nonzero(sizes >= _CROWD)]:
        if (
            is_well_separated(sample[row])
            and (total := sample[adjacency[row]].sum(axis=0)).any()
        ):
            centre = total / np.linalg.norm(total)
            centres = (
                np.vstack([centres, centre]) if is_well_separated(centre) else centres
            )
    return centres


def _compute_cell_memberships(
    batch: pa.RecordBatch, landmarks: _Landmarks, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield core and Voronoi cell memberships. Core ``k`` uses cell id ``-1 - k``.

    Core vectors are flagged ``guest``, so they are compared with the core's fringe (the vectors
    just outside it) but not with each other.
    """
    unit_vectors = _normalize_vectors(batch["vector"])
    radius = _cosine_to_euclidean(min_cosine)
    centre_distances = _cosine_to_euclidean(unit_vectors @ landmarks.centres.T)
    in_core = centre_distances <= radius / 2 - _ROUNDING_ROOM

    def build_memberships(
        row: np.ndarray, cell: np.ndarray, is_guest: np.ndarray
    ) -> pa.RecordBatch:
        columns = {name: batch[name].take(row) for name in ("node", "scope", "n_rows")}
        return pa.record_batch({**columns, "cell": cell, "guest": is_guest})

    row, core = np.nonzero(centre_distances <= 1.5 * radius + _ROUNDING_ROOM)
    yield build_memberships(row, -1 - core, in_core[row, core])
    non_core_rows = np.flatnonzero(~in_core.any(axis=1))
    row, cell, is_guest = assign_cells(
        unit_vectors[non_core_rows], landmarks.pivots, min_cosine
    )
    yield build_memberships(non_core_rows[row], cell, is_guest)


def _assign_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
    landmarks: dict[int, _Landmarks],
    min_cosine: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = np.column_stack(
            [batch["vector"].value_lengths(), batch["n_cells"]]
        )
        for dimension, n_cells in np.unique(group_keys, axis=0):
            group = batch.filter((group_keys == (dimension, n_cells)).all(axis=1))
            pivots, centres = landmarks.get(
                dimension, (np.eye(1, dimension), np.eye(0, dimension))
            )
            for offset in range(0, len(group), _ROWS_AT_ONCE):
                chunk = group.slice(offset, _ROWS_AT_ONCE)
                yield from _compute_cell_memberships(
                    chunk, _Landmarks(pivots[:n_cells], centres), min_cosine
                )


def _join_tile(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Return the matching row count and component root for each matched vector in a tile."""
    tile = Tile.of(rows)
    unit_vectors = _normalize_vectors(tile.rows["vector"].combine_chunks())
    row_counts = tile["n_rows"]
    degrees = np.zeros(len(rows), np.int64)
    root = np.arange(len(rows))
    for probe_start in range(0, tile.n_probes, _ROWS_AT_ONCE):
        probes = unit_vectors[
            probe_start : min(probe_start + _ROWS_AT_ONCE, tile.n_probes)
        ]
        target_start = max(probe_start, tile.first_target)
        is_match = np.triu(
            probes @ unit_vectors[target_start:].T >= min_cosine,
            probe_start - target_start + 1,
        )
        # Skip pairs of fringe vectors, which are compared in their Voronoi cells.
        is_match &= ~tile["in_fringe"][target_start:]
        left, right = (np.argwhere(is_match) + (probe_start, target_start)).T
        np.add.at(degrees, left, row_counts[right])
        np.add.at(degrees, right, row_counts[left])
        root = find_component_roots(len(rows), root[left], root[right])[root]
    nodes = tile["node"]
    return pa.table({"node": nodes, "root": nodes[root], "n_links": degrees}).filter(
        degrees > 0
    )


def _sample_landmarks(
    points: DataFrame, size: int, min_cosine: float
) -> dict[int, _Landmarks]:
    """Select landmarks for each vector dimension from a sample of at most ``size`` vectors."""
    sampled_df = points.sample(
        fraction=min(1.0, 2 * size / max(points.count(), 1)), seed=42
    )
    sample = (
        sampled_df.orderBy("digest").select("vector").limit(size).toArrow()["vector"]
    )
    sample, landmarks = sample.combine_chunks(), {}
    dimensions = sample.value_lengths().to_numpy()
    for dimension in np.unique(dimensions).tolist():
        unit_vectors = _normalize_vectors(sample.filter(dimensions == dimension))
        landmarks[dimension] = _Landmarks(
            unit_vectors, _find_core_centres(unit_vectors, min_cosine)
        )
    return landmarks


def _summarize_core_edges(memberships: DataFrame) -> DataFrame:
    """Derive :func:`_join_tile` output for the pairs within each core from its row count."""
    core_members = memberships.filter(F.col("guest") & (F.col("group.cell") < 0))
    cores = core_members.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("n_rows").alias("n")
    )
    degree = (F.col("n") - F.col("n_rows")).alias("n_links")
    return lookup_join(core_members, cores, "group", "node").select(
        "node", "root", degree
    )


def _find_similarity_edges(
    points: DataFrame, min_cosine: float, cell_rows: int, sample_size: int
) -> DataFrame:
    """Self-join the distinct vectors in each scope, scaling the pivot count with scope size."""
    landmarks = _sample_landmarks(points, sample_size, min_cosine)
    scopes = points.groupBy("comparable").agg(
        F.min("node").alias("scope"), F.ceil(F.count("*") / cell_rows).alias("n_cells")
    )
    in_fringe = (~F.col("guest") & (F.col("cell") < 0)).alias("in_fringe")
    memberships = materialize(
        lookup_join(points, scopes, "comparable", "node")
        .select("node", "scope", "n_rows", "n_cells", "vector")
        .mapInArrow(
            partial(
                _assign_batches_to_cells, landmarks=landmarks, min_cosine=min_cosine
            ),
            "node long, scope long, n_rows long, cell long, guest boolean",
        )
        .select(
            F.struct("scope", "cell").alias("group"),
            "node",
            "n_rows",
            "guest",
            in_fringe,
        )
    )
    return materialize(
        into_tiles(memberships, F.lit(1), 2 * cell_rows)
        .join(points.select("node", "vector"), "node")
        .groupBy("tile")
        .applyInArrow(
            lambda rows: _join_tile(rows, min_cosine),
            "node long, root long, n_links long",
        )
        .unionByName(_summarize_core_edges(memberships))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def mark_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    group_cols: Sequence[str] = (),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    cell_rows: int = 1024,
    sample_size: int = 4096,
) -> DataFrame:
    """Mark near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows match if they are equal on ``group_cols`` and their double-precision cosine similarity is
    at least ``min_cosine``. ``n_links`` counts the other rows matched directly, ``component_id``
    is the smallest id in the connected component, and ``kept`` is true for rows with that id.
    Cores and pivots (one per ``cell_rows`` vectors) come from a sample of ``sample_size`` vectors.

    A row has no matches if any of ``group_cols`` is null, or if its vector is null, empty, zero
    or contains a null or non-finite element. Vectors of different dimensions never match.
    Duplicate rows match each other, and ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    ship_package(vectors.sparkSession)
    is_valid = _is_finite_nonzero(F.col(vector))
    for name in group_cols:
        is_valid &= F.col(name).isNotNull()
    blocking_key = F.struct(
        F.size(vector).alias("dimension"), *(F.struct(name) for name in group_cols)
    )
    hashes = (F.xxhash64(F.lit(seed), "comparable", "vector") for seed in (1, 2))
    rows = vectors.select(
        F.col(key).alias("id"),
        blocking_key.alias("comparable"),
        F.when(is_valid, F.col(vector)).alias("vector"),
    ).withColumn("digest", F.struct(*hashes))

    distinct_vectors = store(
        rows.groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("n_rows"),
            *(F.first(name).alias(name) for name in ("comparable", "vector")),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "usable": F.isnotnull("vector")}
        )
    )
    matches = _find_similarity_edges(
        distinct_vectors.filter("usable"), min_cosine, cell_rows, sample_size
    )
    edges = matches.select(
        F.col("node").alias("left"), F.col("root").alias("right")
    ).distinct()
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = assign_component_ids(
        distinct_vectors.drop("comparable", "vector"), edges
    )

    degree = F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1
    component_id = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id"))
    return salted_join(
        rows, components.join(degrees, "node", "left"), "digest", "id", distinct_vectors
    ).select(
        F.col("id").alias(key),
        F.when(F.col("usable"), degree).otherwise(0).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
