"""Tests for the exact range join on embeddings."""

import math

import numpy as np
import pytest

from flowsieve.llm import queries, queries_sql, range_join
from flowsieve.llm.range_join import assign_cells, mark_near_duplicate_vectors
from flowsieve.llm.skew import into_tiles
from flowsieve.runtime import create_small_dataframe
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns


def make_vectors(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    return df.repartition(3)


def normalise_vectors(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_sample_matches_sql(spark, sample_dir):
    result = queries.near_embeddings(spark, sample_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, sample_dir)


@pytest.mark.parametrize(
    "dimension, cosine, large", [(3, 0.99, False), (6, 0.93, True)]
)
def test_multiple_cells_and_tiles_count_each_pair_once(
    spark, request, dimension, cosine, large
):
    if large:
        request.getfixturevalue("no_broadcasts")
    rng = np.random.default_rng(6)
    scattered = rng.normal(size=(700, dimension))
    cluster = scattered[0] + rng.normal(0, 0.1, (400, dimension))
    points = np.vstack([scattered, cluster, scattered[[1] * 60], 3 * scattered[:40]])
    labels = rng.choice([0, 0, 0, 1], len(points))
    adjacency = (normalise_vectors(points) @ normalise_vectors(points).T >= cosine) & (
        labels == labels[:, None]
    )
    roots = brute_force.components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]

    df = make_vectors(spark, zip(range(len(points)), points.tolist(), labels.tolist()))
    result = mark_near_duplicate_vectors(
        df, cosine, ["label"], cell_rows=25, sample_size=200
    )
    assert_same_rows(result, expected)


def test_single_large_tile_counts_each_pair_once(spark):
    rows = [(n, [1.0, n * 1e-5], None) for n in range(1300)]
    result = mark_near_duplicate_vectors(
        make_vectors(spark, rows), 0.93, cell_rows=2000, sample_size=1
    )
    assert_same_rows(result, [(n, 1299, 0, n == 0) for n in range(1300)])


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []

    def spy_into_tiles(*args):
        tiles = into_tiles(*args)
        tiled_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(range_join, "into_tiles", spy_into_tiles)
    cluster = spark.range(60_000).selectExpr(
        "id AS vec_id", "array(1D, id * 1e-6) AS embedding"
    )
    result = mark_near_duplicate_vectors(cluster, 0.93, cell_rows=100).drop(
        "vec_id", "kept"
    )
    assert_same_rows(result.groupBy(result.columns).count(), [(59_999, 0, 60_000)])
    assert tiled_row_counts[0] <= 60_000


def test_vectors_far_from_cell_boundaries_are_not_replicated():
    pivots = np.eye(8)
    near_pivots = normalise_vectors(
        np.random.default_rng(7).normal(np.repeat(pivots, 50, axis=0), 0.03)
    )
    _, cell_ids, is_replica = assign_cells(near_pivots, pivots, 0.93)
    assert (
        cell_ids.tolist() == np.repeat(range(8), 50).tolist() and not is_replica.any()
    )


def test_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [-1.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1e300, 1e300], 1), (2, [1e-320, 1e-320], 1), (None, [1.0, 1.1], 1)]
    rows += [(3, [1.0, 1.0], 1)] * 2
    expected += [(vec_id, 4, 1, vec_id == 1) for vec_id in (1, 2, None, 3, 3)]
    df = with_clashing_columns(make_vectors(spark, rows))
    assert_same_rows(mark_near_duplicate_vectors(df, 0.93, ["label"]), expected)
    assert (
        mark_near_duplicate_vectors(make_vectors(spark, []), 0.93, ["label"]).collect()
        == []
    )
