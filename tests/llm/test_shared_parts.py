"""Tests for word hashing, skew-resistant joins, tiling and connected components."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm.components import connected_components
from flowsieve.llm.frames import bucket_index, with_sum_before
from flowsieve.llm.skew import Tile, into_tiles, lookup_join
from flowsieve.llm.texts import RaggedArray, hash_words, shingle_sets
from flowsieve.runtime import create_small_dataframe
from flowsieve.session import temporary_settings
from tests.compare import collect_rows
from tests.llm import brute_force


@given(st.lists(st.text("abAB é\t\n\x00\u00a0", max_size=30), min_size=1, max_size=6))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    words = hash_words(
        RaggedArray.of_bytes(pa.array([text.encode() for text in texts]))
    )
    hashed = [row.tolist() for row in shingle_sets(words, 5)]
    expected = [brute_force.shingles(text) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert len(set(hashed[i]) & set(hashed[j])) == len(expected[i] & expected[j])


@pytest.mark.parametrize("bounds", [[], [4], [0, 3, 3, 7, 20], list(range(1, 9))])
def test_bucket_index_counts_bounds_at_or_below_value(spark, bounds):
    bucketed_df = spark.range(-1, 10).select(
        "id", bucket_index(bounds, F.col("id"), "long").alias("n")
    )
    assert all(
        n == sum(bound <= value for bound in bounds)
        for value, n in collect_rows(bucketed_df)
    )


def test_prefix_sums_accumulate_across_buckets(spark):
    df = spark.range(100).withColumn("parity", F.col("id") % 2)
    sums_df = with_sum_before(
        df, "before", "id", "parity", ["id"], F.floor(F.col("id") / 7)
    )
    assert dict(collect_rows(sums_df, "id", "before")) == {
        n: sum(range(n % 2, n, 2)) for n in range(100)
    }


def test_salted_lookup_distributes_hot_key_and_preserves_rows(spark, no_broadcasts):
    skewed_df = spark.range(9000).withColumn("key", F.expr("if(id > 3000, -1, id)"))
    lookup_df = spark.range(-1, 2000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, "key", "id", "left")
        rows = collect_rows(
            joined_df.select("id", "key", "twice", F.spark_partition_id())
        )
    assert sorted(row[0] for row in rows) == list(range(9000))
    assert all(twice == (2 * key if key < 2000 else None) for _, key, twice, _ in rows)
    assert max(Counter(row[3] for row in rows).values()) < 4000


def test_tiles_have_bounded_size_and_cover_each_eligible_pair_once(spark):
    members = [(0, node, node % 3 == 0) for node in range(90)]
    members += [(1, node, node > 0) for node in range(5)] + [
        (2, node, True) for node in range(40)
    ]
    members_df = create_small_dataframe(
        spark, members, "group long, node long, guest boolean"
    )
    rows_by_tile = defaultdict(list)
    for row in into_tiles(members_df, F.lit(1), 10).toArrow().to_pylist():
        rows_by_tile[tuple(row["tile"].values())].append(row)

    pair_counts = Counter()
    for (group, *_), rows in rows_by_tile.items():
        tile = Tile.of(pa.Table.from_pylist(rows))
        nodes = tile["node"].tolist()
        for row in range(tile.n_probes):
            targets = nodes[max(row + 1, tile.first_target) :]
            pair_counts.update(
                (group, *sorted([nodes[row], target])) for target in targets
            )
    pairs = itertools.combinations(members, 2)
    assert pair_counts == {
        (a[0], a[1], b[1]): 1 for a, b in pairs if a[0] == b[0] and not (a[2] and b[2])
    }
    assert max(map(len, rows_by_tile.values())) <= 40


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1400)]
    edges += [tuple(rng.sample(range(-500, -1), 2)) for _ in range(200)]
    edges_df = create_small_dataframe(spark, edges, "left long, right long")
    actual = dict(collect_rows(connected_components(edges_df, links_per_task)))
    expected = brute_force.components(itertools.chain(*edges), edges)
    assert actual.keys() == expected.keys()
    assert all(
        expected[component] == expected[node] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len(set(expected.values()))
