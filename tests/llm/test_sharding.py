"""Tests for sharding by consistent hashing with bounded loads."""

import bisect
import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import queries
from flowsieve.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.compare import query_duckdb, assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS


def make_doc_ids(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced_and_contiguous(sharded, n_shards, n_rows):
    counts = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]
    expected = [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]
    assert sorted(collect_rows(sharded, "shard", "slot")) == expected


def test_shards_match_sequential_hash_ring_assignment(spark):
    ring, capacity = build_hash_ring(5, 3), [100] * 5
    positions = [node.position for node in ring]
    hashed_keys = collect_rows(
        make_doc_ids(spark, 500).select(F.xxhash64("doc_id"), "doc_id")
    )
    pending = [
        (bisect.bisect(positions, pos) % len(ring), pos, key)
        for pos, key in hashed_keys
    ]
    pending.sort(key=lambda entry: (ring[entry[0]].replica, entry))
    expected = {}
    for offset in range(len(ring)):
        for node, _, key in pending:
            shard = ring[(node + offset) % len(ring)].shard
            if key not in expected and capacity[shard]:
                expected[key], capacity[shard] = shard, capacity[shard] - 1
    sharded = assign_shards(make_doc_ids(spark, 500), 5, virtual_nodes=3)
    assert dict(collect_rows(sharded, "doc_id", "shard")) == expected


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_loads_are_bounded_and_scaling_reassigns_few_rows(spark, slack):
    def assign(n_rows, n_shards):
        sharded = assign_shards(make_doc_ids(spark, n_rows), n_shards, slack=slack)
        return dict(collect_rows(sharded, "doc_id", "shard"))

    baseline = assign(20_000, 16)
    more_shards = assign(20_000, 17)
    more_rows = assign(20_200, 16)
    assert max(Counter(baseline.values()).values()) <= math.ceil(
        (1 + slack) * 20_000 / 16
    )
    assert (
        sum(more_shards[key] != shard for key, shard in baseline.items())
        < 2 * 20_000 / 17
    )
    assert sum(more_rows[key] != shard for key, shard in baseline.items()) < 400


def test_skewed_group_is_split_independently_of_partitioning(spark, many_partitions):
    key = F.col("doc_id")
    df = make_doc_ids(spark, 3001).withColumn(
        "copy_of", F.when(key % 3 == 0, None).otherwise(key)
    )
    sharded = assign_shards(df, 16, group="copy_of")
    assert_balanced_and_contiguous(sharded, 16, 3001)
    assert_same_rows(
        assign_shards(df.repartition(3), 16, group="copy_of"), collect_rows(sharded)
    )


def test_edge_cases_and_empty_input(odd_docs, no_docs):
    sharded = assign_shards(odd_docs, 16, group="text")
    assert_balanced_and_contiguous(sharded, 16, len(EDGE_CASE_ROWS))
    assert sharded.columns == [*odd_docs.drop("shard").columns, "shard", "slot"]
    assert_same_rows(sharded.select("doc_id", "text", "source"), EDGE_CASE_ROWS)
    assert assign_shards(no_docs, 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(make_doc_ids(spark, 900), 3), f"{tmp_path}/shards")
    for shard in range(3):
        parts = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert slots == list(range(300))


def test_sample_shards_colocate_duplicates(spark, sample_dir):
    sharded = queries.document_shards(spark, sample_dir)
    texts = dict(query_duckdb("SELECT doc_id, encode(text) FROM documents", sample_dir))
    assert_balanced_and_contiguous(sharded, 16, len(texts))
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "rows", None)
        for key, text in texts.items()
    ]
    assert_same_rows(sharded.drop("shard", "slot"), expected)
    shards_by_text = defaultdict(set)
    for doc_id, shard in collect_rows(sharded, "doc_id", "shard"):
        shards_by_text[texts[doc_id]].add(shard)
    assert sum(len(shards) - 1 for shards in shards_by_text.values()) < 16
