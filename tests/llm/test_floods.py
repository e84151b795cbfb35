"""Tests for data skew where half of the rows are identical, including their ids."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import exact_dedup, mixing, quality, sharding
from flowsieve.llm.frames import with_sum_before
from flowsieve.llm.skew import lookup_join
from flowsieve.runtime import materialize, store
from flowsieve.session import temporary_settings
from tests.compare import collect_rows

N_ROWS = 4800
N_DUPLICATES = N_ROWS // 2


@pytest.fixture(autouse=True)
def as_if_large(spark, no_broadcasts):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def flooded(spark):
    ids = spark.range(N_ROWS, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS doc_id"
    )
    return ids.selectExpr(
        "doc_id", "concat('text number ', doc_id) AS text", "'a' AS source"
    )


def max_partition_size(partition_ids) -> int:
    return max(Counter(partition_ids).values())


def test_lookup_join_distributes_hot_key_with_null_ids(flooded):
    df = flooded.withColumn("doc_id", F.lit(None).cast("long"))
    joined = lookup_join(df, df.select("text").distinct(), "text", "doc_id")
    partition_ids = collect_rows(joined.select(F.spark_partition_id()))
    assert (
        len(partition_ids) == N_ROWS
        and max_partition_size(partition_ids) < N_DUPLICATES
    )


def test_exact_dedup_distributes_duplicates_and_keeps_one(flooded, monkeypatch):
    stored = []
    monkeypatch.setattr(exact_dedup, "store", lambda df: stored.append(df) or store(df))
    duplicates = exact_dedup.mark_exact_duplicates(flooded).filter("doc_id = 0")
    counts = Counter(collect_rows(duplicates, "group_size", "kept"))
    assert counts == {(N_DUPLICATES, True): 1, (N_DUPLICATES, False): N_DUPLICATES - 1}
    assert (
        exact_dedup.drop_exact_duplicates(flooded).count() == N_ROWS - N_DUPLICATES + 1
    )
    assert max_partition_size(collect_rows(stored[0], "run.slice")) < N_DUPLICATES / 2


def test_sharding_distributes_duplicates_with_contiguous_slots(flooded, monkeypatch):
    stored = []
    monkeypatch.setattr(
        sharding, "materialize", lambda df: stored.append(df) or materialize(df)
    )
    assignments = collect_rows(sharding.assign_shards(flooded, 6), "shard", "slot")
    assert sorted(assignments) == [divmod(n, N_ROWS // 6) for n in range(N_ROWS)]
    assert max_partition_size(collect_rows(stored[0], "task")) < N_DUPLICATES / 2


def test_training_rows_are_deduplicated_by_id(flooded):
    labels = flooded.filter("doc_id < 10").select("doc_id", F.lit(1).alias("quality"))
    assert (
        quality.fit_quality_model(
            flooded, labels, max_train_rows=6, n_passes=1
        ).n_trained
        == 6
    )


def test_mixing_distributes_duplicates_across_partitions(flooded, monkeypatch):
    bands = {}

    def spy_with_sum_before(df, name, amount, group, order, band):
        bands[name] = df.select(band)
        return with_sum_before(df, name, amount, group, order, band)

    monkeypatch.setattr(mixing, "with_sum_before", spy_with_sum_before)
    passages = mixing.plan_mix(
        flooded, mixing.MixConfig(mixing.round_robin_weights(1))
    ).passages()
    texts, partition_ids = zip(
        *collect_rows(passages.select("text", F.spark_partition_id()))
    )
    assert Counter(texts) == Counter(text for (text,) in collect_rows(flooded, "text"))
    assert max_partition_size(partition_ids) < N_DUPLICATES
    assert max_partition_size(collect_rows(bands["start"])) < N_DUPLICATES / 2
