"""Tests for block-based source mixing."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import queries
from flowsieve.llm.mixing import (
    MixConfig,
    weights_by_source,
    round_robin_weights,
    permute,
    plan_mix,
)
from flowsieve.session import temporary_settings
from tests.compare import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.brute_force import mix_targets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, split_words

SMALL_BLOCKS = MixConfig(
    round_robin_weights(3, 1, 2), total=1.5, block_words=8, shard_blocks=40
)


@pytest.fixture(scope="module")
def rows():
    """Rows in which each word encodes its origin as ``doc_id:position``."""
    rng = random.Random(8)
    sources = ["big"] * 12 + ["Z", "é", "\uffff", "\U0001f600", None, "a", "a", "a"]
    texts = [
        " \n".join(f"{n}:{pos}" for pos in range(rng.randrange(40))) for n in range(600)
    ]
    return [(n, text, rng.choice(sources)) for n, text in enumerate(texts)] + [
        (600, "", "mute")
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(make_documents(spark, rows), SMALL_BLOCKS)


def assert_usage(usage, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = mix_targets(sizes, weights, 1.5, 2)

    actual, sampled = usage.collect(), Counter()
    expected = [
        (n, len(split_words(text)), sizes[name], float(targets[name]))
        for n, text, name in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert 0 <= row.taken <= 2 * row.size
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= 0.5001 for source, target in targets.items()
    )
    return actual


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_permutations_are_bijective_and_uncorrelated(spark, size):
    permuted = [
        permute(F.col("id"), F.lit(size), F.lit(key)).alias(str(key)) for key in (1, 2)
    ]
    first, second = zip(*collect_rows(spark.range(size).select(*permuted)))
    assert sorted(first) == sorted(second) == list(range(size))
    if size > 90:
        assert abs(statistics.correlation(first, second)) < 0.25
        assert abs(statistics.correlation(first, range(size))) < 0.25


def test_sample_meets_source_targets(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(usage)
    assert_usage(
        usage, query_duckdb("SELECT doc_id, text, source FROM documents", sample_dir)
    )


def test_blocks_and_passages_contain_exactly_the_sampled_words(mix, rows):
    sampled = {
        str(row.doc_id): row.taken
        for row in assert_usage(mix.usage(), rows)
        if row.taken
    }
    blocks = sorted(mix.blocks().collect())
    assert [block[:2] for block in blocks] == [
        divmod(n, 40) for n in range(len(blocks))
    ]
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.words) != 8
    )
    assert max(partial_block_counts.values()) <= 2

    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2
    assert Counter(word.split(":")[0] for word in word_counts.elements()) == sampled
    passages = collect_rows(mix.passages())
    assert (
        Counter(word for _, text, _ in passages for word in split_words(text))
        == word_counts
    )
    assert all(
        text in rows[n][1] and source == rows[n][2] for n, text, source in passages
    )


def test_passage_join_shuffles_text_once(mix):
    with temporary_settings(
        mix.rows.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        exchanges = [
            line
            for line in get_physical_plan(mix.passages()).splitlines()
            if "Exchange" in line
        ]
    assert sum("identity" in line for line in exchanges) == len(["texts", "cuts"])


def test_shard_counts_have_multinomial_variance_and_epochs_are_ordered(mix):
    counts = [
        n
        for (n,) in collect_rows(
            mix.shard_counts.filter("source.name = 'big'"), "n_slots"
        )
    ]
    share = statistics.mean(counts) / 40
    assert (
        0.4 < statistics.variance(sorted(counts)[1:]) / (40 * share * (1 - share)) < 2
    )
    shards_by_epoch = defaultdict(list)
    for epoch, shard in collect_rows(
        mix.segments.filter("source.name = 'big'"), "epoch", "shard"
    ):
        shards_by_epoch[epoch].append(shard)
    assert max(shards_by_epoch[0]) <= min(shards_by_epoch[1])


def test_mix_is_deterministic_regardless_of_partitioning(
    spark, mix, rows, no_broadcasts
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun = collect_rows(
            plan_mix(make_documents(spark, rows[::-1], 7), SMALL_BLOCKS).blocks()
        )
    assert_same_rows(mix.blocks(), rerun)


def test_weights_by_source_excludes_unlisted_sources(spark):
    docs = make_documents(
        spark, [(1, "a b c", "x"), (2, "d e", None), (3, "f g h i j", "y")]
    )
    usage = plan_mix(
        docs, MixConfig(weights_by_source({"x": 1, None: 5}), total=9, max_epochs=3)
    ).usage()
    expected = [(1, 9.0, 9), (2, 6.0, 6), (3, 0.0, 0)]
    assert_same_rows(usage.select("doc_id", "target", "taken"), expected)


def test_edge_cases_and_empty_input(odd_docs, no_docs):
    mix = plan_mix(odd_docs, queries.TRAINING_MIX)
    n_sampled = sum(row.taken for row in assert_usage(mix.usage(), EDGE_CASE_ROWS))
    passages = mix.passages()
    assert passages.columns == odd_docs.columns
    assert (
        sum(len(split_words(text)) for (text,) in collect_rows(passages, "text"))
        == n_sampled
    )
    empty = plan_mix(no_docs, queries.TRAINING_MIX)
    assert (
        empty.usage().collect()
        == empty.blocks().collect()
        == empty.passages().collect()
        == []
    )
