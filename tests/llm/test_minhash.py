"""Tests for near-duplicate detection using an inverted-index join on MinHash signatures."""

import random

import pytest

from flowsieve.llm import minhash, queries, queries_sql
from flowsieve.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from flowsieve.llm.skew import into_tiles
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_words


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return words


def assign_random_ids(rng, texts):
    return list(
        zip(rng.sample(range(10 * len(texts)), len(texts)), map(" ".join, texts))
    )


@pytest.fixture(scope="module")
def rows():
    """Edited variants, sliding windows, shared prefixes, duplicates and pairs near Jaccard 0.75."""
    rng = random.Random(9)
    original = random_words(rng, 120)
    book = random_words(rng, 900)
    prefix = random_words(rng, 70)
    texts = [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)]
    texts += [book[start : start + 100] for start in range(0, 800, 9)]
    texts += [prefix + random_words(rng, rng.randint(6, 40)) for _ in range(150)]
    for n_extra in [20, 21] * 30:
        words = [str(rng.random()) for _ in range(64 + n_extra)]
        texts += [words[:64], words]
    texts += [texts[0]] * 30 + [
        ["Few", "WORDS"],
        ["few\t", "words"],
        ["few", "wörds"],
        [],
        [],
    ]
    return assign_random_ids(rng, texts)


def test_min_matches_bounds_false_negative_rate():
    assert (
        MinHashConfig(n_coordinates=4, min_percent=50, miss_chance=0.32).min_matches
        == 2
    )
    assert MinHashConfig(min_percent=100).min_matches == MinHashConfig().n_coordinates
    with pytest.raises(ValueError):
        MinHashConfig(n_coordinates=4)


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_copies(spark, sample_dir), queries_sql.NEAR_DUPLICATES, sample_dir
    )


def test_components_match_brute_force(spark, rows):
    assert_same_rows(
        mark_near_duplicates(make_documents(spark, rows)),
        brute_force.find_near_duplicates(rows),
    )


def test_small_tiles_and_salted_joins_match_brute_force(spark, rows, no_broadcasts):
    deduped = drop_near_duplicates(
        make_documents(spark, rows), MinHashConfig(block_shingles=12_000)
    )
    expected = [(row[0],) for row in brute_force.find_near_duplicates(rows) if row[3]]
    assert_same_rows(deduped.select("doc_id"), expected)


@pytest.mark.parametrize("with_outsider", [False, True])
def test_large_duplicate_cluster_scales_linearly(spark, monkeypatch, with_outsider):
    rng, tile_stats = random.Random(10), []

    def spy_into_tiles(*args):
        tiles = into_tiles(*args)
        tile_stats.append(
            (tiles.count(), tiles.filter("probe").select("node").distinct().count())
        )
        return tiles

    monkeypatch.setattr(minhash, "into_tiles", spy_into_tiles)
    original = random_words(rng, 150)
    boilerplate = random_words(rng, 70)
    cluster = [apply_random_edits(rng, original, 1) for _ in range(3000)]
    others = [original + boilerplate] + [
        boilerplate + random_words(rng, 200) for _ in range(4000)
    ]
    texts = cluster + others * with_outsider
    deduped = drop_near_duplicates(make_documents(spark, assign_random_ids(rng, texts)))
    assert deduped.count() == len(texts) - len(cluster) + 1
    n_rows, n_probe_nodes = map(sum, zip(*tile_stats))
    assert n_probe_nodes < 20 and (with_outsider or n_rows <= 2 * len(cluster) + 20)


def test_edge_cases(odd_docs):
    min_id = -(2**63)
    components = [1, 2, 3, 4, 4, 4, 4, 4, None, 6, 7, 7, 9, min_id, min_id]
    expected = [
        (doc_id, len(brute_force.shingles(text)), component, doc_id == component)
        for (doc_id, text, _), component in zip(EDGE_CASE_ROWS, components, strict=True)
    ]
    assert_same_rows(mark_near_duplicates(odd_docs), expected)
    deduped = drop_near_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    assert_same_rows(
        deduped.select("doc_id"), [(n,) for n in (1, 2, 3, 4, 4, None, 6, 7, 9, min_id)]
    )


def test_empty_input(no_docs):
    assert mark_near_duplicates(no_docs).collect() == []
