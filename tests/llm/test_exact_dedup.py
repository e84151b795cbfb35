"""Tests for sort-based exact deduplication."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import exact_dedup, queries, queries_sql
from flowsieve.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_space,
    mark_exact_duplicates,
)
from flowsieve.runtime import store
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def reference_dedup(rows, choose):
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (key, keep_id, len(ids), i == ids.index(keep_id))
            for i, key in enumerate(ids)
        ]
    return expected


def select_dedup_columns(marked):
    return marked.select("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture(scope="module")
def flooded():
    """Skewed rows: about half have the same text, and all texts share a prefix."""
    rng = random.Random(3)
    prefix = "The same long beginning of every text. "
    return [(n, prefix + str(rng.choice([0, rng.randrange(600)]))) for n in range(2400)]


def test_sample_matches_sql(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, sample_dir)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_skewed_group_is_split_and_counted_correctly(
    spark, monkeypatch, flooded, keep, choose
):
    stored = []
    monkeypatch.setattr(exact_dedup, "store", lambda df: stored.append(df) or store(df))
    marked = mark_exact_duplicates(store(make_documents(spark, flooded)), keep)
    assert_same_rows(select_dedup_columns(marked), reference_dedup(flooded, choose))
    plan = get_physical_plan(stored[0])
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert (
        max(Counter(collect_rows(stored[0], "run.slice")).values()) < len(flooded) / 4
    )


def test_dropping_duplicates_shuffles_text_once(spark, flooded):
    deduped = drop_exact_duplicates(store(make_documents(spark, flooded)))
    expected = [row[0] for row in reference_dedup(flooded, min) if row[3]]
    assert sorted(row.doc_id for row in deduped.collect()) == sorted(expected)
    final_plan = get_physical_plan(deduped).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_range_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch, flooded):
    monkeypatch.setattr(exact_dedup, "_place", lambda content: F.lit("alike "))
    marked = mark_exact_duplicates(make_documents(spark, flooded))
    assert_same_rows(select_dedup_columns(marked), reference_dedup(flooded, min))


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_cases(odd_docs, keep, choose):
    expected = reference_dedup(EDGE_CASE_ROWS, choose)
    assert_same_rows(
        select_dedup_columns(mark_exact_duplicates(odd_docs, keep)), expected
    )
    deduped = drop_exact_duplicates(odd_docs, keep)
    assert deduped.columns == odd_docs.columns
    expected_deduped = [(row[0], "mine") for row in expected if row[3]]
    assert_same_rows(deduped.select("doc_id", "kept"), expected_deduped)


def test_empty_input(no_docs):
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    docs = make_documents(spark, [(1, " A  b\n"), (2, "a B"), (3, "ab")])
    deduped = drop_exact_duplicates(docs, normalise=fold_case_and_space)
    assert_same_rows(deduped.select("doc_id", "text"), [(1, " A  b\n"), (3, "ab")])
