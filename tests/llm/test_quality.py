"""Tests for quality scoring with a factorisation machine."""

import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import quality, queries
from flowsieve.runtime import create_small_dataframe
from tests.compare import query_duckdb, get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_words


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def sized(docs):
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.fit_standard_quality_model(spark, sample_dir)


def test_linear_time_score_matches_pairwise_sum():
    terms = np.random.default_rng(0).normal(0, 0.3, (12, 5))
    probabilities, _ = quality.predict(terms, np.array([0, 1, 12]))
    for probability, doc_terms in zip(probabilities, (terms[:1], terms[1:])):
        pair_sum = sum(a[1:] @ b[1:] for a, b in itertools.combinations(doc_terms, 2))
        assert probability == pytest.approx(
            1 / (1 + math.exp(-doc_terms[:, 0].sum() - pair_sum))
        )


def test_held_out_accuracy(spark, sample_dir):
    scores = collect_rows(queries.quality_scores(spark, sample_dir))
    labels = dict(query_duckdb("SELECT doc_id, quality FROM labels", sample_dir))
    assert [(len(scores),)] == query_duckdb(
        "SELECT count(*) FROM documents", sample_dir
    )
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    is_correct = [
        row[3] == labels[row[0]] for row in scores if row[1] and row[0] in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_labels_and_partitioning_do_not_affect_model(
    spark, sample_dir, tmp_path, model
):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    label = F.col("quality")
    flipped = F.when(held_out, 1 - label).otherwise(label)
    labels = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_dir, "documents").drop("lang", "source")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    retrained = queries.fit_standard_quality_model(spark, str(tmp_path))
    assert np.array_equal(retrained.parameters, model.parameters)


def test_learns_word_and_metadata_interaction(spark):
    cases = list(itertools.product(["apple", "berry"], ["a", "b"])) * 100
    docs = make_documents(
        spark, [(n, word, source) for n, (word, source) in enumerate(cases)]
    )
    true_labels = [int((word == "apple") == (source == "a")) for word, source in cases]
    labels = make_labels(spark, enumerate(true_labels))
    fitted = quality.fit_quality_model(docs, labels, ["source"], max_train_rows=300)
    assert fitted.n_trained == 300
    retained_ids = collect_rows(quality.drop_low_quality(docs, fitted), "doc_id")
    assert sorted(retained_ids) == [
        (n,) for n, label in enumerate(true_labels) if label
    ]


def test_end_of_long_text_affects_score(spark, model):
    prefix = " ".join(random_words(random.Random(2), 3000))
    # The spam text is synthetic.
    rows = [(1, prefix), (2, prefix + " BUY!! NOW$$$ WIN###" * 20_000)]
    scored = quality.score_quality(sized(make_documents(spark, rows)), model)
    scores = dict(collect_rows(scored, "doc_id", "score"))
    assert scores[2] < 0.3 < scores[1]


def test_edge_cases_are_scored_without_a_shuffle(odd_docs, no_docs, model):
    docs = sized(odd_docs)
    scored = quality.score_quality(docs, model)
    scores = collect_rows(scored, "text", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(set(scores)) == len(dict(scores))
    assert get_physical_plan(scored).count("Exchange") == get_physical_plan(docs).count(
        "Exchange"
    )

    filtered = quality.drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert filtered.count() == sum(score >= 0.7 for _, score in scores)
    assert quality.score_quality(sized(no_docs), model).collect() == []


def test_invalid_labels_are_ignored_and_untrained_model_keeps_all_rows(
    spark, odd_docs, no_docs
):
    invalid_labels = [(None, 1), (1, None), (2, 7), (12345, 0)]
    for docs in (odd_docs, no_docs):
        untrained = quality.fit_quality_model(docs, make_labels(spark, invalid_labels))
        assert untrained.n_trained == 0
        assert quality.drop_low_quality(odd_docs, untrained).count() == len(
            EDGE_CASE_ROWS
        )
    labels = make_labels(spark, [*invalid_labels, (1, 0), (5, 0), (5, 1), (7, 1)])
    assert quality.fit_quality_model(odd_docs, labels, n_passes=1).n_trained == 3
