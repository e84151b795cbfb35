"""Tests for BPE encoding, incremental re-encoding, decoding and the token count histogram."""

import hashlib
import math
import os
import random
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm import bpe, lengths, pieces, queries
from flowsieve.runtime import create_small_dataframe
from tests.compare import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

TEXTS = st.one_of(st.text(max_size=40), st.text("aeht'ls0 \n\x1c\x85.é", max_size=60))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.PrefixEncoder(vocabulary)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(TEXTS)
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode(text).tolist() == expected_ids(text)


def test_unicode_splitting_matches_tiktoken(encoder, expected_ids):
    # Cover the four Unicode planes that contain letters and digits, excluding surrogates.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    for start in range(0, len(code_points), 4096):
        text = "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 4096]
        )
        assert encoder.encode(text).tolist() == expected_ids(text), hex(
            code_points[start]
        )


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(st.lists(st.one_of(TEXTS, st.text("'strevmld  \n1", max_size=12)), max_size=6))
def test_batch_split_matches_per_text_regex_split(texts):
    expected = [pieces.split_text(text, pieces.SPLIT_PATTERN) for text in texts]
    assert pieces.split_texts(texts, pieces.SPLIT_PATTERN).to_pylist() == expected


@pytest.mark.parametrize("memo_bits", [4, 20])
def test_batch_encoding_matches_tiktoken(
    vocabulary, expected_ids, monkeypatch, memo_bits
):
    monkeypatch.setattr(bpe, "_MEMO_BITS", memo_bits)
    rng = random.Random(1)
    alphabets = ("ab", "etaoinshr", "=-", "01", "世界の", "e't \n", " ")
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 8, 20, 200])))
        for alphabet in alphabets * 100
    ]
    actual = bpe.PrefixEncoder(vocabulary).encode_all(texts)
    assert [ids.tolist() for ids in actual] == list(map(expected_ids, texts))


def test_custom_split_pattern_matches_tiktoken(vocabulary):
    pattern = r"\p{N}{1,3}| ?(\p{L})+|[^\p{N}\p{L}]"
    texts = ["In 2019 it's 1000000.", "", "a  b"]
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    actual = bpe.PrefixEncoder(bpe.Vocabulary(vocabulary.tokens, pattern)).encode_all(
        texts
    )
    assert [ids.tolist() for ids in actual] == list(
        map(reference.encode_ordinary, texts)
    )


def test_prefix_table_contains_encoding_of_every_prefix(encoder, expected_ids):
    for word in ("antidisestablishmentarianism", "a" * 70, "=" * 150):
        prefix_table = encoder.revise(word)
        for end in range(len(word) + 1):
            assert encoder.ids_of(prefix_table[:end]) == expected_ids(word[:end])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_encoding_matches_full_encoding(
    encoder, prefix, removed, inserted, suffix
):
    old = prefix + removed + suffix
    new = prefix + inserted + suffix
    assert encoder.revise(new, old, encoder.revise(old)) == encoder.revise(new)


def test_incremental_encoding_reuses_unaffected_entries(encoder):
    old = "far start then a word then far end"
    new = "far start then a sword then far end"
    sentinel_table = [-1] * 9 + encoder.revise(old)[9:-7] + [-2] * 7
    assert (
        encoder.revise(new, old, sentinel_table)
        == [-1] * 9 + encoder.revise(new)[9:-7] + [-2] * 7
    )


def test_loads_alternate_vocabulary_and_rejects_invalid_ones(vocabulary):
    multilingual = bpe.Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )
    ids = bpe.PrefixEncoder(multilingual).encode("Grüße, 世界")
    assert (
        b"".join(multilingual.tokens[token] for token in ids).decode() == "Grüße, 世界"
    )
    with pytest.raises(ValueError, match="single bytes"):
        bpe.Vocabulary(vocabulary.tokens[1:])
    with pytest.raises(ValueError, match="never gives"):
        bpe.PrefixEncoder(bpe.Vocabulary((*vocabulary.tokens[:256], b"abc")))


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary, expected_ids):
    encoded_df = bpe.encode_texts(
        odd_docs.withColumn("token_ids", F.lit(0)), vocabulary
    )
    decoded_df = encoded_df.withColumn(
        "decoded", bpe.decode_ids("token_ids", vocabulary)
    )
    rows = collect_rows(decoded_df, "text", "token_ids", "decoded")
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded in rows:
        # tiktoken is quadratic in word length, so only check the round trip for the longest word.
        assert text == "x" * 300_000 or ids == expected_ids(text)
        assert decoded == (text or "").encode()
    assert bpe.encode_texts(no_docs, vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = create_small_dataframe(
        spark, zip([[0, 99_999], [-1], [None], None, []]), "ids array<int>"
    )
    decoded_df = ids_df.select(bpe.decode_ids("ids", vocabulary).alias("bytes"))
    assert collect_rows(decoded_df) == [(None,)] * 4 + [(b"",)]


def test_encode_revisions_handles_appends_and_edits(spark, vocabulary, expected_ids):
    docs_df = make_documents(
        spark, [(1, "He couldn"), (2, "a  b understand"), (3, None), (4, "stale")]
    )
    stored_df = bpe.encode_revisions(docs_df, vocabulary).withColumnRenamed(
        "text", "old"
    )
    prefix_table = F.when(F.col("doc_id") == 4, F.lit([1])).otherwise(
        F.col("last_tokens")
    )
    text = F.concat_ws("", F.regexp_replace("old", " b", "bit"), F.lit("'ting"))
    edited_df = stored_df.withColumns({"text": text, "last_tokens": prefix_table})
    revised = collect_rows(
        bpe.encode_revisions(edited_df, vocabulary, old_text="old"), "text", "token_ids"
    )
    assert len(revised) == 4 and all(ids == expected_ids(text) for text, ids in revised)


def test_round_trip_digests_on_sample_data(spark, sample_dir, expected_ids):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        hash_inputs = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    result_df = queries.token_round_trips(spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    texts = query_duckdb("SELECT doc_id, text FROM documents", sample_dir)
    assert_same_rows(result_df, [make_expected_row(*row) for row in texts])


def assert_histogram(histogram_df, counts):
    rows = sorted(histogram_df.collect())
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(counts)
    assert [row.first_limit for row in rows] == [0] + [
        row.n_tokens + 1 for row in rows[:-1]
    ]
    for row in rows:
        counts_at_least = [count for count in counts if count >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(counts_at_least),
            sum(counts_at_least),
        )
        assert (row.total_docs, row.total_tokens) == (len(counts), sum(counts))
        assert row.truncated_tokens == sum(min(count, row.n_tokens) for count in counts)
        assert row.quantile == sum(count <= row.n_tokens for count in counts) / len(
            counts
        )


def test_truncation_stats_and_quantiles_from_histogram(
    spark, sample_dir, expected_ids, many_partitions
):
    texts = query_duckdb("SELECT text FROM documents", sample_dir)
    counts = sorted(len(expected_ids(text)) for (text,) in texts)
    histogram_df = queries.token_length_histogram(spark, sample_dir)
    assert_histogram(histogram_df, counts)

    limits = [0, 1, 100, counts[500], 2048, 10**9]
    probabilities = [0.0, 0.25, 0.5, 0.875, 1.0]
    retained = {limit: sum(min(count, limit) for count in counts) for limit in limits}
    expected = [
        (
            limit,
            sum(n > limit for n in counts),
            sum(counts) - retained[limit],
            retained[limit],
        )
        for limit in retained
    ]
    assert_same_rows(lengths.truncation_stats(histogram_df, limits), expected)
    quantiles = [
        (p, counts[max(math.ceil(p * len(counts)) - 1, 0)]) for p in probabilities
    ]
    assert_same_rows(lengths.length_quantiles(histogram_df, probabilities), quantiles)


def test_histogram_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, encoder
):
    counts = [len(encoder.encode(text or "")) for _, text, _ in EDGE_CASE_ROWS]
    assert_histogram(lengths.length_histogram(odd_docs, vocabulary), counts)
    assert lengths.length_histogram(no_docs, vocabulary).collect() == []
