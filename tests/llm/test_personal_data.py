"""Tests for PII seed rules and bootstrapping. All addresses and numbers are synthetic."""

import hashlib
import random

import pytest

from flowsieve.llm import queries
from flowsieve.llm.personal_data import SEED_KINDS, BootstrapConfig, detect_pii, redact
from flowsieve.runtime import create_small_dataframe
from tests.compare import query_duckdb, assert_same_rows, collect_rows
from tests.llm.brute_force import seed_spans
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def find_learned_spans(spark, texts, *args):
    findings = detect_pii(make_documents(spark, list(enumerate(texts))), *args)
    return {
        (span["kind"], texts[doc_id][span["start"] : span["end"]])
        for doc_id, spans in collect_rows(findings.spans)
        for span in spans
        if span["learned"]
    }


def test_seed_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(5)
    parts = ["a@b.c", "_", "@", ".", "-", " ", "1.2.3.4", "256", "00", "+1", "(", "😀"]
    parts += ["é", "x", "7"]
    parts += ["4111111111111111", "4111-1111 1111-1111", "+44 20 7946 0958", "٣", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    rows = collect_rows(detect_pii(make_documents(spark, list(enumerate(texts)))).spans)
    assert len(rows) == len(texts)
    for doc_id, spans in rows:
        seeds = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if not span["learned"]
        ]
        assert sorted(seeds) == sorted(seed_spans(texts[doc_id])), texts[doc_id]


def test_sample_counts_and_digests(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = seed_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SEED_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
            0,
        )

    texts = query_duckdb("SELECT doc_id, text FROM documents", sample_dir)
    result = queries.personal_data_spans(spark, sample_dir)
    assert_same_rows(result, [build_expected_row(*row) for row in texts])


@pytest.mark.parametrize("large", [False, True])
def test_bootstrapping_learns_identifiers_and_patterns_iteratively(
    spark, request, large
):
    if large:
        request.getfixturevalue("no_broadcasts")
    numbers = [f"020 7946 01{n:02}" for n in range(40)]
    texts = [f"please ring +44 20 7946 {n:04}" for n in range(400)]
    texts += [
        f"{prefix} {number}"
        for number in numbers
        for prefix in ("please ring", "my mobile")
    ]
    texts += ["my mobile 07700 900123", "the invoice 555 123 456", "please ring twice"]
    first_iteration = {("phone", number) for number in numbers}
    assert find_learned_spans(spark, texts) == first_iteration | {
        ("phone", "07700 900123")
    }
    if not large:
        assert (
            find_learned_spans(spark, texts, BootstrapConfig(max_turns=1))
            == first_iteration
        )


def test_duplicates_and_ambiguous_contexts_yield_no_learned_spans(spark):
    texts = ["ring +44 20 7946 0001"] * 100 + ["ring 123456789"]
    texts += [f"the +1 555 010 {n:04}" for n in range(30)] + [
        f"the {n:07}" for n in range(30)
    ]
    assert find_learned_spans(spark, texts) == set()


def test_detects_obfuscated_emails_and_custom_pii_kinds(spark):
    texts = [f"Write to: user{n}@example.org today" for n in range(10)]
    texts += [f"passport X{n:07} shown" for n in range(11)] + [
        "😀 write to bo[at]example.org."
    ]
    rows = [("passport", f"X{n:07}") for n in range(10)] + [
        (None, "X0000010"),
        ("passport", None),
    ]
    seeds = create_small_dataframe(spark, rows, "kind string, value string")
    actual = find_learned_spans(spark, texts, BootstrapConfig(), seeds)
    passports = {("passport", f"X{n:07}") for n in range(11)}
    assert actual == passports | {("email", "bo[at]example.org")}


def test_overlapping_spans_are_fully_redacted(spark):
    text = "😀 a@192.0.2.1.example or +1 555 010 9999!"
    docs = make_documents(spark, [(1, text), (2, "none"), (3, None)])
    marked = docs.join(detect_pii(docs).spans, "doc_id")
    expected = [(1, "😀 <email><ip> or <phone>!"), (2, "none"), (3, None)]
    assert_same_rows(
        marked.select("doc_id", redact("text", "spans").alias("text")), expected
    )


def test_long_repetitive_text_is_scanned_in_linear_time(spark):
    prefixes = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "a." * 200_000,
        "a@" * 200_000,
    ]
    texts = [
        f"{prefix}, then z@example.org" for prefix in [*prefixes, "1.1.1." + "9" * 9000]
    ]
    rows = collect_rows(detect_pii(make_documents(spark, list(enumerate(texts)))).spans)
    assert [[span["kind"] for span in spans] for _, spans in rows] == [["email"]] * len(
        texts
    )


def test_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assert_same_rows(
        detect_pii(odd_docs).spans, [(row[0], []) for row in EDGE_CASE_ROWS]
    )
    duplicates = collect_rows(
        detect_pii(make_documents(spark, [(None, "a@example.org")] * 2)).spans
    )
    assert [(doc_id, len(spans)) for doc_id, spans in duplicates] == [(None, 1)] * 2
    empty = detect_pii(no_docs)
    assert empty.spans.collect() == empty.patterns.collect() == []
