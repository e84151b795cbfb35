"""Tests for URL rules and host reputation. All URLs are synthetic."""

import numpy as np
import pytest

from flowsieve.llm import queries
from flowsieve.llm.reputation import UrlRule, host_reputation, classify_urls
from flowsieve.runtime import create_small_dataframe
from tests.compare import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import with_clashing_columns


def make_pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, bad boolean"
    ).repartition(3)


def make_pages_by_host(spark, host_labels):
    rows = [
        (f"http://{host}/p", bad)
        for host, labels in host_labels.items()
        for bad in labels
    ]
    return make_pages(spark, [(n, *row) for n, row in enumerate(rows)])


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://M.Example.ORG/es/1?x=/en/",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a/b?u=x://É.com/de/\n://y", "É.com", "/de/\n://y", "com/de/", "block"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"x://a.com/de/{'y' * 200_000}",
            "a.com",
            f"/de/{'y' * 200_000}",
            "com/de/",
            "block",
        ),
    ] * 2
    pages = with_clashing_columns(
        make_pages(spark, [(None, case[0], None) for case in cases])
    )
    classified = classify_urls(pages, "bad", queries.URL_RULES)
    assert_same_rows(classified.select("url", "host", "path", "rule", "verdict"), cases)
    assert "Python" not in get_physical_plan(classified)


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "a.test")]
    pages = make_pages(spark, [(1, "http://a.test", None)])
    assert collect_rows(classify_urls(pages, "bad", rules), "verdict") == [("block",)]
    assert classify_urls(make_pages(spark, []), "bad", rules).collect() == []


@pytest.mark.parametrize("large", [False, True])
def test_host_blocking_uses_domain_prior_and_requires_evidence(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    labels = {f"h{n}.good{n % 5}.test": [False] * 30 + [True] for n in range(20)}
    labels |= {f"h{n}.spam.co.uk": [True] * 20 for n in range(4)}
    labels |= {
        "new.spam.co.uk": [None],
        "other.co.uk": [False] * 9,
        "once.good1.test": [True],
    }
    labels |= {"rogue.good2.test": [True] * 60, "excused.spam.co.uk": [True] * 9}
    classified = classify_urls(
        make_pages_by_host(spark, labels),
        "bad",
        [UrlRule("allow", "excused.spam.co.uk")],
    )
    assert classified.count() == sum(map(len, labels.values()))
    blocked = {
        host for (host,) in collect_rows(classified.filter("verdict = 'block'"), "host")
    }
    spam_hosts = {f"h{n}.spam.co.uk" for n in range(4)}
    assert blocked == spam_hosts | {"rogue.good2.test", "new.spam.co.uk"}


def test_shrinkage_estimates_approximate_true_posterior_mean(spark):
    rng = np.random.default_rng(4)
    n_bad = rng.binomial(12, rng.beta(3, 9, 1500))
    labels = {
        f"{n}.one.test": [True] * bad + [False] * (12 - bad)
        for n, bad in enumerate(n_bad)
    }
    hosts = host_reputation(make_pages_by_host(spark, labels), "bad")
    for bad, rate, lower_bound in collect_rows(
        hosts, "n_bad", "bad_rate", "bad_rate_floor"
    ):
        assert rate == pytest.approx((3 + bad) / 24, abs=0.04) and lower_bound < rate


def test_extracts_domains_and_suffixes(spark):
    expected = [
        ("me@a.b.shop.com.au.:8080", "shop.com.au", "com.au"),
        ("a.b.test", "b.test", "test"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.1:80", "192.0.2.1", ""),
    ]
    pages = make_pages_by_host(spark, {host: [True] for host, *_ in expected})
    assert_same_rows(
        host_reputation(pages, "bad").select("host", "domain", "suffix"), expected
    )


def test_classifies_all_sample_pages(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    hosts = query_duckdb(
        "SELECT page_id, split_part(url, '/', 3) FROM pages", sample_dir
    )
    assert_same_rows(verdicts.select("page_id", "host"), hosts)
    unmatched = collect_rows(
        verdicts.filter("rule IS NULL"), "verdict", "bad_rate_floor"
    )
    assert all(
        (verdict == "block") == (lower_bound > 0.3)
        for verdict, lower_bound in unmatched
    )
