"""Tests for URL rules and host reputation. All URLs are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, collect_by_key
from tests.llm.samples import create_df, with_conflicting_columns
from watchmill.llm import host_reputation, queries
from watchmill.llm.host_reputation import ALLOW, BLOCK, UrlRule

PAGES = "page_id long, url string"
OUTCOMES = "url string, good boolean"


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "http://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
        "http://tie.test/": ("tie.test", "/", "tie.test/", BLOCK),
        f"http://{long_host}/": (long_host, "/", "net/", BLOCK),
        "example.net/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_conflicting_columns(create_df(spark, [*enumerate(cases)] * 2, PAGES))
    rules = [*queries.URL_RULES, UrlRule(BLOCK, "tie.test"), UrlRule(ALLOW, "tie.test")]
    actual = sorted(
        host_reputation.classify_urls(
            pages, create_df(spark, [], OUTCOMES), rules
        ).collect()
    )
    assert actual[::2] == actual[1::2]
    assert [row[1:5] for row in actual[::2]] == list(cases.values())


def test_hosts_with_few_pages_inherit_domain_reputation(spark):
    page_counts = {f"h{n}.farm.co.uk": (n % 3, 20) for n in range(100)}
    page_counts |= {f"h{n}.shop{n % 6}.co.uk": (20, n % 4) for n in range(300)}
    page_counts |= {"honest.farm.co.uk": (5000, 100), "lucky.farm.co.uk": (1, 0)}
    page_counts |= {
        "hacked.shop1.co.uk": (5, 200),
        "unlucky.shop1.co.uk": (0, 2),
        "10.0.0.1": (0, 90),
    }
    labels = [
        (f"https://{host}/", is_good)
        for host, (n_good, n_bad) in page_counts.items()
        for is_good in [True] * n_good + [False] * n_bad + [None]
    ]
    expected = {
        "h0.farm.co.uk": BLOCK,
        "user@h0.farm.co.uk.:8080": BLOCK,
        "new.farm.co.uk": BLOCK,
        "honest.farm.co.uk": ALLOW,
        "hacked.shop1.co.uk": BLOCK,
        "unlucky.shop1.co.uk": ALLOW,
        "new.shop2.co.uk": ALLOW,
        "unknown.co.uk": ALLOW,
        "unknown.test": ALLOW,
        "10.0.0.1": BLOCK,
        "11.0.0.1": ALLOW,
    }
    urls = [f"https://{host}/" for host in [*expected, "lucky.farm.co.uk"]]
    pages = create_df(spark, enumerate(urls), PAGES)
    outcomes = create_df(spark, labels, OUTCOMES)
    classified_df = host_reputation.classify_urls(pages, outcomes)
    actual = {row.host: row for row in classified_df.collect()}
    assert {host: actual[host].verdict for host in expected} == expected
    assert actual["honest.farm.co.uk"].good_share == pytest.approx(
        5000 / 5100, abs=0.01
    )
    assert (
        actual["new.farm.co.uk"].good_share
        < actual["lucky.farm.co.uk"].good_share
        < 0.7
    )


def test_estimated_prior_strength_matches_true_value(spark):
    rng = np.random.default_rng(15)
    page_counts = rng.integers(1, 60, 4000)
    prior_means = np.resize([0.3, 0.8], 4000)
    good_counts = rng.binomial(
        page_counts, rng.beta(12 * prior_means, 12 * (1 - prior_means))
    )
    counts_df = create_df(
        spark,
        zip(prior_means, page_counts, good_counts),
        "parent double, pages double, good double",
    )
    assert host_reputation._estimate_prior_strength(
        counts_df, "parent"
    ) == pytest.approx(12, rel=0.15)


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (0.05, 3.0),
        (1.0, 1.0),
        (2.0, 9.0),
        (9.0, 0.6),
        (40.0, 60.0),
        (5000.0, 100.0),
    ]
    lower_bound = host_reputation.beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in (
        create_df(spark, shapes, "a double, b double")
        .select("*", lower_bound)
        .collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.015)


def test_empty_input_returns_no_rows(spark):
    classified_df = host_reputation.classify_urls(
        create_df(spark, [], PAGES), create_df(spark, [], OUTCOMES)
    )
    assert classified_df.collect() == []


def test_page_quality_is_based_on_visible_text(spark):
    text = " ".join(
        f"word{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    )
    pages = [
        ("a", f"<p>{text}</p>"),
        ("b", f"<script>{text}</script><p>few</p>"),
        ("c", None),
    ]
    outcomes = queries.page_outcomes(create_df(spark, pages, "url string, html string"))
    assert collect_by_key(outcomes, "url", "good") == {"a": True, "b": False}


def test_url_rule_verdicts_match_reference_sql(spark, given_folder):
    actual_df = queries.url_verdicts(spark, given_folder).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(
        actual_df, queries.load_reference_sql("url_rule_verdicts"), given_folder
    )
