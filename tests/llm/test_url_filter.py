"""Tests for URL rules on hand-written cases and the URL classifier on held-out data. All URLs are synthetic."""

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns, words
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm import url_filter
from trailgauge.llm.queries import URL_RULES
from trailgauge.llm.url_filter import ALLOW, BLOCK, UrlRule

LABELLED_URL_SCHEMA = "url string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.COM/en/A?b#c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("x://net/fr/\n://y", "net", "/fr/\n://y", "net/fr/", BLOCK),
        ("http://a.com?/en/", "a.com", "", None, None),
        ("http://É.com:80/", "É.com:80", "/", None, None),
        ("http://a.net/es#/", "a.net", "/es", None, None),
        *[(url, "", "", None, None) for url in (None, "", "example.com/en/", "://")],
    ]
    assert_rows_equal(
        url_filter.apply_url_rules(
            create_df(spark, [row[:1] for row in expected], "url string"), URL_RULES
        ),
        expected,
    )


def test_block_rule_wins_ties_and_invalid_verdict_is_rejected(spark):
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "a.example")]
    urls_df = create_df(spark, [("http://a.example",)], "url string")
    assert_rows_equal(
        url_filter.apply_url_rules(urls_df, rules).select("verdict"), [(BLOCK,)]
    )
    with pytest.raises(ValueError):
        UrlRule("maybe", "a.example")


def test_model_learns_host_and_path_features(spark, rng):
    def generate_example():
        name, page = ("".join(words(rng, 2)) for _ in range(2))
        blocked_urls = [
            f"http://{name}casino.example/{page}",
            f"http://{name}.example/{page}/keygen",
        ]
        return rng.choice(
            [
                (rng.choice(blocked_urls), BLOCK),
                (f"http://{name}.example/{page}", ALLOW),
            ]
        )

    train_rows = [
        *[generate_example() for _ in range(300)],
        (None, BLOCK),
        ("http://a.example", None),
        ("x" * 9999, "other"),
    ]
    held_out_rows = [generate_example() for _ in range(300)]
    model = url_filter.train_url_model(
        create_df(spark, train_rows, LABELLED_URL_SCHEMA), max_examples=200
    )
    predictions = dict(
        collect_sorted_rows(
            url_filter.classify_urls(
                create_df(spark, held_out_rows, LABELLED_URL_SCHEMA), model
            ).select("url", "verdict")
        )
    )
    assert (
        np.mean([predictions[url] == verdict for url, verdict in held_out_rows]) >= 0.98
    )


def test_rules_override_starter_model_and_edge_case_rows_are_classified(spark):
    expected = [
        ("http://casino-jackpot.example.org/slots", BLOCK),
        ("http://casino-jackpot.example.com/slots", ALLOW),
        *[("http://village-history.example.org/es/12", ALLOW)] * 2,
        ("http://village-history.example.net/es/12", BLOCK),
        ("http://a.example/" + "x" * 300_000 + "/casino-bonus" * 30_000, BLOCK),
        (None, ALLOW),
        ("", ALLOW),
    ]
    model = url_filter.train_url_model(url_filter.starter_labels(spark))
    urls_df = with_conflicting_columns(
        create_df(
            spark,
            [(url, "old", 1, 2) for url, _ in expected],
            f"{LABELLED_URL_SCHEMA}, host int, rule int",
        )
    )
    assert_rows_equal(
        url_filter.classify_urls(urls_df, model, URL_RULES).select("url", "verdict"),
        expected,
    )


def test_handles_empty_tables(spark):
    model = url_filter.train_url_model(create_df(spark, [], LABELLED_URL_SCHEMA))
    assert model.block_probabilities(["a.example/"]).tolist() == [0.5]
    assert_rows_equal(
        url_filter.classify_urls(create_df(spark, [], "url string"), model), []
    )
