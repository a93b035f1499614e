"""Test URL rules on hand-written cases and the model on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest

from tabletrace.llm.queries import URL_RULES
from tabletrace.llm.url_filter import (
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
    with_url_features,
)
from tests.llm.corpora import generate_prose, table, add_conflicting_columns
from tests.support import assert_rows

LABELLED_SCHEMA = "url STRING, verdict STRING"


def generate_labelled_urls(seed: int, n_urls: int) -> list[tuple[str, str]]:
    """Generate URLs, labelled "block" if they have a random host, many parameters or a .net TLD."""
    rng = random.Random(seed)
    words = generate_prose(seed, 200).replace(".", "").split()
    urls = []
    for _ in range(n_urls):
        block_reason = rng.choice(["host", "parameters", "suffix", None, None, None])
        host = rng.randbytes(9).hex() if block_reason == "host" else rng.choice(words)
        query = "&".join(
            rng.sample(words, 6 if block_reason == "parameters" else rng.randrange(3))
        )
        path = "/".join(rng.sample(words, rng.randint(1, 4)))
        url = f"https://{host}.example.{'net' if block_reason == 'suffix' else 'org'}/{path}?{query}"
        urls.append((url, "block" if block_reason else "allow"))
    return urls


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://noexample.org/es/", "noexample.org", "/es/", "org/", "allow"),
        ("ftp://com/de/#x", "com", "/de/", "com/de/", "block"),
        ("://É.com/fr/\n?u=http://a.org/", "É.com", "/fr/\n", "com/fr/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = table(spark, [row[:1] for row in expected], "url STRING")
    assert_rows(apply_rules(urls_df, URL_RULES), expected)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "b.org", "/"), UrlRule("block", "org", "/xy")]
    urls_df = table(spark, [("http://b.org/xy",)], "url STRING")
    assert apply_rules(urls_df, rules).first().verdict == "block"


def test_url_features_match_expected_values(spark):
    url = "x://a-1.bc/d/%2F/?e=1&f"
    row = with_url_features(
        apply_rules(table(spark, [(url,)], "url STRING"), ()), {}
    ).first()
    entropy = -sum(math.log2(url.count(char) / len(url)) for char in url) / len(url)
    assert (row.url_length, row.host_depth, row.path_depth) == (23, 1, 2)
    assert (row.n_parameters, row.n_escapes, row.host_hyphens) == (2, 1, 1)
    assert (row.digit_ratio, row.url_entropy) == pytest.approx((3 / 23, entropy))


def test_model_classifies_held_out_urls_without_udfs_and_rules_override_it(
    spark, capsys
):
    model = fit_url_model(
        table(spark, generate_labelled_urls(1, 900), LABELLED_SCHEMA), max_examples=600
    )
    test_df = table(spark, generate_labelled_urls(2, 300), "url STRING, truth STRING")
    classified_df = classify_urls(test_df, (), model)
    assert classified_df.where("verdict = truth").count() >= 290
    classified_df.explain()
    assert not re.search("Python|Arrow|UDF", capsys.readouterr().out)
    overridden_df = classify_urls(test_df, [UrlRule("allow", "net", "/")], model).where(
        "rule IS NOT NULL"
    )
    assert_rows(
        overridden_df.selectExpr("verdict", "block_probability > 0.5").distinct(),
        [("allow", True)],
    )


def test_model_learns_lexical_features_when_domains_are_unique(spark):
    def generate_unique_domain_urls(seed: int, n_urls: int) -> list[tuple[str, str]]:
        return [
            (url.replace(".example.", f".site{seed}{index:03}."), verdict)
            for index, (url, verdict) in enumerate(generate_labelled_urls(seed, n_urls))
        ]

    model = fit_url_model(
        table(spark, generate_unique_domain_urls(1, 900), LABELLED_SCHEMA), n_trees=4
    )
    test_df = table(
        spark, generate_unique_domain_urls(2, 300), "url STRING, truth STRING"
    )
    assert classify_urls(test_df, (), model).where("verdict = truth").count() >= 290


def test_handles_null_long_and_duplicate_urls_and_empty_input(spark):
    urls = [None, "", "http://a.org/" + "é" * 100_000, "http://b.net/", "http://b.net/"]
    pages_df = table(spark, [(None, url) for url in urls], "page_id BIGINT, url STRING")
    pages_df = add_conflicting_columns(
        pages_df, "host", "verdict", "domain", "label", "page", "log_odds"
    )
    for labelled_df in (
        apply_rules(pages_df, URL_RULES),
        table(spark, [], LABELLED_SCHEMA),
    ):
        model = fit_url_model(labelled_df)
        classified_df = classify_urls(pages_df, URL_RULES, model)
        assert_rows(
            classified_df.select("verdict", "domain", "`a.b c`"),
            [("allow", "other", "other")] * 5,
        )
    assert classify_urls(pages_df.limit(0), URL_RULES, model).count() == 0
