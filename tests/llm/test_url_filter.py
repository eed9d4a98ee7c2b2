"""Tests for the wildcard automaton and URL rules against reference implementations. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    WildcardRule,
    with_url_verdict,
)
from lapsewatch.llm.wildcards import MAX_STATES, WildcardAutomaton
from lapsewatch.schema import InputError
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

GLOB_TOKEN_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "é": "é",
    "?": "[^/]",
    "*b": "[^/]*b",
    "**a": ".*a",
    r"\*": r"\*",
}


def pages(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )


def match_reference_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [
        rule for rule in queries.SITE_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def assert_follows_site_rules(row, url):
    host, path, rule = match_reference_rule(url)
    assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
    assert row.verdict == (rule.verdict if rule else BLOCK if row.wildcard else ALLOW)


@pytest.mark.parametrize("count", [0, 1, 300])
def test_finds_first_matching_pattern_across_machine_words(count):
    rng = random.Random(count)
    patterns = [
        rng.choices(list(GLOB_TOKEN_TO_REGEX), k=rng.randrange(3, 7))
        for _ in range(count)
    ]
    texts = ["".join(rng.choices("aab/é😀*", k=rng.randrange(9))) for _ in range(4_000)]
    regexes = [
        re.compile("".join(map(GLOB_TOKEN_TO_REGEX.get, pattern)))
        for pattern in patterns
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert (
        WildcardAutomaton(list(map("".join, patterns)))
        .first_match(pa.array(texts))
        .tolist()
        == expected
    )


def test_handles_long_and_empty_patterns_and_enforces_state_limit():
    automaton = WildcardAutomaton(["x" * 150 + "*", "", "**"])
    assert automaton.first_match(pa.array(["x" * 151, "x" * 149, None])).tolist() == [
        0,
        2,
        1,
    ]
    with pytest.raises(InputError, match="states"):
        WildcardAutomaton(["x" * MAX_STATES])


def test_site_rules_handle_edge_case_urls(spark):
    urls = [
        None,
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://notexample.com/en/x",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a#b?c",
        "http://a.example.com/EN/",
        "http://example.com:80/en/",
    ]
    urls += [
        "http://a.org/b.net/fr/",
        "http://a.org?u=http://b.net/fr/",
        "x://a\n.net/fr/\n",
    ]
    urls += ["x://É.net/es/", "x://a.net/es/" + "y" * 20_000]
    for row in with_url_verdict(
        with_conflicting_columns(pages(spark, urls), "host"), queries.SITE_RULES
    ).collect():
        assert_follows_site_rules(row, row.url)
        assert_conflicting_columns_preserved(row)
    assert with_url_verdict(pages(spark, [])).collect() == []


def test_non_canonical_urls_do_not_bypass_wildcard_rules(spark):
    wildcard_rules = [
        WildcardRule(BLOCK, "*.test/ads/**"),
        WildcardRule(ALLOW, "*.test/ads/policy"),
        WildcardRule(ALLOW, "**"),
    ]
    expected_verdicts = {
        "http://me:pw@Shop.TEST.:8080//%41ds/1?q=a+b#top": BLOCK,
        "http://shop.test/ads/100%": BLOCK,
        "http://shop.test/ads/policy": ALLOW,
        "http://other.org/shop.test/ads/1": ALLOW,
        "http://own.test/ads/1": ALLOW,
        "http://tie.org": BLOCK,
    }
    site_rules = [
        SiteRule(ALLOW, "own.test"),
        SiteRule(ALLOW, "tie.org", ""),
        SiteRule(BLOCK, "tie.org", ""),
    ]
    rows = with_url_verdict(
        pages(spark, expected_verdicts), site_rules, wildcard_rules
    ).collect()
    assert {row.url: row.verdict for row in rows} == expected_verdicts
    assert rows[0].canonical_url == "shop.test/ads/1?q=a+b"


def test_job_returns_verdict_for_every_page(spark, medium_dir):
    urls = dict(
        queries.load(spark, medium_dir, "pages").select("page_id", "url").collect()
    )
    rows = queries.url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        assert_follows_site_rules(row, urls[row.page_id])
