"""Test the glob automaton against regular expressions, and site rules against handwritten cases."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import get_physical_plan, collect_row_counts, table
from tillage.llm.canonical import canonical_url, canonicalize_urls
from tillage.llm.queries import SITES, load_sql_definition, url_verdicts
from tillage.llm.urls import (
    MAX_GLOB_BYTES,
    GlobAutomaton,
    evaluate_urls,
    build_site_rules,
)

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
WILDCARD_TO_REGEX = {"*": "[^/]*", "?": "[^/]"}
GLOBS = st.lists(st.sampled_from([*"ab/é中*?", "**", r"\*", "a" * 40]), max_size=6).map(
    "".join
)
URLS = st.lists(st.sampled_from([*"ab/é中*", "a" * 40]), max_size=6).map("".join)


def as_pattern(glob):
    parts = re.findall(r"\*+|\\?.", glob)
    return "".join(
        (
            ".*"
            if part.startswith("**")
            else WILDCARD_TO_REGEX.get(part, re.escape(part[-1]))
        )
        for part in parts
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(GLOBS, max_size=20), st.lists(URLS, max_size=20))
def test_automaton_returns_first_matching_glob(globs, urls):
    patterns = [*map(as_pattern, globs), ".*"]
    expected = [
        next(n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, url))
        for url in urls
    ]
    assert (
        GlobAutomaton.of(globs).first_matches(pa.array(urls, pa.string())).tolist()
        == expected
    )
    with mock.patch("tillage.llm.urls.LONG_URL_BYTES", 2):
        assert (
            GlobAutomaton.of(globs).first_matches(pa.array(urls, pa.string())).tolist()
            == expected
        )


def test_automaton_matches_when_state_spans_many_machine_words():
    automaton = GlobAutomaton.of([f"*.site{n}.example/**" for n in range(1000)])
    assert len(automaton.initial) > 200
    urls = pa.array([f"www.site{n}.example/page" for n in range(1001)])
    assert automaton.first_matches(urls).tolist() == list(range(1001))


def test_longest_site_rule_takes_precedence(spark):
    long_path = "/fr/" + "x" * 20_000
    cases = [
        (
            1,
            "https://WWW.Example.com/en/a?x=/#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (5, "http://example.com", "example.com", "", None, "unknown"),
        (6, "http://example.com?/en/", "example.com", "", None, "unknown"),
        (7, "http://example.net:80/es/", "example.net:80", "/es/", None, "unknown"),
        (
            8,
            "http://example.org/a.net/es/",
            "example.org",
            "/a.net/es/",
            None,
            "unknown",
        ),
        (9, "x://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
        (10, f"://É.NET{long_path}", "É.net", long_path, "net/fr/", "block"),
        (11, "example.com/en/", "", "", None, "unknown"),
        (12, "", "", "", None, "unknown"),
        (None, None, "", "", None, "unknown"),
    ]
    verdicts_df = evaluate_urls(
        table(spark, PAGES_SCHEMA, cases),
        [],
        otherwise="unknown",
        as_written=build_site_rules(SITES),
    )
    assert collect_row_counts(verdicts_df) == Counter(
        (page_id, *expected) for page_id, _, *expected in cases
    )
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_ties_resolve_to_block_and_site_wildcards_are_literal(spark):
    rules = build_site_rules(
        [("allow", "a.example"), ("block", "A.example"), ("block", "b.example/*")]
    )
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        enumerate(
            ["x://a.example", "x://a.examples/", "x://b.example/c", "x://b.example/*c"]
        ),
    )
    verdicts = dict(
        evaluate_urls(pages_df, rules).select("page_id", "verdict").collect()
    )
    assert verdicts == {0: "block", 1: "allow", 2: "allow", 3: "block"}


def test_handles_empty_rules_and_empty_pages(spark):
    assert collect_row_counts(
        evaluate_urls(table(spark, PAGES_SCHEMA, [(1, "x://y/")]), []),
        "rule",
        "verdict",
    ) == {(None, "allow"): 1}
    assert (
        evaluate_urls(table(spark, PAGES_SCHEMA, []), build_site_rules(SITES)).collect()
        == []
    )


def test_automaton_rejects_globs_over_size_limit():
    with pytest.raises(ValueError, match="several parts"):
        GlobAutomaton.of(["a" * MAX_GLOB_BYTES])


# The usernames and password are dummy test values.
@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("me:word@x@a.example.:8080/b", "a.example/b"),
        ("[::1]:80", "[::1]/"),
        ("%41.example/%7e%2f%zz%", "a.example/~%2F%zz%"),
        ("a.example//b/./c/%2E%2e/d/..", "a.example/b/"),
        ("a.example/../../b.example/", "a.example/b.example/"),
        ("a.example/b@c:80/.../%252e", "a.example/b@c:80/.../%252e"),
        ("", ""),
    ],
)
def test_canonicalizes_url(written, expected):
    assert canonical_url(written) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a/.@:1é\n", "..", "%2e", "%2f"]), max_size=6).map(
            "".join
        )
    )
)
def test_batch_canonicalization_matches_scalar(urls):
    assert canonicalize_urls(pa.array(["skipped", *urls])[1:]).to_pylist() == list(
        map(canonical_url, urls)
    )


def test_block_rule_applies_to_equivalent_urls(spark):
    variants = [
        "a.net:80/es/",
        "a.com@a.net/es/",
        "a.NET./es/",
        "a.net/%65s/",
        "a.net/en/../es/",
        "a.net//es/.",
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        enumerate(
            f"http://{url}" for url in [*variants, "a.net" + "/." * 50_000 + "/es/"]
        ),
    )
    assert collect_row_counts(
        evaluate_urls(pages_df, build_site_rules(SITES)), "rule", "verdict"
    ) == {("net/es/", "block"): 7}


def test_url_verdicts_matches_sql_definition_on_non_canonical_urls(spark, tmp_path):
    hosts = [
        "",
        "example.com",
        "WWW.example.com:443",
        "x@a.net.",
        "a.%4Eet",
        "a.net@a.org",
        "a.org",
    ]
    paths = [
        "",
        "/",
        "/en/",
        "/x/../en/",
        "//es/a",
        "/%66r/..",
        "/%6Cogin",
        "/a%2Ezip",
        "/a%2Fcart",
        "/./robots.txt",
    ]
    urls = [
        None,
        "",
        *(f"http://{host}{path}?q=/es/" for host, path in product(hosts, paths)),
    ]
    pages = pa.table([list(range(len(urls))), urls], schema=PAGES_SCHEMA)
    pq.write_table(pages, tmp_path / "pages.parquet")
    with duckdb.connect() as conn:
        expected = (
            conn.register("pages", pages)
            .sql(load_sql_definition("url_verdicts"))
            .fetchall()
        )
    assert collect_row_counts(url_verdicts(spark, str(tmp_path))) == Counter(expected)
