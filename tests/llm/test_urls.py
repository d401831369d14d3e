"""Tests for URL rules and their propagation across aliases. All URLs and pages are synthetic."""

import duckdb

from tests.llm.samples import index_by_id, with_conflicting_columns
from visitcast.llm.queries import URL_RULES, apply_url_rules
from visitcast.llm.statements import PAGE_RULES_SQL
from visitcast.llm.urls import RULE_SCHEMA, filter_urls
from visitcast.sources.tables import create_local_df, get_table_path

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKED_URL = "https://spam.example.net/fr/offer"


def make_canonical_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def run_url_filter(spark, pages, redirects=(), rules=URL_RULES):
    pages_df = with_conflicting_columns(
        create_local_df(
            spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
        )
    )
    redirects = create_local_df(spark, redirects, "url string, target string")
    return index_by_id(
        filter_urls(pages_df, create_local_df(spark, rules, RULE_SCHEMA), redirects),
        "page_id",
    )


def assert_rules_match_sql(
    actual: dict[int, dict], pages: duckdb.DuckDBPyRelation
) -> None:
    expected = pages.query("pages", PAGE_RULES_SQL).fetchall()
    assert len(actual) == len(expected)
    for page_id, host, path, rule, verdict in expected:
        assert [actual[page_id][column] for column in ("host", "path", "rule")] == [
            host,
            path,
            rule,
        ]
        assert actual[page_id]["verdict"] == (verdict or "allow")


def test_sample_pages_match_reference_sql(spark, sample_dir):
    pages = duckdb.read_parquet(get_table_path(sample_dir, "pages"))
    assert_rules_match_sql(
        index_by_id(apply_url_rules(spark, sample_dir), "page_id"), pages
    )


def test_edge_case_urls_match_reference_sql(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "https://com",
        "https://com/",
        "https://com?x=/",
        "https://a.com#/en/",
        "HTTP://WWW.Example.COM/en/x",
        "https://example.com/EN/",
        "https://notexample.com/en/",
        "https://É.net/fr/",
        "https://a.www.example.com/en/?next=http://b.net/es/",
        "https://example.com:80/en/",
        "https://a.net/es/\nb",
        "https://" + "a." * 5000 + "net/es/" + "b" * 100_000,
    ]
    pages = [(url, "<script>" * 100_000 if url == "" else None) for url in urls]
    table = create_local_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    ).toArrow()
    assert_rules_match_sql(run_url_filter(spark, pages), duckdb.from_arrow(table))


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, many_tasks):
    redirect_chain = [f"https://hop{i}.example.org/" for i in range(9)]
    pages = {
        (
            "https://mirror.example.org/a",
            make_canonical_html(BLOCKED_URL + "#top"),
        ): "block",
        ("https://mirror.example.org/b/c", "<LINK HREF='../a' REL=canonical>"): "block",
        ("https://MIRROR.example.org/a#part", None): "block",
        (
            "https://old.example.org",
            '<meta http-equiv="Refresh" content="0; URL=//mirror.example.org/b/c">',
        ): "block",
        (
            "https://query.example.org/",
            make_canonical_html("https://b.example.org/?x=1&amp;y=2"),
        ): "block",
        (redirect_chain[0], None): "block",
        ("https://www.example.com/en/page", make_canonical_html(BLOCKED_URL)): "allow",
        (
            "https://quoted.example.org/",
            f"<!-- {make_canonical_html(BLOCKED_URL)} --><script>{make_canonical_html(BLOCKED_URL)}</script>",
        ): "allow",
        (
            "https://styled.example.org/",
            f'<link rel="stylesheet" href="{BLOCKED_URL}">',
        ): "allow",
        ("https://broken.example.org/", make_canonical_html("http://[")): "allow",
        ("https://loop.example.org/1", make_canonical_html("/2")): "allow",
        ("https://loop.example.org/2", make_canonical_html("/1")): "allow",
        (None, make_canonical_html(BLOCKED_URL)): "allow",
    }
    redirects = [
        *zip(redirect_chain, [*redirect_chain[1:], BLOCKED_URL]),
        (BLOCKED_URL, "https://b.example.org/?x=1&y=2"),
        (None, BLOCKED_URL),
    ]
    actual = run_url_filter(spark, pages, redirects)
    assert [actual[page_id]["verdict"] for page_id in range(len(pages))] == list(
        pages.values()
    )
    assert (actual[5]["rule"], actual[5]["blocked_by"]) == (None, BLOCKED_URL)
    assert (
        actual[6]["alias_group"]
        == actual[0]["alias_group"]
        != actual[10]["alias_group"]
        == actual[11]["alias_group"]
    )


def test_allow_takes_precedence_on_tie_and_incomplete_rules_are_ignored(spark):
    rules = [
        ("block", "a.org", "/x"),
        ("allow", "A.org", "/x"),
        ("block", None, "/x/y"),
        (None, "a.org", "/x/y"),
    ]
    actual = run_url_filter(spark, [("https://a.org/x/y", "")], rules=rules * 2)[0]
    assert (actual["rule"], actual["verdict"]) == ("a.org/x", "allow")


def test_handles_duplicate_rows_and_empty_input(spark):
    rules = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    for count in (0, 3):
        result_df = filter_urls(
            create_local_df(spark, [(None, BLOCKED_URL, "")] * count, PAGE_SCHEMA),
            rules,
        )
        assert [row.verdict for row in result_df.collect()] == ["block"] * count
