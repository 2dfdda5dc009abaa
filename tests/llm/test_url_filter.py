"""Tests for URL filter rules and their propagation to aliases. All URLs are synthetic."""

import random
import re
from urllib.parse import urldefrag, urljoin

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamlake.llm import queries, urls
from loamlake.llm.components import connected_components
from loamlake.llm.url_filter import evaluate_url_rules
from loamlake.sources.scratch import scratch_tables
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import PAGE_SCHEMA, with_clashing_columns

RULE_SCHEMA = "verdict string, host string, path string"


@pytest.fixture
def rules(spark):
    edge_case_rules = [
        ("block", "TIE.org", None),
        ("allow", "tie.org", ""),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    return create_df(
        spark, RULE_SCHEMA, [*queries.URL_RULES, *queries.URL_RULES, *edge_case_rules]
    )


def expected_verdict_row(page_id: int | None, url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_longest_matching_rule_applies_to_edge_case_urls(spark, rules):
    page_urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://EXAMPLE.com/en/a?b#c",
    ]
    page_urls += [
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
    ]
    page_urls += [
        "http://x.net:80/es/",
        "http://x.net?u=http://y.net/es/",
        f"http://{'a.' * 50_000}net/fr/",
    ]
    page_urls += ["x://É.net/es/", "a://net/fr/\n", "a://b.net/es"]
    rows = [(n or None, url, None) for n, url in enumerate(page_urls)] * 2
    verdicts_df = evaluate_url_rules(
        with_clashing_columns(
            create_df(spark, PAGE_SCHEMA, [*rows, (99, "http://tie.org", "")])
        ),
        rules,
    )
    expected = [expected_verdict_row(page_id, url) for page_id, url, _ in rows]
    assert_same_rows(
        verdicts_df.drop("alias_rule"),
        [*expected, (99, "tie.org", "", "tie.org", "allow")],
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, rules):
    pages = {
        "http://a.org/1": (canonical_link_html("https://B.net/es/1#top"), "block"),
        "http://a.org/x/2": (
            "<meta content='0; URL=../1' http-equiv='Refresh'>",
            "block",
        ),
        "http://a.org/3": ("", "block"),
        "http://a.org/4": (
            f"<!-- {canonical_link_html('/1')} --><script>'{canonical_link_html('/1')}'</script><link href=/1>",
            "allow",
        ),
        "http://c.net/fr/5": (canonical_link_html("//d.com/5"), "block"),
        "http://d.com/5": (None, "allow"),
        "http://a.org/5": (
            "x" * 500_000 + canonical_link_html("http://c.net/fr/5"),
            "allow",
        ),
        None: (canonical_link_html("http://b.net/es/1"), "allow"),
    }
    redirect_chain = [
        "http://a.org/x/2",
        *(f"http://hop.org/{n}" for n in range(12)),
        "http://a.org/3",
        "http://hop.org/5",
        None,
    ]
    redirects_df = create_df(
        spark,
        "url string, target string",
        list(zip(redirect_chain, redirect_chain[1:], strict=False)),
    )
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())],
    )
    verdict_rows = (
        evaluate_url_rules(pages_df, rules, redirects_df).orderBy("page_id").collect()
    )
    assert [row.verdict for row in verdict_rows] == [
        verdict for _, verdict in pages.values()
    ]
    assert [row.alias_rule for row in verdict_rows] == ["net/es/"] * 3 + [None] * 5


def test_relative_url_resolution_matches_urllib(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h/g",
        "?y",
        "g?y#s",
        "#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
    ]
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    resolved_df = create_df(spark, "base string, ref string", pairs).select(
        urls.resolve_url(F.col("ref"), F.col("base"))
    )
    assert [url for (url,) in collect_rows(resolved_df)] == [
        urldefrag(urljoin(*pair)).url for pair in pairs
    ]


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 400)]
        + [(500, 500), (501, None)]
    )
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(110)]
    expected = []
    for edge in ({*edge} for edge in edges if None not in edge and edge[0] != edge[1]):
        expected = [component for component in expected if not component & edge] + [
            edge.union(*(c for c in expected if c & edge))
        ]
    with scratch_tables(spark, "test") as materialize:
        components_df = connected_components(
            create_df(spark, "a long, b long", edges), materialize
        )
        result_df = (
            components_df.groupBy("component")
            .agg(F.array_sort(F.collect_list("node")))
            .drop("component")
        )
        assert_same_rows(result_df, [(sorted(component),) for component in expected])


def test_empty_pages_or_rules(spark, rules):
    assert evaluate_url_rules(create_df(spark, PAGE_SCHEMA, []), rules).isEmpty()
    assert (
        evaluate_url_rules(
            create_df(spark, PAGE_SCHEMA, [(1, "a://net/es/", "")]),
            create_df(spark, RULE_SCHEMA, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_query_matches_reference_rule_evaluation(spark, medium_snapshot):
    pages = collect_rows(
        pq.read_table(f"{medium_snapshot}/pages.parquet", columns=["page_id", "url"])
    )
    verdicts_df = queries.url_verdicts(spark, medium_snapshot)
    assert_same_rows(
        verdicts_df.drop("alias_rule"), [expected_verdict_row(*page) for page in pages]
    )
