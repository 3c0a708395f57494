import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import PAGE_SCHEMA, to_multiset, table
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    filter_urls,
    extract_host_links,
    propagate_trust,
    create_rule_table,
)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q=/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://www.example.com/en/#x",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://bare.com?to=http://b.net/es/", "bare.com", "", None, "allow"),
        ("://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://É.org/a\nb", "É.org", "/a\nb", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(spark, [(None, case[0], None) for case in cases], PAGE_SCHEMA)
    result = filter_urls(
        pages_df,
        create_rule_table(spark, [*URL_RULES, (None, "org/"), ("block", None)]),
    )
    assert to_multiset(result.select("host", "path", "rule", "verdict")) == Counter(
        c[1:] for c in cases
    )


def test_extracts_only_hyperlinks_to_other_hosts(spark):
    html = (
        '<a href="/here"><a href="http://a.org/self"><A class="x" HREF=\'//B.org/x\'>'
        '<!-- <a href="http://hidden.org"> --><script>"<a href=http://code.org>"</script>'
        + "text " * 100_000
        + '<a href=https://c.org><a data-href="http://data.org"><a href="http://b.org">'
    )
    pages_df = table(
        spark,
        [(1, "http://a.org/", html), (2, None, html), (3, "x://a.org", "")],
        PAGE_SCHEMA,
    )
    assert to_multiset(extract_host_links(pages_df)) == Counter(
        [("a.org", "b.org"), ("a.org", "c.org")]
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    links = {
        "feeder.org": "uncrawled.bad",
        "spam.bad": "victim.org",
        "portal.good": "reporter.org",
        "reporter.org": "spam.bad",
    }
    pages = [
        (1, f"http://{src}/", f'<a href="http://{dst}/">') for src, dst in links.items()
    ]
    pages.append((2, "http://victim.org/", None))
    rules_df = create_rule_table(spark, [("block", "bad/"), ("allow", "good/")])
    unmatched_df = filter_urls(table(spark, pages, PAGE_SCHEMA), rules_df).filter(
        "rule IS NULL"
    )
    verdicts = {row.host: row.verdict for row in unmatched_df.collect()}
    assert verdicts == {
        "feeder.org": "block",
        "victim.org": "allow",
        "reporter.org": "allow",
    }


def test_scores_solve_the_pagerank_equations(spark):
    rng = random.Random(1)
    edges = {tuple(rng.sample(range(12), 2)) for _ in range(30)}
    adjacency = np.zeros((12, 12))
    adjacency[tuple(zip(*edges))] = 1
    links_df = table(
        spark,
        [(str(src), str(dst)) for src, dst in edges],
        "source string, target string",
    )
    seeds_df = table(
        spark, [("0", 1, 0), ("1", 0, 1)], "host string, trust double, distrust double"
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(links_df, seeds_df, 0.3, 1e-3).collect()
    }
    for score_col, matrix, seed in (
        ("trust", adjacency, 0),
        ("distrust", adjacency.T, 1),
    ):
        transition = (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T
        expected = np.linalg.solve(np.eye(12) - 0.3 * transition, np.eye(12)[seed])
        actual = [
            scores[host][score_col] if host in scores else 0 for host in range(12)
        ]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_distrust_propagates_through_high_fanout_link_farm(spark):
    farm_hosts = [f"farm{i}" for i in range(2_000)]
    edges = [(host, "blocked") for host in farm_hosts] + [
        ("owner", host) for host in farm_hosts
    ]
    links_df = table(spark, edges, "source string, target string")
    seeds_df = table(
        spark, [("blocked", 0, 1)], "host string, trust double, distrust double"
    )
    owner_rows = propagate_trust(links_df, seeds_df).filter("host = 'owner'").collect()
    assert [row.distrust for row in owner_rows] == pytest.approx([0.85**2])


def test_handles_empty_page_and_rule_tables(spark):
    assert filter_urls(
        table(spark, [], PAGE_SCHEMA), create_rule_table(spark, [])
    ).isEmpty()
