"""Test URL rules, and compare host reputation with closed-form personalised PageRank."""

import random

import numpy as np
import pytest

from tarnworks.llm.queries import url_verdicts
from tarnworks.llm.tables import SCHEMAS
from tarnworks.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_edges,
    classify_urls,
    propagate_reputation,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import find_python_plan_nodes, with_conflicting_columns


def make_pages(spark, links):
    """Create one page per host with links to its target hosts. All sites are fictional."""
    rows = [
        (
            index,
            f"https://{host}/",
            "".join(f'<a href="http://{target}/x">' for target in targets),
        )
        for index, (host, targets) in enumerate(links.items())
    ]
    return spark.createDataFrame(rows, SCHEMAS["pages"])


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "ftp://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            BLOCK,
        ),
        "://org/fr/\nx": ("org", "/fr/\nx", "org/fr/", ALLOW),
        "http://bare.net?/en/": ("bare.net", "", None, ALLOW),
        "http://É.internet/": ("É.internet", "/", None, ALLOW),
        "http://port.net:80/": ("port.net:80", "/", None, ALLOW),
        "http://big-casino.example/": ("big-casino.example", "/", None, BLOCK),
        "http://roads.example/": ("roads.example", "/", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = spark.createDataFrame(
        [(None, url, None) for url in cases] * 2, SCHEMAS["pages"]
    )
    classified_df = url_verdicts(spark, {"pages": with_conflicting_columns(pages)})
    actual = classified_df.select("host", "path", "rule", "verdict").collect()
    assert_same_rows(actual, [*cases.values()] * 2)
    assert not find_python_plan_nodes(classified_df) + find_python_plan_nodes(
        extract_host_edges(pages)
    )


def test_extracts_edges_from_links_to_other_hosts(spark):
    html = (
        """<A class=x HREF='HTTPS://B.example/p'><a href=//c.example><a href="/own">
        <a href="http://a.example/"><a data-href="http://d.example"><img src="http://e.example">
        <a href="mailto:x@f.example"><a href="http://b.example?again">"""
        + "<a " * 50_000
    )
    rows = [(1, "http://a.example", html), (2, None, html)]
    pages = spark.createDataFrame(rows, SCHEMAS["pages"])
    assert_same_rows(
        extract_host_edges(pages).collect(),
        [("a.example", f"{target}.example") for target in "bc"],
    )


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = {
        "news.good": ["blog.example"],
        "blog.example": ["site.bad"],
        "farm.example": ["site.bad"],
        "feeder.example": ["farm.example"],
        "site.bad": ["victim.example"],
        "victim.example": [],
    }
    classified_df = classify_urls(
        make_pages(spark, links), [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")]
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == BLOCK
    }
    assert blocked_hosts == {"site.bad", "farm.example", "feeder.example"}


def test_domain_distrust_blocks_subdomains_except_on_shared_hosting(spark):
    subdomains = ["www.shady.example", "m.shop.shady.example"]
    other_hosts = [
        "unshady.example",
        "a." * 50_000,
        *(f"user{n}.hosting.example" for n in range(40)),
    ]
    blocklist = [
        ("shady.example", BLOCK),
        ("hosting.example", BLOCK),
        ("example", BLOCK),
    ]
    seeds = spark.createDataFrame(blocklist, "host string, verdict string")
    rows = [(None, f"https://{host}/", None) for host in subdomains + other_hosts]
    classified_df = classify_urls(
        spark.createDataFrame(rows, SCHEMAS["pages"]), [], seeds
    )
    assert {row.host for row in classified_df.collect() if row.verdict == BLOCK} == set(
        subdomains
    )


def test_reputation_matches_personalised_pagerank(spark):
    rng, num_hosts = random.Random(0), 30
    edges = {(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(90)}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(np.array(list(edges)).T)] = 1

    def solve_pagerank(matrix, seeds):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition.T, np.isin(np.arange(num_hosts), seeds)
        )

    reputation_df = propagate_reputation(
        spark.createDataFrame(edges, "source int, target int"),
        spark.createDataFrame(
            [(0, ALLOW), (1, ALLOW), (2, BLOCK)], "host int, verdict string"
        ),
        damping=0.5,
    )
    scores = np.zeros((2, num_hosts))
    for row in reputation_df.collect():
        scores[:, row.host] = row.trust, row.distrust
    expected = np.array(
        [solve_pagerank(adjacency, [0, 1]), solve_pagerank(adjacency.T, [2])]
    )
    assert scores == pytest.approx(expected, abs=2e-3)


def test_empty_input_returns_no_rows(spark):
    assert url_verdicts(spark, {"pages": make_pages(spark, {})}).collect() == []
