"""Classify URLs by explicit rules, falling back to host reputation when no rule matches.

Trust propagates along links from trusted seeds, because good sites rarely link to bad ones.
Distrust propagates backwards from blocked seeds, for the same reason. Both are personalised
PageRank over the host graph. Only the DataFrame API is used; no Python runs on the executors.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarnworks.llm.expressions import lower_ascii
from tarnworks.operators.joins import (
    HOT_KEY_MIN_ROWS,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tarnworks.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# Words that mark a host name as gambling, adult content, drug spam, malware or advertising.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches a host's parent domains, excluding the TLD. The length limits come from DNS.
_PARENT_DOMAIN = r"\.(?=([^.]{1,63}\..{1,251})\z)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """Matches URLs on a host or any of its subdomains by path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    distrust_threshold: float = 0.05,
) -> DataFrame:
    """Classify each page (page_id, url, html) as 'allow' or 'block'.

    The longest matching rule applies, with ties broken by input order. Unmatched pages are blocked
    if their host's distrust reaches the threshold and exceeds its trust. `seeds` lists hosts with
    a verdict and defaults to the result of `select_seed_hosts`.

    Returns page_id, host, path, rule (null if none matches), verdict, trust and distrust. A url
    that is null or lacks '://' has an empty host and path and is allowed. Null html has no links.
    Each input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    parsed_urls = parsed_urls.withColumn("rule", _match_longest_rule(rules))
    seeds = select_seed_hosts(parsed_urls, blocked_words) if seeds is None else seeds
    reputation = checkpoint(propagate_reputation(extract_host_edges(pages), seeds))

    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    reputation_verdict = F.when(
        (distrust >= distrust_threshold) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return lookup_join(parsed_urls, reputation, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Extract distinct (source, target) host edges from page links, excluding self-loops.

    Each host also gets an edge to its parent domains. A site's distrust therefore propagates to
    its www and mobile subdomains, while a hosting provider's is diluted across its many tenants.
    """
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINKED_HOST)
    )
    targets = F.array_union(
        linked_hosts, F.regexp_extract_all(_extract_host(), F.lit(_PARENT_DOMAIN))
    )
    links = pages.select(
        _extract_host().alias("source"), F.explode(targets).alias("target")
    )
    return (
        links.withColumn("target", lower_ascii(F.col("target")))
        .filter((F.col("source") != "") & (F.col("source") != F.col("target")))
        .distinct()
    )


def select_seed_hosts(
    urls_with_rules: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Return (host, verdict) seeds: hosts containing a blocked word or with a majority verdict."""
    word_pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        F.col("host").rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])")
        if word_pattern
        else F.lit(False)
    )

    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("rule.verdict") == verdict) > F.count("*")

    verdict = F.when(has_blocked_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return urls_with_rules.groupBy("host").agg(verdict.alias("verdict")).dropna()


def propagate_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute trust and distrust for hosts reachable from seeds (host, verdict) via distinct edges.

    Each seed starts with a score of 1. In each iteration, a host distributes `damping` times its
    latest increment evenly: trust along outgoing links, distrust back along incoming links. The sum
    over all iterations is personalised PageRank in units of one seed, so thresholds are independent
    of graph size. Iteration stops when no host's increment exceeds `tolerance`.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    keys = ["verdict", "host"]

    def make_edge(verdict: str, src_col: str, dst_col: str) -> Column:
        endpoints = F.col(src_col).alias("host"), F.col(dst_col).alias("receiver")
        return F.struct(F.lit(verdict).alias("verdict"), *endpoints)

    edge_pair = F.array(
        make_edge(ALLOW, "source", "target"), make_edge(BLOCK, "target", "source")
    )
    propagation_edges, n_edges = _checkpoint_with_metric(
        edges.select(F.inline(edge_pair)), F.count("*")
    )
    hot_keys = (
        find_hot_keys(propagation_edges, keys) if n_edges >= HOT_KEY_MIN_ROWS else []
    )
    degrees = checkpoint(
        propagation_edges.groupBy(*keys).agg(F.count("*").alias("degree"))
    )

    seed_scores = (
        seeds.select(*keys).dropna().distinct().withColumn("received", F.lit(1.0))
    )
    deltas, max_delta = _checkpoint_with_metric(seed_scores, F.max("received"))
    all_deltas = [deltas]
    while n_edges and (max_delta or 0) > tolerance:
        contribution = damping * F.col("received") / F.col("degree")
        contributions = deltas.join(degrees, keys).select(
            *keys, contribution.alias("share")
        )
        next_deltas = (
            salted_join(
                propagation_edges, contributions.hint("shuffle_hash"), keys, hot_keys
            )
            .groupBy("verdict", F.col("receiver").alias("host"))
            .agg(F.sum("share").alias("received"))
        )
        deltas, max_delta = _checkpoint_with_metric(next_deltas, F.max("received"))
        all_deltas.append(deltas)

    def sum_scores(verdict: str) -> Column:
        return F.sum(
            F.when(F.col("verdict") == verdict, F.col("received")).otherwise(0.0)
        )

    return (
        reduce(DataFrame.unionByName, all_deltas)
        .groupBy("host")
        .agg(sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust"))
    )


def _checkpoint_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, float | None]:
    observation = Observation()
    return (
        checkpoint(df.observe(observation, metric.alias("metric"))),
        observation.get["metric"],
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _extract_host() -> Column:
    return lower_ascii(_extract_url_part(1))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
