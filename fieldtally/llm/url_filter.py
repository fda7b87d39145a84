"""Allow or block URLs using explicit rules, falling back to link-based host reputation.

Trust propagates from trusted hosts along their links, as personalised PageRank (Gyöngyi et al., 2004). Distrust
propagates from blocked hosts along *reversed* links (Krishnan and Raj, 2006), so a host is penalised for its
outbound links, not its inbound ones. Both scores are computed in the same joins over the distinct host links.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from fieldtally.llm.columns import ascii_lower
from fieldtally.operators.frames import evaluate_once, union_by_name
from fieldtally.operators.joins import lookup_join
from fieldtally.sources.scratch import materialize

# Default host name keywords for blocked seeds and domain suffixes for trusted seeds.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
TRUSTED_DOMAINS = ("edu", "gov", "org")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CHECKPOINT_INTERVAL = 5
_NODE_KEY = ["bad", "host"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the blocking threshold.

    Each seed contributes unit mass, so scores do not shrink as the graph grows. A host is blocked if its distrust
    is at least ``min_distrust`` and exceeds its trust. Hosts with more than ``links_per_lane`` links are salted
    to spread their links across tasks.
    """

    damping: float = 0.85
    iterations: int = 15
    min_distrust: float = 0.02
    links_per_lane: int = 10_000


DEFAULT_PROPAGATION_CONFIG = PropagationConfig()


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and host scores.

    ``pages`` must include ``url`` and ``html``. ``seeds`` has a ``host`` and a ``blocked`` flag (false means trusted);
    by default, seeds are selected by host name. The longest matching rule takes precedence, with ties going to the
    first. A URL that is null or lacks ``://`` gets an empty host and path. Such pages and unscored hosts are allowed.
    Null HTML yields no links. Duplicate pages each get a row but add no weight. Empty input returns no rows.
    """
    url = coalesce(pages["url"], lit(""))
    host = ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    parsed_pages = evaluate_once(
        pages.select("page_id", "url", "html"), host=host, path=path
    )
    links = materialize(extract_host_links(parsed_pages), "host-links")
    if seeds is None:
        seeds = select_seed_hosts(
            links.select(explode(array("source", "target")).alias("host"))
        )
    scores = materialize(score_hosts(links, seeds, propagation), "host-scores")

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    conditions = [(rule.fits(col("host"), col("path")), rule) for rule in sorted_rules]
    fallback_verdict = when(col("blocked"), "block").otherwise("allow")
    return lookup_join(
        parsed_pages.select("page_id", "host", "path"), scores, ["host"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        coalesce(
            *(when(cond, rule.name) for cond, rule in conditions),
            lit(None).cast("string"),
        ).alias("rule"),
        coalesce(
            *(when(cond, rule.verdict) for cond, rule in conditions), fallback_verdict
        ).alias("verdict"),
        *(coalesce(name, lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source`` to ``target`` host links, including a self-loop for each page's ``host``."""
    linked_hosts = regexp_extract_all(
        coalesce("html", lit("")), lit(_LINK_HOST_PATTERN), 1
    )
    targets = array_append(transform(linked_hosts, ascii_lower), col("host"))
    pages_with_host = pages.filter(col("host") != "")
    return pages_with_host.select(
        col("host").alias("source"), explode(targets).alias("target")
    ).distinct()


def select_seed_hosts(
    hosts: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    trusted_domains: Sequence[str] = TRUSTED_DOMAINS,
) -> DataFrame:
    """Select blocked seeds by dot- or hyphen-delimited keyword, and trusted seeds from the rest by domain suffix."""
    is_blocked = arrays_overlap(
        split("host", "[.-]"), lit(list(blocked_words)).cast("array<string>")
    )
    is_trusted = col("host").rlike(
        rf"(^|\.)({'|'.join(map(re.escape, trusted_domains))})$"
    )
    return hosts.filter(is_blocked | is_trusted).select(
        "host", is_blocked.alias("blocked")
    )


def score_hosts(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and a ``blocked`` flag for each ``host`` reachable from a seed.

    Links must be distinct; self-loops are ignored. Seeds keep their own verdict, and a seed listed as both trusted
    and blocked is blocked. Scores that reach dangling nodes are not redistributed.
    """
    seeds = (
        seeds.select("host", "blocked")
        .dropna()
        .groupBy("host")
        .agg(F.max("blocked").alias("bad"))
    )
    edges, restart = _build_salted_graph(links, seeds, propagation.links_per_lane)
    scores = restart = restart.withColumn("score", lit(1 - propagation.damping))
    for iteration in range(1, propagation.iterations + 1):
        salted = scores.select(
            *_NODE_KEY,
            "score",
            explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        )
        contrib = (propagation.damping * col("score") / col("degree")).alias("score")
        messages = edges.join(salted, [*_NODE_KEY, "lane"]).select(
            "bad", col("receiver").alias("host"), "lanes", contrib
        )
        scores = (
            union_by_name([restart, messages])
            .groupBy(*_NODE_KEY, "lanes")
            .agg(F.sum("score").alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")

    host_scores = scores.groupBy("host").agg(
        F.sum(when(col("bad"), 0.0).otherwise(col("score"))).alias("trust"),
        F.sum(when(col("bad"), col("score")).otherwise(0.0)).alias("distrust"),
    )
    is_distrusted = (col("distrust") >= propagation.min_distrust) & (
        col("distrust") > col("trust")
    )
    return host_scores.join(restart, "host", "left").select(
        "host", "trust", "distrust", coalesce("bad", is_distrusted).alias("blocked")
    )


def _build_salted_graph(
    links: DataFrame, seeds: DataFrame, links_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges and seeds of a combined trust and distrust graph, with links reversed for ``bad`` nodes.

    Each edge carries its source's ``degree`` and a salt (``lane``). Edges and seeds also carry the salt bucket count
    (``lanes``) of the node they contribute to, so its score can be replicated to each bucket without another join.
    """
    bidirectional = links.filter("source <> target").selectExpr(
        "stack(2, false, source, target, true, target, source) AS (bad, host, receiver)"
    )
    num_buckets = ceil(count("*") / links_per_bucket).alias("lanes")
    nodes = materialize(
        bidirectional.groupBy(*_NODE_KEY).agg(count("*").alias("degree"), num_buckets),
        "host-degrees",
    )
    salt = pmod(xxhash64("receiver"), col("lanes")).alias("lane")
    salted_edges = lookup_join(bidirectional, nodes, _NODE_KEY).select(
        *_NODE_KEY, "receiver", "degree", salt
    )
    receivers = nodes.select("bad", col("host").alias("receiver"), "lanes")
    edges = lookup_join(
        salted_edges, receivers, ["bad", "receiver"], "left", sample_from=bidirectional
    )
    seeds = seeds.join(nodes.drop("degree"), _NODE_KEY, "left")
    return materialize(edges.fillna({"lanes": 1}), "host-edges"), materialize(
        seeds.fillna({"lanes": 1}), "seeds"
    )
