"""All hosts and pages in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from fieldtally.llm.jobs import URL_RULES
from fieldtally.llm.url_filter import PropagationConfig, evaluate_urls, score_hosts
from tests.llm import plain
from tests.llm.corpus import assert_rows_equal
from tests.support import create_df, collect_rows

SHORT_PROPAGATION = PropagationConfig(iterations=3)


def create_pages_df(spark, rows: list[tuple]):
    conflicting_columns = dict.fromkeys(
        ["host", "path", "rule", "verdict", "blocked", "trust"], lit(0)
    )
    return create_df(spark, rows, "page_id long, url string, html string").withColumns(
        conflicting_columns
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27#/en/1": ("example.org", "/en/27", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://casino.com/en/": ("casino.com", "/en/", None, "block"),
        "http://casinos.net/": ("casinos.net", "/", None, "allow"),
        "x://É.com:80/de/a://b\nc": ("É.com:80", "/de/a://b\nc", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (page_id, url, None)
        for page_id, url in [*enumerate(cases), (None, None), (11, None)]
    ]
    result_df = evaluate_urls(
        create_pages_df(spark, rows), URL_RULES, propagation=SHORT_PROPAGATION
    ).drop("trust", "distrust")
    assert_rows_equal(result_df, ((page_id, *cases[url]) for page_id, url, _ in rows))


def test_host_is_blocked_by_outbound_but_not_inbound_spam_links(spark):
    html_by_host = {
        "farm.net": '<a href="http://spam.net/a"><a href="http://spam.net/b">',
        "feeder.net": "<A class=x HREF='//Farm.NET?q'>",
        "spam.net": "<a href=https://victim.net>",
        "victim.net": '<a href="/spam.net"><img src="http://spam.net/"><a data-href="http://spam.net/">',
        "school.edu": '<a href="https://paper.net">',
        "paper.net": '<a href="https://spam.net">',
    }
    result_df = evaluate_urls(
        create_pages_df(
            spark, [(0, f"http://{host}/", html) for host, html in html_by_host.items()]
        ),
        propagation=SHORT_PROPAGATION,
    )
    assert_rows_equal(
        result_df.filter("verdict = 'block'").select("host"),
        zip(["farm.net", "feeder.net", "spam.net"]),
    )


def test_scores_match_reference_pagerank_with_salted_hubs(spark, draw, cluster_like):
    def sample_host() -> str:
        return draw.choice(["hub", f"h{draw.randrange(60)}", f"h{draw.randrange(60)}"])

    links = {(sample_host(), sample_host()) for _ in range(200)}
    seeds = [
        ("h1", False),
        ("h1", False),
        ("hub", False),
        ("h2", True),
        ("h2", False),
        ("alone", True),
        (None, True),
    ]
    scores = score_hosts(
        create_df(spark, links, "source string, target string"),
        create_df(spark, seeds, "host string, blocked boolean"),
        PropagationConfig(iterations=7, links_per_lane=5),
    ).collect()
    links = {(source, target) for source, target in links if source != target}
    trust = plain.personalised_pagerank(links, {"h1", "hub"}, 7)
    distrust = plain.personalised_pagerank(
        {link[::-1] for link in links}, {"h2", "alone"}, 7
    )
    assert {row.host: row.trust for row in scores if row.trust} == pytest.approx(+trust)
    assert {row.host: row.distrust for row in scores if row.distrust} == pytest.approx(
        +distrust
    )
    distrusted_hosts = {
        host
        for host, score in distrust.items()
        if score >= 0.02 and score > trust[host]
    }
    assert {row.host for row in scores if row.blocked} == distrusted_hosts - {
        "h1",
        "hub",
    } | {"h2", "alone"}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            evaluate_urls(create_pages_df(spark, []), propagation=SHORT_PROPAGATION)
        )
        == []
    )
