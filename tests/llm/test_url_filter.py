import random

import duckdb
import numpy as np
import pytest

from shopheat.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from shopheat.llm.tables import store
from shopheat.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from shopheat.sources.tables import table_path
from tests.llm.corpus import sorted_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_hosts_paths_and_rules_match_reference_sql(spark, medium_dir):
    verdicts_df = url_verdicts(spark, medium_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_dir, "pages")).create_view("pages")
        expected = connection.sql(URL_VERDICTS_SQL).fetchall()
    actual = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "if(rule IS NULL, NULL, verdict)"
    )
    assert sorted_rows(actual) == sorted_rows(expected)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(term in plan for term in ("Python", "Arrow", "Pandas", "html"))


def test_classifies_edge_case_urls(spark, without_broadcasts):
    cases = {
        "HTTP://W.Example.NET/en/A?x=/de/": (
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/#top": ("badexample.net", "/en/", "net/", "block"),
        "http://badexample.net": ("badexample.net", "", None, "block"),
        "a://internet/?u=http://x.net/": ("internet", "/", None, "allow"),
        "://É.org#/fr/": ("É.org", "", None, "allow"),
        "http://casino-7.example.com/\n": (
            "casino-7.example.com",
            "/\n",
            None,
            "block",
        ),
        "http://org/fr/"
        + "x" * 100_000: ("org", "/fr/" + "x" * 100_000, "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, html) for url in cases for html in (None, "", "<a " * 50_000)]
    verdicts_df = classify_urls(table(spark, rows, PAGES_SCHEMA), URL_RULES)
    actual = verdicts_df.select("host", "path", "rule", "verdict")
    assert sorted_rows(actual) == sorted_rows([*cases.values()] * 3)


def test_block_rule_wins_ties_and_empty_input_returns_no_verdicts(spark):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    pages_df = table(spark, [(1, "http://a.example/", None)], PAGES_SCHEMA)
    assert classify_urls(pages_df, rules).first().verdict == "block"
    assert classify_urls(table(spark, [], PAGES_SCHEMA)).isEmpty()


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = """<A class=x HREF = 'HTTPS://B.example/p'><a href=//c.example?q><a href="/own">
        <a href="http://a.example/self"><img src="http://d.example/"><a href="http://b.example">
        <a data-href="http://e.example/"><a href="mailto:f@f.example">"""
    pages_df = table(
        spark, [(1, "http://a.example/", html), (2, None, html)], PAGES_SCHEMA
    )
    expected = [("a.example", "b.example"), ("a.example", "c.example")]
    assert sorted_rows(extract_host_links(pages_df)) == expected


def test_trust_scores_match_power_iteration(spark, without_broadcasts):
    rng = random.Random(6)
    n = 40
    config = PropagationConfig(iterations=4)
    edges = {(rng.randrange(n), rng.choice([0, rng.randrange(n)])) for _ in range(110)}
    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*edges, strict=True))] = 1

    def run_power_iteration(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        restart = scores = np.isin(np.arange(n), seeds).astype(float)
        for _ in range(config.iterations):
            scores = (
                restart
                + config.damping * (scores / np.maximum(matrix.sum(1), 1)) @ matrix
            )
        return scores

    edges_df = store(
        spark.createDataFrame(sorted(edges), "source int, target int")
    ).rows
    seeds = [(1, True), (2, True), (2, True), (0, False), (None, False)]
    actual = np.zeros((2, n))
    for row in propagate_trust(
        edges_df, spark.createDataFrame(seeds, ["host", "trusted"]), config
    ).collect():
        actual[:, row.host] = row.trust, row.distrust
    assert actual == pytest.approx(
        np.stack(
            [
                run_power_iteration(adjacency, [1, 2]),
                run_power_iteration(adjacency.T, [0]),
            ]
        )
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_outweighs_distrust(
    spark,
):
    links = {"farm": ["spam"], "feeder": ["farm"], "spam": ["victim"]}
    links |= {"good": ["news"], "news": ["spam"]}
    rows = [
        (
            1,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in links.get(host, [])),
        )
        for host in [*links, "victim", "loner", "former"]
    ]
    known_links_df = spark.createDataFrame(
        [("former", "spam"), ("farm", "spam")], ["source", "target"]
    )
    verdicts_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA),
        [UrlRule("allow", "good")],
        known_links=known_links_df,
    )
    blocked_hosts = {
        row.host for row in verdicts_df.where("verdict = 'block'").collect()
    }
    assert blocked_hosts == {"spam", "farm", "feeder", "former"}
