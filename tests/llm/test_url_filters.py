import random

import numpy as np
import pytest

from rollbook.llm import queries, queries_sql
from rollbook.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    rank_hosts,
)
from tests.llm.corpus import pages, run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, rows_of


def test_rules_match_sql(spark, data_dir, assert_native):
    result = queries.url_verdicts(spark, data_dir)
    rule_matches = result.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_matches, run_corpus_sql(data_dir, queries_sql.RULED_URLS))
    assert_native(result)


def test_ranks_match_matrix_powers(spark):
    rng, n_hosts, iterations = random.Random(0), 30, 5
    edges = [
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(120)
    ]
    seeds = {ALLOW: [1, 2], BLOCK: [0, 3]}
    links = spark.createDataFrame(
        [*((str(a), str(b)) for a, b in edges), (None, "1")],
        "source string, target string",
    )
    seed_rows = [
        (str(host), verdict) for verdict, hosts in seeds.items() for host in hosts * 2
    ]
    ranks = rows_of(
        rank_hosts(
            links,
            spark.createDataFrame(seed_rows, "host string, verdict string"),
            iterations=iterations,
        )
    )

    adjacency = np.zeros((n_hosts, n_hosts))
    for a, b in edges:
        adjacency[a, b] = a != b
    for column, matrix, verdict in (
        ("trust", adjacency, ALLOW),
        ("distrust", adjacency.T, BLOCK),
    ):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = 0.15 * sum(
            np.linalg.matrix_power(transition, n) for n in range(iterations + 1)
        )[seeds[verdict]].sum(axis=0)
        actual = {int(row["host"]): row[column] for row in ranks}
        assert [actual.get(host, 0) for host in range(n_hosts)] == pytest.approx(
            expected, abs=1e-9
        )


def test_trust_and_distrust_propagate_over_links(spark):
    def build_links(*hosts):
        return "".join(
            f'<A class=x HREF="https://{host}/page">link</a>' for host in hosts
        )

    hidden_links = f"<!-- {build_links('casino.net')} --><script>{build_links('casino.net')}</script>"
    cases = [
        ("casino.net", build_links("victim.net"), BLOCK),
        ("farm.net", "x" * 500_000 + build_links("CASINO.net"), BLOCK),
        ("feeder.net", build_links("farm.net"), BLOCK),
        ("victim.net", None, ALLOW),
        ("good.org", build_links("vouched.net"), ALLOW),
        ("vouched.net", build_links("casino.net"), ALLOW),
        ("careful.net", hidden_links + "<a rel=nofollow href=//casino.net>", ALLOW),
        ("roads.net", "", ALLOW),
        ("tout.net", build_links("pills.never-crawled.net"), BLOCK),
    ]
    pages_df = pages(
        spark,
        [(None, f"http://{host}/", html) for host, html, _ in cases * 2]
        + [(1, None, None)],
    )
    result = filter_urls(
        with_conflicting_columns(pages_df, "host", "verdict", "trust"),
        queries.URL_RULES,
    )
    expected = [
        {"host": host, "verdict": verdict}
        for host, _, verdict in [*cases * 2, ("", None, ALLOW)]
    ]
    assert_same_rows(result.select("host", "verdict"), expected)


def test_distrust_propagates_to_subdomains(spark):
    cases = [
        ("www.bad.net", None, BLOCK),
        ("fan.net", "<a href=//shop.bad.net>", BLOCK),
        ("bad.hosting.net", None, BLOCK),
        ("neighbour.hosting.net", None, ALLOW),
        ("hosting.net", None, ALLOW),
    ]
    seeds = spark.createDataFrame(
        [("bad.net", BLOCK), ("bad.hosting.net", BLOCK)], "host string, verdict string"
    )
    result = filter_urls(
        pages(spark, [(1, f"http://{host}/", html) for host, html, _ in cases]),
        seeds=seeds,
    )
    assert_same_rows(
        result.select("host", "verdict"),
        [{"host": case[0], "verdict": case[2]} for case in cases],
    )


def test_blocks_sites_and_link_farms_regardless_of_size(spark):
    # The hosts and their links are synthetic test data.
    cases = [
        *((f"host{n}.bad.net", None, BLOCK) for n in range(1000)),
        *((f"farm{n}.net", "<a href=//host0.bad.net>", BLOCK) for n in range(1000)),
        *((f"feeder{n}.net", "<a href=//farm0.net>", BLOCK) for n in range(1000)),
        *((f"host{n}.feeder0.net", None, BLOCK) for n in range(1000)),
        ("good.net", "<a href=//vouched.net>", ALLOW),
        ("vouched.net", "<a href=//bad.net>", ALLOW),
        ("apart.net", None, ALLOW),
    ]
    seeds = spark.createDataFrame(
        [("bad.net", BLOCK), ("good.net", ALLOW)], "host string, verdict string"
    )
    result = filter_urls(
        pages(spark, [(1, f"http://{host}/", html) for host, html, _ in cases]),
        seeds=seeds,
    )
    assert_same_rows(
        result.select("host", "verdict"),
        [{"host": case[0], "verdict": case[2]} for case in cases],
    )


def test_single_ad_among_many_links_does_not_block_host(spark):
    benign_links = "".join(f"<a href=//site{n}.net>" for n in range(200))
    cases = [
        ("news.net", f"{benign_links}<a href=//ads.vendor.net>", ALLOW),
        ("sport.news.net", None, ALLOW),
        ("school.net", "<a href=//news.net>", ALLOW),
        ("tout.net", "<a href=//news.net><a href=//ads.vendor.net>", BLOCK),
        ("www.bad.net", benign_links, BLOCK),
    ]
    seeds = spark.createDataFrame(
        [("ads.vendor.net", BLOCK), ("bad.net", BLOCK)], "host string, verdict string"
    )
    result = filter_urls(
        pages(spark, [(1, f"http://{host}/", html) for host, html, _ in cases]),
        seeds=seeds,
    )
    assert_same_rows(
        result.select("host", "verdict"),
        [{"host": case[0], "verdict": case[2]} for case in cases],
    )


def test_verdicts_from_html_match_matrix_powers(spark):
    rng, iterations = random.Random(0), 4
    hosts = ["casino.net", "spam.net", "good.org", *(f"site{n}.net" for n in range(40))]
    hosts += [f"www.{host}" for host in hosts[3:13]]
    densities = rng.choices([0.02, 0.3], [4, 1], k=len(hosts))
    adjacency = np.array(
        [[rng.random() < density for _ in hosts] for density in densities]
    )
    page_html = [
        "".join(
            f'<a href="https://{hosts[target]}/">x</a>'
            for target in np.flatnonzero(row)
        )
        for row in adjacency
    ]
    pages_df = pages(
        spark, [(n, f"http://{host}/", page_html[n]) for n, host in enumerate(hosts)]
    )

    def normalize_rows(matrix):
        return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)

    def sum_damped_powers(transition):
        return sum(
            np.linalg.matrix_power(0.85 * transition, n) for n in range(iterations + 1)
        )

    subdomain_edges = np.array(
        [[host == f"www.{parent}" for parent in hosts] for host in hosts]
    )
    adjacency &= ~np.eye(len(hosts), dtype=bool) & ~subdomain_edges
    trust = sum_damped_powers(normalize_rows(adjacency | subdomain_edges))[2]
    distrust = sum_damped_powers(normalize_rows((adjacency | subdomain_edges).T))[
        :2
    ].sum(axis=0)
    exposure = sum_damped_powers(
        normalize_rows(normalize_rows(adjacency) + subdomain_edges)
    )[:, :2].sum(axis=1)
    is_blocked = (distrust > trust) & (exposure >= 0.05) & (np.arange(len(hosts)) != 2)

    actual = rows_of(
        filter_urls(pages_df, queries.URL_RULES, iterations=iterations).orderBy(
            "page_id"
        )
    )
    assert [row["exposure"] for row in actual] == pytest.approx(exposure)
    assert [row["verdict"] == BLOCK for row in actual] == list(is_blocked)
    assert 2 < is_blocked.sum() < (distrust > trust).sum()


def test_edge_case_urls_and_rule_tie_breaking(spark):
    cases = {
        None: ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "HTTP://WWW.Éxample.ORG/A?b#c": ("www.Éxample.org", "/A", "org/", ALLOW),
        "http://example.org?x=/es/": ("example.org", "", None, None),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "a://com/de/b://org/": ("com", "/de/b://org/", "com/de/", BLOCK),
    }
    pages_df = pages(spark, [(n, url) for n, url in enumerate(cases)])
    result = apply_rules(pages_df, [UrlRule(ALLOW, "com", "/de/"), *queries.URL_RULES])
    assert [row[1:] for row in result.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_empty_table(spark):
    assert filter_urls(pages(spark, [])).count() == 0
