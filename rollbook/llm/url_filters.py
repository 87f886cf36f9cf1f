"""Filter URLs by explicit rules and by host reputation in the link graph.

Trust propagates along links from trusted hosts, as personalised PageRank (TrustRank: Gyöngyi, Garcia-Molina and
Pedersen, VLDB 2004). Distrust propagates backwards from blocked hosts (Anti-TrustRank: Krishnan and Raj, AIRWeb 2006),
since a host controls its outbound links but not its inbound links. A subdomain is treated as linking to its parent
domain, so a site's distrust reaches all of its hosts and every host that links to them.

Distrust shows that a host leads to a blocked host, but not what fraction of its links do. Exposure measures that: it is
the same reverse walk, with each link weighted by its share of the source host's outbound links.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from rollbook.functions.text import or_empty
from rollbook.llm.columns import ascii_lower, fields
from rollbook.operators.skew import salted_join
from rollbook.runtime import write_scratch_table

ALLOW, BLOCK = "allow", "block"
_EXPOSE = "expose"

# Hostname keywords that indicate gambling, adult content, pill selling, tracking or spam.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

# Captures the host of a link that has one and is not marked nofollow. Comments and scripts match with an empty host.
_LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?![^<>]*\bnofollow\b)(?:\s[^<>]*?)?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)
# Captures a hostname without its first label, if at least two labels remain and it is not a numeric address.
_PARENT_DOMAIN_PATTERN = r"\A[^.]++\.([^.]++\..*[^0-9])\z"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, or '' if absent."""
    return ascii_lower(regexp_extract(or_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or '' if absent."""
    return regexp_extract(or_empty(url), "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return page_id, host, path, and the longest matching rule and its verdict (or nulls). Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match, fields(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict))
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    best_match = coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    return parsed_urls.withColumn("best", best_match).select(
        "page_id", "host", "path", "best.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` host links in ``pages`` (url, html), excluding self-links."""
    targets = array_distinct(
        array_remove(regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1), "")
    )
    links = pages.select(
        url_host("url").alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower(col("target")))
    return links.filter("source != '' AND source != target").distinct()


def build_parent_domain_links(hosts: DataFrame) -> DataFrame:
    """Return a ``(source, target)`` link from each subdomain in ``hosts`` (host) to its immediate parent domain."""
    parent = regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1)
    return (
        hosts.distinct()
        .select(col("host").alias("source"), parent.alias("target"))
        .filter("target != ''")
    )


def select_seed_hosts(
    rule_results: DataFrame,
    links: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return ``(host, verdict)`` for hosts with a blocked word in their name or a majority verdict across their pages.

    Target hosts in ``links`` are checked for blocked words even if none of their pages were crawled.
    """
    words_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("path")

    is_blocked = col("host").rlike(
        f"(?<![a-z])(?:{words_pattern})(?![a-z])"
    ) | has_majority(BLOCK)
    verdict = when(is_blocked, BLOCK).when(has_majority(ALLOW), ALLOW)
    hosts = rule_results.unionByName(
        links.select(col("target").alias("host")), allowMissingColumns=True
    )
    return (
        hosts.groupBy("host")
        .agg(verdict.alias("seed"))
        .dropna()
        .toDF("host", "verdict")
    )


def _transition_probabilities(links: DataFrame) -> DataFrame:
    """Compute each neighbour's share of a host's mass: forwards for trust, backwards for distrust and exposure.

    For exposure, a subdomain's link to its parent domain has the same weight as all its other links combined.
    """
    is_parent_link = col("target") == regexp_extract(
        "source", _PARENT_DOMAIN_PATTERN, 1
    )
    distinct_links = (
        links.filter("source != target").select("source", "target").distinct()
    )
    edges = write_scratch_table(distinct_links.withColumn("is_tie", is_parent_link))
    out_degrees = edges.groupBy("source").agg(
        count("*").alias("n_out"), count_if("is_tie").alias("n_ties")
    )
    in_degrees = edges.groupBy("target").agg(count("*").alias("n_in"))
    with_degrees = salted_join(
        write_scratch_table(salted_join(edges, out_degrees, ["source"])),
        in_degrees,
        ["target"],
    )

    source, target = col("source"), col("target")
    exposure_weight = expr(
        "1 / if(is_tie, 1, n_out - n_ties) / if(n_ties IN (0, n_out), 1, 2)"
    )
    transitions = array(
        fields(
            verdict=lit(ALLOW), host=source, neighbour=target, share=1 / col("n_out")
        ),
        fields(
            verdict=lit(BLOCK), host=target, neighbour=source, share=1 / col("n_in")
        ),
        fields(
            verdict=lit(_EXPOSE), host=target, neighbour=source, share=exposure_weight
        ),
    )
    return write_scratch_table(with_degrees.select(inline(transitions)))


def rank_hosts(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute trust, distrust and exposure for hosts connected to ``seeds`` (host, verdict) by ``links`` (source, target).

    Each seed starts a walk with mass 1, which each host distributes among its neighbours. The PageRank power series is
    summed term by term, materialising each term, until no mass propagates or ``iterations`` is reached. The residual is
    below ``damping ** iterations`` per seed. Duplicate rows count once; nulls and self-links are ignored.
    """
    transitions = _transition_probabilities(links)
    walk_types = explode(
        when(col("verdict") == BLOCK, lit([BLOCK, _EXPOSE])).otherwise(array("verdict"))
    )
    start_nodes = seeds.select(walk_types.alias("verdict"), "host").dropna().distinct()
    terms = [write_scratch_table(start_nodes.withColumn("mass", lit(1.0)))]
    while len(terms) <= iterations and not terms[-1].isEmpty():
        contributions = salted_join(transitions, terms[-1], ["verdict", "host"])
        incoming_mass = (damping * F.sum(col("mass") * col("share"))).alias("mass")
        terms.append(
            write_scratch_table(
                contributions.groupBy("verdict", col("neighbour").alias("host")).agg(
                    incoming_mass
                )
            )
        )

    def sum_score(verdict: str, scale: float = 1 - damping) -> Column:
        score = scale * F.sum(
            when(col("verdict") == verdict, col("mass")).otherwise(0.0)
        )
        # Round away floating-point noise from the summation order across tasks, so equal scores compare as equal. Use
        # significant digits so that a score split across a very large number of hosts does not round to zero.
        return format_string("%.11e", score).cast("double")

    by_host = reduce(DataFrame.unionByName, terms).groupBy("host")
    return by_host.agg(
        sum_score(ALLOW).alias("trust"),
        sum_score(BLOCK).alias("distrust"),
        sum_score(_EXPOSE, 1).alias("exposure"),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    min_exposure: float = 0.05,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Assign each row of ``pages`` (page_id, url, html) the verdict of the longest matching rule, or else of its host.

    A host is blocked if its distrust exceeds its trust, however small both are, and its exposure is at least
    ``min_exposure``. Exposure is 1 or more for a blocked seed, ``damping`` for a host that links only to that seed, and
    ``damping / 200`` for a host with one such link among 200. Unlike distrust, exposure does not decrease as a link
    farm grows. Hosts with tied scores, or not reachable from a seed within ``iterations`` hops, are allowed. ``seeds``
    (host, verdict) defaults to the result of ``select_seed_hosts``. Returns page_id, host, path, rule, verdict, trust,
    distrust and exposure.

    Each input row produces one output row, including duplicates and rows with null ids. A null or schemeless url has
    an empty host and path and is allowed. Pages are not truncated, and null html has no links. Other columns are
    ignored, and empty input returns an empty result.
    """
    rule_results = apply_rules(pages, rules)
    html_links = write_scratch_table(extract_host_links(pages))
    links = html_links.union(
        build_parent_domain_links(
            rule_results.select("host").union(html_links.select("target"))
        )
    )
    seeds = select_seed_hosts(rule_results, links) if seeds is None else seeds
    host_scores = write_scratch_table(rank_hosts(links, seeds, damping, iterations))
    score_columns = host_scores.drop("host").columns
    scored_pages = salted_join(rule_results, host_scores, ["host"], "left").fillna(
        0.0, score_columns
    )
    is_host_blocked = (col("distrust") > col("trust")) & (
        col("exposure") >= min_exposure
    )
    verdict = coalesce("verdict", when(is_host_blocked, BLOCK).otherwise(ALLOW))
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *score_columns
    )
