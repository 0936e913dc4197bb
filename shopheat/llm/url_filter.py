"""Judging URLs by rules and by the trust and distrust that links carry between hosts.

Trust is personalised PageRank from trusted hosts along the links (Gyöngyi et al., 2004). Distrust
is the same from blocked hosts against the links (Krishnan and Raj, 2006): nobody can help being
linked to, but linking to a bad host is a choice. All of it runs on built-in functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.llm.tables import skew_aware_left_join, store

# Words in a host name that mark the usual blocklist categories: adult, gambling, drugs and spam.
BLOCKED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "casino",
    "pills",
    "viagra",
    "ads",
    "spam",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ANCHOR_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


class UrlRule(NamedTuple):
    """`allow` or `block` for a host and its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """How scores spread, and which of them block a host.

    Every seed restarts with a score of 1, so scores mean the same in a graph of any size. A host
    passes on `damping` of what it gets, in equal parts, along paths of up to `iterations` links.
    A host is blocked if its distrust is at least `min_distrust` and more than its trust.
    """

    damping: float = 0.85
    iterations: int = 20
    min_distrust: float = 0.1


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host_and_path(url: str) -> list[Column]:
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _with_matching_rule(places: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest `rule` that fits `host` and `path`, and its `verdict`; null if none fits."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    dotted = F.concat(F.lit("."), "host")
    fitting = [
        F.when(
            dotted.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
        )
    ]
    ruling = F.coalesce(
        *fitting, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return places.withColumn("ruling", ruling).select(*places.columns, "ruling.*")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """The distinct pairs of `source` and `target` host among the anchors in `html`.

    Links within a host, relative ones included, and links from pages without a host are left out.
    """
    targets = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_ANCHOR_HOST_PATTERN), 1
    )
    links = pages.select(
        *extract_host_and_path("url"), F.explode(targets).alias("target")
    )
    pairs = links.select("host", _ascii_lower(F.col("target"))).toDF("source", "target")
    return pairs.filter("source != '' AND source != target").distinct()


def build_seed_hosts(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """`host` and `trusted` for the hosts that something is known of before any link is followed.

    A host is trusted if a rule allows one of its pages. It is a blocked seed if its name has one
    of `blocked_words`, or if the rules block its root and allow none of its pages.
    """
    ruled = _with_matching_rule(pages.select(*extract_host_and_path("url")), rules)
    allowed = ruled.select("host", (F.col("verdict") == "allow").alias("allowed"))
    linked = links.select(F.col("target").alias("host"), F.lit(False).alias("allowed"))
    hosts = (
        allowed.union(linked)
        .groupBy("host")
        .agg((F.count_if("allowed") > 0).alias("allowed"))
    )
    roots = _with_matching_rule(hosts.withColumn("path", F.lit("/")), rules)
    words = F.array(*map(F.lit, blocked_words)).cast("array<string>")
    has_word = F.arrays_overlap(F.split("host", "[^a-z]+"), words)
    known = roots.filter(has_word | F.col("allowed") | (F.col("verdict") == "block"))
    return known.select("host", (F.col("allowed") & ~has_word).alias("trusted"))


def propagate_trust(
    links: DataFrame, seeds: DataFrame, how: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """`host`, `trust`, `distrust` and `blocked` for every host that a seed's score reaches.

    `links` is a stored table of distinct `source` and `target`. A blocked seed is always blocked,
    even if it is listed as trusted too, and any other trusted seed never is. Both kinds of score
    move in the same joins, every step is stored, and a hub's links are spread over tasks.
    """
    sender = ["trusted", "host"]
    arcs = (
        links.select(F.lit(True), "source", "target")
        .union(links.select(F.lit(False), "target", "source"))
        .toDF(*sender, "receiver")
    )
    degrees = store(arcs.groupBy(*sender).agg(F.count("*").alias("weight")))
    restarts = seeds.select(*sender).dropna().distinct().withColumn("mass", F.lit(1.0))

    steps = [store(restarts.join(degrees.join_side(), sender, "left"))]
    while len(steps) <= how.iterations and steps[-1].total_weight:
        flows = skew_aware_left_join(arcs, steps[-1], sender, ["receiver"]).filter(
            F.col("mass").isNotNull()
        )
        mass = F.sum(how.damping * F.col("mass") / F.col("weight")).alias("mass")
        arrived = flows.groupBy("trusted", F.col("receiver").alias("host")).agg(mass)
        steps.append(store(arrived.join(degrees.join_side(), sender, "left")))

    marked = (
        step.rows.withColumn("is_seed", F.lit(step is steps[0])) for step in steps
    )
    trusted = F.col("trusted")
    is_seed = F.col("is_seed")
    scores = (
        reduce(DataFrame.unionByName, marked)
        .groupBy("host")
        .agg(
            F.sum(F.when(trusted, F.col("mass")).otherwise(0.0)).alias("trust"),
            F.sum(F.when(~trusted, F.col("mass")).otherwise(0.0)).alias("distrust"),
            F.max(F.when(is_seed, ~trusted)).alias("blocked"),
        )
    )
    suspect = (F.col("distrust") >= how.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    return scores.withColumn("blocked", F.coalesce("blocked", suspect))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    how: PropagationConfig = PropagationConfig(),
    known_links: DataFrame | None = None,
) -> DataFrame:
    """For every row: `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    `pages` has `page_id`, `url` and `html`. The host is what follows the first `://` up to `/`,
    `?` or `#`, with A to Z in lower case, and the path goes on up to `?` or `#`. The longest
    fitting rule decides, block before allow if two are as long. Where none fits, the host's scores
    do. `seeds` has `host` and `trusted`; by default they are `seeds_from_rules`. The graph holds
    the links in the pages and any `known_links` of `source` and `target`, as from earlier crawls.

    A null URL, or one without `://`, has an empty host and path. Hosts that no score reaches are
    allowed. Null `html` has no links, and a repeated link counts once. Repeated rows and null ids
    are kept, and other columns are ignored. The `html` is never shuffled.
    """
    links = extract_host_links(pages)
    if known_links is not None:
        links = links.union(
            known_links.select(*links.columns).filter("source != target")
        ).distinct()
    links = store(links).rows
    seeds = build_seed_hosts(pages, links, rules) if seeds is None else seeds
    ruled = _with_matching_rule(
        pages.select("page_id", *extract_host_and_path("url")), rules
    )
    page_counts = ruled.groupBy("host").agg(F.count("*").alias("weight"))
    hosts = store(page_counts.join(propagate_trust(links, seeds, how), "host", "left"))
    by_scores = F.when(F.col("blocked"), "block").otherwise("allow")
    return skew_aware_left_join(ruled, hosts, ["host"], ["page_id", "path"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", by_scores).alias("verdict"),
        *(
            F.coalesce(score, F.lit(0.0)).alias(score)
            for score in ("trust", "distrust")
        ),
    )
