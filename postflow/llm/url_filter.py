"""Allow or block web pages by URL, using only Spark SQL.

Explicit rules take precedence. All other pages inherit their host's verdict, based on the trust and
distrust scores propagated over links from seed hosts (see `host_trust`).
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from postflow.llm.host_trust import compute_host_scores
from postflow.llm.words import text_or_empty
from postflow.operators.joins import salted_join
from postflow.session import materialize

ALLOW, BLOCK = "allow", "block"

# Words that mark a host name as gambling, adult content, drug selling or advertising.
BLOCKED_WORDS = (
    *("bets", "betting", "casino", "poker"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_PAGES_PER_SALT = 50


@dataclass(frozen=True)
class UrlPolicy:
    """Rules and thresholds for URL filtering.

    `rules` maps a host and path prefix, such as `example.org/docs/`, to `allow` or `block`. A rule
    also matches all subdomains of its host. The longest matching rule takes precedence, with ties
    broken by the longer host. A host is blocked if it is a blocked seed, or if its distrust is at
    least `min_distrust` and more than `distrust_ratio` times its trust.
    """

    rules: Mapping[str, str] = field(default_factory=dict)
    blocked_words: tuple[str, ...] = BLOCKED_WORDS
    min_distrust: float = 0.01
    distrust_ratio: float = 2.0
    steps: int = 20

    def __post_init__(self) -> None:
        for rule, verdict in self.rules.items():
            if rule.find("/") < 1 or verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"Expected HOST/PATH and allow or block, not {rule}: {verdict}"
                )


def extract_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host is the text between the first `://` and the next `/`, `?` or `#`.
    """
    return _lower_ascii(regexp_extract(text_or_empty(url), r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`, or an empty string if there is no host."""
    return regexp_extract(text_or_empty(url), r"://[^/?#]*([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return `(source, target)` for each host linked by an anchor anywhere in a page's `html`."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    return (
        pages.select(
            extract_host(col("url")).alias("source"), explode(targets).alias("target")
        )
        .filter("source != ''")
        .withColumn("target", _lower_ascii(col("target")))
    )


def find_seed_hosts(pages: DataFrame, links: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Return `(host, is_trust)` for the seed hosts derived from the policy.

    A host is a blocked seed if its name contains a blocked word (even if it is only a link target)
    or if rules block most of its pages. Otherwise it is a trusted seed if rules allow most of them.
    """
    target_hosts = links.select(col("target").alias("host"))
    majority_verdicts = (
        _apply_url_rules(pages, policy, lit(1))
        .unionByName(target_hosts, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            *[
                (2 * count_if(col("verdict") == verdict) > count("row")).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            ]
        )
    )
    blocked_words = array(*map(lit, policy.blocked_words)).cast("array<string>")
    is_blocked = col(BLOCK) | arrays_overlap(split("host", "[^a-z]+"), blocked_words)
    return majority_verdicts.filter(is_blocked | col(ALLOW)).select(
        "host", (~is_blocked).alias("is_trust")
    )


def classify_hosts(links: DataFrame, seeds: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Return `(host, trust, distrust, is_blocked)` for all seeds and hosts that receive a score."""
    seeds = materialize(seeds)
    seed_flags = seeds.groupBy("host").agg((~F.min("is_trust")).alias("is_blocked"))
    distrust = col("distrust")
    is_distrusted = (distrust >= policy.min_distrust) & (
        distrust > policy.distrust_ratio * col("trust")
    )
    return (
        compute_host_scores(links, seeds, policy.steps)
        .join(seed_flags, "host", "left")
        .withColumn("is_blocked", coalesce("is_blocked", lit(False)) | is_distrusted)
    )


def classify_urls(
    pages: DataFrame,
    policy: UrlPolicy,
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return `(page_id, host, path, rule, verdict, trust, distrust)` per row, keeping duplicates.

    `links` defaults to the links extracted from the pages. A page that matches no rule has a null
    `rule` and is allowed unless its host is blocked. This includes a null or malformed `url`, whose
    host and path are empty. A null `html` has no links, and other columns are ignored.

    `seeds (host, is_trust)` may list any number of trusted and blocked hosts, and overrides the
    policy-derived seeds for them. A host listed as both is blocked; rows with a null are ignored.
    """
    classified = _classify_pages(pages, policy, links, seeds, col("page_id"))
    return classified.withColumnRenamed("row", "page_id")


def keep_allowed(
    pages: DataFrame,
    policy: UrlPolicy,
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, with all their original columns."""
    classified = _classify_pages(pages, policy, links, seeds, struct("*"))
    return classified.filter(col("verdict") == ALLOW).select("row.*")


def _apply_seed_overrides(policy_seeds: DataFrame, seeds: DataFrame) -> DataFrame:
    overrides = (
        seeds.dropna(subset=["host", "is_trust"])
        .groupBy(_lower_ascii(col("host")).alias("host"))
        .agg(F.min("is_trust").alias("is_trust"))
    )
    return policy_seeds.join(overrides, "host", "left_anti").unionByName(overrides)


def _classify_pages(
    pages: DataFrame,
    policy: UrlPolicy,
    links: DataFrame | None,
    seeds: DataFrame | None,
    payload: Column,
) -> DataFrame:
    links = materialize(
        (extract_host_links(pages) if links is None else links).distinct()
    )
    policy_seeds = find_seed_hosts(pages, links, policy)
    hosts = classify_hosts(
        links,
        policy_seeds if seeds is None else _apply_seed_overrides(policy_seeds, seeds),
        policy,
    )
    host_verdict = when(col("is_blocked"), BLOCK).otherwise(ALLOW)
    return salted_join(
        _apply_url_rules(pages, policy, payload),
        hosts,
        ["host"],
        "left",
        _PAGES_PER_SALT,
    ).select(
        "row",
        "host",
        "path",
        "rule",
        coalesce("verdict", host_verdict).alias("verdict"),
        zeroifnull("trust").alias("trust"),
        zeroifnull("distrust").alias("distrust"),
    )


def _apply_url_rules(pages: DataFrame, policy: UrlPolicy, payload: Column) -> DataFrame:
    """Return `(row, host, path, rule, verdict)`; the last two are null if no rule matches."""
    rule_matches = []
    for rule in sorted(
        policy.rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, slash, path = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(_lower_ascii(lit(f".{host}")))
        result = struct(
            lit(rule).alias("rule"), lit(policy.rules[rule]).alias("verdict")
        )
        rule_matches.append(
            when(in_domain & col("path").startswith(slash + path), result)
        )
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    url = col("url")
    return (
        pages.select(
            payload.alias("row"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
        )
        .withColumn("best", best_match)
        .select("row", "host", "path", "best.*")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
