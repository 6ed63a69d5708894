"""Test URL rules and trust propagation on synthetic hosts."""

import random
from collections import Counter

import pytest

from postflow.llm import queries
from postflow.llm.host_trust import compute_host_scores
from postflow.llm.url_filter import (
    UrlPolicy,
    extract_host_links,
    classify_urls,
    keep_allowed,
)
from tests.helpers import to_multiset, make_df, stored
from tests.llm.corpus import collect_by_id, is_native, with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def make_anchor_tags(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def reference_random_walk(edges, seeds, steps):
    out_degrees = Counter(source for source, _ in edges)
    scores = Counter(seeds)
    for _ in range(steps):
        previous_scores = scores
        scores = Counter(dict.fromkeys(seeds, 0.15))
        for source, target in edges:
            scores[target] += 0.85 * previous_scores[source] / out_degrees[source]
    return scores


def test_scores_match_reference_random_walk_with_salted_hubs(spark, many_tasks):
    rng = random.Random(3)
    hosts = [f"h{i}" for i in range(60)]
    edges = {tuple(rng.sample(hosts, 2)) for _ in range(90)}
    edges |= {("h0", host) for host in hosts[1:]} | {
        (host, "h1") for host in hosts[20:]
    }
    ignored_links = [*list(edges)[:5], ("h3", "h3"), (None, "h3"), ("h3", None)]
    links_df = make_df(spark, [*edges, *ignored_links], "source string, target string")
    seed_rows = [
        ("h0", True),
        ("h0", True),
        ("alone", True),
        ("h1", False),
        (None, True),
        ("h2", None),
    ]
    seeds_df = make_df(spark, seed_rows, "host string, is_trust boolean")
    scores_by_host = collect_by_id(
        compute_host_scores(links_df, seeds_df, steps=6, edges_per_salt=8)
    )
    trust = reference_random_walk(edges, ["h0", "alone"], 6)
    distrust = reference_random_walk({edge[::-1] for edge in edges}, ["h1"], 6)
    assert set(scores_by_host) == {*hosts, "alone"}
    for host, row in scores_by_host.items():
        assert row[1:] == pytest.approx((trust[host], distrust[host]))


def test_extracts_anchor_links_from_entire_page(spark):
    html = (
        "<A class=x HREF = 'HTTP://B.test/x'><a href=//c.test><a href='/local'>"
        f"<img src='http://d.test/'><a data-href='//e.test'>{'text ' * 100_000}{make_anchor_tags('f.test')}"
    )
    links_df = extract_host_links(
        make_pages_df(spark, [(1, "http://A.test", html), (2, None, html)])
    )
    assert to_multiset(links_df.collect()) == to_multiset(
        ("a.test", f"{name}.test") for name in "bcf"
    )


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark):
    cases = {
        "http://X.Example.ORG/es/a?b#c": (
            "x.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "a/b://com/de/\n://c": ("com", "/de/\n://c", "com/de/", "block"),
        "://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id in (1, 1, None) for url in cases]
    classified_df = classify_urls(
        make_pages_df(spark, rows), UrlPolicy(queries.URL_POLICY.rules, steps=1)
    )
    assert to_multiset(row[:5] for row in classified_df.collect()) == to_multiset(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )


def test_distrust_propagates_backward_and_is_outweighed_by_trust(spark):
    html_by_host = {
        "good.test": make_anchor_tags("friend.test"),
        "friend.test": make_anchor_tags("big-casino.test"),
        "farm.test": make_anchor_tags("big-casino.test"),
        "feeder.test": make_anchor_tags("farm.test"),
        "banned.test": make_anchor_tags("victim.test"),
        "victim.test": "",
        "unlinked.test": None,
    }
    pages_df = make_pages_df(
        spark, [(1, f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    allowed_df = keep_allowed(
        pages_df, UrlPolicy({"good.test/": "allow", "banned.test/": "block"}, steps=4)
    )
    assert allowed_df.columns == pages_df.columns
    assert {row.url[7:-6] for row in allowed_df.collect()} == {
        "good",
        "friend",
        "victim",
        "unlinked",
    }


def test_explicit_seeds_override_policy_seeds(spark):
    html_by_host = {
        "poker-history.test": "",
        "bad.test": "",
        "farm.test": make_anchor_tags("bad.test"),
    }
    pages_df = make_pages_df(
        spark, [(1, f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    seed_rows = [("poker-history.test", True), ("BAD.test", False), ("bad.test", True)]
    seeds_df = make_df(
        spark, [*seed_rows, (None, True), ("x", None)], "host string, is_trust boolean"
    )
    allowed_df = keep_allowed(pages_df, UrlPolicy(steps=2), seeds=seeds_df)
    assert [row.url for row in allowed_df.collect()] == ["http://poker-history.test/"]


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert classify_urls(
        make_pages_df(spark, []), UrlPolicy(blocked_words=(), steps=1)
    ).isEmpty()
    with pytest.raises(ValueError):
        UrlPolicy({"no-path.test": "allow"})


def test_query_classifies_every_page_natively(spark, usual_data):
    result = queries.url_filter(spark, usual_data)
    rows = result.collect()
    assert is_native(result) and len(rows) == len(stored(usual_data, "pages"))
    assert all(
        row.verdict == queries.URL_POLICY.rules[row.rule] for row in rows if row.rule
    )
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}
