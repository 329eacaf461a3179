"""Tests for URL filtering with nested allow/block rules. All hosts are fictitious."""

from itertools import product
from random import Random

from tests.llm.support import with_conflicting_columns
from tests.support import assert_close, values
from wattshed.llm.url_filter import apply_url_rules
from wattshed.sources.frames import create_local_df


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_df(spark, urls, "page_id bigint, url string")
    )
    return values(
        apply_url_rules(
            pages_df,
            create_local_df(spark, rules, "host string, path string, verdict string"),
            **options,
        )
    )


def test_sweep_matches_brute_force_rule_lookup(spark, either_scale):
    rng = Random(2)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ba", "a-", "é"], repeat=depth)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "/é", "/\U0010ffff", "/\U0010ffffz"]
    rule_keys = rng.sample(list(product(hosts, paths)), 150)
    rules = [(host, path, rng.choice(["allow", "block"])) for host, path in rule_keys]
    host_paths = [*product(hosts, paths), *[("a.a.a", "/x/y")] * 400]

    def match_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
            default=None,
        )
        return (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "allow")
        )

    actual = run_url_filter(
        spark,
        [
            (page_id, f"https://{host}{path}?q")
            for page_id, (host, path) in enumerate(host_paths)
        ],
        rules,
    )
    assert actual == [
        (page_id, *host_path, *match_brute_force(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Site.test", "/a", "allow"),
        ("site.test", "/a", "block"),
        ("any.test", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/", None),
    ]
    urls = [
        (1, None),
        (2, "site.test/a"),
        (3, "HTTP://WWW.SITE.test/a\nB?x=/y#z"),
        (4, "http://site.test?/a"),
        (5, "x://ÉAny.test/?next=http://site.test/a"),
        (None, "http://any.test"),
        (None, "http://any.test"),
        (6, "http://site.test/" + "a" * 100_000),
    ]
    assert_close(
        run_url_filter(spark, urls, rules),
        [
            (1, "", "", None, "allow"),
            (2, "", "", None, "allow"),
            (3, "www.site.test", "/a\nB", "site.test/a", "block"),
            (4, "site.test", "", None, "allow"),
            (5, "Éany.test", "/", None, "allow"),
            *[(None, "any.test", "", "any.test", "block")] * 2,
            (6, "site.test", "/" + "a" * 100_000, "site.test/a", "block"),
        ],
    )


def test_uses_default_verdict_without_rules(spark):
    assert run_url_filter(spark, [(1, "http://a.test/")], [], default="block") == [
        (1, "a.test", "/", None, "block")
    ]
