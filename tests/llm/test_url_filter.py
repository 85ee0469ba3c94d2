"""Tests for URL filtering, checked against a brute-force match of every rule on every URL."""

import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.url_filter import apply_url_rules
from tallyhouse.runtime import create_small_df
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal

# All URLs in these tests are synthetic.


def judged(spark, pages, rules, **options):
    rules = create_small_df(spark, rules, "host string, path string, verdict string")
    pages = make_documents_df(spark, pages).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )
    return apply_url_rules(pages, rules.withColumn("rule", lit(0)), **options)


@pytest.mark.parametrize(
    ("prefix_bytes", "is_large"), [(4, False), (0, False), (1, True)]
)
def test_longest_matching_rule_wins_despite_prefix_collisions(
    spark, request, prefix_bytes, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(2)

    def make_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return (
            host,
            ("/" + "".join(rng.choices("x/é", k=max_length)))[
                : rng.randint(0, max_length)
            ],
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    url_parts = [make_host_and_path(5) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matches, default=("allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = enumerate(
        f"https://{host.upper()}{path}?q=/x#y" for host, path in url_parts
    )
    assert_rows_equal(judged(spark, pages, rules, prefix_bytes=prefix_bytes), expected)


def test_handles_edge_case_urls_and_rules(spark):
    deep_host = "a." * 5_000 + "net"
    deep_path = "/x" * 20_000
    pages = [
        (1, None),
        (2, "a.net/"),
        (3, "http://net"),
        (4, f"x://{deep_host}{deep_path}"),
    ]
    pages += [(None, "http://a.NET/?u=http://b.org/")] * 2
    rules = [("NET", "/", "allow"), ("net", "/", "block"), ("net", "/", "block")]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/x", None),
        ("ne", "t", "block"),
    ]
    expected = [(1, "", "", None, "allow"), (2, "", "", None, "allow")]
    expected += [
        (3, "net", "", None, "allow"),
        (4, deep_host, deep_path, "net/", "block"),
    ]
    expected += [(None, "a.net", "/", "net/", "block")] * 2
    assert_rows_equal(judged(spark, pages, rules), expected)


def test_handles_empty_tables(spark):
    assert judged(spark, [], [("net", None, "block")]).collect() == []
    no_rules_df = judged(spark, [(1, "http://a.net/")], [], default="block")
    assert_rows_equal(no_rules_df, [(1, "a.net", "/", None, "block")])
