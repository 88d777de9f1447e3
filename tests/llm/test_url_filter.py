"""Test sort-based URL filtering against brute-force matching of every rule to every URL."""

import re
from collections import Counter
from random import Random

from reportflow.cli import main
from reportflow.llm.__main__ import REPORTS
from reportflow.llm.queries import url_verdicts
from reportflow.llm.queries_sql import URL_VERDICTS
from reportflow.llm.url_filter import classify_urls, create_rule_table
from reportflow.sources.stored import SnapshotTable
from tests.llm.support import (
    assert_matches_pages_sql,
    lower_ascii,
    pages,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a?b=/c#d",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://example.com?/en/",
    "http://x.net/fr",
    "http://É.net/fr/\nx",
    "a://b://c.com/",
    "http://example-x.com/en/",
    "http://" + "a." * 20_000 + "net/es/" + "p" * 100_000,
]


def judge(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{lower_ascii(host)}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return lower_ascii(host), path, rule, verdict


def test_nested_and_tied_rules_across_all_ranges(spark):
    rng = Random(0)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "a b", "é"], k=rng.randint(1, max_labels)
            )
        )

    def generate_path(max_length):
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(3))
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_host(4).replace('b', rng.choice('bB'))}{generate_path(4)}"
        for _ in range(3000)
    ]
    pages_df = pages(spark, [(n, url, None) for n, url in enumerate(urls)])
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, rules), default="block"
    )
    assert_rows(classified_df, [(n, *judge(url, rules)) for n, url in enumerate(urls)])


def test_skewed_host_is_distributed_across_partitions(spark):
    pages_df = spark.range(8000).selectExpr(
        "id AS page_id", "'http://big.example/a' AS url"
    )
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, [("block", "example", "/")])
    )
    partition_sizes = Counter(
        classified_df.selectExpr("spark_partition_id()", "verdict").collect()
    )
    assert max(partition_sizes.values()) < 2000 and {
        verdict for _, verdict in partition_sizes
    } == {"block"}


def test_edge_case_rules_and_rows(spark):
    rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "x", "/a"),
        ("maybe", "x", "/a"),
        ("block", "X", None),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [(None, "http://x/a", None), (1, None, None), (1, None, None)])
    )
    expected = [(None, "x", "/a", "x", "block"), *[(1, "", "", None, "allow")] * 2]
    assert_rows(classify_urls(pages_df, create_rule_table(spark, rules)), expected)
    assert_rows(
        classify_urls(pages_df, create_rule_table(spark, [])).select("verdict"),
        [("allow",)] * 3,
    )
    assert classify_urls(pages(spark, []), create_rule_table(spark, rules)).isEmpty()


def test_report_on_edge_case_urls(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=[(n, url, None) for n, url in enumerate(EDGE_CASE_URLS)]
    )
    assert_matches_pages_sql(url_verdicts(spark, corpus_dir), corpus_dir, URL_VERDICTS)


def test_report_on_sample_data_via_cli(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--input", sample_dir, "--output", str(tmp_path)], REPORTS)
    assert_matches_pages_sql(
        SnapshotTable(spark, tmp_path / "url_verdicts").read(), sample_dir, URL_VERDICTS
    )


def test_url_canonicalization_prevents_rule_bypass(spark):
    cases = [
        ("http://guest@Example.COM.:8080/en/a", "example.com", "/en/a", "block"),
        ("http://example.com//%65%6E/./b/", "example.com", "/en/b/", "block"),
        ("http://example.com/../de/%2e%2E/en/x/..", "example.com", "/en/", "block"),
        (
            "http://example.com/en/../é+a%2Fb%zz%",
            "example.com",
            "/é+a%2Fb%zz%",
            "allow",
        ),
        ("http://example.com@other.org/en/", "other.org", "/en/", "allow"),
        ("http://spam.net?page=1", "spam.net", "/", "block"),
        ("http://[::1]:80", "[::1]", "/", "allow"),
        (None, "", "", "allow"),
    ]
    pages_df = pages(spark, [(n, case[0], None) for n, case in enumerate(cases)])
    rules_df = create_rule_table(
        spark, [("block", "example.com", "/en/"), ("block", "spam.net", "/")]
    )
    classified_df = classify_urls(pages_df, rules_df, canonical=True)
    assert_rows(
        classified_df.drop("rule"), [(n, *case[1:]) for n, case in enumerate(cases)]
    )
