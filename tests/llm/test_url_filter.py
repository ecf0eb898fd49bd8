import itertools

import pytest
from pyspark.sql import functions as F

from spokelake.llm import jobs
from spokelake.llm.url_filter import BlockedBloomFilter, apply_url_rules
from tests.support import get_query_plan, to_sorted_tuples

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    rows = [(page_id, url, "extra", "extra") for page_id, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, host string, key string"
    )


def run_url_filter(spark, urls, rules=jobs.URL_RULES, **options):
    verdicts_df = apply_url_rules(
        pages(spark, urls), spark.createDataFrame(rules, RULE_SCHEMA), **options
    )
    return [tuple(row)[1:] for row in sorted(verdicts_df.collect())]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.Example.NET/en/?q=/#top": (
            "a.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://internet/": ("internet", "/", None, "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://Ä.org/fr/a\nb?u=http://x.net/": (
            "Ä.org",
            "/fr/a\nb",
            "org/fr/",
            "allow",
        ),
        "https://" + "a." * 5000 + "net/": ("a." * 5000 + "net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, [*cases, *cases]) == [*cases.values()] * 2


def test_saturated_bloom_filter_does_not_change_verdicts(spark, salted):
    hosts = [f"{a}.{b}.example" for a in "abcdefgh" for b in "abcdefgh"]
    paths = ["/", "/x", "/x/", "/xy/z"]
    rules = [
        (host[2 * (n % 5 == 0) :], path, "block" if n % 3 else "allow")
        for n, (host, path) in enumerate(itertools.product(hosts[::3], paths[1:]))
    ]
    rules += [(f"other{n}.example", "/", "block") for n in range(500)]
    host_path_pairs = list(itertools.product(hosts, paths))

    def get_expected_row(host, path):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        return host, path, rule, verdict

    edge_case_rules = [(None, "/", "block"), ("example", "/", None), rules[0]]
    urls = [f"http://{host}{path}" for host, path in host_path_pairs]
    actual = run_url_filter(spark, urls, rules + edge_case_rules, max_filter_bytes=64)
    assert actual == [get_expected_row(*pair) for pair in host_path_pairs]


def test_blocklist_matches_normalised_urls_unless_allowed_by_rule(spark):
    blocklist = ["http://www.bad.example/a?y=2&x=1", "http://example.org/fr/1", None]
    urls = [
        "https://BAD.example:443/a?x=1&utm_source=feed&y=2#top",
        "https://bad.example/a?x=1",
        "https://example.org/fr/1",
    ]
    actual = run_url_filter(spark, urls, blocked_urls=pages(spark, blocklist))
    assert [row[2:] for row in actual] == [
        (None, "block"),
        (None, "allow"),
        ("org/fr/", "allow"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.of(keys_df.filter("int(key) < 2000"), 2000, 16, 2**20)
    hits = {int(key) for (key,) in to_sorted_tuples(bloom.possible_hits(keys_df))}
    assert hits >= set(range(2000)) and len(hits) < 2000 + 0.005 * 18_000


def test_empty_tables(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, ["http://a.net/"], []) == [
        ("a.net", "/", None, "allow")
    ]


def test_rejects_rule_with_too_many_host_labels(spark):
    with pytest.raises(ValueError, match="labels"):
        run_url_filter(spark, [], [("a." * 127 + "net", "/", "block")])


def test_spam_list_blocks_unmatched_pages_without_python_udfs(spark, sample):
    verdicts_df = jobs.url_verdicts(spark, sample)
    assert "Python" not in get_query_plan(verdicts_df)
    counts = dict(
        verdicts_df.filter("rule IS NULL").groupBy("verdict").count().collect()
    )
    assert 0 < counts["block"] < 0.2 * counts["allow"]
