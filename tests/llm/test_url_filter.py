"""Tests for URL rules, the URL blocklist and the Bloom filter. All URLs are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.url_filter import BlockedBloomFilter, apply_url_rules
from tests.llm.support import run_sql, create_df
from tests.support import assert_same_rows, limits

RULE_SCHEMA = "host string, path string, verdict string"
CASES = [
    (
        "http://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/10", "example.org", "/en/10", "example.org/en/1", "block"),
    ("https://example.org/EN/10", "example.org", "/EN/10", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("://com/de/a\nb", "com", "/de/a\nb", "com/de/", "block"),
    ("x://É.com/fr/?to=http://b.com/de/", "É.com", "/fr/", "com/fr/", "allow"),
    ("http://example.net/de/", "example.net", "/de/", None, "allow"),
    (f"http://{'a.' * 9000}com/de/", f"{'a.' * 9000}com", "/de/", "com/de/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_url_verdicts_are_correct_even_with_saturated_bloom_filter(
    spark, broadcast_bytes
):
    cases = CASES + CASES[:1] * 30
    unrelated_rules = [(f"site{n}.test", "/", "block") for n in range(2000)]
    pages = create_df(
        spark, [(case[0], 1, 2) for case in cases], "url string, hits int, verdict int"
    )
    with limits(spark, group_rows=10, broadcast_bytes=broadcast_bytes):
        result = apply_url_rules(
            pages, create_df(spark, [*jobs.URL_RULES, *unrelated_rules], RULE_SCHEMA)
        )
        assert result.columns == ["url", "hits", "host", "path", "rule", "verdict"]
        rows = [tuple(row) for row in result.drop("hits").collect()]
    assert sorted(rows, key=str) == sorted(cases, key=str)


def test_handles_blocklisted_urls_ties_and_invalid_rules(spark):
    rules = [
        ("a.test", "/long/path/", "allow"),
        ("B.test", None, "allow"),
        ("b.test", "", "block"),
    ]
    rules += [(None, "/", "block"), ("c.test", "/", None), ("", "", "block")]
    blocklist_df = create_df(
        spark, [("http://a.test/long/path/?y=2&x=1",), (None,)], "url string"
    )
    expected = {
        "https://A.test:443/long/path/?x=1&utm_source=f&y=2#top": (
            "a.test/long/path/?x=1&y=2",
            "block",
        ),
        "https://a.test/long/path/?x=1": ("a.test/long/path/", "allow"),
        "https://b.test": ("b.test", "block"),
        "https://c.test/": (None, "allow"),
        None: (None, "allow"),
    }
    pages = create_df(spark, zip(expected), "url string")
    result = apply_url_rules(
        pages, create_df(spark, rules, RULE_SCHEMA), blocklist_df
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in result} == expected
    result_without_rules = apply_url_rules(
        pages, create_df(spark, [], RULE_SCHEMA), default="block"
    ).collect()
    assert {(row.rule, row.verdict) for row in result_without_rules} == {
        (None, "block")
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).select("id", F.concat(F.lit("key"), "id").alias("key"))
    bloom = BlockedBloomFilter.build(keys.filter("id < 20000"), bits_per_key=12)
    positives_df = keys.filter(bloom.might_contain(F.array("key"))[0])
    counts = dict(positives_df.groupBy(F.col("id") < 20_000).count().collect())
    assert counts[True] == 20_000 and counts.get(False, 0) < 200


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(
        jobs.URL_VERDICTS_SQL, pages=pq.read_table(f"{small_dir}/pages.parquet")
    )
    assert_same_rows(jobs.judge_page_urls(spark, small_dir), expected)
