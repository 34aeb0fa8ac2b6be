"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from feedclean.llm.bloom import BlockedBloomFilter
from feedclean.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents


def _make_pages_df(spark, urls):
    column_mapping = {"doc_id": "page_id", "text": "url"}
    pages_df = documents(spark, enumerate(urls)).withColumnsRenamed(column_mapping)
    return pages_df.withColumns(
        dict.fromkeys(["host", "canonical", "is_listed"], F.lit("extra"))
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTPS://me@WWW.Shop.Test.:443//a//B/?z=1&utm_source=x&a=2#top": "shop.test/a/B?a=2&z=1",
        " shop.example/ ": "shop.example",
        "http://shop.example:8080?gclid=1&": "shop.example:8080",
        "shop.example/go?to=http://other.example/": "shop.example/go?to=http://other.example/",
        "http:///no-host": None,
        "": None,
        None: None,
    }
    result_df = _make_pages_df(spark, cases).select(canonical_url(F.col("url")))
    assert [row[0] for row in result_df.collect()] == list(cases.values())


def test_longest_matching_rule_overrides_other_rules_and_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "example"),
        UrlRule(BLOCK, "a.example", "/x"),
        UrlRule(BLOCK, "b.test"),
    ]
    rules.append(UrlRule(ALLOW, "test", "/yy"))
    long_path = "/" + "y" * 100_000
    cases = {
        "http://WWW.A.example/xy?q#f": ("www.a.example", "/xy", "a.example/x", BLOCK),
        "http://aa.example/x": ("aa.example", "/x", "example/", ALLOW),
        "http://a.example/X": ("a.example", "/X", "example/", ALLOW),
        "http://b.test?/": ("b.test", "", None, ALLOW),
        f"http://b.test{long_path}": ("b.test", long_path, "b.test/", BLOCK),
        "http://É.test/listed": ("É.test", "/listed", None, BLOCK),
        "b.test/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = _make_pages_df(
        spark, ["aa.example/x", "é.test/listed/", "é.test/listed", None, ""]
    )
    result_df = classify_urls(_make_pages_df(spark, cases), blocklist_df, rules).drop(
        "canonical", "is_listed"
    )
    assert_same_rows(
        collect_rows(result_df), [(n, *case) for n, case in enumerate(cases.values())]
    )


@pytest.mark.parametrize("size", [{}, {"max_bytes": 64}])
def test_blocklist_matching_is_exact_even_with_saturated_bloom_filter(
    spark, setting, size
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    urls = [f"https://h{i % 7}.test/{i}" for i in range(2000)]
    page_urls = urls + urls[:1] * 1000
    blocklist = set(urls[::3])
    result_df = classify_urls(
        _make_pages_df(spark, page_urls), _make_pages_df(spark, blocklist), **size
    )
    expected = [
        (n, BLOCK if url in blocklist else ALLOW) for n, url in enumerate(page_urls)
    ]
    assert_same_rows(collect_rows(result_df.select("page_id", "verdict")), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), "id")
    matched_df = bloom.probe(spark.range(120_000), "id", "passes").where("passes")
    true_positives, total_matches = matched_df.agg(
        F.count_if(F.col("id") < 20_000), F.count("*")
    ).first()
    assert true_positives == 20_000
    assert 0 < total_matches - true_positives < 200


def test_empty_tables(spark):
    non_empty_df = _make_pages_df(spark, ["http://a.test/"])
    empty_df = _make_pages_df(spark, [])
    assert [row.verdict for row in classify_urls(non_empty_df, empty_df).collect()] == [
        ALLOW
    ]
    assert classify_urls(empty_df, non_empty_df).isEmpty()
