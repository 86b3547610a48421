import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from halfstar.llm.bloom import BlockedBloomFilter
from halfstar.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, filter_urls

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "com", "/de/"),
]
# All URLs in this module are synthetic.
CASES = {
    "https://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", ALLOW),
    "http://example.org?/es/": ("example.org", "", None, ALLOW),
    "http://listed.example.org/a": ("listed.example.org", "/a", "org/", ALLOW),
    "https://WWW.listed.example.net:443/a/?utm_source=x#top": (
        "www.listed.example.net:443",
        "/a/",
        None,
        BLOCK,
    ),
    "http://listed.example.net/A": ("listed.example.net", "/A", None, ALLOW),
    "x://É.example.com/de/\nhttp://b/": (
        "É.example.com",
        "/de/\nhttp://b/",
        "com/de/",
        BLOCK,
    ),
    "example.com/de/1": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_rules_take_precedence_over_blocklist(spark):
    blocklist = [
        "http://listed.example.org/a",
        *["http://listed.example.net/a"] * 2,
        "example.com/de/1",
        "",
        None,
    ]
    rows = filter_urls(
        make_urls_df(spark, [*CASES] * 2), make_urls_df(spark, blocklist), RULES
    ).collect()
    assert len(rows) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES


def test_url_variants_normalise_to_canonical_url(spark):
    expected_by_url = {
        "HTTP://user@M.Example.com.:80/Page//?b=2&ref=x&a=1&#end": "example.com/Page?a=1&b=2",
        "https://example.com:8080/?referrer=x": "example.com:8080?referrer=x",
        "https://m.example/": "m.example",
        "https:///page": None,
    }
    assert (
        dict(
            make_urls_df(spark, expected_by_url)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected_by_url
    )


@pytest.mark.parametrize("bits_per_key", [16, 0.1])
def test_bloom_false_positives_are_not_blocked_with_skewed_urls(spark, bits_per_key):
    pages_df = spark.range(6000).selectExpr(
        "concat('http://example.net/', if(id < 2000, 0, id)) AS url", "id"
    )
    blocked_df = filter_urls(
        pages_df, pages_df.filter("id % 10 = 0"), bits_per_key=bits_per_key
    ).filter("verdict = 'block'")
    assert sorted(row.id for row in blocked_df.collect()) == [
        *range(2000),
        *range(2000, 6000, 10),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(60_000).select(xxhash64("id")).toArrow()[0].to_numpy()
    might_contain = BlockedBloomFilter.build(
        spark.range(10_000), xxhash64("id"), 10_000
    ).contains(hashes)
    assert might_contain[:10_000].all() and np.mean(might_contain[10_000:]) < 0.01
    capped_filter = BlockedBloomFilter.build(
        spark.range(10_000), xxhash64("id"), 10_000, max_bytes=800
    )
    assert (
        capped_filter.blocks.value.nbytes == 800
        and capped_filter.contains(hashes[:10_000]).all()
    )


def test_empty_blocklist_allows_all_urls(spark):
    assert (
        filter_urls(make_urls_df(spark, CASES), make_urls_df(spark, []))
        .filter("verdict != 'allow'")
        .isEmpty()
    )
