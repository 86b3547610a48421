"""Filter pages by URL, using a few host and path-prefix rules and an arbitrarily large blocklist of individual pages.

A blocked Bloom filter of the blocklist's canonical URLs is available to every task. Pages that it rules out, which is
nearly all of them, need no shuffle. The remaining candidates go through an exact hash join with the blocklist to remove
false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from halfstar.llm.bloom import BlockedBloomFilter
from halfstar.llm.corpus import Corpus
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
# Captures a URL's host, path and query string.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Host parts that don't identify the site: user info, a "www." or "m." label, a trailing dot and a default port.
HOST_STRIP_PATTERN = r"^(.*@)?((www|m)\.(?=.+\.))?|\.?(:80|:443)?$"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lower-casing A to Z. Empty if absent."""
    return translate(_extract_url_part(url, 1), UPPER_CASE, LOWER_CASE)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, fragment, trailing slashes, :data:`HOST_STRIP_PATTERN` matches and tracking parameters, and sorts
    the remaining query parameters.
    """
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    base_url = concat(
        regexp_replace(url_host(url), HOST_STRIP_PATTERN, ""),
        rtrim(_extract_url_part(url, 2), lit("/")),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(url_host(url) != "", concat_ws("?", base_url, query))


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    listed_url: str = "url",
    bits_per_key: float = 16,
) -> DataFrame:
    """Label each page as allowed or blocked by the longest matching rule, falling back to the blocklist.

    Adds ``host``, ``path``, ``rule`` (its host and path, or null), ``verdict``, ``canonical_url`` and ``listed``. Among
    rules of equal length, the first takes precedence. A null URL, or one without ``://``, has an empty host and path
    and is allowed. Such blocklist entries are ignored, as are duplicates. ``bits_per_key`` doesn't affect the result.
    """
    entries = Corpus.of(blocklist)
    blocked = entries.rows.select(
        canonical_url(entries.column(listed_url)).alias("page")
    )
    blocked = materialise(blocked.dropna().distinct())
    bloom_filter = BlockedBloomFilter.build(
        blocked.frame, xxhash64("page"), blocked.metrics["rows"], bits_per_key
    )

    corpus = Corpus.of(pages)
    url_col = corpus.column(url)
    rows = corpus.rows.withColumn("page", canonical_url(url_col))
    is_candidate = isnotnull("page") & bloom_filter.may_contain(xxhash64("page"))
    hot_keys = HotKeys.find(rows.filter(is_candidate), "page")
    build_side = hot_keys.replicate(blocked.frame.withColumn("listed", lit(True))).hint(
        "shuffle_hash"
    )
    joined = hot_keys.salt(rows.filter(is_candidate)).join(
        build_side, ["page", *hot_keys.salt_columns], "left"
    )
    all_pages = joined.unionByName(rows.filter(~is_candidate), allowMissingColumns=True)

    is_listed = isnotnull("listed")
    matched_rule = lit(None).cast("struct<name: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.name))):
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(rule.fits(col("host"), col("path")), rule_struct).otherwise(
            matched_rule
        )
    return corpus.result(
        all_pages.withColumns(
            {"host": url_host(url_col), "path": _extract_url_part(url_col, 2)}
        ),
        host="host",
        path="path",
        rule=matched_rule["name"],
        verdict=coalesce(
            matched_rule["verdict"], when(is_listed, BLOCK).otherwise(ALLOW)
        ),
        canonical_url="page",
        listed=is_listed,
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), URL_PARTS_PATTERN, group_index
    )
