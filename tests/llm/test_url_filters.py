"""Tests for URL filtering against a reference that checks every rule for every URL."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import url_filters
from cohortflow.llm.queries import URL_RULES
from tests.llm.support import make_df_from_tuples
from tests.support import assert_rows_equal

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://a.net",
    "http://a.net?x=/",
    "http://notexample.net/en/",
    "HTTP://M.EXAMPLE.NET/en/1#/de/",
    "http://example.net/EN/",
    "http://É.org/fr/\nx?u=http://a.net/",
    "http://example.com:80/de/",
    "http://" + "a." * 5000 + "net/" + "p/" * 5000,
]


def reference_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_handles_edge_case_urls_and_preserves_duplicates_and_extra_columns(spark):
    pages_df = make_df_from_tuples(
        spark, "url string", [(url,) for url in EDGE_CASE_URLS * 2]
    )
    pages_df = pages_df.select(
        "url", *(F.lit(1).alias(name) for name in ("digest", "row", "host"))
    )
    result_df = url_filters.apply_url_rules(
        pages_df, url_filters.create_rules_df(spark, URL_RULES)
    )
    assert_rows_equal(
        result_df,
        [
            (url, 1, 1, *reference_url_verdict(url, URL_RULES))
            for url in EDGE_CASE_URLS * 2
        ],
    )


@pytest.mark.parametrize(
    "prefix_bytes", [1, 4], ids=["colliding prefixes", "usual prefixes"]
)
def test_many_overlapping_rules(spark, prefix_bytes):
    rng = random.Random(0)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xé/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = ["https://" + "".join(generate_host_and_path(5, 7)) for _ in range(800)]
    pages_df = make_df_from_tuples(spark, "url string", [(url,) for url in urls])
    result_df = url_filters.apply_url_rules(
        pages_df,
        make_df_from_tuples(spark, RULES_SCHEMA, rules),
        prefix_bytes=prefix_bytes,
    )
    assert_rows_equal(
        result_df, [(url, *reference_url_verdict(url, rules)) for url in urls]
    )


def test_empty_inputs_and_incomplete_or_invalid_rules(spark):
    pages_df = make_df_from_tuples(spark, "url string", [("http://a.org",), (None,)])

    def get_verdicts(df, rules):
        return url_filters.apply_url_rules(
            df, make_df_from_tuples(spark, RULES_SCHEMA, rules), "block"
        ).select("verdict")

    assert_rows_equal(get_verdicts(pages_df, []), [("block",)] * 2)
    assert_rows_equal(get_verdicts(pages_df.limit(0), URL_RULES), [])
    incomplete_rules = [(None, "", "allow"), ("", "", "allow"), ("ORG", None, "allow")]
    assert_rows_equal(
        get_verdicts(pages_df, incomplete_rules), [("allow",), ("block",)]
    )
    with pytest.raises(Exception, match="is no verdict"):
        get_verdicts(pages_df, [("org", "/", "maybe")])
