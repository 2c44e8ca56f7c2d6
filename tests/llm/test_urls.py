"""Tests for URL filtering. All URLs are synthetic."""

import re
from itertools import product

import pytest

from doublebill.llm import jobs
from doublebill.llm.urls import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, data_folder


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


def make_site_rules(spark, rows):
    return build_site_rules(
        create_small_dataframe(spark, rows, "verdict string, host string, path string")
    )


def make_pattern_rules(spark, rows):
    return build_pattern_rules(
        create_small_dataframe(spark, rows, "verdict string, pattern string")
    )


def test_site_rules_match_brute_force(spark):
    sites = [
        *jobs.SITES,
        ("block", "a+b.net", ""),
        ("allow", "é", "/"),
        ("block", "example.org", "/Up/"),
    ]
    hosts = [
        "org",
        "example.org",
        "W.Example.ORG",
        "notexample.org",
        "example.org.com",
        "x.org:80",
    ]
    hosts += ["a+b.net", "É", "x.é", ""]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/17",
        "/fr/x?y",
        "/Up/",
        "?/de/",
        "#.org/",
        "/x.com/de/",
        "/de/\n",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)] + [
        "x.org/",
        "",
        "a?u=b://c.org/d://e",
    ]

    def reference_classify(url):
        host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        host = host.encode().lower().decode()
        matches = [
            (len(h + p), h + p, v)
            for v, h, p in sites
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matches, default=(0, None, "block"))[1:], None

    result_df = classify_urls(
        make_pages_df(spark, enumerate(urls)),
        make_site_rules(spark, sites),
        default="block",
    )
    assert_rows_equal(
        result_df,
        ((page_id, *reference_classify(url)) for page_id, url in enumerate(urls)),
    )


@pytest.mark.usefixtures("either_plan")
def test_falls_back_to_patterns_when_no_site_rule_matches(spark):
    blocked = ["||ads^", "^casino^", "track*.gif|", "|ftp:", "pill", None, ""]
    rules_df = make_pattern_rules(
        spark,
        [("allow", "||ads.good.net^"), ("allow", "pill"), *product(["block"], blocked)],
    )
    verdicts = {
        "http://x.ADS.net/": ("block", "||ads^"),
        "http://roads.net/.ads/": ("allow", None),
        "http://ads.good.net": ("allow", "||ads.good.net^"),
        "http://x.net/?q=casino": ("block", "^casino^"),
        "http://x.net/casinos": ("allow", None),
        "http://x.net/backtracking/1.gif": ("block", "track*.gif|"),
        "http://x.net/track.gifts": ("allow", None),
        "ftp://x.net/": ("block", "|ftp:"),
        "http://x.net/caterpillar": ("block", "pill"),
        "http://casino.org/": ("allow", "^casino^"),
    }
    result_df = classify_urls(
        make_pages_df(spark, enumerate(verdicts)),
        rules_df.union(make_site_rules(spark, [("allow", "org", None)])),
    )
    assert_rows_equal(
        result_df.select("page_id", "verdict", "pattern"),
        ((n, *row) for n, row in enumerate(verdicts.values())),
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    pages_df = make_pages_df(
        spark,
        enumerate(
            [
                "http://example.org/en/",
                "http://example.com/en/",
                "http://example.org/es/1",
            ]
        ),
    )
    sites_df = make_site_rules(
        spark, [("block", "example.org", "/es/"), ("block", "example.com", "/en/9")] * 2
    )
    index_df = index_rules(
        sites_df.union(make_pattern_rules(spark, [("block", "a*b")])), pages_df
    ).select("name", "token")
    assert_rows_equal(
        index_df, [("example.org/es/", "es"), ("example.com/en/9", "com"), ("a*b", "")]
    )


def test_handles_edge_case_rows(spark):
    rules_df = make_site_rules(spark, [*jobs.SITES, ("block", None, "/")])
    long_path = "/es/" + "a/" * 100_000
    pages_df = make_pages_df(
        spark,
        [
            (None, None),
            (1, "a://org/"),
            (1, "a://org/"),
            (1, f"a://example.org{long_path}"),
        ],
    )
    expected = [(None, "", None), (1, "/", "org/"), (1, long_path, "example.org/es/")]
    assert_rows_equal(
        classify_urls(pages_df, rules_df).select("page_id", "path", "rule"), expected
    )
    assert_rows_equal(
        classify_urls(pages_df, rules_df.limit(0)).select("verdict"), [("allow",)] * 3
    )
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
    with pytest.raises(Exception, match="allow or block"):
        classify_urls(pages_df, make_site_rules(spark, [("maybe", "org", "/")]))


def test_url_filters_match_sql_on_sample_pages(spark):
    data_dir = data_folder("sf0.1")
    assert_matches_sql(
        jobs.url_filters(spark, data_dir),
        jobs.URL_FILTERS_SQL,
        data_dir,
        may_be_empty=False,
    )
