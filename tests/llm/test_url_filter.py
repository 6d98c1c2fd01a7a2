"""Tests for URL classification and the rule index. All hosts are fictitious."""

import pytest

from holdfast import execution
from holdfast.llm import jobs, sql, url_filter
from holdfast.llm.url_filter import ALLOW, BLOCK, Rule
from holdfast.operators.reshape import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import load_sample_rows, with_conflicting_columns
from tests.samples import write_tables

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://net/",
    "http://a.net?next=/",
    "HTTP://WWW.Example.NET/en/X#/de/",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:8080/en/",
    "http://example.com/de",
    "http://example.com/x/a.example.com/de/",
    "http://É.org/fr/\nx",
    "x?to=ftp://a.org/fr/://b.net/",
    "http://m.casino-royal.example.com/",
    "http://casino-royal.example.org/fr/",
    "http://roads.example.com/.ads/",
    "http://spam.adserver",
    "http://" + "a." * 20_000 + "net/" + "b/" * 20_000,
]


def make_urls_df(spark, urls):
    return with_conflicting_columns(
        create_local_dataframe(spark, [(url,) for url in urls], "url string")
    )


def test_job_matches_reference_sql_without_python_udfs(spark, tmp_path, capsys):
    rows = load_sample_rows("pages") + [
        {"page_id": None, "url": url} for url in EDGE_CASE_URLS * 2
    ]
    data_dir = write_tables(tmp_path, pages=rows)
    verdicts_df = jobs.filter_urls(spark, data_dir)
    assert_matches_sql(verdicts_df, sql.URL_VERDICTS, data_dir)
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_wildcards_separators_and_ties_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    rules = [
        Rule("part of a word", "track", BLOCK),
        Rule("wildcard", "/banner*/img^", BLOCK),
        Rule("literal", "/a+b(c).[d]\\E", BLOCK),
        Rule("tie allows", "/tie/", ALLOW),
        Rule("tie blocks", "/tie/", BLOCK),
        Rule("exception", "?ok", ALLOW, priority=5),
        Rule("unusable", None, BLOCK),
    ]
    expected = {
        "http://a.test/sidetracked": ("part of a word", BLOCK),
        "http://a.test/banners/2/img": ("wildcard", BLOCK),
        "http://a.test/banners/2/imgs": (None, "review"),
        "http://a.test/a+b(c).[d]\\E": ("literal", BLOCK),
        "http://a.test/aab(c).[d]\\E": (None, "review"),
        "http://a.test/tie/": ("tie blocks", BLOCK),
        "http://a.test/track?ok": ("exception", ALLOW),
    }
    rules_df = url_filter.rule_table(spark, rules * 2)
    verdicts_df = url_filter.classify_urls(
        make_urls_df(spark, expected), rules_df, default="review"
    )
    assert_rows_equal(
        verdicts_df.select("url", "rule", "verdict"),
        [(url, *result) for url, result in expected.items()],
    )


def test_rule_is_indexed_only_by_its_rarest_token(spark):
    rows = [(f"www.example.com/page/{i}",) for i in range(50)] + [
        ("www.example.com/x/page/",)
    ]
    rules_df = url_filter.rule_table(
        spark, [url_filter.site_rule(BLOCK, "example.com", "/x/page/")]
    )
    candidates_df = url_filter.candidate_rules(
        create_local_dataframe(spark, rows, "address string"), rules_df
    )
    assert_rows_equal(
        candidates_df.select("address", "token"), [("www.example.com/x/page/", "x")]
    )


@pytest.mark.parametrize("rows", [[], ["http://a.test/"]])
def test_empty_rule_table_allows_all_urls(spark, rows):
    verdicts_df = url_filter.classify_urls(
        make_urls_df(spark, rows), url_filter.rule_table(spark, [])
    )
    assert_rows_equal(
        verdicts_df.select("rule", "verdict"), [(None, ALLOW)] * len(rows)
    )
