from __future__ import annotations

import pytest

from formbook.llm import jobs, url_filter
from formbook.llm.url_filter import filter_urls
from formbook.sources import small
from formbook.sources.small import create_small_table
from tests.llm.corpus import (
    to_sorted_tuples,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return create_small_table(spark, list(enumerate(urls)), "page_id long, url string")


@pytest.fixture(params=["few rules", "many shapes", "many rules"])
def every_plan(request, monkeypatch):
    if request.param == "many shapes":
        monkeypatch.setattr(url_filter, "_MOST_JOINS_IN_PLACE", 0)
    elif request.param == "many rules":
        monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", 0)


def test_parses_urls_and_matches_expected_rules(spark, every_plan):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://x.www.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://É.net/fr/x://b.com/": ("É.net", "/fr/x://b.com/", "net/fr/", "block"),
        "x://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = sorted(jobs.url_verdicts(spark, {"pages": pages(spark, cases)}).collect())
    assert [tuple(row[1:]) for row in rows] == list(cases.values())


def test_full_digests_resolve_hash_prefix_collisions(spark, every_plan):
    rules_df = create_small_table(
        spark, [(f"h{i}.org", "/", "block") for i in range(0, 2_000, 2)], RULES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages(spark, [f"http://h{i}.org/x" for i in range(400)]),
        rules_df,
        prefix_bytes=1,
    )
    assert {
        row.page_id for row in verdicts_df.where("verdict = 'block'").collect()
    } == set(range(0, 400, 2))


def test_rule_precedence_and_null_rule_fields(spark, every_plan):
    rules = [
        ("a.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("c", "/", "allow"),
        ("C", "/", "block"),
        ("c", "/", "block"),
        ("d", None, "allow"),
        (None, "/", "allow"),
        ("e", "/", None),
    ]
    urls = ["s://a.b/xyz", "s://z.b/xyz", "s://c/", "s://d", "s://e/"]
    verdicts_df = filter_urls(
        pages(spark, urls),
        create_small_table(spark, rules, RULES_SCHEMA),
        default="review",
    )
    assert [(row.rule, row.verdict) for row in sorted(verdicts_df.collect())] == [
        ("a.b/", "allow"),
        ("b/xy", "block"),
        ("c/", "block"),
        ("d", "allow"),
        (None, "review"),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, every_plan):
    rows = [
        (1, "s://a.net/es/"),
        (1, "s://a.net/es/"),
        (1, "s://a.com/"),
        (None, "s://b.net/fr/"),
    ]
    pages_df = with_conflicting_columns(
        create_small_table(spark, rows, "page_id long, url string").selectExpr(
            "*", "0 AS host"
        )
    )
    verdicts_df = filter_urls(
        pages_df, create_small_table(spark, jobs.URL_RULES, RULES_SCHEMA)
    )
    assert_conflicting_columns_preserved(verdicts_df)
    assert to_sorted_tuples(
        verdicts_df.select("page_id", "host", "verdict").collect()
    ) == to_sorted_tuples(
        [
            (1, "a.net", "block"),
            (1, "a.net", "block"),
            (1, "a.com", "allow"),
            (None, "b.net", "block"),
        ]
    )


@pytest.mark.parametrize(
    ("urls", "rules"), [([], jobs.URL_RULES), (["s://a.net/es/"], [])]
)
def test_empty_tables(spark, every_plan, urls, rules):
    verdicts_df = filter_urls(
        pages(spark, urls), create_small_table(spark, rules, RULES_SCHEMA)
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["allow"] * len(urls)


def test_small_rule_set_uses_broadcast_join_without_shuffle(spark, small_data):
    plan = (
        jobs.url_verdicts(spark, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_handles_large_blocklist_with_skewed_hosts(spark):
    rules_df = spark.range(0, 50_000, 2).selectExpr(
        "CONCAT('h', id, '.org') AS host", "'/' AS path", "'block' AS verdict"
    )
    pages_df = spark.range(30_000).selectExpr(
        "id AS page_id", "CONCAT('s://a.h', IF(id % 3 = 0, 0, id), '.org/') AS url"
    )
    verdicts_df = filter_urls(pages_df, rules_df).selectExpr(
        "page_id % 2 = 0 OR page_id % 3 = 0 AS listed", "verdict"
    )
    counts = verdicts_df.groupBy("listed", "verdict").count().collect()
    assert to_sorted_tuples(counts) == [
        (False, "allow", 10_000),
        (True, "block", 20_000),
    ]
