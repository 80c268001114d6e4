"""Test URL filtering. All hosts and rules are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from holdfast.errors import InvalidDataError
from holdfast.llm.queries import URL_RULES, url_verdicts
from holdfast.llm.urls import apply_url_rules
from holdfast.operators.frames import constant_frame
from tests.llm.corpus import (
    assert_matches_statement,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_by_key

RULE_SCHEMA = "host string, path string, verdict string"

EXPECTED = {
    "https://WWW.Example.ORG/es/1?q=/de/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://example.org./es/": ("example.org.", "/es/", None, "allow"),
    "a://É.com/de/b://c.org/\n": ("É.com", "/de/b://c.org/\n", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "http://"
    + "a." * 5000
    + "com/de/"
    + "b" * 10**5: ("a." * 5000 + "com", "/de/" + "b" * 10**5, "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id bigint, url string"
    )


def test_sample_pages_match_sql_without_python_udfs(spark, corpus_dir):
    verdicts = url_verdicts(spark, corpus_dir)
    assert not any(
        operator in physical_plan(verdicts)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    assert_matches_statement(verdicts, "url_verdicts", corpus_dir)


def test_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_pages(spark, [*EXPECTED] * 2),
        "host",
        "verdict",
        "prefix",
        "_lane",
        "lanes",
    )
    rows = apply_url_rules(pages, constant_frame(spark, URL_RULES)).collect()
    assert len(rows) == 2 * len(EXPECTED)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == EXPECTED[row.url]
        assert (row.prefix, row._lane, row.lanes) == ("prefix", "_lane", "lanes")


def test_hash_prefix_collisions_and_rule_length_ties(spark):
    rng = Random(1)

    def random_host_and_path(max_size: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(2, max_size)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_size)))

    rules = [
        (*random_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["http://" + "".join(random_host_and_path(6)) for _ in range(500)]
    verdicts = apply_url_rules(
        make_pages(spark, urls),
        spark.createDataFrame(rules, RULE_SCHEMA),
        "block",
        prefix_bytes=1,
    )
    for row in verdicts.collect():
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(matching_rules, default=("block", None))[
            -2:
        ]


def test_empty_tables_and_incomplete_rules(spark):
    pages = make_pages(spark, ["http://a.test", None])
    rules = spark.createDataFrame(
        [(None, "", "block"), ("", "", "block"), ("A.test", None, "block")], RULE_SCHEMA
    )
    assert collect_by_key(apply_url_rules(pages, rules), "url", "verdict") == {
        "http://a.test": "block",
        None: "allow",
    }
    assert [row.rule for row in apply_url_rules(pages, rules.limit(0)).collect()] == [
        None,
        None,
    ]
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    with pytest.raises(InvalidDataError, match="1 URL rules"):
        apply_url_rules(
            pages, spark.createDataFrame([("a.test", "/", None)], RULE_SCHEMA)
        )
