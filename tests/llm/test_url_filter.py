import pytest
from pyspark.errors import PySparkException

from kerbside.llm import url_filter
from kerbside.llm.queries import URL_RULES
from tests.llm.corpus import to_multiset, get_final_plan, table, add_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"
LONG_PATH = "/de/" + "x" * 200_000

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://Example.ORG/es/x?a=/b#c",
        "example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://a.b.example.org/en/17",
        "a.b.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://ÄB.com/de/?u=http://org/", "Äb.com", "/de/", "com/de/", "block"),
    ("://com/fr/\nnext", "com", "/fr/\nnext", "com/fr/", "allow"),
    ("http://a.com" + LONG_PATH, "a.com", LONG_PATH, "com/de/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("broadcast_bytes", [url_filter.MAX_BROADCAST_BYTES, 0])
def test_classifies_edge_case_urls(spark, set_conf, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    cases_with_ids = [
        *enumerate(CASES),
        (0, CASES[0]),
        (0, CASES[2]),
        (None, CASES[1]),
        (None, CASES[2]),
    ]
    pages_df = add_conflicting_columns(
        table(spark, [(n, case[0]) for n, case in cases_with_ids], "page_id url")
    )
    rules_df = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    classified_df = url_filter.classify_urls(pages_df, rules_df)
    assert to_multiset(classified_df) == to_multiset(
        (n, *case[1:]) for n, case in cases_with_ids
    )
    assert ("BroadcastHashJoin [prefix" in get_final_plan(classified_df)) == bool(
        broadcast_bytes
    )
    allowed_df = url_filter.filter_allowed_pages(pages_df, rules_df)
    blocked_urls = [url for url, *_, verdict in CASES if verdict == "block"]
    assert allowed_df.columns == pages_df.columns
    assert to_multiset(allowed_df) == to_multiset(
        row for row in pages_df.collect() if row.url not in blocked_urls
    )
    assert url_filter.classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_hash_prefix_collision_is_not_a_match(spark):
    rules_df = spark.createDataFrame(
        [("block", f"h{n}.net", "/") for n in range(0, 900, 2)], RULES_SCHEMA
    )
    pages_df = table(
        spark, [(n, f"http://www.h{n}.net/x") for n in range(900)], "page_id url"
    )
    classified_df = url_filter.classify_urls(pages_df, rules_df, prefix_bytes=1)
    assert {row.page_id for row in classified_df.collect() if row.rule} == set(
        range(0, 900, 2)
    )


def test_handles_ties_and_incomplete_rules(spark):
    rules = [
        ("allow", "a.net", "/"),
        ("block", "net", "/ab"),
        ("allow", "B.NET", None),
        ("block", "b.net", ""),
        ("allow", None, "/"),
        (None, "c.net", "/"),
    ]
    pages_df = table(
        spark, enumerate(["s://a.net/abc", "s://b.net", "s://c.net/"]), "page_id url"
    )
    classified_df = url_filter.classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA)
    )
    expected = [(0, "net/ab", "block"), (1, "b.net", "block"), (2, None, "allow")]
    assert to_multiset(
        classified_df.select("page_id", "rule", "verdict")
    ) == to_multiset(expected)
    single_rule_df = spark.createDataFrame(rules[:1], RULES_SCHEMA)
    assert url_filter.filter_allowed_pages(
        pages_df, single_rule_df, default="block"
    ).collect() == pages_df.take(1)
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert (
        url_filter.filter_allowed_pages(
            pages_df, empty_rules_df, default="block"
        ).collect()
        == []
    )
    with pytest.raises(PySparkException, match="not maybe"):
        url_filter.classify_urls(
            pages_df, spark.createDataFrame([("maybe", "net", "/")], RULES_SCHEMA)
        )
