import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, create_map, lit

from starlot.llm.jobs import URL_RULES
from starlot.llm.urls.bloom_cascade import MAX_BYTES, build_cascade
from starlot.llm.urls.rules import apply_url_rules
from tests.llm.corpus import (
    preserves_conflicting_columns,
    get_physical_plan,
    table,
    collect_row_counts,
    add_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, configured

RULES_SCHEMA = "verdict string, host string, path string"
LONG_PATH = "/de/" + "x" * 100_000

# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/1", "example.org", "/en/1", "example.org/en/1", "block"),
    ("http://example.org/en/", "example.org", "/en/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
    ("://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
    (f"http://a.com{LONG_PATH}", "a.com", LONG_PATH, "com/de/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_without_join(spark):
    pages = add_conflicting_columns(
        table(spark, [case[:1] for case in CASES * 2], "url string")
    )
    result_df = apply_url_rules(
        pages.withColumn("host", lit(1)), table(spark, URL_RULES, RULES_SCHEMA)
    )
    assert collect_row_counts(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter(CASES * 2)
    assert preserves_conflicting_columns(result_df)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result_df))


def test_falls_back_to_joins_when_cascade_exceeds_size_limit(spark):
    pages = add_conflicting_columns(
        table(spark, [case[:1] for case in CASES * 2], "url string")
    )
    pages = pages.withColumns({"rule": lit(1), "headers": create_map(lit("a"), "url")})
    with configured(spark, LARGE_DATA_CONF):
        result_df = apply_url_rules(
            pages, table(spark, URL_RULES, RULES_SCHEMA), max_cascade_bytes=0
        )
        assert collect_row_counts(
            result_df.select("url", "host", "path", "rule", "verdict")
        ) == Counter(CASES * 2)
        assert preserves_conflicting_columns(result_df)
        assert not re.search("Broadcast|Python|Arrow", get_physical_plan(result_df))


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 0], ids=["cascade", "joins"])
def test_handles_tied_conflicting_and_invalid_rules(spark, max_bytes):
    rules = [
        *[("allow", "a.net", "/"), ("block", "net", "/xy")],
        *[("allow", "B.net", None), ("block", "b.net", ""), ("allow", "b.net", "")],
        *[
            ("allow", None, "/"),
            ("maybe", "c.net", "/"),
            (None, "c.net", ""),
            ("allow", "n", "et"),
        ],
    ]
    pages = table(spark, zip(["x://a.net/xy", "x://b.net", "x://c.net/"]), "url string")
    result_df = apply_url_rules(
        pages, table(spark, rules, RULES_SCHEMA), "block", max_bytes
    )
    expected = [("a.net/", "allow"), ("b.net", "block"), (None, "block")]
    assert [row[-2:] for row in sorted(result_df.collect())] == expected


def test_handles_empty_rules_and_empty_pages(spark):
    pages = table(spark, [("x://a.org/",)], "url string")
    rules = table(spark, URL_RULES, RULES_SCHEMA)
    assert apply_url_rules(pages, rules.limit(0)).first()[-2:] == (None, "allow")
    assert apply_url_rules(pages.limit(0), rules).isEmpty()


def test_bloom_cascade_is_exact_over_universe_and_smaller_than_key_set(spark):
    universe = spark.range(200_000).withColumn("key", concat(lit("host"), "id"))
    is_listed = col("id") % 50 == 0
    cascade = build_cascade(universe.filter(is_listed), universe)
    assert universe.filter(cascade.holds(col("key")) != is_listed).isEmpty()
    assert (
        len(cascade.levels) > 2
        and sum(level.bits for level in cascade.levels) < 16 * 4000
    )
    with pytest.raises(ValueError):
        build_cascade(universe.filter(is_listed), universe, max_bytes=100)
