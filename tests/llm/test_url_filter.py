"""Tests for classifying captures against the blocklist as of fetch time. All hosts and lists are synthetic."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import struct

from casemill.llm.url_filter import ACTIONS, classify_captures, build_validity_intervals
from casemill.llm.urls import extract_host, extract_path_segments
from casemill.session import session_settings
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    evaluate,
    create_df,
    physical_plan,
    tuples,
)


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 3, 1) + timedelta(days=offset)


def create_entries_df(spark, entries):
    ddl = "rule string, effective_at timestamp_ntz, action string, expires_at timestamp_ntz, category string"
    rows = [
        (rule, day(start), action, day(end), "spam")
        for rule, start, action, end in entries
    ]
    return with_clashing_columns(create_df(spark, ddl, rows))


def run_url_filter(spark, captures, entries):
    rows = [
        (page_id, url, day(fetch_day))
        for page_id, (url, fetch_day) in enumerate(captures)
    ]
    captures_df = create_df(
        spark, "page_id long, url string, fetched_at timestamp_ntz", rows + rows[:1]
    )
    return classify_captures(
        with_clashing_columns(captures_df), create_entries_df(spark, entries)
    )


def reference_filter_result(host: str, path: str, fetch_day: int, entries) -> tuple:
    sorted_entries = sorted(entries, key=lambda entry: entry[1])
    latest_by_rule = {
        rule: (action, end)
        for rule, start, action, end in sorted_entries
        if start <= fetch_day
    }
    matching_rules = []
    for rule, (action, end) in latest_by_rule.items():
        domain, slash, prefix = rule.partition("/")
        matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if matches_url and action != "remove" and (end is None or fetch_day < end):
            matching_rules.append((len(domain), len(prefix), action == "block", rule))
    return *max(matching_rules, default=(0, 0, False, None))[2:], len(matching_rules)


def test_extracts_host_and_path_segments(spark):
    cases = {
        " HTTPS://user:x@y@WWW.A.Example.:8080//En/b/?q=/c#d": (
            "www.a.example",
            ["En", "b"],
        ),
        "a.example:80/x": ("a.example", ["x"]),
        "//[::1]:5/x": ("[::1]", ["x"]),
        "http://bad.example\\@good.example": ("bad.example", ["@good.example"]),
        "http://a.example?to=b@c.example/x": ("a.example", []),
        "file:///x": (None, ["x"]),
        "": (None, []),
        None: (None, None),
    }
    actual = evaluate(
        spark, struct(extract_host("v"), extract_path_segments("v")), cases
    )
    assert [tuple(parts.values()) for parts in actual] == list(cases.values())


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a.example", 1, "block", None),
        ("http://A.example/", 2, "block", None),
        ("a.example", 4, "remove", None),
        ("a.example", 6, "allow", 20),
        ("a.example", 8, "remove", None),
        ("a.example", 8, "block", 9),
        ("b.example/x/", 3, "block", None),
        ("b.example/x", 3, "block", 5),
        ("c.example", 5, "block", 5),
        ("d.example", None, "block", None),
        ("d.example", 1, None, None),
        ("d.example", 1, "watch", None),
        (None, 1, "block", None),
    ]
    assert tuples(
        build_validity_intervals(create_entries_df(spark, entries)),
        "rule",
        "valid_from",
        "valid_to",
        "action",
    ) == [
        ("a.example", day(1), day(4), "block"),
        ("a.example", day(6), day(8), "allow"),
        ("a.example", day(8), day(9), "block"),
        ("b.example/x", day(3), None, "block"),
    ]


def test_rule_matching_at_time_and_url_boundaries(spark):
    entries = [
        ("a.example", 2, "block", 6),
        ("a.example/docs", 3, "allow", None),
        ("ads.a.example", 3, "block", None),
    ]
    cases = {
        ("http://a.example/", 1): (False, None, 0),
        ("http://a.example/", 2): (True, "a.example", 1),
        ("http://a.example/", 6): (False, None, 0),
        ("http://nota.example/", 4): (False, None, 0),
        ("http://www.a.example/docs/1?x", 4): (False, "a.example/docs", 2),
        ("http://a.example/docs2", 4): (True, "a.example", 1),
        ("http://ads.a.example/docs", 4): (True, "ads.a.example", 3),
        ("http://" + "x." * 20_000 + "a.example" + "/y" * 20_000, 4): (
            True,
            "a.example",
            1,
        ),
        ("http://a.example/", None): (False, None, 0),
        ("", 4): (False, None, 0),
        (None, 4): (False, None, 0),
    }
    result_df = run_url_filter(spark, cases, entries)
    assert [
        row[1:]
        for row in tuples(result_df, "page_id", "blocked", "rule", "rules_in_force")
    ] == list(cases.values())
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result_df)
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_random_history_with_skewed_host_matches_reference(spark, settings):
    rng = random.Random(0)

    def sample_host_and_path() -> tuple[str, str]:
        hosts = ["hot.example"] * 6 + [
            "m.hot.example",
            "b.example",
            "x.b.example",
            "c.example",
        ]
        return rng.choice(hosts), rng.choice(["", "", "/en", "/en/1", "/de"])

    days = rng.sample(range(300), 150)
    entries = [
        (
            "".join(sample_host_and_path()),
            start,
            rng.choice(ACTIONS),
            rng.choice([None, start + 9]),
        )
        for start in days
    ]
    captures = [(*sample_host_and_path(), rng.randrange(300)) for _ in range(600)]
    with session_settings(spark, settings):
        result_df = run_url_filter(
            spark,
            [
                (f"https://{host}{path}", fetch_day)
                for host, path, fetch_day in captures
            ],
            entries,
        )
        actual = [
            row[1:]
            for row in tuples(result_df, "page_id", "blocked", "rule", "rules_in_force")
        ]
    assert actual == [
        reference_filter_result(*capture, entries) for capture in captures
    ]


def test_empty_tables(spark):
    assert tuples(run_url_filter(spark, [("http://a.example", 1)], []), "blocked") == [
        (False,)
    ]
    assert tuples(run_url_filter(spark, [], [("a.example", 1, "block", None)])) == []
