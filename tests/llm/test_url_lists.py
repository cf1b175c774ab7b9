"""Tests for URL blocklists and allowlists. All hosts and lists are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents
from varitide.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    validity_intervals,
)


def day(offset: int | None) -> datetime | None:
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    return None if offset is None else start + timedelta(days=offset)


def entries(spark, rows):
    schema = "list_name string, pattern string, action string, dated_at timestamp"
    return documents(spark, [(*row[:3], day(row[3])) for row in rows], schema)


def make_captures(spark, rows):
    indexed_rows = [
        (index, url, day(fetch_day)) for index, (url, fetch_day) in enumerate(rows)
    ]
    return documents(
        spark, indexed_rows, "number long, url string, fetched_at timestamp"
    )


def get_blocked_flags(spark, captures, change_log) -> list[bool]:
    result_df = evaluate_captures(
        make_captures(spark, captures), entries(spark, change_log)
    )
    return [
        row[1]
        for row in sorted(collect_rows(result_df.select("capture.number", "blocked")))
    ]


def test_builds_validity_intervals_from_change_log(spark):
    change_log = [
        ("a", "Bad.example", "block", 1),
        ("a", "http://bad.example/", "block", 2),
        ("a", "bad.example", "remove", 5),
        ("a", "bad.example", "remove", 8),
        ("a", "bad.example", "block", 8),
        (None, "bad.example/Docs/", "allow", 3),
        ("a", "never.example", "remove", 1),
        ("a", None, "block", 1),
        ("a", "/", "block", 1),
        ("a", "odd.example", None, 1),
        ("a", "odd.example", "block", None),
    ]
    expected = [
        ("a", "bad.example", "block", day(1), day(5)),
        ("a", "bad.example", "block", day(8), None),
        ("", "bad.example/Docs", "allow", day(3), None),
    ]
    assert_same_rows(validity_intervals(entries(spark, change_log * 2)), expected)


def test_timestamp_host_and_path_edge_cases(spark):
    change_log = [
        ("a", "bad.example", "block", 10),
        ("a", "bad.example", "remove", 20),
        ("b", "bad.example/docs", "allow", 15),
        ("b", "late.example", "block", 99),
    ]
    cases = {
        ("http://bad.example/", 9): False,
        ("http://bad.example/", 10): True,
        ("http://bad.example/", 20): False,
        ("HTTPS://me@WWW.Bad.Example.:8080?q#f", 12): True,
        ("http://notbad.example/bad.example", 12): False,
        ("http://bad.example@good.example/", 12): False,
        ("http://bad.example/docs/a", 14): True,
        ("http://bad.example/docs/a", 15): False,
        ("http://bad.example/docsify", 15): True,
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 12): True,
        ("http://late.example", None): True,
        ("http://bad.example", None): False,
        (None, 12): False,
        ("", 12): False,
        ("::: no url", 12): False,
    }
    assert get_blocked_flags(spark, list(cases), change_log) == list(cases.values())


def test_random_histories_match_change_log_replay(spark, as_if_large):
    rng = random.Random(4)
    by_specificity = ["x.example", "x.example/a", "m.x.example", "m.x.example/a/b"]
    change_log = [
        (rng.choice("pq"), rng.choice(by_specificity), rng.choice(ACTIONS), i // 3)
        for i in range(150)
    ]
    matches_by_url = {
        "x.example/c": [0],
        "x.example/a/b": [0, 1],
        "m.x.example/a/b": [0, 1, 2, 3],
    }
    captures = [
        (rng.choice(list(matches_by_url)), rng.randrange(-2, 55)) for _ in range(900)
    ]

    def is_blocked(url: str, as_of: int) -> bool:
        sorted_log = sorted(
            change_log, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        )
        state = {
            (name, pattern): action
            for name, pattern, action, dated_at in sorted_log
            if dated_at <= as_of
        }
        active_rules = [
            (by_specificity.index(pattern), action == "block")
            for (_, pattern), action in state.items()
            if action != "remove"
            and by_specificity.index(pattern) in matches_by_url[url]
        ]
        return max(active_rules, default=(0, False))[1]

    assert get_blocked_flags(spark, captures, change_log) == [
        is_blocked(*capture) for capture in captures
    ]


def test_drop_blocked_preserves_columns_and_duplicates_and_handles_empty_input(spark):
    change_log_df = entries(spark, [("a", "bad.example", "block", 1)])
    pages_df = make_captures(spark, [("bad.example", 2), ("good.example", 2)])
    pages_df = pages_df.union(pages_df)
    assert_same_rows(
        drop_blocked(pages_df, change_log_df),
        collect_rows(pages_df.filter("number = 1")),
    )
    assert drop_blocked(pages_df, entries(spark, [])).count() == 4
    assert drop_blocked(make_captures(spark, []), change_log_df).count() == 0
