"""Test URL filtering against a replay of the filter lists as of each fetch. All hosts and lists are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from citytide.llm.url_filters import flag_blocked_captures, build_validity_intervals
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    table,
    add_conflicting_columns,
)

FILTER_ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, dated_at timestamp_ntz"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset_days: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset_days)


def replayed(url: str, fetched_at: datetime, entries: list[tuple]) -> tuple:
    host, *path = url.removeprefix("https://").split("/")
    action_priority = {"remove": 0, "allow": 1, "block": 2}
    latest_entries = {}
    matches = []
    for name, pattern, action, dated_at in sorted(
        entries, key=lambda entry: (entry[3], action_priority[entry[2]])
    ):
        if dated_at <= fetched_at:
            latest_entries[name, pattern] = action, dated_at
    for (name, pattern), (action, dated_at) in latest_entries.items():
        domain, *prefix = pattern.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path[: len(prefix)] == prefix
        ):
            matches.append(
                (len(domain), len(prefix), action == "block", dated_at, name, pattern)
            )
    _, _, blocked, dated_at, name, pattern = max(
        matches, default=(0, 0, False, None, None, None)
    )
    return blocked, name, pattern, dated_at


def test_entry_is_valid_until_next_entry_for_same_list_and_pattern(spark):
    changelog = [
        ("spam", "A.example", "block", day(1)),
        ("spam", "http://a.example./", "remove", day(1.5)),
        ("spam", "a.example", "allow", day(70)),
        ("spam", "a.example", "block", day(70)),
        (None, "a.example//x/", "allow", day(2)),
        *[
            ("odd", None, "block", day(1)),
            ("odd", "/x", "block", day(1)),
            ("odd", "b", "ban", day(1)),
        ],
        *[
            ("odd", "b", None, day(1)),
            ("odd", "b", "block", None),
            ("odd", "b", "remove", day(1)),
        ],
    ]
    assert_same_rows(
        build_validity_intervals(table(spark, FILTER_ENTRY_SCHEMA, changelog * 2)),
        [
            ("spam", "a.example", "block", day(1), day(1.5)),
            ("spam", "a.example", "block", day(70), None),
            (None, "a.example/x", "allow", day(2), None),
        ],
    )


def test_blocked_flags_match_point_in_time_replay(strained):
    rng = random.Random(6)
    hosts = ["a.example", "m.a.example", "ma.example", "b.example"]
    paths = ["", "/x", "/x/y", "/xy", "/z/x"]
    patterns = [host + path for host in hosts for path in paths]
    actions = ["block", "allow", "remove", "remove"]
    timestamps = [day(i * 7.5) for i in range(20)]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(actions),
            rng.choice(timestamps),
        )
        for _ in range(120)
    ]
    offsets = [timedelta(0), timedelta(microseconds=-1)]
    captures = [
        (
            f"https://{rng.choice(patterns)}",
            rng.choice(timestamps[1:-3]) + rng.choice(offsets),
        )
        for _ in range(500)
    ]
    flagged_df = flag_blocked_captures(
        table(strained, CAPTURE_SCHEMA, captures),
        table(strained, FILTER_ENTRY_SCHEMA, entries),
        period_days=10,
    )
    assert_same_rows(
        flagged_df, [(*capture, *replayed(*capture, entries)) for capture in captures]
    )
    assert "Cartesian" not in get_executed_plan(
        flagged_df
    ) and "NestedLoop" not in get_executed_plan(flagged_df)


def test_edge_case_urls_are_flagged_correctly(spark):
    blocked_urls = [
        " HTTPS://user:pw@M.A.Example.:8080//%61ds/?q=1#top",
        "a.example/ads",
        "//a.example/ads/100%",
        "http://[::1]:80/",
        "https://" + "x." * 20_000 + "a.example/ads" + "/y" * 20_000,
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "https://a.example@b.example/ads",
        "https://a.example/?/ads",
        "https://a.example/ADS",
    ]
    captures = [
        *((url, day(5)) for url in [*blocked_urls, blocked_urls[1], *allowed_urls]),
        (blocked_urls[1], None),
    ]
    entries_df = table(
        spark,
        FILTER_ENTRY_SCHEMA,
        [("ads", pattern, "block", day(1)) for pattern in ("a.example/ads", "[::1]")],
    )
    captures_df = add_conflicting_columns(
        table(spark, CAPTURE_SCHEMA, captures), "blocked", "pattern", "period"
    )
    actual = flag_blocked_captures(
        captures_df, add_conflicting_columns(entries_df, "subject", "valid_from")
    ).collect()
    expected = [
        (url, fetched_at, url in blocked_urls and fetched_at is not None)
        for url, fetched_at in captures
    ]
    assert_same_rows(
        [(row.url, row.fetched_at, row.blocked) for row in actual], expected
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_captures_or_entries(spark):
    capture = ("https://a.example", day(2))
    entry = ("spam", "a.example", "block", day(1))
    unmatched_df = flag_blocked_captures(
        table(spark, CAPTURE_SCHEMA, [capture]), table(spark, FILTER_ENTRY_SCHEMA, [])
    )
    assert_same_rows(unmatched_df, [(*capture, False, None, None, None)])
    assert (
        flag_blocked_captures(
            table(spark, CAPTURE_SCHEMA, []), table(spark, FILTER_ENTRY_SCHEMA, [entry])
        ).collect()
        == []
    )
