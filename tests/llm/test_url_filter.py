"""Test effective-dated URL lists against a sequential replay of their entries. All hosts are fictitious."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from storeflow.llm import url_filter
from tests.support import to_tuples, to_multiset

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"
# Ordered from least to most specific.
PATTERNS = ["a.test", "a.test/x", "a.test/x/y", "w.a.test", "w.a.test/x"]


def expected_filter_decision(
    entries: list[tuple], url: str, fetched_at: datetime
) -> tuple:
    host, _, path = url.removeprefix("https://").partition("/")
    effective_actions = {}
    for list_name, pattern, action, effective_at, expires_at in sorted(
        entries,
        key=lambda entry: (
            entry[3],
            url_filter.ACTIONS.index(entry[2]),
            entry[4] or datetime.max,
        ),
    ):
        pattern_host, _, pattern_path = pattern.partition("/")
        if effective_at <= fetched_at and f".{host}".endswith(f".{pattern_host}"):
            if not pattern_path or f"{path}/".startswith(f"{pattern_path}/"):
                effective_actions[list_name, pattern] = (
                    action if fetched_at < (expires_at or datetime.max) else "remove"
                )
    active_rules = [
        (PATTERNS.index(key[1]), action, *key)
        for key, action in effective_actions.items()
        if action != "remove"
    ]
    _, action, list_name, pattern = max(active_rules, default=[None] * 4)
    return url, fetched_at, action == "block", list_name, pattern


def test_filter_decisions_match_sequential_replay(large_frame):
    rng = random.Random(0)

    def random_timestamp() -> datetime:
        return datetime(1969, 12, 25) + timedelta(hours=8 * rng.randrange(60))

    choices = "pq", PATTERNS, url_filter.ACTIONS
    entries = [
        (
            *map(rng.choice, choices),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(120)
    ]
    hosts = ("a.test", "v.w.a.test", "aa.test")
    paths = ("", "x", "xy", "x/y/z")
    captures = [
        (f"https://{rng.choice(hosts)}/{rng.choice(paths)}", random_timestamp())
        for _ in range(500)
    ]
    result_df = url_filter.evaluate_captures(
        large_frame(CAPTURE_SCHEMA, captures),
        large_frame(ENTRY_SCHEMA, entries + entries[:9]),
    )
    expected = to_multiset(
        expected_filter_decision(entries, *capture) for capture in captures
    )
    assert (
        to_multiset(
            result_df.select("url", "fetched_at", "blocked", "list_name", "pattern")
        )
        == expected
    )


def test_builds_non_overlapping_validity_intervals(frame):
    entries = [
        ("p", "HTTP://A.test:80/x/", "block", "2024-01-01", "2024-01-20"),
        ("p", "a.test/x", "Allow", "2024-01-10", None),
        ("p", "a.test/x", "remove", "2024-01-12", None),
        ("p", "a.test/x", "block", "2024-01-25", None),
        (None, "b.test", "block", "2024-01-02", "2024-01-03"),
        ("p", "b.test", "block", "2024-01-05", "2024-01-04"),
        ("p", None, "block", "2024-01-01", None),
        ("p", "c.test", None, "2024-01-01", None),
        ("p", "c.test", "block", None, None),
    ]
    intervals_df = url_filter.build_validity_intervals(frame(ENTRY_SCHEMA, entries))
    assert sorted(
        to_tuples(
            intervals_df.selectExpr(
                "day(valid_from)", "day(valid_to)", "pattern", "action"
            )
        )
    ) == [
        (1, 10, "a.test/x", "block"),
        (2, 3, "b.test", "block"),
        (10, 12, "a.test/x", "allow"),
        (25, None, "a.test/x", "block"),
    ]


def test_blocks_obfuscated_urls_and_allows_benign_edge_cases(frame):
    obfuscated_urls = [
        "HTTPS://ok.test@WWW.Bad.test.:8080//ads/?q#f",
        "bad.test/ok/../%61ds",
        r" http:\\bad.test\ads\%",
    ]
    obfuscated_urls += ["//bad.test/./ads" + "/deep" * 20_000]
    benign_urls = [
        "http://bad.test@ok.test/ads",
        "http://ok.test/?bad.test/ads",
        "bad.test/adsl",
        "[::1]",
        "",
        None,
    ]
    captures = [
        *((url, "2024-06-01") for url in obfuscated_urls + benign_urls),
        (obfuscated_urls[0], None),
    ]
    date_entry_schema = (
        "list_name string, pattern string, action string, effective_at date"
    )
    entries_df = frame(
        date_entry_schema, [("p", "bad.test/ads", "block", "2024-06-01")]
    )
    result_df = url_filter.evaluate_captures(
        frame(f"{CAPTURE_SCHEMA}, blocked int, second int, row int", captures),
        entries_df,
    )
    expected = (
        (url, url in obfuscated_urls and fetched_at is not None)
        for url, fetched_at in captures
    )
    assert to_multiset(result_df.select("url", "blocked")) == to_multiset(expected)


def test_empty_input_returns_no_decisions(frame):
    assert (
        to_tuples(
            url_filter.evaluate_captures(
                frame(CAPTURE_SCHEMA, []), frame(ENTRY_SCHEMA, [])
            )
        )
        == []
    )
