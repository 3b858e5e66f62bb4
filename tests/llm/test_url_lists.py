"""Tests for URL list validity intervals and flagging blocked captures as of their fetch time."""

import random
from datetime import datetime, timedelta

from orderloom.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.corpus import assert_only_adds_columns
from tests.support import assert_same_rows, frame

ENTRY_SCHEMA = (
    "pattern string, action string, category string,"
    " listed_at timestamp_ntz, expires_at timestamp_ntz"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 3, 1) + timedelta(offset)


def make_entries(spark, rows):
    return frame(
        spark, ENTRY_SCHEMA, [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("Spam.test", "block", "spam", 1, None),
        ("https://spam.test./", "block", "spam", 1, None),
        ("spam.test", "remove", None, 5, None),
        ("spam.test", "allow", "appeal", 8, None),
        ("spam.test", " BLOCK", "malware", 8, 10),
        ("old.test/a/", "block", None, None, None),
        ("over.test", "block", "expired at once", 3, 3),
        (None, "block", "no pattern", 1, None),
        ("typo.test", "blok", "no action", 1, None),
        ("typo.test", None, "no action", 1, None),
    ]
    assert_same_rows(
        build_validity_intervals(make_entries(spark, entries)),
        [
            ("spam.test", "block", "spam", day(1), day(5)),
            ("spam.test", "block", "malware", day(8), day(10)),
            ("old.test/a", "block", None, None, None),
        ],
    )


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("site.test", "block", "site", 10, 20),
        ("docs.site.test", "allow", "docs", 15, None),
        ("docs.site.test/private", "block", "private", None, None),
    ]
    cases = [
        ("http://site.test/", 9, False, None),
        ("http://site.test/", 10, True, "site"),
        ("http://site.test/", 20, False, None),
        ("HTTPS://user@WWW.Site.Test.:8080?next=/a", 12, True, "site"),
        ("http://notsite.test/", 12, False, None),
        ("http://other.test/?from=me@site.test", 12, False, None),
        ("http://docs.site.test/guide", 12, True, "site"),
        ("http://docs.site.test/guide", 16, False, "docs"),
        ("http://docs.site.test/private/x#top", 16, True, "private"),
        ("http://docs.site.test/privateer", 16, False, "docs"),
        ("http://" + "a." * 50_000 + "site.test" + "/b" * 50_000, 12, True, "site"),
        ("http://docs.site.test/private", None, False, None),
        ("", 12, False, None),
        (None, 12, False, None),
    ]
    captures = frame(
        spark, CAPTURE_SCHEMA, [(url, day(fetch_day)) for url, fetch_day, *_ in cases]
    )
    flagged_df = flag_blocked_captures(captures, make_entries(spark, entries))
    assert_same_rows(
        flagged_df.select("url", "fetched_at", "blocked", "listing.category"),
        [(url, day(fetch_day), *expected) for url, fetch_day, *expected in cases],
    )


def test_skewed_host_with_long_history_matches_event_replay(spark, many_partitions):
    rng = random.Random(0)
    hosts = ["hot.test"] * 5 + ["a.test", "b.test"]
    entries = [
        (rng.choice(hosts), rng.choice(ACTIONS), None, rng.randrange(200), None)
        for _ in range(300)
    ]
    fetches = [(rng.choice(hosts), rng.randrange(-5, 205)) for _ in range(2000)]

    def is_blocked_as_of(host: str, fetch_day: int) -> bool:
        host_entries = (entry for entry in entries if entry[0] == host)
        history = [
            (-listed_day, ACTIONS.index(action))
            for _, action, _, listed_day, _ in host_entries
            if listed_day <= fetch_day
        ]
        return bool(history) and min(history)[1] == 0

    expected = [
        (f"//{host}/{n}", day(fetch_day), is_blocked_as_of(host, fetch_day))
        for n, (host, fetch_day) in enumerate(fetches)
    ]
    captures = frame(spark, CAPTURE_SCHEMA, [row[:2] for row in expected])
    assert_same_rows(
        flag_blocked_captures(captures, make_entries(spark, entries)).drop("listing"),
        expected,
    )


def test_handles_edge_case_rows_and_empty_url_list(spark):
    captures = frame(spark, CAPTURE_SCHEMA, [("http://a.test", day(1)), (None, None)])
    entries = make_entries(spark, [("a.test", "block", None, 0, None)])
    assert_only_adds_columns(
        lambda df: flag_blocked_captures(df, entries), captures, "listing", "blocked"
    )
    assert not any(
        row.blocked
        for row in flag_blocked_captures(captures, entries.limit(0)).collect()
    )
