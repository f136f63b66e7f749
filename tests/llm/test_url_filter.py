"""Tests for point-in-time URL filtering by block and allow lists. Hosts and logins are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from panelcast.llm.url_filter import (
    ACTIONS,
    evaluate_captures,
    build_validity_intervals,
)
from panelcast.llm.urls import extract_host, extract_path_segments
from panelcast.runtime import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import rows_of

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "n int, url string, fetched_at timestamp"


def at_hour(hours: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def reference_verdict(entries: list, url: str, as_of: datetime) -> tuple[bool, int]:
    """Replay the log up to ``as_of`` and return the URL's blocked flag and active entry count."""
    host, _, path = url.removeprefix("http://").partition("/")
    sorted_entries = sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or at_hour(10**6))
    )
    state = {(e[0], e[1]): (e[2], e[4]) for e in sorted_entries if e[3] <= as_of}
    active = []
    for (_, pattern), (action, expires_at) in state.items():
        domain, _, prefix = pattern.partition("/")
        path_matches = not prefix or f"{path}/".startswith(f"{prefix}/")
        url_matches = path_matches and f".{host}".endswith(f".{domain}")
        if (
            url_matches
            and action != "remove"
            and (expires_at is None or as_of < expires_at)
        ):
            active.append((len(domain), len(prefix), action == "block"))
    return bool(active) and max(active)[2], len(active)


def test_verdicts_match_log_replay(spark):
    rng = random.Random(0)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "xa.example", "b.example"]
    patterns = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    entries = [
        (
            rng.choice("LM"),
            rng.choice(patterns + hosts[:1] * 10),
            rng.choice(ACTIONS),
            at_hour(rng.randrange(0, 300, 3)),
            rng.choice([None, at_hour(rng.randrange(400))]),
        )
        for _ in range(250)
    ]
    captures = [
        (n, f"http://{rng.choice(patterns)}", at_hour(n % 400 - 20)) for n in range(900)
    ]
    input_dfs = create_local_df(spark, captures, CAPTURES_SCHEMA), create_local_df(
        spark, entries * 2, ENTRIES_SCHEMA
    )
    actual = rows_of(
        evaluate_captures(*input_dfs, lanes=3).select(
            "n", "blocked", "n_active_entries"
        )
    )
    assert actual == [
        (n, *reference_verdict(entries, url, fetched_at))
        for n, url, fetched_at in captures
    ]
    assert 100 < sum(row[1] for row in actual) < 800


def test_builds_half_open_validity_intervals(spark):
    entries = [
        ("L", "HTTP://A.example/", " Block", at_hour(1), None),
        ("L", "a.example", "remove", at_hour(5), None),
        ("L", "a.example", "block", at_hour(100), at_hour(150)),
        ("L", "a.example", "remove", at_hour(100), None),
        ("L", "a.example", "allow", at_hour(200), None),
        (None, "b.example/x/", "block", at_hour(3), None),
        ("L", "c.example", "block", at_hour(3), at_hour(3)),
        ("L", None, "block", at_hour(1), None),
        ("L", "a.example", "shrug", at_hour(2), None),
        ("L", "a.example", None, None, None),
    ]
    intervals = build_validity_intervals(
        create_local_df(spark, entries, ENTRIES_SCHEMA)
    )
    assert rows_of(
        intervals.select("pattern", "list_name", "valid_from", "valid_to")
    ) == [
        ("a.example", "L", at_hour(1), at_hour(5)),
        ("a.example", "L", at_hour(100), at_hour(150)),
        ("a.example", "L", at_hour(200), None),
        ("b.example/x", "", at_hour(3), None),
    ]


def test_url_parsing_matches_browser_behavior(spark):
    cases = {
        " https://who:what@WWW.A.example.:8080//x/%79/?q=/z#w": (
            "www.a.example",
            ["x", "y"],
        ),
        "http://good.example@bad.example/%zz": ("bad.example", ["%zz"]),
        "//a.example?next=b.example/x": ("a.example", []),
        "http://[::1]:80/x ": ("[::1]", ["x"]),
        "a.example:80": ("a.example", []),
        "http://": (None, []),
        "no url at all": (None, []),
        None: (None, None),
    }
    urls = create_local_df(spark, [(url,) for url in cases], "url string")
    parsed = urls.select(
        "url", extract_host(F.col("url")), extract_path_segments(F.col("url"))
    ).collect()
    assert {row[0]: row[1:] for row in parsed} == cases


def test_evaluates_all_edge_case_captures(spark):
    long_url = "http://" + "s." * 3000 + "a.example" + "/x" * 20_000
    rows = [
        (1, None, at_hour(2)),
        (2, "", at_hour(2)),
        (3, "a.example", None),
        (4, long_url, at_hour(1)),
    ]
    rows += [(5, "a.example", at_hour(9))] * 2
    captures = with_conflicting_columns(
        create_local_df(spark, rows, CAPTURES_SCHEMA), "blocked", "time", "pattern"
    )
    entries = create_local_df(
        spark, [("L", "a.example", "block", at_hour(1), None)], ENTRIES_SCHEMA
    )
    result = evaluate_captures(
        captures, with_conflicting_columns(entries.drop("expires_at"), "labels")
    )
    assert rows_of(result.select("n", "blocked", "pattern", "time")) == [
        *((n, False, None, "time") for n in (1, 2, 3)),
        *((n, True, "a.example", "time") for n in (4, 5, 5)),
    ]
    assert (
        evaluate_captures(captures, entries.limit(0)).filter("not blocked").count() == 6
    )
    assert evaluate_captures(captures.limit(0), entries).collect() == []


def test_path_traversal_cannot_bypass_blocklist(spark):
    paths = {
        "ok/../spam/1": True,
        "./spam": True,
        "../%2e%2E/spam": True,
        "spam/../ok": False,
    }
    captures = [
        (n, f"http://a.example/{path}", at_hour(1)) for n, path in enumerate(paths)
    ]
    entries = create_local_df(
        spark, [("bad", "a.example/spam", "block", at_hour(0), None)], ENTRIES_SCHEMA
    )
    result = evaluate_captures(
        create_local_df(spark, captures, CAPTURES_SCHEMA), entries
    )
    assert rows_of(result.select("n", "blocked")) == list(enumerate(paths.values()))
