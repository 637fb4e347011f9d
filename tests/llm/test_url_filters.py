from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds

from ledgerloom.llm.url_filters import (
    drop_blocked,
    judge_captures,
    build_validity_intervals,
)
from tests.comparing import column, rows
from tests.llm.corpus import with_extra_columns


def make_list_changelog(spark: SparkSession, changes: list[tuple]) -> DataFrame:
    changelog_df = spark.createDataFrame(
        changes,
        "list_name string, kind string, pattern string, action string, dated_at long",
    )
    return changelog_df.withColumn("dated_at", timestamp_seconds("dated_at"))


def make_captures(spark: SparkSession, fetches: list[tuple]) -> DataFrame:
    indexed_rows = [(i, *fetch) for i, fetch in enumerate(fetches)]
    captures_df = spark.createDataFrame(
        indexed_rows, "number long, url string, fetched_at long"
    )
    return captures_df.withColumn("fetched_at", timestamp_seconds("fetched_at"))


def test_builds_validity_intervals_from_changelog(spark):
    actions = [
        ("remove", 1),
        ("add", 2),
        ("add", 2),
        ("add", 200_000),
        ("add", 300_000),
        ("remove", 300_000),
    ]
    actions += [
        ("add", 400_000),
        ("rename", 500_000),
        ("remove", None),
        (None, 600_000),
    ]
    ignored = [
        ("spam", "block", None, "add", 1),
        ("spam", "block", "", "add", 1),
        ("spam", None, "b.test", "add", 1),
    ]
    changelog_df = make_list_changelog(
        spark,
        [
            *((None, "block", "*.A.example./x/", *action) for action in actions),
            *ignored,
        ],
    )
    assert rows(
        build_validity_intervals(changelog_df),
        "pattern",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
    ) == [
        ("a.example/x", 2, 300_000),
        ("a.example/x", 400_000, None),
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    changes = [
        ("spam", "block", "bad.example", "add", 100),
        ("spam", "block", "bad.example", "remove", 200),
        ("reviewed", "allow", "bad.example/docs", "add", 150),
        ("reviewed", "allow", "tie.example", "add", 0),
        ("spam", "block", "tie.example", "add", 0),
        ("spam", "block", "2.7", "add", 0),
        ("spam", "block", "[2001:db8::1]", "add", 0),
    ]
    expected = [
        ("http://bad.example/", 99, "unlisted"),
        ("http://bad.example/", 100, "blocked"),
        ("http://bad.example/", 100, "blocked"),
        ("http://bad.example/", 200, "unlisted"),
        (" HTTPS://guest@WWW.Bad.Example.:8080/a?b#c", 199, "blocked"),
        ("http://notbad.example/", 150, "unlisted"),
        ("http://bad.example@good.example/bad.example", 150, "unlisted"),
        ("http://bad.example/docs/" + "deep/" * 20_000, 150, "allowed"),
        ("http://bad.example/docs", 149, "blocked"),
        ("http://bad.example/docsx", 150, "blocked"),
        ("tie.example", 5, "blocked"),
        ("http://192.0.2.7/", 5, "unlisted"),
        ("http://[2001:DB8::1]:80/", 5, "blocked"),
        ("http://bad.example/", None, "undated"),
        ("http:///nowhere", 150, "invalid"),
        ("", 150, "invalid"),
        (None, 150, "invalid"),
    ]
    captures_df = with_extra_columns(
        make_captures(spark, [fetch[:2] for fetch in expected]),
        "host",
        "verdict",
        "entry",
        "URL",
    )
    verdicts_df = judge_captures(captures_df, make_list_changelog(spark, changes))
    assert rows(verdicts_df, "number", "verdict", "host") == [
        (i, fetch[2], "host") for i, fetch in enumerate(expected)
    ]


def test_drop_blocked_matches_changelog_replay(spark):
    rng = random.Random(1)
    hosts = ["a.example", "x.a.example", "b.example"]
    timestamps = range(-200_000, 400_000, 21_600)
    changes = [
        (rng.choice(hosts), rng.choice(["add", "remove"]), rng.choice(timestamps))
        for _ in range(60)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(timestamps) - rng.randint(0, 1))
        for _ in range(300)
    ]

    def is_listed(pattern: str, as_of: int) -> bool:
        history = [
            (dated_at, action)
            for entry, action, dated_at in changes
            if entry == pattern and dated_at <= as_of
        ]
        return bool(history) and max(history)[1] == "add"

    blocked_flags = [
        any(host.endswith(domain) and is_listed(domain, fetched_at) for domain in hosts)
        for host, fetched_at in fetches
    ]
    filtered_df = drop_blocked(
        make_captures(spark, fetches),
        make_list_changelog(spark, [("spam", "block", *change) for change in changes]),
    )
    assert column(filtered_df, "number") == [
        i for i, is_blocked in enumerate(blocked_flags) if not is_blocked
    ]


def test_matching_normalizes_urls_and_checks_query_params(spark):
    blocked_patterns = [
        "blog.example/?p=7",
        "video.example/watch?v=1&hl=en",
        "bad.example",
        "ok.example/secret",
        "xn--bcher-kva.example",
        "MÜHLE.example",
    ]
    changes = [("spam", "block", pattern, "add", 0) for pattern in blocked_patterns]
    expected = {
        "http://blog.example/": "unlisted",
        "http://blog.example?p=7": "blocked",
        "http://blog.example/?p=70": "unlisted",
        "http://blog.example/a/b/c?p=7": "unlisted",
        "http://video.example/watch?v=2&hl=en": "unlisted",
        "http://video.example/watch?v=1": "unlisted",
        "http://video.example/watch/more?v=1&hl=en": "unlisted",
        "http://www.video.example/watch?t=9&HL=en&v=%31#top": "blocked",
        "http://video.example/watch%3Fv=1&hl=en": "unlisted",
        "http://bad.example/docs/./page": "allowed",
        "http://bad.example/docs/../evil": "blocked",
        "http://bad.example/docs/%2E%2e/evil": "blocked",
        "http://b%61d.example/": "blocked",
        "http://ok.example/%73ecret": "blocked",
        "http://ok.example/./secret": "blocked",
        "http://ok.example/../../x/..//secret/100%": "blocked",
        "http://ok.example/secret+%ff": "unlisted",
        "http://Bücher.example/": "blocked",
        "http://xn--mhle-0ra.example/": "blocked",
        f"http://{'ü' * 300}..example/": "unlisted",
    }
    changelog_df = make_list_changelog(
        spark, [*changes, ("reviewed", "allow", "bad.example/docs", "add", 0)]
    )
    assert (
        dict(
            rows(
                judge_captures(
                    make_captures(spark, [(url, 1) for url in expected]), changelog_df
                ),
                "url",
                "verdict",
            )
        )
        == expected
    )


def test_path_query_and_allowlist_verdicts_match_changelog_replay(spark):
    rng = random.Random(2)

    def random_url_parts(num_params: int) -> tuple:
        host = rng.choice(["a.example", "x.a.example"])
        path = tuple(rng.choices("pq", k=rng.randint(0, 2)))
        return host, path, frozenset(rng.sample(["u=1", "u=2", "v=1"], num_params))

    def format_url(host: str, path: tuple, params: frozenset) -> str:
        return f"{host}/{'/'.join(path)}?{'&'.join(params)}"

    def expected_verdict(
        host: str, path: tuple, params: frozenset, fetched_at: int
    ) -> str:
        latest_actions = {
            entry: action
            for dated_at, action, entry in changes
            if dated_at <= fetched_at
        }
        matches = [
            (len(domain), len(entry_path), len(required_params), kind + "ed")
            for (
                kind,
                domain,
                entry_path,
                required_params,
            ), action in latest_actions.items()
            if action == "add" and host.endswith(domain) and required_params <= params
            if entry_path == (path if required_params else path[: len(entry_path)])
        ]
        return max(matches)[-1] if matches else "unlisted"

    entries = [
        (rng.choice(["allow", "block"]), *random_url_parts(rng.choice([0, 0, 1, 2])))
        for _ in range(25)
    ]
    changes = [
        (9_000 * step, rng.choice(["add", "remove"]), rng.choice(entries))
        for step in range(90)
    ]
    fetches = [
        (*random_url_parts(rng.randint(0, 3)), rng.randrange(900_000))
        for _ in range(500)
    ]
    changelog_df = make_list_changelog(
        spark,
        [
            ("list", kind, format_url(*parts), action, dated_at)
            for dated_at, action, (kind, *parts) in changes
        ],
    )
    verdicts_df = judge_captures(
        make_captures(spark, [(format_url(*fetch[:3]), fetch[3]) for fetch in fetches]),
        changelog_df,
    )
    assert rows(verdicts_df, "number", "verdict") == [
        (i, expected_verdict(*fetch)) for i, fetch in enumerate(fetches)
    ]


def test_handles_empty_captures_or_changelog(spark):
    assert column(
        judge_captures(
            make_captures(spark, [("a.example", 1)]), make_list_changelog(spark, [])
        ),
        "verdict",
    ) == ["unlisted"]
    assert judge_captures(
        make_captures(spark, []),
        make_list_changelog(spark, [("spam", "block", "a.example", "add", 0)]),
    ).isEmpty()
