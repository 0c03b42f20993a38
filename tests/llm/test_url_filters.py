"""All URLs, credentials and blocklists in this module are synthetic test data."""

import random
from datetime import datetime, timedelta

from rimeforge.llm.url_filters import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from rimeforge.llm.urls import add_canonical, canonicalize_url
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    column,
    with_conflicting_columns,
)
from tests.support import make_df, rows

ENTRY_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp_ntz"
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def day_to_timestamp(day):
    return None if day is None else datetime(2024, 1, 1) + timedelta(day)


def entries(spark, data):
    return make_df(
        spark, [(*entry, day_to_timestamp(day)) for *entry, day in data], ENTRY_SCHEMA
    )


def make_captures_df(spark, data):
    return make_df(
        spark,
        [(i, url, day_to_timestamp(day)) for i, (url, day, *_) in enumerate(data)],
        CAPTURE_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(spark):
    changelog = [
        ("ads", "A.example", "block", 1),
        ("ads", "*.a.example.", "block", 1),
        ("ads", "https://a.example/", "remove", 3),
        ("ads", "a.example", "remove", 5),
        ("ads", "a.example", "allow", 5),
        ("other", "a.example//x/", "block", 2),
    ]
    changelog += [
        (None, "b", "block", 1),
        ("ads", None, "block", 1),
        ("ads", "b", None, 1),
    ]
    changelog += [
        ("ads", "b", "block", None),
        ("ads", "b", "ban", 1),
        ("ads", "/x", "block", 1),
    ]
    assert rows(build_validity_intervals(entries(spark, changelog))) == [
        ("ads", "a.example", "allow", day_to_timestamp(5), None),
        ("ads", "a.example", "block", day_to_timestamp(1), day_to_timestamp(3)),
        ("other", "a.example/x", "block", day_to_timestamp(2), None),
    ]


def test_handles_boundaries_unusual_urls_and_extra_columns(spark):
    changelog = [("x", "bad.example", "block", 2), ("x", "bad.example", "remove", 5)]
    changelog += [("y", "bad.example/Help", "allow", 0), ("x", "[::1]", "block", 0)]
    cases = [
        ("http://bad.example", 1, False),
        ("http://bad.example", 2, True),
        ("http://bad.example", 2, True),
        ("http://bad.example", 5, False),
        (" HTTPS://name:word@WWW.Bad.Example.:8080/a?b#c", 3, True),
        ("bad.example/Help/me", 3, False),
        ("//bad.example/Helpless", 3, True),
        ("http://bad.example?/Help", 3, True),
        ("http://notbad.example", 3, False),
        ("http://bad.example@good.example/bad.example", 3, False),
        ("http://[::1]:80/", 3, True),
        ("http://" + "a." * 20_000 + "bad.example" + "/a" * 100_000, 3, True),
        ("http://bad.example", None, False),
        ("", 3, False),
        (None, 3, False),
    ]
    captures_df = with_conflicting_columns(
        make_captures_df(spark, cases), "blocked", "decided_by", "pattern", "action"
    )
    flagged_df = flag_blocked_captures(
        captures_df,
        with_conflicting_columns(entries(spark, changelog), "valid_from", "url"),
    )
    assert column(flagged_df, "blocked", "page_id") == [
        blocked for *_, blocked in cases
    ]
    assert_conflicting_columns_preserved(flagged_df, "pattern", "action")


def test_blocks_equivalent_urls_and_scopes_query_patterns_to_their_page(spark):
    patterns = [
        "a.example/forum",
        "bücher.example",
        "bad.example",
        "192.0.2.1",
        "c.example/für",
    ]
    patterns += [
        "v.example/watch?v=1",
        "v.example/list?kind=a&id=1",
        "v.example/list?kind=a&id=2",
    ]
    blocked_urls = """a.example/%66orum/x a.example/./forum a.example/x/../forum a.example/x/%2E./forum
        xn--bcher-kva.example BÜCHER.example bad.example\\x bad.example\\@good.example b%61d。example
        3221225985 0xc0.0.02.1 c.example/f%c3%bcr v.example/watch?t=5&v=%31#top
        m.v.example/list/?id=2&kind=a""".split()
    allowed_urls = """a.example/forum/../x a.example/forum%2Fx bucher.example v.example/watch?v=2
        v.example/watch v.example/watch/x?v=1 v.example/list?id=1 v.example/list?kind=a""".split()
    flagged_df = flag_blocked_captures(
        make_captures_df(
            spark, [(f"http://{url}", 1) for url in blocked_urls + allowed_urls]
        ),
        entries(spark, [("x", pattern, "block", 0) for pattern in patterns]),
    )
    assert column(flagged_df, "blocked", "page_id") == [True] * len(blocked_urls) + [
        False
    ] * len(allowed_urls)


def test_canonicalization_matches_python_and_is_idempotent(spark):
    rng = random.Random(2)
    parts = [*"aaab1././//?=&-~%\\:@#A é\n", "0x", "%2f", "a.b", "?a=b", "..", "[::1]"]
    urls = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(5000)]
    urls += [f"https://{url}" for url in urls]
    actual = rows(
        add_canonical(make_df(spark, zip(urls), "url string"), "url", "address")
    )
    assert [row for row in actual if row[1] != canonicalize_url(row[0])] == []
    assert [
        canonical for _, canonical in actual if canonical != canonicalize_url(canonical)
    ] == []


def test_skewed_host_with_long_history_matches_changelog_replay(spark, as_if_large):
    rng = random.Random(1)
    hosts = ["hot.example"] * 4 + ["m.hot.example", "example", "b.example"]
    paths = ["", "/a", "/a/b"]
    changelog = [
        (
            rng.choice("xy"),
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(ACTIONS),
            day,
        )
        for day in rng.choices(range(10, 300), k=900)
    ]
    captures = [tuple(map(rng.choice, (hosts, paths, range(320)))) for _ in range(1500)]

    def replay_changelog(host, path, fetch_day):
        active_rules = {}
        for list_name, domain, prefix, action, _ in filter(
            lambda entry: entry[4] <= fetch_day, changelog
        ):
            if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            ):
                active_rules[list_name, domain, prefix] = action
        candidates = [
            (len(domain), len(prefix), action == "block", list_name, domain + prefix)
            for (list_name, domain, prefix), action in active_rules.items()
            if action != "remove"
        ]
        return max(candidates)[2:] if candidates else (False, None, None)

    changelog.sort(key=lambda entry: (entry[4], ACTIONS.index(entry[3])))
    flagged_df = flag_blocked_captures(
        make_captures_df(
            spark,
            [(f"http://{host}{path}", fetch_day) for host, path, fetch_day in captures],
        ),
        entries(
            spark,
            [
                (list_name, domain + prefix, *rest)
                for list_name, domain, prefix, *rest in changelog
            ],
        ),
    )
    actual = rows(
        flagged_df, "page_id", "blocked", "decided_by.list_name", "decided_by.pattern"
    )
    assert actual == [
        (i, *replay_changelog(*capture)) for i, capture in enumerate(captures)
    ]


def test_handles_empty_tables(spark):
    unlisted_df = flag_blocked_captures(
        make_captures_df(spark, [("http://a.example", 1)]), entries(spark, [])
    )
    assert rows(unlisted_df, "blocked", "decided_by") == [(False, None)]
    assert (
        rows(
            flag_blocked_captures(
                make_captures_df(spark, []), entries(spark, [("x", "a", "block", 1)])
            )
        )
        == []
    )
