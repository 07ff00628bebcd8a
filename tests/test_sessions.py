"""Sessions closed by event time, against the rule applied click by click."""

from __future__ import annotations

import random

import pytest

from clickwise.operators.sessions import session_paths, session_summary, watermark_sessions, with_session_ends, with_session_start

SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"


def _sequential(rows, gap, delay):
    mark, spans = None, {}
    for _, user, _, ts in rows:
        if ts is None:
            continue
        if user is not None and (mark is None or ts + gap > mark - delay):
            mine = spans.setdefault(user, [])
            hit = [s for s in mine if (mark is None or s[1] > mark - delay) and s[0] <= ts + gap and ts <= s[1]]
            spans[user] = [s for s in mine if s not in hit] + [
                (min([ts] + [s[0] for s in hit]), max([ts + gap] + [s[1] for s in hit]), 1 + sum(s[2] for s in hit))
            ]
        mark = ts if mark is None else max(mark, ts)
    return sorted((u, c, a, b) for u, mine in spans.items() for a, b, c in mine)


@pytest.mark.parametrize("delay", [0, 7])
def test_short_slots_give_the_sequential_sessions(spark, delay):
    """Slots as short as the gap cut nearly every session; one user makes half of the clicks."""
    rng = random.Random(5)
    rows, now = [], -300
    for seq in range(4000):
        now += rng.choice([0, 0, 1, 2, 3, 9])
        user = rng.choice(["a", "a", "a", "b", "c", None])
        rows.append((seq, user, "./home", rng.choice([None, now, now, now - rng.randrange(25), now - rng.randrange(8)])))
    got = watermark_sessions(spark.createDataFrame(rows, SCHEMA), 10, delay, rows_per_range=500, slot_ms=10)
    assert sorted(tuple(r) for r in got.select("user_name", "cnt", "session_start_ms", "session_end_ms").collect()) \
        == _sequential(rows, 10, delay)


def test_split_user_has_the_same_sessions(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "b"]), "./cart", rng.randrange(3_000_000)) for i in range(3000)]
    clicks = spark.createDataFrame(rows, SCHEMA)
    whole = session_summary(with_session_start(clicks, 2000), 2000).collect()
    split = session_summary(with_session_start(clicks, 2000, rows_per_range=50, max_group_rows=100), 2000).collect()
    assert sorted(whole) == sorted(split)


def _sessions(rows, gap):
    """Per user and session start, the session's clicks as (ts_ms, seq, url) in order."""
    found, last = {}, {}
    for ts, seq, user, url in sorted(((ts, seq, user, url) for seq, user, url, ts in rows if user and ts is not None), key=lambda r: r[:2]):
        start, before = last.get(user, (ts, ts))
        start = start if ts - before <= gap else ts
        last[user] = start, ts
        found.setdefault((user, start), []).append((ts, seq, url))
    return found


def _odd_clicks():
    """Clicks with nulls, equal times and rows that come twice; one user makes half of them."""
    rng = random.Random(8)
    rows = [
        (i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice(["./x", "./y", "./z", None]), rng.choice([None, *[rng.randrange(-60_000, 900_000)] * 9]))
        for i in range(1500)
    ]
    return rows + rows[::7]


def _shuffles(df):
    """How often the rows of the first table in the plan are shuffled."""
    node, found = df._jdf.queryExecution().executedPlan().initialPlan(), 0
    while node.children().size():
        found += node.nodeName() == "Exchange"
        node = node.children().head()
    return found


@pytest.mark.parametrize("limits", [{}, {"rows_per_range": 40, "max_group_rows": 300}, {"max_group_rows": 300}])
def test_summary_of_odd_clicks(spark, limits):
    """The same whether no user is cut into ranges or the busiest one is."""
    rows = _odd_clicks()
    got = session_summary(with_session_start(spark.createDataFrame(rows, SCHEMA), 2000, **limits), 2000)
    expected = [
        (user, start, clicks[-1][0] + 2000, len(clicks), len({url for _, _, url in clicks} - {None}))
        for (user, start), clicks in _sessions(rows, 2000).items()
    ]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("limits", [{}, {"rows_per_range": 40, "max_group_rows": 300}])
def test_paths_of_odd_clicks(spark, limits):
    """Null URLs and repeated rows stay in the path, also of a user cut into ranges."""
    rows = _odd_clicks()
    got = session_paths(with_session_start(spark.createDataFrame(rows, SCHEMA), 2000, **limits)).collect()
    expected = {key: [url for _, _, url in clicks] for key, clicks in _sessions(rows, 2000).items()}
    assert len(got) == len(expected)
    assert {(r.user_name, r.session_start_ms): r.urls for r in got} == expected


def test_paths_shuffle_clicks_once(spark):
    clicks = spark.createDataFrame(_odd_clicks(), SCHEMA)
    assert _shuffles(session_paths(with_session_start(clicks, 2000))) == 1


def test_summary_shuffles_clicks_once(spark):
    clicks = spark.createDataFrame(_odd_clicks(), SCHEMA)
    assert _shuffles(session_summary(with_session_start(clicks, 2000), 2000)) == 1


def test_no_clicks_no_sessions(spark):
    assert watermark_sessions(spark.createDataFrame([], SCHEMA), 10).collect() == []


def test_first_and_last_clicks_of_sessions(spark):
    """Slots hardly longer than the gap cut many sessions."""
    rng = random.Random(7)
    rows = [(i, rng.choice("aab"), "./cart", rng.randrange(-9000, 9000)) for i in range(1000)]
    got = with_session_ends(spark.createDataFrame(rows, SCHEMA), 10, slot_ms=1).collect()
    expected = []
    for user in "ab":
        mine = sorted((ts, seq) for seq, name, _, ts in rows if name == user)
        for before, (ts, seq), after in zip([None, *mine], mine, [*mine[1:], None]):
            expected.append((seq, before is None or ts - before[0] > 10, after is None or after[0] - ts > 10))
    assert sorted((r.seq, r.begins, r.ends) for r in got) == sorted(expected)
