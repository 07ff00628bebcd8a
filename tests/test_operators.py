"""Operators on small frames built here, including odd rows, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.click_log import accepted_clicks, parse_click_lines
from clickwise.functions.render import render_click, utc_millis_text
from clickwise.functions.tokens import space_tokens
from clickwise.operators import lateness as L
from clickwise.operators import running as R
from clickwise.operators import udfs as U
from clickwise.operators import words as W
from clickwise.operators.coviews import most_similar_audiences
from clickwise.operators.funnel import conversion_funnel
from clickwise.operators.presence import peak_visitors
from clickwise.operators.scan import prior_max, running
from clickwise.operators.sessions import session_summary, with_session_start
from clickwise.operators.windows import windowed_counts, with_high_mark

CLICKS = "seq long, user_name string, url string, ts_ms long"


def test_tokens_edge_cases(spark):
    lines = ["a  b", " a", "a  ", "", "  ", "x\t y\r", "  \r"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r[0] for r in df.select(space_tokens(F.col("value"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["x\t", "y\r"], ["", "", "\r"]]


def test_log_lines_edge_cases(spark):
    rows = [
        ("f", 1, "a,b"),
        ("f", 2, "a,b,1.5"),
        ("f", 3, "a,b,x"),
        ("f", 4, "a,b,+5,extra"),
        ("f", 5, " bob, ./home, 1000L\r"),
        ("f", 6, "a,b,99999999999999999999"),
        ("f", 7, ",,12,,,"),
        ("f", 8, "a,b,5L,\r"),
        ("f", 9, "a;b;5"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    parsed = parse_click_lines(df)
    got = sorted(tuple(r) for r in accepted_clicks(parsed).collect())
    assert got == [("f", 4, "a", "b", 5), ("f", 5, "bob", "./home", 1000), ("f", 7, "", "", 12), ("f", 8, "a", "b", 5)]
    assert parsed.count() == len(rows)


def test_render(spark):
    df = spark.createDataFrame([("Mary", "./home", 1000), (None, None, None), ("x", "y", 3100), ("x", "y", 1709510427517)], CLICKS.replace("seq long, ", ""))
    got = [r[0] for r in df.select(render_click(F.col("user_name"), F.col("url"), F.col("ts_ms"))).collect()]
    assert got[0] == "Event{user='Mary', url='./home', timestamp=1970-01-01 00:00:01.0}"
    assert got[1] == "Event{user='null', url='null', timestamp=null}"
    assert got[2].endswith("timestamp=1970-01-01 00:00:03.1}")
    assert df.select(utc_millis_text(F.col("ts_ms"))).collect()[3][0] == "2024-03-04 00:00:27.517"


def _random_clicks(spark, n=400, seed=7):
    rnd = random.Random(seed)
    users = ["mika_r", "u1", "u2", None, "U1", "u1 "]
    rows = []
    ts = 100_000
    for i in range(n):
        ts += rnd.randint(-3000, 4000)
        rows.append((i * 3 + rnd.randint(0, 2) * 0, rnd.choice(users), rnd.choice(["./a", "./b", None]),
                     None if rnd.random() < 0.05 else ts))
    return spark.createDataFrame(rows, CLICKS), rows


def test_prior_max_many_ranges_equals_brute_force(spark):
    df, rows = _random_clicks(spark)
    got = {r.seq: r.prior_max for r in prior_max(df, rows_per_range=17).collect()}
    best = None
    for seq, _, _, ts in sorted(rows):
        assert got[seq] == best
        if ts is not None:
            best = ts if best is None else max(best, ts)


def test_keyed_running_with_hot_keys_equals_brute_force(spark):
    df, rows = _random_clicks(spark)
    out = running(df, F.lit(1).cast("long"), "sum", "cnt", keys=["user_name"], rows_per_range=13, max_group_rows=20)
    got = {r.seq: r.cnt for r in out.collect()}
    seen = {}
    for seq, user, _, _ in sorted(rows):
        seen[user] = seen.get(user, 0) + 1
        assert got[seq] == seen[user]


def test_most_active_user_newer_wins_tie(spark):
    """A tie goes to the newer user; a leader can be overtaken later."""
    users = ["tam", "ilo", "ilo", "tam", "tam", "wen", "ilo", "ilo"]
    df = spark.createDataFrame([(i, u, f"./p{i}", 50 * i) for i, u in enumerate(users)], CLICKS)
    got = [(r.leader, r.leader_cnt) for r in R.most_active_user(df, rows_per_range=2, max_group_rows=1).orderBy("seq").collect()]
    assert got == [("tam", 1), ("ilo", 1), ("ilo", 2), ("tam", 2), ("tam", 3), ("tam", 3), ("ilo", 3), ("ilo", 4)]


def test_running_max_keeps_first_url(spark):
    """Later clicks raise the time only; a first click without a URL keeps none."""
    rows = [(0, "tam", None, 500), (1, "ilo", "./q", 900), (2, "tam", "./r", 700), (3, "tam", "./s", 600), (4, "ilo", "./t", 901)]
    got = [(r.url, r.ts_ms) for r in R.running_max(spark.createDataFrame(rows, CLICKS)).orderBy("seq").collect()]
    assert got == [(None, 500), ("./q", 900), (None, 700), (None, 700), ("./q", 901)]


def test_lateness_fixture(spark):
    times = [1000, 2000, 10000, 9000, 12000, 15000, 9000, 8000, 70000, 8000, 72000, 8000]
    df = spark.createDataFrame([(i, "u", "./a", t) for i, t in enumerate(times)], CLICKS)
    labels = [r.status for r in L.lateness_labels(df, 10_000, 2_000, 60_000).orderBy("seq").collect()]
    assert labels == ["on_time"] * 6 + ["late", "late", "on_time", "late", "on_time", "too_late"]
    counts = L.late_counts(L.lateness_labels(df, 10_000, 2_000, 60_000), "url")
    got = sorted((r.window_start_ms, r.cnt, r.kind) for r in counts.collect())
    assert got == [(0, 3, "fire"), (0, 4, "update"), (0, 5, "update"), (0, 6, "update"),
                   (10000, 3, "fire"), (70000, 2, "fire")]


def test_window_close_fixture(spark):
    times = [1000, 2000, 10000, 8000, 14999, 15000, 9000]
    df = spark.createDataFrame([(i, "u", "./a", t) for i, t in enumerate(times)], CLICKS)
    got = sorted((r.window_start_ms, r.cnt, r.close_wm_ms) for r in L.window_close_audit(df, 10_000, 5_000).collect())
    assert got == [(0, 3, 9999), (10000, 3, None)]


def test_windows_boundaries(spark):
    rows = [(0, "u", "./a", 9999), (1, "u", "./a", 10000)]
    marked = with_high_mark(spark.createDataFrame(rows, CLICKS))
    got = sorted((r.window_start_ms, r.cnt) for r in windowed_counts(marked, ["user_name"], 10_000, 10_000).collect())
    assert got == [(0, 1), (10000, 1)]


def test_sessions_gap_boundary(spark):
    rows = [(0, "u", "./a", 1000), (1, "u", "./b", 3000), (2, "u", "./a", 5001)]
    s = session_summary(with_session_start(spark.createDataFrame(rows, CLICKS), 2000), 2000)
    got = sorted((r.session_start_ms, r.session_end_ms, r.clicks, r.distinct_urls) for r in s.collect())
    assert got == [(1000, 5000, 2, 2), (5001, 7001, 1, 1)]


def test_sessions_hot_user_split_over_ranges(spark):
    df, rows = _random_clicks(spark, n=300)
    got = sorted(
        (r.user_name, r.session_start_ms, r.clicks)
        for r in session_summary(with_session_start(df, 2000, rows_per_range=11, max_group_rows=10), 2000).collect()
    )
    expected = []
    by_user = {}
    for seq, user, url, ts in rows:
        if user is not None and ts is not None:
            by_user.setdefault(user, []).append((ts, seq))
    for user, pts in by_user.items():
        pts.sort()
        start, n, prev = None, 0, None
        for ts, _ in pts:
            if prev is None or ts - prev > 2000:
                if start is not None:
                    expected.append((user, start, n))
                start, n = ts, 0
            n += 1
            prev = ts
        expected.append((user, start, n))
    assert got == sorted(expected)


def test_event_timers_dedup(spark):
    rows = [(0, "Mary", "./home", 1000), (1, "Mary", "./home", 11000), (2, "Alice", "./cart", 11001), (3, "Mary", "./x", 1000)]
    got = sorted((r.kind, r.seq, r.time_ms) for r in L.event_timers(spark.createDataFrame(rows, CLICKS), 10_000).collect())
    assert [g for g in got if g[0] == "timer"] == [("timer", 0, 11000), ("timer", 1, 21000), ("timer", 2, 21001)]


NUMBERS = T.StructType([T.StructField("k", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("v", T.LongType())])


@pytest.mark.parametrize("rows_per_range", [2, 3, 1000])
def test_fold_is_strictly_in_order(spark, rows_per_range):
    """Subtraction is not associative, so pre-combined ranges would show."""
    values = [3, 8, None, 2**53 + 1, 7, 1, 4, 9]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [("b", 50, 5)], NUMBERS)
    minus = lambda acc, nxt: {**nxt, "v": (nxt["v"] or 0) - (acc["v"] or 0)}
    want = values[0]
    for v in values[1:]:
        want = (v or 0) - (want or 0)
    got = {r.k: r.v for r in U.fold_by_key(df, "k", "seq", minus, NUMBERS, rows_per_range=rows_per_range).collect()}
    assert got == {"a": want, "b": 5}


def test_large_integers_stay_exact_beside_nulls(spark):
    df = spark.createDataFrame([("a", 1, 2**53 + 1), ("a", 2, None)], NUMBERS)
    text = U.row_function(lambda v: repr(v), T.StringType())
    assert [r[0] for r in df.orderBy("seq").select(text("v")).collect()] == ["9007199254740993", "None"]


def test_funnel_equals_looking_at_every_chain(spark):
    """Few users and times, so that steps fall together, on slot borders and just beyond the limit."""
    pick = random.Random(4)
    pages = ["./prod?id=1", "./prod?id=2", "./cart", "./checkout", "./CART", None]
    rows = [(pick.choice(["a", "b", "c", None]), pick.choice(pages), pick.choice([None, *range(-12, 40)])) for _ in range(150)]
    got = conversion_funnel(spark.createDataFrame(rows, "user_name string, url string, ts_ms long"), within_ms=5).collect()
    known = {r for r in rows if None not in r}
    expected = {}
    for user, url, ts in known:
        if url.startswith("./prod?id="):
            carts = [c for u, p, c in known if u == user and p == "./cart" and ts < c <= ts + 5]
            paid = any(u == user and p == "./checkout" and c < k <= ts + 5 for c in carts for u, p, k in known)
            steps = expected.setdefault(url, {}).setdefault(user, [False, False])
            steps[:] = steps[0] or bool(carts), steps[1] or paid
    expected = [(url, len(users), sum(s[0] for s in users.values()), sum(s[1] for s in users.values())) for url, users in expected.items()]
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("few", [0, 4, 100])
def test_shared_audiences_equal_all_pairs(spark, few):
    """Users counted by pairs, by matrices of several blocks, or some by each."""
    rng = random.Random(few)
    clicks = [("all", f"./prod?id={p}") for p in range(12)] + [(None, "./prod?id=1"), ("u1", None), ("u1", "./home"), ("lone", "./prod?id=x")]
    clicks += [(f"u{rng.randrange(9)}", f"./prod?id={rng.randrange(12)}") for _ in range(60)]
    audience = {}
    for user, url in clicks:
        if user and url and url.startswith("./prod?id="):
            audience.setdefault(url, set()).add(user)
    expected = []
    for a, users in audience.items():
        near = sorted((-len(users & o) / len(users | o), -len(users & o), b) for b, o in audience.items() if b != a and users & o)
        expected += [(a, rank, b, -common, -share) for rank, (share, common, b) in enumerate(near[:5], 1)]
    df = spark.createDataFrame(clicks, "user_name string, url string")
    got = most_similar_audiences(df, few=few, block_users=3, block_products=5)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert most_similar_audiences(df.limit(0)).collect() == []


def test_running_word_count_over_packed_files(spark):
    """Many small files share a range; a long one is cut into several."""
    rng = random.Random(3)
    lines = [(f"f{f:03d}", n, " ".join(rng.choice("aab") for _ in range(3))) for f in range(40) for n in range(1, 60 if f == 7 else 3)]
    seen, expected = {}, []
    for file, n, value in lines:
        for pos, word in enumerate(value.split(" ")):
            seen[word] = seen.get(word, 0) + 1
            expected.append((file, n, pos, word, seen[word]))
    df = spark.createDataFrame(lines, "file_name string, line_no int, value string").repartition(5)
    got = W.running_word_count(df, max_group_rows=20, rows_per_range=50, lines_per_block=10)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    ranged = W._reading_ranges(W.tokenize(df), 50, 10).df
    assert ranged.select("_rng").distinct().count() <= len(expected) // 50 + 1
    assert ranged.where("file_name = 'f007'").select("_rng").distinct().count() > 1


class Diary:
    """Notes in a file what happens to it; fails on a row of value -1, and in setup if told to."""

    def __init__(self, folder, fail_setup=False):
        self.folder, self.fail_setup = folder, fail_setup

    def note(self, what):
        with open(f"{self.folder}/{self.task}", "a") as diary:
            diary.write(what + "\n")

    def setup(self, task_index):
        self.task = task_index
        self.note("setup")
        if self.fail_setup:
            raise ValueError("setup failed")

    def apply(self, batch, task_index):
        self.note("apply")
        if (batch["id"] == -1).any():
            raise ValueError("row failed")
        return batch

    def teardown(self):
        self.note("teardown")


@pytest.mark.parametrize(("first", "fail_setup"), [(0, False), (-1, False), (0, True)])
def test_task_functions_set_up_and_tear_down_once(spark, tmp_path, first, fail_setup):
    folder = str(tmp_path)
    rows = U.map_partitions(spark.range(first, 90, numPartitions=3), lambda: Diary(folder, fail_setup), "id long")
    if first < 0 or fail_setup:
        with pytest.raises(Exception, match="failed"):
            rows.collect()
    else:
        assert rows.count() == 90 and len(list(tmp_path.iterdir())) == 3
    for diary in tmp_path.iterdir():
        notes = diary.read_text().split()
        assert (notes[0], notes[-1]) == ("setup", "teardown")
        assert notes.count("setup") == notes.count("teardown") == 1


def test_peak_visitors_counts_every_millisecond(spark):
    """Stays that touch, overlap, repeat or cross the hour, and times at the ends of the range."""
    rng, hour, stay = random.Random(4), 3_600_000, 20
    clicks = [(f"u{rng.randrange(5)}", h * hour + rng.randrange(-40, 120)) for h in (-1, 0, 1, 7) for _ in range(25)]
    clicks += [("u1", hour * 3 - 20), ("u1", hour * 3 - 40), ("u2", hour * 5 - 1), (None, 5), ("u1", None)] + clicks[:4]
    present = {}
    for user, ts in clicks:
        for t in range(ts, ts + stay) if user and ts is not None else ():
            present.setdefault(t // hour * hour, {}).setdefault(t, set()).add(user)
    expected = []
    for start, moments in present.items():
        most = max(len(u) for u in moments.values())
        expected.append((start, most, min(t for t, u in moments.items() if len(u) == most)))
    highest, lowest = 2**63 - 1, -(2**63)
    expected.append((highest // hour * hour, 1, highest))
    schema = "user_name string, ts_ms long"
    got = peak_visitors(spark.createDataFrame(clicks + [("u1", highest), ("u1", lowest)], schema), stay)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert peak_visitors(spark.createDataFrame([], schema), stay).collect() == []
