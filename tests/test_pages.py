"""Steps between pages, against the rule applied click by click."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwise.operators.pages import page_views, transitions

SCHEMA = "seq bigint, event_id bigint, user_name string, url string, ts_ms bigint"


def _clicks():
    """Clicks with nulls, equal times, events delivered again with other values, and rows that come twice."""
    rng = random.Random(9)
    rows = [
        (i, rng.randrange(1200), rng.choice(["a", "a", "a", "b", "c", None]), rng.choice(["./x", "./y", "./z", None]),
         rng.choice([None, *[rng.randrange(-60_000, 900_000)] * 9]))
        for i in range(1500)
    ]
    return rows + rows[::7]


def _steps(rows, gap):
    first = {}
    for row in sorted(rows, key=lambda r: r[0]):
        first.setdefault(row[1], row)
    mine, counts = {}, Counter()
    for seq, _, user, url, ts in first.values():
        if None not in (user, url, ts):
            mine.setdefault(user, []).append((ts, seq, url))
    for clicks in mine.values():
        clicks.sort()
        counts.update((a[2], b[2]) for a, b in zip(clicks, clicks[1:]) if b[0] - a[0] <= gap)
    return counts


@pytest.mark.parametrize("limits", [{}, {"rows_per_range": 40, "max_group_rows": 200}])
def test_steps_of_odd_clicks(spark, limits):
    """The same whether no user is cut into ranges or the busiest one is."""
    clicks = spark.createDataFrame(_clicks(), SCHEMA)
    got = transitions(page_views(clicks), 2000, sized_by=clicks, **limits).collect()
    assert {(r.from_url, r.to_url): r.cnt for r in got} == _steps(_clicks(), 2000)
    assert sum(r.share for r in got) == pytest.approx(len({r.from_url for r in got}))


def test_no_clicks_no_steps(spark):
    clicks = spark.createDataFrame([], SCHEMA)
    assert transitions(page_views(clicks), 2000, sized_by=clicks).collect() == []


def test_views_are_made_once_and_shuffled_without_copies(spark):
    """Ranges are sized without making the views, and no value is shuffled both by itself and in a struct."""
    clicks = spark.createDataFrame(_clicks(), SCHEMA)
    views = page_views(clicks).where(F.raise_error(F.lit("the views were made")).isNull())
    node, by_user = transitions(views, 2000, sized_by=clicks)._jdf.queryExecution().executedPlan().initialPlan(), []
    while node.children().size():
        if node.nodeName() == "Exchange" and "user_name" in node.outputPartitioning().toString():
            by_user.append(node.schema().simpleString())
        node = node.children().head()
    assert len(by_user) == 1 and by_user[0].count("url") == 1 and "struct<ts_ms" not in by_user[0]
