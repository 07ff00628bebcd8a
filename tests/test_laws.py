"""Jobs without reference SQL, checked against brute force or their stated bounds."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators import layout as operators_layout
from clickwise.operators.udfs import aggregate_by_key
from clickwise.plans import layout, sessions, sketches, udfs, windows
from clickwise.sources.numbers import read_sharded_numbers
from clickwise.sources.tables import read_clicks, read_numbers
from clickwise.streaming import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _clicks(tables, cols, where="TRUE"):
    return duckdb.sql(f"SELECT {cols} FROM '{tables}/click_events.parquet' WHERE {where} ORDER BY seq").fetchall()


def test_session_user_count_equals_sequential_rule(spark, tables):
    got = sorted(tuple(r) for r in sessions.session_user_count(spark, tables).collect())
    mark, open_by_user = None, {}
    for seq, user, ts in _clicks(tables, "seq, user_name, ts_ms", "ts_ms IS NOT NULL"):
        if user is not None and (mark is None or ts + 2000 > mark):
            spans = open_by_user.setdefault(user, [])
            hit = [s for s in spans if (mark is None or s[1] > mark) and s[0] <= ts + 2000 and ts <= s[1]]
            for s in hit:
                spans.remove(s)
            spans.append([min([ts] + [s[0] for s in hit]), max([ts + 2000] + [s[1] for s in hit]), 1 + sum(s[2] for s in hit)])
        mark = ts if mark is None else max(mark, ts)
    expected = sorted((u, c, a, b) for u, spans in open_by_user.items() for a, b, c in spans)
    assert got == expected


def test_random_shards_repeatable_and_even(spark, tables):
    first = {r.seq: r.shard for r in layout.random_shards(spark, tables).collect()}
    again = {r.seq: r.shard for r in layout.random_shards(spark, tables).collect()}
    assert first == again
    n = len(first)
    for shard in range(4):
        share = sum(1 for s in first.values() if s == shard) / n
        assert 0.23 <= share <= 0.27
    hot = duckdb.sql(f"SELECT seq FROM '{tables}/click_events.parquet' WHERE user_name = 'mika_r'").fetchall()
    assert {first[s] for (s,) in hot} == {0, 1, 2, 3}


def test_rebalance_even(spark, tables):
    df = layout.rebalance(spark, tables)
    rows = df.collect()
    assert len({r.seq for r in rows}) == len(rows)
    sizes = [sum(1 for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) <= min(sizes) * 1.01 + spark.sparkContext.defaultParallelism


def test_route_by_key_leaves_third_shard_empty(spark, tables):
    rows = layout.route_by_key(spark, tables).collect()
    assert {r.shard for r in rows} <= {0, 1}
    assert all(r.shard == (0 if r.value is None else r.value % 2) for r in rows)


def test_heavy_hitters_bounds(spark, tables):
    got = {r.url: r.est_cnt for r in sketches.url_heavy_hitters_approx(spark, tables).collect()}
    counts = dict(duckdb.sql(f"SELECT url, count(*) FROM '{tables}/click_events.parquet' WHERE url IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    for url, c in counts.items():
        if c >= 0.01 * n:
            assert url in got
        if c < 0.009 * n:
            assert url not in got
    for url, est in got.items():
        assert abs(est - counts[url]) <= 0.001 * n


def test_delay_quantile_ranks(spark, tables):
    got = {r.hour_start_ms: r for r in sketches.arrival_delay_quantiles(spark, tables).collect()}
    rows = duckdb.sql(
        f"SELECT (epoch_us(arrived_at) // 1000 // 3600000) * 3600000 AS h, epoch_us(arrived_at) // 1000 - ts_ms AS d "
        f"FROM '{tables}/click_events.parquet' WHERE ts_ms IS NOT NULL"
    ).fetchall()
    by_hour = {}
    for h, d in rows:
        by_hour.setdefault(h, []).append(d)
    assert set(got) == set(by_hour)
    for h, ds in by_hour.items():
        ds.sort()
        r = got[h]
        assert r.rows == len(ds)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            exact = math.ceil(q * len(ds))
            lo = ds.index(v) + 1
            hi = len(ds) - ds[::-1].index(v)
            assert lo - 0.01 * len(ds) <= exact <= hi + 0.01 * len(ds)


def test_unique_visitor_estimates(spark, tables):
    exact = {r.window_start_ms: r.uv for r in windows.sliding_unique_visitors(spark, tables).collect()}
    est = {r.window_start_ms: r.uv_est for r in windows.sliding_unique_visitors_approx(spark, tables).collect()}
    assert set(exact) == set(est)
    close = sum(1 for k in exact if abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]))
    assert close >= 0.99 * len(exact)
    assert all(abs(est[k] - exact[k]) <= max(2, 0.15 * exact[k]) for k in exact)
    daily = {r.day.isoformat(): r.uv_est for r in windows.daily_unique_visitors_approx(spark, tables).collect()}
    truth = duckdb.sql(
        f"SELECT CAST(CAST(epoch_ms(ts_ms) AS DATE) AS VARCHAR), count(DISTINCT user_name) FROM '{tables}/click_events.parquet' "
        "WHERE ts_ms IS NOT NULL AND user_name IS NOT NULL GROUP BY 1"
    ).fetchall()
    for day, uv in truth:
        assert abs(daily[day] - uv) <= max(2, 0.02 * uv)


def test_partition_map_lengths_and_tasks(spark, tables):
    rows = udfs.udf_partition_map(spark, tables).collect()
    urls = dict(_clicks(tables, "seq, url"))
    assert len(rows) == len(urls)
    for r in rows:
        assert r.url_len == (None if urls[r.seq] is None else len(urls[r.seq]))
        assert r.task >= 0


def test_leaderboard_explodes_to_top_n(spark, tables):
    board = windows.url_leaderboard_report(spark, tables).collect()
    flat = sorted((b.window_start_ms, e.rank, e.url, e.cnt) for b in board for e in b.top)
    top = sorted((r.window_start_ms, r.rank, r.url, r.cnt) for r in windows.url_top_n_sliding(spark, tables).collect())
    assert flat == top


def test_partitions_hold_one_shard_each(spark, tables):
    clicks = read_clicks(spark, tables).select("seq")
    for laid in (operators_layout.random_shards(clicks, 3, parts=4), operators_layout.rebalance(clicks, 3, parts=4)):
        held = laid.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("shard").alias("shards"), F.first("shard").alias("shard")).collect()
        assert {r.shards for r in held} == {1} and len(held) == 12
        assert sorted(r.shard for r in held) == [0] * 4 + [1] * 4 + [2] * 4


def test_routing_a_stream(spark, tables, tmp_path):
    numbers = read_numbers(spark, tables)
    numbers.repartition(3).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(numbers.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    routed = operators_layout.route_by_key(stream, F.coalesce(F.pmod("value", F.lit(2)), F.lit(0)), 3)
    jobs.append_lines(routed, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).select("seq", "value", "shard").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, layout.route_by_key(spark, tables).collect()))


def test_accumulators_handed_on_early_merge_to_the_same(spark, tables):
    """More keys than a task may keep open, and one key in every task."""
    rows = spark.range(0, 600, numPartitions=6).selectExpr("if(id % 3 = 0, 'hot', concat('u', id % 50)) AS user_name", "concat('p', id % 7) AS url")
    schema = T.StructType([rows.schema["user_name"], T.StructField("clicks", T.LongType()), T.StructField("distinct_urls", T.LongType()), T.StructField("ratio", T.DoubleType())])
    got = aggregate_by_key(rows, "user_name", udfs.ClicksPerUrl(), schema, max_open=2)
    expected = rows.groupBy("user_name").agg(F.count("*").alias("clicks"), F.count_distinct("url").alias("distinct_urls"))
    assert sorted(tuple(r)[:3] for r in got.collect()) == sorted(map(tuple, expected.collect()))


def test_sharded_source_reads_folders_and_streams(spark, tables, tmp_path):
    folder, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "ck"))
    numbers = read_numbers(spark, tables)
    half = F.pmod("seq", F.lit(2)) == 0

    def run():
        stream = read_sharded_numbers(spark, folder, 2, stream=True)
        query = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).start()
        query.processAllAvailable()
        query.stop()

    numbers.limit(0).write.parquet(folder)
    assert read_sharded_numbers(spark, folder).collect() == []
    numbers.where(half).repartition(3).write.mode("append").parquet(folder)
    run()
    numbers.where(~half).repartition(2).write.mode("append").parquet(folder)
    run()
    expected = sorted((r.value % 2, r.seq, r.value) for r in numbers.where("value IS NOT NULL").collect() if r.value >= 0 or r.value % 2 == 0)
    assert sorted(map(tuple, read_sharded_numbers(spark, folder).collect())) == expected
    assert sorted(map(tuple, spark.read.parquet(out).select("task", "seq", "value").collect())) == expected
