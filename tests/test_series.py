"""Per-page series scores on hand-derived series, and independence from row order and partitioning."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pulsegraph.operators import detection as det

SCHEMA = "page_title string, ts timestamp, views bigint"


def series(name, vals, start=datetime(2024, 1, 1)):
    return [(name, start + timedelta(hours=i), v) for i, v in enumerate(vals)]


def frame(spark, *parts):
    return spark.createDataFrame([r for p in parts for r in p], SCHEMA)


def test_band_edges(spark):
    v = frame(spark, series("a", [100, 100, 100, 100, 151]), series("b", [10, 10, 10, 10, 150]),
              series("c", [1000] * 4 + [499]), series("d", [1000] * 4 + [500]), series("e", [200] * 4 + [300]),
              series("f", [200, 201, 201, 201, 301]), series("g", [1, 1, 1, 999]))
    got = {(r.page_title, r.views, r.baseline) for r in det.band_anomalies(v).collect()}
    assert got == {("a", 151, 100), ("c", 499, 1000), ("f", 301, 200)}


def test_k_distance_cases(spark):
    v = frame(spark, series("s", [1] * 5 + [20001] + [1] * 6), series("t", [1] * 4 + [10005, 1]),
              series("u", [1] * 4 + [10006, 1]), series("z", [1] * 5 + [0]))
    got = {}
    for r in det.k_distance_rows(v, 5, keep_all=True).collect():
        got.setdefault(r.page_title, []).append((r.ts, r.kdistance))
    assert [k for _, k in sorted(got["s"])] == [0, 4000, 4000, 4000, 4000, 4000, 0]
    assert got["t"][0][1] == 2000 and got["u"][0][1] == 2001 and got["z"][0][1] is None
    pts = det.outlier_points(v, 5, 2000).collect()
    assert {(r.page_title, r.kdistance) for r in pts} == {("s", 4000), ("u", 2001)}


def test_averages(spark):
    v = frame(spark, series("w", [10, 20, 30, 40]))
    last = lambda df, c: df.orderBy(F.desc("ts")).first()[c]
    assert last(det.weighted_average_rows(v, 3), "wma") == pytest.approx(140 / 6)
    assert last(det.weighted_average_rows(v, 3, legacy=True), "wma") == 13
    assert last(det.exponential_average_rows(v, 3), "ema") == pytest.approx(32.5)
    assert last(det.exponential_average_rows(v, 3, legacy=True), "ema") == 20
    assert det.trailing_mean_rows(frame(spark, series("f", [200, 201, 201, 201, 301])), 4).first().baseline == 200


def test_trending_cases(spark):
    v = frame(spark, series("p", [10, 10] + [100] * 24), series("q", [100] * 24 + [10, 10]),
              series("r", [4, 10] + [100] * 24), series("x", [10] + [100] * 23))
    got = {r.page_title: r.kdistance for r in det.trending(v, datetime(2024, 1, 2, 2)).collect()}
    assert got == {"p": 17}


def test_recent_and_active_bounds(spark):
    v = frame(spark, [("a", datetime(2024, 1, 1), 9), ("a", datetime(2024, 1, 1, 1), 9), ("a", datetime(2024, 1, 5), 9),
                      ("b", datetime(2024, 1, 3), 4), ("b", datetime(2024, 1, 3, 1), 50)])
    recent = det.recent_views(v, datetime(2024, 1, 4))
    assert sorted((r.page_title, r.ts) for r in recent.collect()) == [
        ("a", datetime(2024, 1, 1, 1)), ("a", datetime(2024, 1, 5)),
        ("b", datetime(2024, 1, 3)), ("b", datetime(2024, 1, 3, 1))]
    assert {r.page_title for r in det.active_pages(recent).collect()} == {"a"}


def test_episode_gap_and_last(spark):
    base = datetime(2024, 1, 1)
    pts = spark.createDataFrame(
        [("p", base + timedelta(hours=h), 1, d) for h, d in [(0, 2500), (6, 3000), (13, 2100), (14, 2200), (30, 9000)]],
        "page_title string, ts timestamp, views bigint, kdistance bigint")
    want = [(base, base + timedelta(hours=6), 3000), (base + timedelta(hours=13), base + timedelta(hours=14), 2200),
            (base + timedelta(hours=30), base + timedelta(hours=30), 9000)]
    got = sorted((r.start_timestamp, r.end_timestamp, r.highest_value) for r in det.episodes(pts).collect())
    assert got == want
    assert sorted((r.start_timestamp, r.end_timestamp, r.highest_value)
                  for r in det.episodes(pts, drop_last=True).collect()) == want[:2]


def test_hot_copy_group_keeps_every_row(spark):
    # A made-up page whose one (hour, views) pair repeats 200,000 times.
    hot = spark.range(200_000).select(F.lit("h").alias("page_title"),
                                      F.lit("2024-01-01 03:00:00").cast("timestamp").alias("ts"),
                                      F.lit(50).cast("bigint").alias("views"))
    v = frame(spark, series("h", [5, 5, 5])).unionByName(hot)
    rows = det.k_distance_rows(v, 2, keep_all=True)
    counts = {(r.views, r.kdistance): r["count"] for r in rows.groupBy("views", "kdistance").count().collect()}
    assert counts == {(5, 0): 1, (50, 0): 200_000}


def test_results_do_not_depend_on_order_or_partitioning(spark, sf001):
    from pulsegraph.sources.view_lines import views_from_lines

    v = views_from_lines(spark.read.parquet(f"{sf001}/view_lines.parquet"))
    shuffled = v.orderBy(F.rand(7)).repartition(5)
    for fn in (det.band_anomalies, lambda d: det.k_distance_rows(d, 5, keep_all=True), det.outlier_episodes):
        a = sorted(tuple(r) for r in fn(v).collect())
        b = sorted(tuple(r) for r in fn(shuffled).collect())
        assert a == b


def test_day_chunks_equal_one_chunk(spark):
    from pulsegraph.operators import series as s

    # Made-up series: one row every three days, a dense day with copies, and a sparse tail.
    start = datetime(2024, 1, 1)
    rows = [("p", start + timedelta(days=3 * i), v) for i, v in enumerate([5, 900, 7, 3000, 1, 1, 20000, 4])]
    rows += [("p", start + timedelta(days=30, hours=h), 10 + h) for h in range(24)] * 2
    rows += [("q", start + timedelta(hours=7 * i), (i * 37) % 11) for i in range(60)]
    v = frame(spark, rows)

    def collect(chunk, newest_first):
        f = s.previous_frames(v, 5, newest_first=newest_first, chunk_seconds=chunk)
        return sorted((r.page_title, r.ts, r.views, tuple(r.prev), r.mult) for r in f.collect())

    for newest_first in (False, True):
        whole = collect(10**9, newest_first)
        assert collect(86_400, newest_first) == whole
        assert collect(3_600, newest_first) == whole
