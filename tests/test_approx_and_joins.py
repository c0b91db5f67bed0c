"""Approximate queries against exact answers, k-means acceptance rules, traffic joined to ranks."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulsegraph.plans import dumps, links, traffic
from pulsegraph.sources import dumps as src
from pulsegraph.sources.view_lines import views_from_lines


def valid_views(spark, tables):
    return views_from_lines(spark.read.parquet(f"{tables}/view_lines.parquet"))


@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_distinct_titles_within_bound(spark, request, scale):
    tables = request.getfixturevalue(scale)
    raw = spark.read.parquet(f"{tables}/dump_lines.parquet")
    exact = {r.ts: r.n for r in src.english_views(raw).groupBy("ts").agg(F.count_distinct("page_title").alias("n")).collect()}
    got = {r.ts: r.distinct_titles for r in dumps.approx_distinct_titles_per_hour(spark, tables).collect()}
    hours = {r.ts for r in src.latest_landings(raw).collect()}
    assert set(got) == hours
    for ts, est in got.items():
        n = exact.get(ts, 0)
        assert est == n if n < 100 else abs(est - n) <= 0.02 * n


def test_quantiles_within_rank_bound(spark, sf01):
    per_page = defaultdict(list)
    for r in valid_views(spark, sf01).collect():
        per_page[r.page_title].append(r.views)
    for r in traffic.approx_view_quantiles(spark, sf01).collect():
        vals = sorted(per_page[r.page_title])
        n = len(vals)
        assert r.n_lines == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(ranks) <= target + slack and max(ranks) >= target - slack


def test_top_pages_bounds(spark, sf01):
    totals = defaultdict(int)
    for r in valid_views(spark, sf01).collect():
        totals[r.page_title] += r.views
    ordered = sorted(totals.values(), reverse=True)
    t100 = ordered[min(99, len(ordered) - 1)]
    got = {r.page_title: r.total_views for r in traffic.approx_top_pages(spark, sf01).collect()}
    assert len(got) == min(100, len(totals))
    for t, v in got.items():
        assert abs(v - totals[t]) <= 0.01 * abs(totals[t]) and totals[t] >= 0.99 * t100
    assert all(t in got for t, v in totals.items() if v > 1.01 * t100)


def test_kmeans_acceptance(spark, sf01):
    pts = [(r.x, r.y) for r in traffic.hourly_total_views(spark, sf01).select(
        F.unix_seconds("ts").cast("double").alias("x"), F.col("total_views").cast("double").alias("y")).collect()]
    res = sorted(traffic.hourly_total_clusters(spark, sf01).collect(), key=lambda r: r.cluster)
    centres = [(r.centre_epoch, r.centre_views) for r in res]
    assert len(set(centres)) == 5 and [r.cluster for r in res] == list(range(5))
    assert [c[0] for c in centres] == sorted(c[0] for c in centres)
    members = defaultdict(list)
    cost = 0.0
    for x, y in pts:
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centres]
        members[d.index(min(d))].append((x, y))
        cost += min(d)
    assert sum(r.size for r in res) == len(pts)
    for r in res:
        assert r.size == len(members[r.cluster])
        mx = sum(p[0] for p in members[r.cluster]) / r.size
        my = sum(p[1] for p in members[r.cluster]) / r.size
        assert r.centre_epoch == pytest.approx(mx, rel=1e-3) and r.centre_views == pytest.approx(my, rel=1e-3)
        assert r.cost == pytest.approx(cost, rel=1e-9)


def test_cluster_cost_with_default_centres(spark, sf01):
    got = traffic.hourly_cluster_cost(spark, sf01).first()
    pts = [(r.x, r.y) for r in traffic.hourly_total_views(spark, sf01).select(
        F.unix_seconds("ts").cast("double").alias("x"), F.col("total_views").cast("double").alias("y")).collect()]
    mean = sum(p[1] for p in pts) / len(pts)
    start = 1709251200.0  # 2024-03-01 00:00 UTC, the first day of the tables
    centres = [(start + 86400 * (3 + 6 * i), mean) for i in range(5)]
    want = sum(min((x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centres) for x, y in pts)
    assert got.n_points == len(pts) and got.cost == pytest.approx(want, rel=1e-9)


def test_trending_with_rank_keeps_every_trending_page(spark, sf01):
    trend = {r.page_title: r.kdistance for r in traffic.trending_report(spark, sf01).collect()}
    ranks = {r.page_title: r.rank for r in links.pagerank_by_title(spark, sf01).collect()}
    got = {r.page_title: (r.kdistance, r.rank) for r in links.trending_with_rank(spark, sf01).collect()}
    assert set(got) == set(trend)
    for t, (k, rank) in got.items():
        assert k == trend[t] and rank == ranks.get(t.replace("_", " "))


def test_rank_vs_traffic_totals(spark, sf01):
    totals = defaultdict(int)
    for r in valid_views(spark, sf01).collect():
        totals[r.page_title.replace("_", " ")] += r.views
    ranks = {r.page_title for r in links.pagerank_by_title(spark, sf01).collect()}
    got = {r.page_title: r.total_views for r in links.rank_vs_traffic(spark, sf01).collect()}
    assert set(got) == ranks
    for t, v in got.items():
        assert v == totals.get(t)
