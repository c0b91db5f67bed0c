"""Aggregates over the hourly series and the raw dumps.

Every aggregate here is a hash aggregate with a map-side partial step, so hot
pages or hours are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.once import evaluate_once
from pulsegraph.functions.times import hour_from_file_name

#: Hours whose sketch estimate is below this are recounted exactly.
EXACT_RECOUNT_BELOW = 1000
#: log2 of the HyperLogLog sketch's buckets: 2^16 buckets give a relative standard error near 0.4%.
DISTINCT_LG_K = 16


def total_views(views: DataFrame) -> DataFrame:
    """``page_title, total_views``: the sum of each page's views in 64 bits."""
    return views.groupBy("page_title").agg(F.sum("views").cast("bigint").alias("total_views"))


def hourly_totals(views: DataFrame) -> DataFrame:
    """``ts, total_views, n_lines``: views over all pages per timestamp, rows counted."""
    return views.groupBy("ts").agg(
        F.sum("views").cast("bigint").alias("total_views"), F.count(F.lit(1)).alias("n_lines")
    )


def daily_page_views(views: DataFrame) -> DataFrame:
    """``page_title, day, views, hours``: per UTC day, the summed views and distinct hours."""
    return views.groupBy("page_title", F.to_date("ts").alias("day")).agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct("ts").alias("hours"),
    )


def page_hour_coverage(views: DataFrame) -> DataFrame:
    """``page_title, n_lines, n_hours, first_ts, last_ts``: how sparse each page's series is."""
    return views.groupBy("page_title").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("ts").alias("n_hours"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def duplicate_keys(views: DataFrame) -> DataFrame:
    """Keys ``(page_title, ts)`` carried by two or more rows.

    ``n_lines`` counts the rows, ``n_values`` the distinct view counts among
    them, and ``conflict`` marks keys whose rows disagree. Copies are first
    combined per ``(page_title, ts, views)``.
    """
    per_value = views.groupBy("page_title", "ts", "views").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("page_title", "ts")
        .agg(F.sum("_n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_values"))
        .filter(F.col("n_lines") >= 2)
        .withColumn("conflict", F.col("n_values") > 1)
    )


def top_pages(views: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most viewed pages with their totals, largest first.

    Totals are exact (a partial-aggregated sum), and the ranking is a per-task
    top-``n`` merged on one task, never a global sort of all pages.
    """
    return total_views(views).orderBy(F.desc("total_views"), F.asc("page_title")).limit(n)


def view_quantiles(views: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``page_title, n_lines, p50, p95`` with rank error at most ``n / accuracy``.

    Quantile summaries merge map-side, so a page with very many rows is
    summarised in parallel.
    """
    q = F.percentile_approx("views", [0.5, 0.95], accuracy)
    return views.groupBy("page_title").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "page_title",
        "n_lines",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
    )


def distinct_titles_per_hour(views: DataFrame) -> DataFrame:
    """``ts, distinct_titles``: distinct titles per hour, estimated with a sketch.

    Each hour gets a HyperLogLog sketch (relative standard error about 0.4%,
    so 2% is about five standard errors). Sketches start as small exact lists
    and merge map-side, so only sketches cross the network. Hours whose
    estimate is below :data:`EXACT_RECOUNT_BELOW` are then recounted exactly,
    which shuffles only the titles of those small hours.
    """
    est = views.groupBy("ts").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("page_title", DISTINCT_LG_K)).alias("_est")
    )
    small = est.filter(F.col("_est") < EXACT_RECOUNT_BELOW).select("ts")
    exact = (
        views.join(small, "ts", "left_semi")
        .groupBy("ts")
        .agg(F.count_distinct("page_title").alias("_exact"))
    )
    return est.join(exact, "ts", "left").select(
        "ts", F.coalesce("_exact", "_est").cast("bigint").alias("distinct_titles")
    )


def ingest_stats(views: DataFrame) -> DataFrame:
    """``ts, pages_viewed, total_views``: kept lines (not distinct titles) and summed views per hour."""
    return views.groupBy("ts").agg(
        F.count(F.lit(1)).alias("pages_viewed"), F.sum("views").cast("bigint").alias("total_views")
    )


def project_hourly_lines(fields: DataFrame) -> DataFrame:
    """``ts, project, n_lines, n_valid, views`` over all projects of the dump fields."""
    return fields.groupBy("ts", "project").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.sum("views").cast("bigint").alias("views"),
    )


def landing_summary(fields: DataFrame) -> DataFrame:
    """One row per landing: ``file_name, landed_at, ts, n_lines, n_english, english_views``."""
    found = fields.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("english"), 1)).alias("n_english"),
        F.coalesce(F.sum(F.when(F.col("english"), F.col("views"))), F.lit(0)).cast("bigint").alias("english_views"),
    )
    numbers = ["n_lines", "n_english", "english_views"]
    parsed = evaluate_once(found, found.columns, ts=hour_from_file_name(F.col("file_name")))
    return parsed.select("file_name", "landed_at", "ts", *numbers)


def traffic_cube(hourly: DataFrame) -> DataFrame:
    """``project, day, hour, n_lines, n_valid, views`` at every level; null stands for all.

    Takes :func:`project_hourly_lines`, so the lines are summed once and only those sums are repeated for each level.
    """
    parts = hourly.select("project", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), "n_lines", "n_valid", "views")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return parts.cube("project", "day", "hour").agg(*map(total, ("n_lines", "n_valid", "views")))
