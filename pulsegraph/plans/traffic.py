"""Jobs over the hourly view text (``view_lines``) and view records (``view_records``)."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.times import ts_lit
from pulsegraph.operators import aggregates as agg
from pulsegraph.operators import cluster, patterns, similar
from pulsegraph.operators import result_tables as rt
from pulsegraph.operators import detection as det
from pulsegraph.session import checkpoint_dir, read_table
from pulsegraph.sources import text_formats as tf
from pulsegraph.sources.view_lines import malformed_count_lines, parse_view_lines, strict_rejects, views_from_lines
from pulsegraph.sources.view_records import views_from_records

log = logging.getLogger(__name__)


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_from_lines(read_table(spark, tables_dir, "view_lines"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_from_records(read_table(spark, tables_dir, "view_records"))


def end_of_newest_hour(views: DataFrame) -> Column:
    """The instant the newest hour of ``views`` closed: a scalar subquery, evaluated once."""
    return views.select(
        (F.date_trunc("hour", F.max("ts")) + F.expr("INTERVAL 1 HOUR")).alias("as_of")
    ).scalar()


def _as_of(views: DataFrame, as_of: datetime | str | None) -> Column:
    return end_of_newest_hour(views) if as_of is None else ts_lit(as_of)


# ---------------------------------------------------------------- parsing and validation

def view_lines_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the valid view lines: ``line_id, page_title, ts, views``."""
    return parse_view_lines(read_table(spark, tables_dir, "view_lines"))


def malformed_view_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines whose count is missing or not an integer (the legacy check): ``line_id, line, reason``."""
    bad = malformed_count_lines(read_table(spark, tables_dir, "view_lines"))
    if out_dir:
        tf.write_lines(bad, out_dir)
    return bad


def malformed_view_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line the strict parser rejects, with the first failed check."""
    return strict_rejects(read_table(spark, tables_dir, "view_lines"))


def view_records_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View records by field name: ``page_title, ts, views``; nothing dropped."""
    return _records(spark, tables_dir)


def duplicate_view_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys (page, hour) on two or more valid lines, with a conflict flag."""
    return agg.duplicate_keys(_views(spark, tables_dir))


# ---------------------------------------------------------------- totals and summaries

def total_views_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total views per page, least viewed first; optionally writes ``(total,title)`` lines."""
    totals = agg.total_views(_views(spark, tables_dir))
    order = [F.asc("total_views"), F.asc("page_title")]
    if out_dir:
        tf.write_sorted_report(totals, out_dir, tf.report_line(F.col("total_views"), F.col("page_title")), *order)
    return totals.orderBy(*order)


def hourly_total_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views over all pages per hour: ``ts, total_views, n_lines``."""
    return agg.hourly_totals(_views(spark, tables_dir))


def daily_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per page and UTC day, with the number of distinct hours."""
    return agg.daily_page_views(_views(spark, tables_dir))


def page_hour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct hours, first and last hour of each page's series."""
    return agg.page_hour_coverage(_views(spark, tables_dir))


def approx_top_pages(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most viewed pages and their totals."""
    return agg.top_pages(_views(spark, tables_dir), n)


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's median and 95th percentile of hourly views, rank error within 0.01%."""
    return agg.view_quantiles(_views(spark, tables_dir))


# ---------------------------------------------------------------- series scores

def trailing_mean_baseline(spark: SparkSession, tables_dir: str, k: int = det.BAND_FRAME) -> DataFrame:
    """Each row with its integer mean of the previous ``k`` rows."""
    return det.trailing_mean_rows(_views(spark, tables_dir), k)


def band_anomaly_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows leaving the band around the trailing four-row mean.

    With ``out_dir``, writes one ``(page_title,date)`` line per flagged row, the
    date printed like ``java.util.Date.toString`` in UTC.
    """
    flagged = det.band_anomalies(_views(spark, tables_dir))
    if out_dir:
        date = F.date_format("ts", "EEE MMM dd HH:mm:ss 'UTC' yyyy")
        tf.write_lines(flagged.select(tf.report_line(F.col("page_title"), date).alias("line")), out_dir)
    return flagged


def k_distance_scores(spark: SparkSession, tables_dir: str, k: int = det.OUTLIER_FRAME) -> DataFrame:
    """Every view record with its integer k-distance to the previous ``k`` rows."""
    return det.k_distance_rows(_records(spark, tables_dir), k, keep_all=True)


def weighted_average_scores(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return det.weighted_average_rows(_views(spark, tables_dir), k)


def weighted_average_legacy(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return det.weighted_average_rows(_views(spark, tables_dir), k, legacy=True)


def exponential_average_scores(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return det.exponential_average_rows(_views(spark, tables_dir), k)


def exponential_average_legacy(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return det.exponential_average_rows(_views(spark, tables_dir), k, legacy=True)


def outlier_points(
    spark: SparkSession, tables_dir: str, k: int = det.OUTLIER_FRAME, threshold: int = det.OUTLIER_THRESHOLD
) -> DataFrame:
    """View records whose k-distance exceeds the threshold."""
    return det.outlier_points(_records(spark, tables_dir), k, threshold)


def outlier_episode_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outlier episodes of the view records, sorted by title then start.

    With ``out_dir``, writes headerless CSV lines ``title,distance,start,end``.
    """
    ep = det.outlier_episodes(_records(spark, tables_dir))
    order = [F.asc("page_title"), F.asc("start_timestamp")]
    if out_dir:
        tf.write_lines(tf.episodes_csv_lines(ep.orderBy(*order)), out_dir)
    return ep.orderBy(*order)


def outlier_episodes_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes as the legacy output emitted them: each page's last episode is lost."""
    return det.outlier_episodes(_records(spark, tables_dir), drop_last=True)


def episodes_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Episode CSV lines that survive commas and quotes in titles."""
    lines = tf.episodes_csv_lines(det.outlier_episodes(_records(spark, tables_dir)))
    if out_dir:
        tf.write_lines(lines, out_dir)
    return lines


# ---------------------------------------------------------------- recent window and trending

def recent_views(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None, days: int = 3) -> DataFrame:
    """Rows of the last ``days`` before ``as_of`` (default: the end of the newest hour)."""
    v = _views(spark, tables_dir)
    return det.recent_views(v, _as_of(v, as_of), days)


def active_pages(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Recent rows of pages that never fell below five views in the window."""
    v = _views(spark, tables_dir)
    return det.active_pages(det.recent_views(v, _as_of(v, as_of)))


def trending_report(
    spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None, out_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Trending pages by summed k-distance over the 24 newer rows, highest first.

    ``as_of`` defaults to the end of the newest hour in the data. With
    ``out_dir``, writes ``(kdistance,page_title)`` lines. With ``root``, replaces the SQL
    table ``trending``, whose files lie there, and reads the report from it.
    """
    v = _views(spark, tables_dir)
    tr = det.trending(v, _as_of(v, as_of))
    if root:
        rt.replace_trending(tr, root)
        tr = spark.table("trending")
    order = [F.desc("kdistance"), F.asc("page_title")]
    if out_dir:
        tf.write_sorted_report(tr, out_dir, tf.report_line(F.col("kdistance"), F.col("page_title")), *order)
    return tr.orderBy(*order)


# ---------------------------------------------------------------- clustering

def hourly_total_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """K-means of hours by (epoch seconds, total views): centres, sizes and the total cost."""
    checkpoint_dir(spark)
    points = cluster.hour_points(_views(spark, tables_dir)).cache()
    centres = cluster.kmeans_centres(points, k)
    summary = cluster.cluster_summary(points, centres).checkpoint()
    points.unpersist()
    return summary


def hourly_cluster_cost(
    spark: SparkSession, tables_dir: str, centres: list[tuple[float, float]] | None = None, dates: list[datetime] | None = None
) -> DataFrame:
    """Sum of squared distances from the hourly total points to their nearest centre.

    Centres are given as ``(epoch seconds, views)``, or as ``dates`` with the mean hourly total. Without
    either, five are spread over the days the data spans, each at that mean.
    """
    points = cluster.hour_points(_views(spark, tables_dir))
    if centres is not None:
        found = cluster.literal_centres(centres)
    else:
        found = cluster.dated_centres(points, dates) if dates else cluster.spread_centres(points)
    return cluster.nearest_cost(points, found)


# ---------------------------------------------------------------- keyed result tables

def result_tables_load(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: datetime | str | None = None) -> DataFrame:
    """Load views, outlier episodes and trending scores into three keyed tables.

    Returns the loadable ``views`` table (``page_title, timestamp, views int``).
    With ``root``, replaces the tables ``views``, ``anomalies`` and ``trending`` of the
    current database, whose files lie there, and reports the quarantined row counts of each.
    """
    views = _views(spark, tables_dir).withColumnRenamed("ts", "timestamp")
    if root:
        episodes = det.outlier_episodes(_records(spark, tables_dir))
        v = _views(spark, tables_dir)
        trending = det.trending(v, _as_of(v, as_of))
        for name, df in (("views", views), ("anomalies", episodes), ("trending", trending)):
            rt.replace_table(df, name, root)
    return rt.loadable(views, "views")


def result_tables_lookup(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: datetime | str | None = None) -> DataFrame:
    """Load the three result tables, then read them by name: one row for each page in any of them.

    ``page_title, total_views, last_seen`` come from ``views``, ``episodes`` (0 when none)
    and ``highest_value`` from ``anomalies``, ``kdistance`` from ``trending``. ``root``
    defaults to a fresh folder under the session's checkpoint folder.
    """
    result_tables_load(spark, tables_dir, root or f"{checkpoint_dir(spark).rstrip('/')}/result-tables-{uuid4().hex}", as_of)
    views = spark.table("views").groupBy("page_title").agg(F.sum("views").alias("total_views"), F.max("timestamp").alias("last_seen"))
    peaks = spark.table("anomalies").groupBy("page_title").agg(F.count("*").alias("episodes"), F.max("highest_value").alias("highest_value"))
    joined = views.join(peaks, "page_title", "full").join(spark.table("trending"), "page_title", "full")
    return joined.fillna(0, ["episodes"]).select("page_title", "total_views", "last_seen", "episodes", "highest_value", "kdistance")


# ---------------------------------------------------------------- what is usual for a page

def _keyed_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of table ``views``: one for each page and time."""
    return result_tables_load(spark, tables_dir).withColumnRenamed("timestamp", "ts")


def weekly_pattern_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose views leave the band around the page's median for that hour of the week."""
    return patterns.weekly_anomalies(_keyed_views(spark, tables_dir))


def lasting_traffic_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a page's traffic moved to a new lasting level, with its mean daily views before and after."""
    return patterns.lasting_shifts(_keyed_views(spark, tables_dir))


def similar_traffic_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page the five pages whose hourly views rise and fall with its own, to suggest related reading."""
    return similar.similar_pages(_keyed_views(spark, tables_dir))


def next_day_forecast(spark: SparkSession, tables_dir: str, cut: datetime | str | None = None) -> DataFrame:
    """Expected hourly views of every page for the day from ``cut`` on (default: the end of the newest hour).

    Where the table already has rows of that day, the forecast's summed error and that of
    repeating the day before are logged.
    """
    views = _keyed_views(spark, tables_dir)
    if cut is None:
        cut = datetime.fromtimestamp(views.select(F.unix_seconds(end_of_newest_hour(views))).first()[0], timezone.utc).replace(tzinfo=None)
    forecast = patterns.next_day(views, cut)
    ahead = views.filter(F.col("ts") >= ts_lit(cut) - F.expr("INTERVAL 24 HOURS"))
    log.info("summed errors: %s", patterns.forecast_error(ahead, forecast).first())
    return forecast
