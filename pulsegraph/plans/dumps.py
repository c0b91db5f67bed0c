"""Jobs over the raw hourly page-count dumps (``dump_lines``).

The dump rule shared by all of them: decode a line as Latin-1, split on single
spaces into project, title and count; the line's hour comes from its file's
name; a counting line has project exactly ``en``, three or more fields and a
count matching ``[+-]?\\d+``; titles stay as decoded; only each hour's latest
landing counts and its repeated lines all count.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.titles import canonical_title
from pulsegraph.functions.times import floor_utc, format_text_time, to_hour, ts_lit
from pulsegraph.operators import aggregates as agg
from pulsegraph.operators import detection as det
from pulsegraph.operators import history, reach
from pulsegraph.operators import publish as pub
from pulsegraph.session import checkpoint_dir, read_table
from pulsegraph.sources import dumps as src
from pulsegraph.sources import text_formats as tf

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def _hour(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.replace(minute=0, second=0, microsecond=0)


def _span_days(landed: DataFrame) -> tuple[Column, Column]:
    """Default range: the whole UTC days spanned by the landed hours (scalar subqueries)."""
    start = landed.select(floor_utc(F.min("ts"), 86400)).scalar()
    end = landed.select(floor_utc(F.max("ts"), 86400) + F.expr("INTERVAL 24 HOURS")).scalar()
    return start, end


def _range(landed: DataFrame, start, end) -> tuple[Column, Column]:
    if start is None or end is None:
        ds, de = _span_days(landed)
        return (ds if start is None else to_hour(ts_lit(start))), (de if end is None else to_hour(ts_lit(end)))
    return to_hour(ts_lit(start)), to_hour(ts_lit(end))


# ---------------------------------------------------------------- scans and summaries

def dump_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line, every landing, as typed fields with the hour from its file name."""
    return src.dump_fields(_raw(spark, tables_dir)).select(
        "line_id", "ts", "project", "page_title", "views_raw"
    )


def dump_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One manifest row per landing, replays included: hour, line counts, English views."""
    return agg.landing_summary(src.dump_fields(_raw(spark, tables_dir)))


def project_hourly_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid lines and views per project and hour (latest landing of each hour)."""
    raw = _raw(spark, tables_dir)
    return agg.project_hourly_lines(src.keep_latest_landing(src.dump_fields(raw), raw))


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid lines and views by project, day and hour of the day, at every level; null stands for all."""
    return agg.traffic_cube(project_hourly_lines(spark, tables_dir))


def _per_landed_hour(raw: DataFrame, per_hour: DataFrame, fill: dict) -> DataFrame:
    """One row per landed hour; hours without English lines get ``fill``."""
    hours = src.latest_landings(raw).select("ts")
    return hours.join(per_hour, "ts", "left").fillna(fill)


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed hour: English lines kept (not distinct titles) and their summed views."""
    raw = _raw(spark, tables_dir)
    stats = agg.ingest_stats(src.english_views(raw))
    return _per_landed_hour(raw, stats, {"pages_viewed": 0, "total_views": 0})


def approx_distinct_titles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed hour, the estimated number of distinct English titles (exact when small)."""
    raw = _raw(spark, tables_dir)
    est = agg.distinct_titles_per_hour(src.english_views(raw))
    return _per_landed_hour(raw, est, {"distinct_titles": 0})


def missing_hours(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Hours of ``[start, end)`` for which no dump landed.

    The range defaults to the whole UTC days spanned by the landed files.
    """
    landed = src.landings(_raw(spark, tables_dir)).select("ts")
    s, e = _range(landed, start, end)
    return pub.missing_hours(landed, s, e)


def english_dump_copy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines beginning with the bytes ``en `` from every landing, copied byte for byte.

    With ``out_dir``, writes them as text, one folder per source file.
    """
    raw = _raw(spark, tables_dir)
    if out_dir:
        src.write_english_copy(raw, out_dir)
    return src.english_lines(raw)


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    """``root``, or a fresh folder under the session's checkpoint folder."""
    return root or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def archive_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """English views of every landing with the time for which they were valid; writes table ``history`` under ``root``.

    :func:`pulsegraph.operators.history.views_at` reads the archive of any past moment from it.
    """
    root = _root(spark, root, "history")
    history.write_history(history.view_history(_raw(spark, tables_dir)), root)
    return history.read_history(spark, root)


def title_reach_by_range(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """How many English titles each day, and each seven days up to it, had, and which led.

    Stores one small summary for each landed hour under ``root`` and answers from these alone.
    """
    raw, root = _raw(spark, tables_dir), _root(spark, root, "titles")
    reach.store_summaries(reach.hourly_summaries(src.english_views(raw), src.latest_landings(raw)), root)
    summaries = reach.read_summaries(spark, root)
    return reach.title_reach(summaries, reach.day_ranges(summaries))


# ---------------------------------------------------------------- ingest and publishing

def retention_window(spark: SparkSession, tables_dir: str, hour=None, days: int = pub.RETENTION_DAYS) -> DataFrame:
    """The rolling table's rows after publishing ``hour``: English views of ``(hour - days, hour]``.

    ``hour`` defaults to the newest landed hour.
    """
    raw = _raw(spark, tables_dir)
    newest = src.landings(raw).select(F.max("ts")).scalar() if hour is None else to_hour(ts_lit(hour))
    window = src.lines_between(raw, newest - F.make_interval(days=F.lit(days)), newest + F.expr("INTERVAL 1 HOUR"))
    return pub.retention_filter(src.english_views(window), newest, days)


def ingest_hour(raw: DataFrame, hour: datetime, root: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Ingest one hour of ``raw`` lines, wherever they were read from; see :func:`hourly_ingest`.

    ``landed`` is the table of landings where it is known without reading the lines.
    """
    first, end = ts_lit(hour), ts_lit(hour) + F.expr("INTERVAL 1 HOUR")
    lines = src.lines_between(raw, first, end, landed)
    files = src.landings(lines) if landed is None else landed.filter((F.col("ts") >= first) & (F.col("ts") < end))
    views = src.english_views(lines, files)
    if root and files.isEmpty():
        pub.log_missing_hour(raw.sparkSession, root, hour)
    elif root:
        pub.publish_hour(views, root, hour, files)
    return views


def hourly_ingest(spark: SparkSession, tables_dir: str, hour=None, root: str | None = None) -> DataFrame:
    """Ingest one hour: its English lines as ``page_title, ts, views``.

    ``hour`` defaults to the last full UTC hour. With ``root``, the hour is
    published to the latest, rolling and archive tables (see
    :mod:`pulsegraph.operators.publish`); an hour with no landed file changes no
    table and is logged as missing.
    """
    return ingest_hour(_raw(spark, tables_dir), _hour(hour) if hour is not None else pub.last_full_hour(), root)


def backfill(raw: DataFrame, start=None, end=None, root: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Backfill hours of ``raw`` lines, wherever they were read from; see :func:`range_backfill`.

    ``landed`` is the table of landings where it is known without reading the lines.
    """
    everything = start is None and end is None
    if everything and not root:
        return src.english_views(raw, landed)
    files = src.landings(raw) if landed is None else landed
    s, e = _range(files, start, end)
    first, last = raw.sparkSession.range(1).select(F.unix_seconds(s), F.unix_seconds(e)).first()
    lines = raw if everything else src.lines_between(raw, F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(last)), landed)
    views = src.english_views(lines, landed)
    if root and first is not None:
        pub.write_hours(views, files, root, first, last)
    return views


def range_backfill(spark: SparkSession, tables_dir: str, start=None, end=None, root: str | None = None) -> DataFrame:
    """Backfill the English views of every landed hour of ``[start, end)``.

    The range defaults to the whole UTC days spanned by the landed files. With
    ``root``, the hours are written into the archive (replacing only hours of
    the range), and ``ingest_log`` gets a row for every hour of the range: its
    numbers, or that no dump had landed. Missing hours are not retried.
    """
    return backfill(_raw(spark, tables_dir), start, end, root)


def archive_landed_dumps(spark: SparkSession, dumps_dir: str, root: str) -> DataFrame:
    """Build the archive under ``root`` from a folder of landed gzip dumps: ``page_title, ts, views``.

    Every hour that a file name gives is taken, empty files included; files without an
    hour are skipped. A rerun replaces each landed hour, also when it now has no English lines.
    """
    backfill(src.read_pagecounts(spark, dumps_dir), root=root, landed=src.landed_files(spark, dumps_dir))
    return pub.read_archive(spark, root)


def ingest_landed_hour(spark: SparkSession, dumps_dir: str, hour: datetime | str, root: str) -> DataFrame:
    """Ingest one hour from a folder of landed gzip dumps, of which only that hour's files are opened; see :func:`hourly_ingest`."""
    return ingest_hour(src.read_pagecounts(spark, dumps_dir), _hour(hour), root, src.landed_files(spark, dumps_dir))


def dump_folder_inventory(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Which files of a folder of dumps count, are replaced or misnamed, and which hours are missing; opens no file."""
    return src.inventory(src.landed_files(spark, dumps_dir))


def ingest_log_report(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Check what the ingest jobs logged under ``root`` against the archive there and the dumps.

    One row for each job and hour it logged: ``job, ts, landed, pages_viewed,
    total_views``, the rows and views that the archive holds now, and ``matches``,
    whether log, archive and dumps agree.
    """
    held = pub.read_archive(spark, root).groupBy("ts").agg(F.count("*").alias("archive_lines"), F.sum("views").alias("archive_views"))
    dumps = ingest_stats(spark, tables_dir).toDF("ts", "_lines", "_views")
    logged = pub.read_log(spark, root).filter("job != 'stream'").join(held, "ts", "left").fillna(0, ["archive_lines", "archive_views"]).join(dumps, "ts", "left")
    same = lambda *names: F.col(names[0]).eqNullSafe(F.col(names[1])) & F.col(names[0]).eqNullSafe(F.col(names[2]))
    agree = same("archive_lines", "pages_viewed", "_lines") & same("archive_views", "total_views", "_views")
    return logged.select(
        "job", "ts", "landed", "pages_viewed", "total_views", "archive_lines", "archive_views",
        F.when(F.col("landed"), agree).otherwise(F.col("archive_lines") == 0).alias("matches"),
    )


def canonical_title_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English views per real page and hour, its differently encoded titles merged: ``page_title, ts, views, n_forms``.

    Each form of a title is summed first, so it is decoded once per hour.
    """
    forms = src.english_views(_raw(spark, tables_dir)).groupBy("page_title", "ts").agg(F.sum("views").alias("views"))
    merged = forms.withColumn("page_title", canonical_title(F.col("page_title"))).groupBy("page_title", "ts")
    return merged.agg(F.sum("views").cast("bigint").alias("views"), F.count("*").alias("n_forms"))


def views_tsv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingested English views as headerless TSV lines ``title, hour, count as written``.

    With ``out_dir``, each hour is written to its own folder and a rerun replaces it.
    """
    raw = _raw(spark, tables_dir)
    fields = src.keep_latest_landing(src.dump_fields(raw), raw).filter("english")
    lines = fields.select(
        "ts",
        F.concat_ws("\t", "page_title", format_text_time(F.col("ts")), "views_raw").alias("line"),
    )
    if out_dir:
        tf.write_views_tsv(lines, out_dir, src.latest_landings(raw))
    return lines


# ---------------------------------------------------------------- detectors on ingested views

def band_anomalies_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band anomalies straight on the English views ingested from the dumps."""
    return det.band_anomalies(src.english_views(_raw(spark, tables_dir)))


def outlier_episodes_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier episodes straight on the English views ingested from the dumps."""
    return det.outlier_episodes(src.english_views(_raw(spark, tables_dir)))
