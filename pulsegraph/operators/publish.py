"""Publishing ingested hours to the three view tables under one root folder.

* ``latest/``   the most recently published hour only (replaced whole);
* ``archive/``  every hour ever published, partitioned by ``hour_epoch``;
* ``ingest_log/`` what every run of every job did, see :func:`log_run`;
* the rolling table: the archive's hours after the latest hour minus five
  days, read through :func:`read_rolling`.

Hours are written with dynamic partition overwrite, so publishing an hour again
replaces exactly that hour and a rerun leaves every table as after one run.

The rolling table is a partition-pruned window of the archive rather than a
second copy: the archive already holds every hour partitioned by hour, so
adding an hour to the archive adds it to the window, and expiring the hours
at or before the latest hour minus the retention is the window's bound. This
avoids rewriting five days of data every hour, and nothing is ever deleted.

Each published hour also holds one row without a title, its mark. An hour that
landed without English lines thus replaces what it held before and counts as the
newest hour when it is; readers leave the marks out.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.times import floor_utc, ts_lit, utc_epoch
from pulsegraph.session import path_exists

log = logging.getLogger(__name__)

#: Days of hours kept by the rolling table.
RETENTION_DAYS = 5


def _partitioned_write(df: DataFrame, path: str) -> None:
    """Replace the hours present in ``df`` under ``path``.

    Rows are rebalanced by hour first, so each hour is written by few tasks
    (adaptive execution splits a large hour and merges small ones).
    """
    (
        df.withColumn("hour_epoch", F.unix_seconds("ts"))
        .hint("rebalance", "hour_epoch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_epoch")
        .parquet(path)
    )


def with_marks(views: DataFrame, hours: DataFrame) -> DataFrame:
    """``page_title, ts, views`` rows plus the mark of every hour (column ``ts``) of ``hours``."""
    marks = hours.select(F.lit(None).cast("string").alias("page_title"), "ts", F.lit(None).cast("bigint").alias("views"))
    return views.select("page_title", "ts", "views").unionByName(marks)


def without_marks(published: DataFrame) -> DataFrame:
    """The views among published rows."""
    return published.filter(F.col("page_title").isNotNull()).select("page_title", "ts", "views")


def retention_filter(views: DataFrame, newest: Column, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows with ``newest - days < ts <= newest``."""
    cut = newest - F.make_interval(days=F.lit(days))
    return views.filter((F.col("ts") > cut) & (F.col("ts") <= newest))


def hour_range(start: Column, end: Column) -> Column:
    """Array of the hours in ``[start, end)`` (both floored to the hour); empty when ``end <= start``."""
    s, e = floor_utc(start), floor_utc(end)
    return F.when(
        e > s, F.sequence(s, e - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    ).otherwise(F.array().cast("array<timestamp>"))


def missing_hours(landed: DataFrame, start: Column, end: Column) -> DataFrame:
    """Hours of ``[start, end)`` with no row in ``landed`` (a frame with column ``ts``).

    The range is a parameter, bounded by the time span, and is generated on
    the executors; the landed hours are anti-joined.
    """
    spark = landed.sparkSession
    hours = spark.range(1).select(F.explode(hour_range(start, end)).alias("ts"))
    return hours.join(landed.select("ts").distinct(), "ts", "left_anti")


def publish_hour(views_hour: DataFrame, root: str, hour: datetime, landed: DataFrame | None = None) -> dict:
    """Publish one hour's views to the archive and latest (and so to the rolling window).

    The hour is computed once, into the archive; latest is copied from the
    archive partition just written. Its stats are logged and returned. ``landed`` names
    the hour's landings (``file_name, landed_at, ts``), of which the latest is logged.
    """
    root = root.rstrip("/")
    epoch = utc_epoch(hour)
    obs = Observation(f"ingest_{epoch}")
    marked = with_marks(views_hour, views_hour.sparkSession.range(1).select(ts_lit(hour).alias("ts")))
    observed = marked.observe(obs, F.count("page_title").alias("pages_viewed"), F.sum("views").alias("total_views"))
    _partitioned_write(observed, f"{root}/archive")
    stats = obs.get
    spark = views_hour.sparkSession
    if stats.get("pages_viewed", 0) == 0:
        log.warning("hour %s has no English lines", hour)
    copy_latest(spark, root, epoch)
    found = {"pages_viewed": int(stats.get("pages_viewed") or 0), "total_views": int(stats.get("total_views") or 0)}
    numbers = {name: F.lit(n) for name, n in found.items()}
    hours = spark.range(1).select(ts_lit(hour).alias("ts")) if landed is None else latest_of_each_hour(landed)
    log_run(hours.withColumns({"landed": F.lit(True), **numbers}), root, "hourly")
    log.info("published %s: pages viewed %s, total views %s", hour, *found.values())
    return {"ts": hour, **found}


def copy_latest(spark: SparkSession, root: str, epoch: int) -> None:
    """Make ``latest`` hold exactly the archive's hour that starts at ``epoch`` seconds."""
    hour = spark.read.parquet(f"{root}/archive").filter(F.col("hour_epoch") == epoch)
    without_marks(hour).write.mode("overwrite").parquet(f"{root}/latest")


def latest_of_each_hour(landed: DataFrame) -> DataFrame:
    """The latest landing (then the greatest file name) of each hour: ``ts, file_name, landed_at``."""
    last = F.max(F.struct("landed_at", "file_name")).alias("_last")
    return landed.filter("ts IS NOT NULL").groupBy("ts").agg(last).select("ts", "_last.file_name", "_last.landed_at")


LOG = "run string, job string, logged_at timestamp, ts timestamp, landed boolean, file_name string, landed_at timestamp, applied boolean, pages_viewed bigint, total_views bigint"


def log_run(rows: DataFrame, root: str, job: str, run: str | None = None) -> None:
    """Add what one run of ``job`` did to the log that all jobs share.

    There is one row for each hour (``ts``) or landing: whether a file had ``landed``, which
    (``file_name, landed_at``), whether it was ``applied`` to the archive (where it is
    when not stated), its kept lines and summed views. Columns that ``rows`` lacks are
    null. Logging a ``run`` again replaces its rows; each run has a name of its own by default.
    """
    columns = {"run": F.lit(run or f"{job}-{uuid4().hex}"), "job": F.lit(job), "logged_at": F.current_timestamp()}
    if "applied" not in rows.columns:
        columns["applied"] = F.col("landed")
    spark = rows.sparkSession
    shaped = spark.createDataFrame([], LOG).unionByName(rows.withColumns(columns), allowMissingColumns=True)
    # One row for each hour or landing of the run is little enough for one file.
    shaped.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{root.rstrip('/')}/ingest_log")


def log_missing_hour(spark: SparkSession, root: str, hour: datetime) -> None:
    """Log that ``hour`` had no landed file when it was to be published."""
    log.warning("no dump landed for hour %s; nothing published", hour)
    log_run(spark.range(1).select(ts_lit(hour).alias("ts"), F.lit(False).alias("landed")), root, "hourly")


def full_log(spark: SparkSession, root: str) -> DataFrame:
    """Every row that :func:`log_run` wrote; none before the first run."""
    path = f"{root.rstrip('/')}/ingest_log"
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


#: The order in which landings were taken.
TAKEN = ("logged_at", "landed_at", "file_name")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """``job, ts, landed, pages_viewed, total_views``: what each job last logged for each hour.

    ``job`` is ``hourly``, ``backfill`` or ``stream``; an hour without a landed file has no numbers.
    """
    last = F.max_by(F.struct("landed", "pages_viewed", "total_views"), F.struct(*TAKEN)).alias("_last")
    return full_log(spark, root).filter("ts IS NOT NULL").groupBy("job", "ts").agg(last).select("job", "ts", "_last.*")


def held_hours(spark: SparkSession, root: str) -> DataFrame:
    """``ts, file_name, landed_at, pages_viewed, total_views`` of the landing that the archive holds for each hour."""
    held = F.max_by(F.struct("file_name", "landed_at", "pages_viewed", "total_views"), F.struct(*TAKEN)).alias("_held")
    return full_log(spark, root).filter("applied").groupBy("ts").agg(held).select("ts", "_held.*")


def ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """For each landed hour, which jobs took it in what order, and what the archive holds.

    ``ts, ingests`` (``backfill`` and ``hourly`` once for each run, ``stream`` for each
    landing), ``pages_viewed, total_views`` (0 and 0 for an hour without English lines).
    """
    taken = F.sort_array(F.collect_list(F.struct(*TAKEN, "job")))
    jobs = full_log(spark, root).filter("landed AND ts IS NOT NULL").groupBy("ts").agg(taken.alias("_taken"))
    held = read_archive(spark, root).groupBy("ts").agg(F.count("*").alias("pages_viewed"), F.sum("views").cast("bigint").alias("total_views"))
    return jobs.join(held, "ts", "left").select("ts", F.col("_taken.job").alias("ingests"), "pages_viewed", "total_views").fillna(0)


def name_tables(spark: SparkSession, root: str) -> None:
    """Make ``latest``, ``archive`` and ``rolling`` under ``root`` readable by name, as views of the current database.

    The views always show the folders' present state, so they need no refresh.
    """
    root = root.rstrip("/")
    columns = "SELECT page_title, ts, views FROM"
    archive = f"parquet.`{root}/archive`"
    window = f"hour_epoch > (SELECT max(hour_epoch) FROM {archive}) - {RETENTION_DAYS * 86400}"
    spark.sql(f"CREATE OR REPLACE VIEW latest AS {columns} parquet.`{root}/latest`")
    spark.sql(f"CREATE OR REPLACE VIEW archive AS {columns} {archive} WHERE page_title IS NOT NULL")
    spark.sql(f"CREATE OR REPLACE VIEW rolling AS {columns} {archive} WHERE page_title IS NOT NULL AND {window}")


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/latest")


def read_rolling(spark: SparkSession, root: str, days: int = RETENTION_DAYS) -> DataFrame:
    """The rolling table as of the newest published hour: hours after it minus ``days``.

    The bounds are on the partition column, so only the window's hours are read.
    """
    rolling = spark.read.parquet(f"{root.rstrip('/')}/archive")
    newest = rolling.select(F.max("hour_epoch")).scalar()
    return without_marks(rolling.filter(F.col("hour_epoch") > newest - days * 86400))


def newest_hour(spark: SparkSession, root: str) -> Column:
    """The newest published hour, whether or not it has views."""
    return F.timestamp_seconds(spark.read.parquet(f"{root.rstrip('/')}/archive").select(F.max("hour_epoch")).scalar())


def read_archive(spark: SparkSession, root: str, hours: list[int] | None = None) -> DataFrame:
    """The archive's views, or those of the ``hours`` that start at the given epoch seconds."""
    archive = spark.read.parquet(f"{root.rstrip('/')}/archive")
    return without_marks(archive if hours is None else archive.filter(F.col("hour_epoch").isin(hours)))


def write_hours(views: DataFrame, landed: DataFrame, root: str, start: int, end: int) -> None:
    """Write the ``landed`` hours of ``[start, end)`` (epoch seconds) into the archive, replacing only those hours.

    Every hour of the range is logged, landed or not. The numbers are read back from
    the archive, so the input is computed only once.
    """
    root = root.rstrip("/")
    first, last = (F.timestamp_seconds(F.lit(t)) for t in (start, end))
    hours = latest_of_each_hour(landed.filter((F.col("ts") >= first) & (F.col("ts") < last)))
    _partitioned_write(with_marks(views, hours), f"{root}/archive")
    spark = views.sparkSession
    written = spark.read.parquet(f"{root}/archive").filter((F.col("hour_epoch") >= start) & (F.col("hour_epoch") < end))
    stats = written.groupBy("ts").agg(F.count("page_title").alias("pages_viewed"), F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"))
    landed_rows = hours.join(stats, "ts").withColumn("landed", F.lit(True))
    missing = missing_hours(hours, first, last).select("ts", F.lit(False).alias("landed"))
    log_run(landed_rows.unionByName(missing, allowMissingColumns=True), root, "backfill")


def last_full_hour() -> datetime:
    now = datetime.now(timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
    return now - timedelta(hours=1)
