"""Raw hourly page-count dumps.

A dump line is ``project title count bytes`` separated by single spaces, in
Latin-1 bytes. The hour of every line is in its file's name only. A *landing*
is one arrival of a file, ``(file_name, landed_at)``; an hour may land late or
twice, and only the latest landing of an hour counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegraph.functions.once import evaluate_once
from pulsegraph.functions.times import hour_from_file_name
from pulsegraph.sources.view_lines import INTEGER_FIELD

#: The project code of the English Wikipedia in the dumps; ``EN``, ``en.b`` or ``en.d`` are other projects.
ENGLISH = "en"


def dump_fields(raw: DataFrame) -> DataFrame:
    """Every raw line as typed fields.

    Columns: ``line_id, file_name, landed_at, ts`` (hour from the file name),
    ``project, page_title, views_raw`` (fields one to three, NULL when missing,
    ``project`` is ``''`` for an empty line), ``valid`` (three or more fields and
    a count matching ``[+-]?\\d+``), ``views`` (that count as bigint, NULL when
    not valid) and ``english`` (a counting English line).
    """
    return _fields(raw, ts=hour_from_file_name(F.col("file_name")))


def _fields(raw: DataFrame, **more: Column) -> DataFrame:
    keep = ["line_id", "file_name", "landed_at"]
    split = evaluate_once(raw, keep, _f=F.split(F.decode(F.col("line"), "ISO-8859-1"), " ", -1))
    f = F.col("_f")
    views_raw = F.get(f, 2)
    counted = (F.size(f) >= 3) & F.coalesce(views_raw.rlike(INTEGER_FIELD), F.lit(False))
    return evaluate_once(
        split,
        keep,
        **more,
        project=F.get(f, 0),
        page_title=F.get(f, 1),
        views_raw=views_raw,
        valid=counted,
        views=F.when(counted, views_raw.try_cast("bigint")),
    ).withColumn("english", (F.col("project") == ENGLISH) & F.col("valid"))


def landings(raw: DataFrame) -> DataFrame:
    """One row per landing: ``file_name, landed_at, ts``.

    Only two narrow columns are scanned, and a name is parsed once for each landing, not for each line.
    """
    keep = ["file_name", "landed_at"]
    return evaluate_once(raw.select(*keep).distinct(), keep, ts=hour_from_file_name(F.col("file_name")))


def lines_between(raw: DataFrame, start: Column, end: Column, landed: DataFrame | None = None) -> DataFrame:
    """The lines of all files whose hour lies in ``[start, end)``.

    The files' names, one or two for each hour asked for, become a filter of the
    scan, so the lines of other hours stay unread. ``landed`` is the table of
    landings where it is known without reading the lines; see :func:`landed_files`.
    """
    names = (landings(raw) if landed is None else landed).filter((F.col("ts") >= start) & (F.col("ts") < end)).select("file_name").distinct()
    return raw.filter(F.col("file_name").isin([row["file_name"] for row in names.collect()]))


def latest_landings(raw: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """For each hour, its latest landing (latest ``landed_at``, then greatest file name)."""
    w = Window.partitionBy("ts").orderBy(F.desc("landed_at"), F.desc("file_name"))
    return (
        (landings(raw) if landed is None else landed)
        .filter(F.col("ts").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .select("file_name", "landed_at", "ts")
    )


def keep_latest_landing(raw_or_fields: DataFrame, raw: DataFrame | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Rows of ``raw_or_fields`` that belong to their hour's latest landing.

    The landing table is bounded by the hours covered; adaptive execution
    broadcasts it when its measured size allows.
    """
    latest = latest_landings(raw if raw is not None else raw_or_fields, landed).select("file_name", "landed_at")
    return raw_or_fields.join(latest, ["file_name", "landed_at"], "left_semi")


def _english_prefix(line):
    return F.substring(line, 1, 3) == F.lit(bytearray(ENGLISH.encode("ascii") + b" "))


def english_views(raw: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Ingested English hourly views ``page_title, ts, views`` of each hour's latest landing.

    Titles stay as decoded: no percent-decoding or case folding. Repeated lines
    all count. Project ``en`` is exactly the lines whose bytes start with
    ``en ``, so other projects are dropped by a byte comparison before any
    decoding or splitting. The hour comes with the landing, whose name is parsed once.
    """
    fields = _fields(raw.filter(_english_prefix(F.col("line")))).filter("english")
    return fields.join(latest_landings(raw, landed), ["file_name", "landed_at"]).select("page_title", "ts", "views")


def english_lines_of_all_landings(raw: DataFrame) -> DataFrame:
    """The fields of every counting English line, replaced landings included."""
    return dump_fields(raw.filter(_english_prefix(F.col("line")))).filter("english")


def without_other_projects(raw: DataFrame) -> DataFrame:
    """``raw`` with null for the lines of other projects, which then only tell that their file landed."""
    return raw.select("line_id", "file_name", "landed_at", F.when(_english_prefix(F.col("line")), F.col("line")).alias("line"))


def english_fields(raw: DataFrame) -> DataFrame:
    """Every line as ``file_name, landed_at, page_title, views, english``.

    Lines that do not count are not ``english``; they have no title and only tell that their file landed.
    """
    fields, english = _fields(without_other_projects(raw)), F.coalesce("english", F.lit(False))
    counting = [F.when(english, F.col(c)).alias(c) for c in ("page_title", "views")]
    return fields.select("file_name", "landed_at", *counting, english.alias("english"))


def english_lines(raw: DataFrame) -> DataFrame:
    """Raw lines whose bytes begin with ``en `` exactly, copied unchanged from every landing."""
    return raw.filter(_english_prefix(F.col("line"))).select("file_name", "line")


def read_pagecounts(spark: SparkSession, path: str) -> DataFrame:
    """Read landed dump files (gzip or plain) from a folder as raw lines.

    ``file_name`` is the file's name and ``landed_at`` its modification time.
    Bytes are kept exactly: each line is read as bytes and decoded later as
    Latin-1. A gzip file is read by one task; parallelism comes from many files.
    Lines have no numbers, so ``line_id`` is 0; a filter on ``file_name`` opens only those files.
    """
    return spark.read.format("text").option("lineSep", "\n").load(path).select(
        F.lit(0).cast("bigint").alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").cast("binary").alias("line"),
    )


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of a folder: ``file_name, landed_at, ts``, without opening any.

    Empty, damaged or foreign files are listed like all others; ``ts`` is null where the
    name gives no hour.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), F.col("modificationTime").alias("landed_at")
    )
    return files.withColumn("ts", hour_from_file_name(F.col("file_name")))


def inventory(landed: DataFrame) -> DataFrame:
    """What each landed file counts for: ``file_name, landed_at, ts, status``.

    ``status`` is ``misnamed`` without an hour in the name, ``current`` for the latest landing
    of an hour and ``replaced`` for the others. Hours between the first and the last
    landed one that have no file are added as ``missing``.
    """
    newest = Window.partitionBy("ts").orderBy(F.desc("landed_at"), F.desc("file_name"))
    status = F.when(F.col("ts").isNull(), "misnamed").when(F.row_number().over(newest) == 1, "current").otherwise("replaced")
    span = landed.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).filter("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    missing = hours.join(landed.select("ts"), "ts", "left_anti").withColumn("status", F.lit("missing"))
    return landed.select("file_name", "landed_at", "ts", status.alias("status")).unionByName(missing, allowMissingColumns=True)


def write_english_copy(raw: DataFrame, path: str) -> None:
    """Write the English lines as text, one folder per source file name."""
    (
        english_lines(raw)
        .select(F.col("file_name"), F.col("line").cast("string").alias("value"))
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(path)
    )
