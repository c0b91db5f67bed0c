"""Hourly view text: ``page_title TAB yyyy-MM-dd HH:mm:ss TAB views``, no header.

Lines are validated field by field with JVM expressions; nothing is repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.once import evaluate_once
from pulsegraph.functions.times import parse_text_time

#: A count field: optional sign, then digits only (no spaces, points or exponents).
INTEGER_FIELD = r"\A[+-]?\d+\z"


def strip_trailing_tabs(line: Column) -> Column:
    return F.rtrim(F.coalesce(line, F.lit("")), F.lit("\t"))


def view_fields(line: Column) -> Column:
    """The tab-separated fields of a line after trailing tabs are removed.

    An empty line is one empty field.
    """
    return F.split(strip_trailing_tabs(line), "\t", -1)


def _checked(df: DataFrame) -> DataFrame:
    """Adds ``_f`` (fields), ``_n`` (field count), ``_ts`` and ``_views`` (NULL when invalid)."""
    keep = list(df.columns)
    split = evaluate_once(df, keep, _f=view_fields(F.col("line")))
    raw = F.get(F.col("_f"), 2)
    return evaluate_once(
        split,
        keep + ["_f"],
        _n=F.size("_f"),
        _ts=parse_text_time(F.get(F.col("_f"), 1)),
        _views=F.when(raw.rlike(INTEGER_FIELD), raw.try_cast("bigint")),
    )


def parse_view_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: ``line_id, page_title, ts, views``.

    Valid means exactly three fields, a time that parses as ``yyyy-MM-dd HH:mm:ss``
    and a count matching ``[+-]?\\d+`` that fits a signed 64-bit integer. The time
    is the line's own, whatever file the line sits in; repeated lines all stay.
    """
    c = _checked(lines)
    return (
        c.filter((F.col("_n") == 3) & F.col("_ts").isNotNull() & F.col("_views").isNotNull())
        .select(
            "line_id",
            F.get(F.col("_f"), 0).alias("page_title"),
            F.col("_ts").alias("ts"),
            F.col("_views").alias("views"),
        )
    )


def views_from_lines(lines: DataFrame) -> DataFrame:
    """The hourly series ``page_title, ts, views`` of the valid lines."""
    return parse_view_lines(lines).select("page_title", "ts", "views")


def strict_rejects(lines: DataFrame) -> DataFrame:
    """Every line the strict parser rejects, with the first failed check.

    Reasons in check order: ``field_count`` (not exactly three fields),
    ``bad_time``, ``bad_count`` (not ``[+-]?\\d+`` or beyond 64 bits). These lines
    and the rows of :func:`parse_view_lines` partition the input.
    """
    c = _checked(lines)
    reason = (
        F.when(F.col("_n") != 3, F.lit("field_count"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(F.col("_views").isNull(), F.lit("bad_count"))
    )
    return c.select("line_id", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def malformed_count_lines(lines: DataFrame) -> DataFrame:
    """Lines failing the legacy count check only.

    ``missing_count`` when there are fewer than three fields, ``bad_count`` when
    the third field is not entirely ``[+-]?\\d+``. Times, extra fields and the
    size of the number are not checked.
    """
    f = view_fields(F.col("line"))
    third = F.get(f, 2)
    reason = (
        F.when(F.size(f) < 3, F.lit("missing_count"))
        .when(~third.rlike(INTEGER_FIELD), F.lit("bad_count"))
    )
    return lines.select("line_id", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def read_views_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless view TSV files into ``page_title, ts, views`` (valid lines only)."""
    raw = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    return views_from_lines(raw)
