"""The archive with validity times: what was known about every hour at any past moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegraph.functions.times import ts_lit
from pulsegraph.sources.dumps import english_lines_of_all_landings, landings


def view_history(raw: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """English views of every landing: ``page_title, ts, views, valid_from, valid_to``.

    A landing is valid from the moment it landed until the next one of its hour does, even
    if that one has no English lines; ``valid_to`` is null while it is the last. ``landed`` is
    the table of landings where it is known without reading the lines.
    """
    landed = landings(raw) if landed is None else landed
    of_hour = Window.partitionBy("ts").orderBy("landed_at", "file_name")
    valid = landed.filter("ts IS NOT NULL").select("file_name", "landed_at", F.lead("landed_at").over(of_hour).alias("valid_to"))
    return english_lines_of_all_landings(raw).join(valid, ["file_name", "landed_at"]).select(
        "page_title", "ts", "views", F.col("landed_at").alias("valid_from"), "valid_to"
    )


def write_history(history: DataFrame, root: str) -> None:
    """Replace the table ``history`` under ``root``, one folder for each day that its rows are about."""
    days = history.withColumn("day", F.to_date("ts"))
    days.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{root.rstrip('/')}/history")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/history").drop("day")


def views_at(history: DataFrame, moment: Column | datetime | str) -> DataFrame:
    """The archive as it stood at ``moment``: ``page_title, ts, views``."""
    moment = ts_lit(moment)
    known = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.filter(known).select("page_title", "ts", "views")
