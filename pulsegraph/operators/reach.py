"""Small hourly summaries from which the reach of any range of hours is answered.

An hour's summary has a bounded size however many titles it covers: a HyperLogLog sketch of
its titles, its total views, and the titles with a share of at least :data:`SHARE` of them.
What a title lacks in a range's sum is thus below that share of the range's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegraph.operators.aggregates import DISTINCT_LG_K
from pulsegraph.operators.publish import _partitioned_write

#: Titles with this share of an hour's views are kept, at most ``1 / SHARE`` of them, and the ``TOP`` first in any case.
SHARE, TOP = 0.0005, 10


def hourly_summaries(views: DataFrame, hours: DataFrame) -> DataFrame:
    """``ts, titles`` (a sketch)``, total_views, leaders`` for every hour of ``hours``, with views or without."""
    titles = views.groupBy("ts", "page_title").agg(F.sum("views").alias("views"))
    totals = titles.groupBy("ts").agg(F.hll_sketch_agg("page_title", DISTINCT_LG_K).alias("titles"), F.sum("views").alias("total_views"))
    first = titles.withColumn("_place", F.row_number().over(Window.partitionBy("ts").orderBy(F.desc("views"), "page_title"))).filter(F.col("_place") <= TOP)
    large = titles.join(totals.select("ts", "total_views"), "ts").filter(F.col("views") >= SHARE * F.col("total_views"))
    leaders = first.select(*titles.columns).union(large.select(*titles.columns)).distinct()
    leaders = leaders.groupBy("ts").agg(F.collect_list(F.struct("page_title", "views")).alias("leaders"))
    return hours.select("ts").distinct().join(totals, "ts", "left").join(leaders, "ts", "left")


def store_summaries(summaries: DataFrame, root: str) -> None:
    """Write summaries under ``root``, replacing those of the same hours only."""
    _partitioned_write(summaries, f"{root.rstrip('/')}/title_summaries")


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/title_summaries").drop("hour_epoch")


def day_ranges(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7)) -> DataFrame:
    """``last_day, days, ts``: the landed hours of ranges that end with each day that has one."""
    hours = summaries.select("ts")
    ends = hours.select(F.to_date("ts").alias("last_day")).distinct().select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    days = ends.select("last_day", "days", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), "last_day")).alias("_day"))
    return days.join(hours.withColumn("_day", F.to_date("ts")), "_day").drop("_day")


def title_reach(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each range, ``distinct_titles`` (within 2%), ``total_views`` (exact) and its ``top_titles``, most viewed first.

    ``ranges`` has one row for each range and hour (``ts``); its other columns name the range.
    """
    names = [c for c in ranges.columns if c != "ts"]
    parts = ranges.join(summaries, "ts")
    whole = parts.groupBy(*names).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("titles")), F.lit(0)).alias("distinct_titles"),
        F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
    )
    sums = parts.select(*names, F.inline("leaders")).groupBy(*names, "page_title").agg(F.sum("views").alias("views"))
    place = F.row_number().over(Window.partitionBy(*names).orderBy(F.desc("views"), "page_title"))
    top = sums.withColumn("_place", place).filter(F.col("_place") <= TOP).groupBy(*names).agg(
        F.sort_array(F.collect_list(F.struct("_place", "page_title"))).alias("_top")
    )
    titles = F.coalesce("_top.page_title", F.array().cast("array<string>"))
    return whole.join(top, names, "left").select(*names, "distinct_titles", "total_views", titles.alias("top_titles"))
