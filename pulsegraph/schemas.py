"""Declared schemas of the service's datasets; nothing is ever inferred."""

from pyspark.sql import types as T

#: Raw dump lines as they land: one row per line of an hourly page-count file.
RAW_DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("line", T.BinaryType(), False),
])

#: The central hourly series: one row per (page, hour) count.
VIEWS = T.StructType([
    T.StructField("page_title", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("views", T.LongType(), False),
])

#: Binary record form of the hourly views (epoch seconds).
VIEW_RECORDS = T.StructType([
    T.StructField("pageTitle", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("count", T.IntegerType(), False),
])

#: Merged outlier episodes.
EPISODES = T.StructType([
    T.StructField("page_title", T.StringType(), False),
    T.StructField("start_timestamp", T.TimestampType(), False),
    T.StructField("end_timestamp", T.TimestampType(), False),
    T.StructField("highest_value", T.LongType(), False),
])

#: Trending pages and their summed k-distance.
TRENDING = T.StructType([
    T.StructField("page_title", T.StringType(), False),
    T.StructField("kdistance", T.LongType(), False),
])

#: Adjacency: a page and its cleaned link targets in text order.
ADJACENCY = T.StructType([
    T.StructField("page_title", T.StringType(), False),
    T.StructField("links", T.ArrayType(T.StringType(), False), False),
])

#: One ``<page>`` element of a wiki XML export, as parsed by ``from_xml``.
WIKI_PAGE_XML = (
    "title string, ns int, id bigint, redirect struct<_title: string>, "
    "revision struct<id: bigint, timestamp: string, text: struct<_VALUE: string>>"
)
