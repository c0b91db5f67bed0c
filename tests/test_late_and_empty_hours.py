"""Hours that land very late, lose their English lines or are published out of order. All dump lines are made up."""

import gzip
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pulsegraph.functions.times import hour_from_file_name
from pulsegraph.operators import detection, publish
from pulsegraph.sources.wiki import parse_pages
from tests.test_streaming import land, rows

H0 = datetime(2024, 1, 10)


def test_publishing_an_older_or_empty_hour_keeps_the_window(spark, scratch_dir):
    views = lambda hour, *titles: spark.createDataFrame([(t, hour, 1) for t in titles], "page_title string, ts timestamp, views bigint")
    for hour in (0, 1, 0):
        publish.publish_hour(views(H0 + timedelta(hours=hour), "A"), scratch_dir, H0 + timedelta(hours=hour))
    assert publish.read_rolling(spark, scratch_dir).count() == 2
    publish.publish_hour(views(H0 + timedelta(hours=1)), scratch_dir, H0 + timedelta(hours=1))
    assert rows(publish.read_rolling(spark, scratch_dir)) == [("A", H0, 1)]
    assert publish.read_latest(spark, scratch_dir).count() == 0


def test_names_without_an_hour_give_none(spark):
    names = spark.createDataFrame([("pagecounts-20241301-000000.gz",), ("x.gz",), ("pagecounts-20240110-051.gz",)], "n string")
    assert [r[0] for r in names.select(hour_from_file_name(F.col("n"))).collect()] == [None] * 3


def test_counts_near_the_64_bit_limit_are_compared_exactly(spark):
    big = 2**63 - 1
    series = [("A", H0 + timedelta(hours=h), v) for h, v in enumerate([big, big, big, big, big, 200])]
    found = detection.band_anomalies(spark.createDataFrame(series, "page_title string, ts timestamp, views bigint"))
    assert [r["views"] for r in found.collect()] == [200]


def test_texts_of_spaces_stay(spark):
    xml = '<page><title>T</title><ns>0</ns><id>1</id><revision><id>2</id><text xml:space="preserve">{}</text></revision></page>'
    pages = spark.createDataFrame([(1, xml.format("   ")), (2, xml.format("")), (3, xml.format(" a "))], "page_id bigint, page_xml string")
    assert {r["page_id"]: r["text"] for r in parse_pages(pages).collect()} == {1: "   ", 2: "", 3: " a "}
