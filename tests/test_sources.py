"""Round trips of the text and binary formats, on tables and on rows built here."""

import gzip
import os
from datetime import datetime

from pyspark.sql import functions as F

from pulsegraph.plans import dumps, traffic
from pulsegraph.sources import dumps as src
from pulsegraph.sources.view_lines import views_from_lines, read_views_text
from pulsegraph.sources.wiki import read_wiki_xml


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_views_tsv_export_parses_back(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/tsv"
    lines = dumps.views_tsv_export(spark, sf001, out)
    first = rows(read_views_text(spark, out))
    raw = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    assert first == rows(src.english_views(raw))
    assert len([d for d in os.listdir(out) if d.startswith("hour_epoch=")]) == lines.select("ts").distinct().count()
    dumps.views_tsv_export(spark, sf001, out)
    assert rows(read_views_text(spark, out)) == first


def test_report_outputs_written(spark, sf001, scratch_dir):
    traffic.total_views_report(spark, sf001, f"{scratch_dir}/totals")
    text = spark.read.text(f"{scratch_dir}/totals").collect()
    assert text and all(r.value.startswith("(") and r.value.endswith(")") for r in text)
    traffic.outlier_episode_report(spark, sf001, f"{scratch_dir}/episodes")
    traffic.band_anomaly_report(spark, sf001, f"{scratch_dir}/band")
    band = spark.read.text(f"{scratch_dir}/band").collect()
    assert all(r.value.endswith("UTC 2024)") for r in band)


def test_pagecounts_from_gzip_folder(spark, scratch_dir):
    folder = f"{scratch_dir}/raw"
    os.makedirs(folder)
    # A made-up hourly dump with one raw Latin-1 byte.
    with gzip.open(f"{folder}/pagecounts-20240101-050003.gz", "wb") as f:
        f.write(b"en Main_Page 42 9000\nen Caf\xe9 3 10\nde Y 1 1\n")
    raw = src.read_pagecounts(spark, folder)
    got = rows(src.english_views(raw))
    assert got == [("Café", datetime(2024, 1, 1, 5), 3), ("Main_Page", datetime(2024, 1, 1, 5), 42)]


def test_wiki_xml_file(spark, scratch_dir):
    path = f"{scratch_dir}/dump.xml"
    with open(path, "w", encoding="utf-8") as f:
        f.write("""<mediawiki>
  <page>
    <title>A &amp; B</title>
    <ns>0</ns>
    <id>7</id>
    <revision>
      <id>70</id>
      <timestamp>2024-01-01T00:00:00Z</timestamp>
      <text bytes="3" xml:space="preserve">[[x]]
second line</text>
    </revision>
  </page>
  <page>
    <title>E</title>
    <ns>0</ns>
    <id>8</id>
    <revision>
      <id>80</id>
      <timestamp>2024-01-01T00:00:00Z</timestamp>
      <text bytes="0" xml:space="preserve" />
    </revision>
  </page>
</mediawiki>
""")
    got = {r.page_id: (r.page_title, r.text) for r in read_wiki_xml(spark, path).collect()}
    assert got == {7: ("A & B", "[[x]]\nsecond line"), 8: ("E", "")}


def test_wiki_xml_texts_of_spaces_stay(spark, scratch_dir):
    page = '<page>\n<title>T{0}</title><ns>0</ns><id>{0}</id><revision><id>2</id><text xml:space="preserve">{1}</text></revision>\n</page>\n'
    path = f"{scratch_dir}/dump.xml"
    with open(path, "w") as file:
        file.write("<mediawiki><siteinfo/>\n" + page.format(1, "   ") + page.format(2, "") + page.format(3, " a ") + "</mediawiki>\n")
    assert sorted((r.page_id, r.page_title, r.text) for r in read_wiki_xml(spark, path).collect()) == [(1, "T1", "   "), (2, "T2", ""), (3, "T3", " a ")]


def test_cost_of_centres_on_given_days(spark, scratch_dir):
    from pulsegraph.plans import traffic

    lines = [f"A\t2024-01-{d:02} 0{h}:00:00\t{v}" for d in range(1, 6) for h, v in ((0, 100), (1, 200))]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(f"{scratch_dir}/view_lines.parquet")
    days = [datetime(2024, 1, d, 0, 30) for d in range(1, 6)]
    assert tuple(traffic.hourly_cluster_cost(spark, scratch_dir, dates=days).first()) == (10, 32_425_000.0)
