"""Wiki XML exports: one ``<page>`` element per row.

Elements are parsed with Spark's built-in XML support (``from_xml``), so
entities are decoded and line breaks kept. Only ``title``, ``ns``, ``id``,
``redirect/@title`` and ``revision/text`` are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.schemas import WIKI_PAGE_XML

_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def _blank_text(xml: Column) -> Column:
    """A text element's content when it is only white space, which the XML parser drops; else empty."""
    return F.regexp_extract(xml, r"<text(?:\s[^>]*[^>/])?>(\s+)</text>", 1)


def parse_pages(pages: DataFrame, xml_column: str = "page_xml") -> DataFrame:
    """``page_id, page_title, ns, redirect_title, text`` per page element.

    ``page_id`` is the row's own id column when present, else the element's
    ``<id>``. An empty or self-closing ``<text>`` gives the empty string.
    """
    p = F.from_xml(F.col(xml_column), WIKI_PAGE_XML, _XML_OPTIONS)
    page_id = F.col("page_id") if "page_id" in pages.columns else p["id"]
    return pages.select(page_id.alias("page_id"), xml_column, p.alias("_p")).select(
        "page_id",
        F.col("_p.title").alias("page_title"),
        F.col("_p.ns").alias("ns"),
        F.col("_p.redirect._title").alias("redirect_title"),
        F.coalesce(F.nullif(F.col("_p.revision.text._VALUE"), F.lit("")), _blank_text(F.col(xml_column))).alias("text"),
    )


def read_wiki_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read a wiki XML export file (one row per ``<page>``) into parsed pages; see :func:`parse_pages`.

    The file is cut after every ``</page>``, which texts cannot hold, so a large one is read by many tasks.
    """
    parts = spark.read.option("lineSep", "</page>").text(path)
    pages = parts.select(F.regexp_extract("value", r"(?s)<page[\s>].*", 0).alias("page_xml")).filter("page_xml != ''")
    return parse_pages(pages.select(F.concat("page_xml", F.lit("</page>")).alias("page_xml")))
