"""Link extraction from parsed wiki pages. Everything is row-local: no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.links import cleaned_links, raw_spans


def link_spans(pages: DataFrame) -> DataFrame:
    """Every raw span: ``page_id, page_title, pos, span`` (``pos`` counts spans of the page from 0)."""
    return pages.select(
        "page_id", "page_title", F.posexplode(raw_spans(F.col("text"))).alias("pos", "span")
    ).select("page_id", "page_title", F.col("pos").cast("int"), "span")


def adjacency(pages: DataFrame) -> DataFrame:
    """One row per page element: ``page_title, links`` (kept targets in text order, repeats kept)."""
    return pages.select("page_title", cleaned_links(F.col("text")).alias("links"))


def extracted_links(pages: DataFrame) -> DataFrame:
    """One row per kept link: ``page_id, page_title, pos, target`` (``pos`` among kept links)."""
    return pages.select(
        "page_id", "page_title", F.posexplode(cleaned_links(F.col("text"))).alias("pos", "target")
    ).select("page_id", "page_title", F.col("pos").cast("int"), "target")
