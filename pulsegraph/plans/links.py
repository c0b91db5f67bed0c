"""Jobs over the wiki article dump (``wiki_pages``): links, the link graph and PageRank."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.titles import page_form
from pulsegraph.operators import distances
from pulsegraph.operators import graph as g
from pulsegraph.operators import links as lk
from pulsegraph.operators.aggregates import total_views
from pulsegraph.operators.communities import communities
from pulsegraph.operators.components import connected_components
from pulsegraph.operators.detection import BAND_HIGH, band_anomalies
from pulsegraph.plans.traffic import trending_report
from pulsegraph.session import checkpoint_dir, read_table
from pulsegraph.sources import text_formats as tf
from pulsegraph.sources.view_lines import views_from_lines
from pulsegraph.sources.wiki import parse_pages

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, tables_dir, "wiki_pages"))


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(pages, titles, title_edges)`` of the dump; parsed pages are cached for the two uses."""
    pages = _pages(spark, tables_dir)
    titles = g.vertices(pages)
    edges = g.title_edges(lk.adjacency(pages), titles)
    return pages, titles, edges


def wiki_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per page element: ``page_id, page_title, ns, redirect_title, text``."""
    return _pages(spark, tables_dir)


def raw_link_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ``[[...]]`` span of the article text, uncleaned, with its position."""
    return lk.link_spans(_pages(spark, tables_dir))


def extracted_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned link target with its position among the page's kept links."""
    return lk.extracted_links(_pages(spark, tables_dir))


def article_adjacency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One adjacency row per page element: ``page_title, links``.

    With ``out_dir``, writes the ragged text lines and logs the number of pages written.
    """
    adj = lk.adjacency(_pages(spark, tables_dir))
    if out_dir:
        obs = Observation("adjacency_pages")
        tf.write_lines(tf.adjacency_lines(adj.observe(obs, F.count(F.lit(1)).alias("pages"))), out_dir)
        log.info("element count: %s", obs.get.get("pages"))
    return adj


def adjacency_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Adjacency as ragged text lines ``title TAB link TAB ...`` (a page without links keeps the tab)."""
    lines = tf.adjacency_lines(lk.adjacency(_pages(spark, tables_dir)))
    if out_dir:
        tf.write_lines(lines, out_dir)
    return lines


def vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page title with a unique 64-bit vertex id."""
    return g.vertex_ids(g.vertices(_pages(spark, tables_dir)))


def link_graph_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct resolved edges ``src_title, dst_title``.

    With ``out_dir``, writes ``vertices/`` (``id TAB title``) and ``edges/``
    (``src TAB dst``).
    """
    _, titles, edges = _graph(spark, tables_dir)
    if out_dir:
        tf.write_graph(g.vertex_ids(titles), g.id_edges(edges, titles), out_dir)
    return edges


def graph_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the graph as text, load it back by title: ``src_title, dst_title``.

    ``out_dir`` defaults to a fresh folder under the session's checkpoint folder.
    """
    if out_dir is None:
        out_dir = f"{checkpoint_dir(spark).rstrip('/')}/graph-text-{uuid.uuid4().hex}"
    link_graph_build(spark, tables_dir, out_dir)
    vertices, edges = tf.read_graph(spark, out_dir)
    src = vertices.select(F.col("id").alias("src"), F.col("page_title").alias("src_title"))
    dst = vertices.select(F.col("id").alias("dst"), F.col("page_title").alias("dst_title"))
    return edges.join(src, "src").join(dst, "dst").select("src_title", "dst_title")


def link_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct resolved out- and in-links of every page (0 and 0 without edges)."""
    _, titles, edges = _graph(spark, tables_dir)
    return g.degrees(edges, titles)


def red_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets naming no page, with occurrences and distinct linking pages."""
    pages = _pages(spark, tables_dir)
    return g.red_links(lk.extracted_links(pages), g.vertices(pages))


def _parsed_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(titles, id edges)`` of parsed pages for jobs that need both often: links are extracted once and checkpointed."""
    checkpoint_dir(pages.sparkSession)
    adjacency = lk.adjacency(pages).checkpoint()
    titles = g.vertices(adjacency)
    return titles, g.id_edges(g.title_edges(adjacency, titles), titles)


def _ranks_by_title(pages: DataFrame, rounds: int | None = None) -> DataFrame:
    titles, edges = _parsed_graph(pages)
    ranks = g.pagerank(edges, rounds=rounds)
    return g.vertex_ids(titles).join(ranks, "id").select("page_title", "rank")


def pagerank_by_title(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """PageRank to tolerance 0.0001 of every page with an edge, labelled by title.

    With ``out_dir``, writes ``(page_title,rank)`` lines.
    """
    ranked = _ranks_by_title(_pages(spark, tables_dir))
    if out_dir:
        tf.write_lines(ranked.select(tf.report_line(F.col("page_title"), F.col("rank")).alias("line")), out_dir)
    return ranked


def pagerank_fixed_rounds(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Ranks after exactly ``rounds`` synchronous PageRank rounds, labelled by title."""
    return _ranks_by_title(_pages(spark, tables_dir), rounds)


def store_ranks(pages: DataFrame, root: str) -> None:
    """Rank the pages of an article dump (``page_xml``) and write the ranks as a new version of table ``ranks`` under ``root``."""
    _write_ranks(_ranks_by_title(parse_pages(pages)), root)


def _write_ranks(ranks: DataFrame, root: str) -> None:
    stamped = ranks.select("page_title", "rank", F.current_timestamp().cast("string").alias("version"))
    stamped.write.mode("append").partitionBy("version").parquet(f"{root.rstrip('/')}/ranks")


def stored_ranks(spark: SparkSession, root: str) -> DataFrame:
    """The last version of the stored ranks: ``page_title, rank``."""
    ranks = spark.read.option("inferSchema", "false").schema("page_title string, rank double, version string").parquet(f"{root.rstrip('/')}/ranks")
    return ranks.filter(F.col("version") == ranks.select(F.max("version")).scalar()).select("page_title", "rank")


def refresh_ranks(pages: DataFrame, root: str) -> DataFrame:
    """Bring the stored ranks up to date with a dump that gained pages: ``page_title, old_rank, new_rank``.

    The stored ranks are the start, and only pages whose rank still moves are computed
    anew; how many is logged. The new ranks become the next version of the table. ``old_rank``
    is null for pages that had none. Ranks are within 0.5% of their fixed point.
    """
    titles, edges = _parsed_graph(parse_pages(pages))
    named = g.vertex_ids(titles).join(stored_ranks(pages.sparkSession, root).withColumnRenamed("rank", "old_rank"), "page_title", "left").checkpoint()
    fresh = g.refresh_pagerank(edges, named.filter("old_rank IS NOT NULL").select("id", F.col("old_rank").alias("rank")))
    ranked = named.join(fresh, "id").checkpoint()
    log.info("%s of %s pages were ranked anew", ranked.filter("moved").count(), ranked.count())
    _write_ranks(ranked.select("page_title", "rank"), root)
    return ranked.select("page_title", "old_rank", F.col("rank").alias("new_rank"))


def landmark_distances(spark: SparkSession, tables_dir: str, landmarks: int = 10) -> DataFrame:
    """Clicks between the most linked pages and every other page: ``landmark, page_title, clicks_from, clicks_to``."""
    checkpoint_dir(spark)
    adjacency = lk.adjacency(_pages(spark, tables_dir)).checkpoint()
    titles = g.vertices(adjacency)
    edges = g.title_edges(adjacency, titles).checkpoint()
    most = g.degrees(edges, titles).orderBy(F.desc("in_degree"), "page_title").limit(landmarks)
    return distances.landmark_distances(edges, most)


def link_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topics of the link graph: groups of pages that link to each other more than to the rest.

    Returns ``page_title, community`` (the group's smallest title), ``size`` and the ``modularity`` of
    the whole grouping. Pages without a link to another page are in no group.
    """
    titles, edges = _parsed_graph(_pages(spark, tables_dir))
    groups, modularity = communities(edges)
    named = g.vertex_ids(titles).join(groups, "id")
    names = named.groupBy("group").agg(F.min("page_title").alias("community"), F.count("*").alias("size"))
    return named.join(names, "group").select("page_title", "community", "size", F.lit(modularity).alias("modularity"))


def trending_with_rank(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each trending page with its PageRank (NULL when no ranked page matches)."""
    trending = trending_report(spark, tables_dir, as_of).withColumn("_page", page_form(F.col("page_title")))
    ranks = pagerank_by_title(spark, tables_dir).select(F.col("page_title").alias("_page"), "rank")
    return trending.join(ranks, "_page", "left").select("page_title", "kdistance", "rank")


def rank_vs_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked page's PageRank and its total hourly views over all matching traffic titles."""
    views = views_from_lines(read_table(spark, tables_dir, "view_lines"))
    totals = (
        total_views(views)
        .groupBy(page_form(F.col("page_title")).alias("page_title"))
        .agg(F.sum("total_views").cast("bigint").alias("total_views"))
    )
    ranks = pagerank_by_title(spark, tables_dir)
    return ranks.join(totals, "page_title", "left").select("page_title", "rank", "total_views")


def page_rank_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each trending page with its link degrees and how many distinct red links it has.

    Tells spikes that links may drive from those that come from searches. Pages
    that share a title pool their links; the three counts are NULL when no page
    matches the traffic title.
    """
    pages, titles, edges = _graph(spark, tables_dir)
    red = lk.extracted_links(pages).join(titles.select(F.col("page_title").alias("target")), "target", "left_anti")
    reds = red.groupBy("page_title").agg(F.count_distinct("target").alias("red_links"))
    linked = g.degrees(edges, titles).join(reds, "page_title", "left").select(
        F.col("page_title").alias("_page"), "in_degree", "out_degree", F.coalesce("red_links", F.lit(0)).alias("red_links")
    )
    trending = trending_report(spark, tables_dir, as_of).withColumn("_page", page_form(F.col("page_title")))
    return trending.join(linked, "_page", "left").select("page_title", "kdistance", "in_degree", "out_degree", "red_links")


def category_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, day, n_pages, views``: daily traffic of each article category.

    A page counts fully in each of its categories, and once in a category however
    often it names it. Views are summed per page and day before they meet categories.
    """
    category = F.regexp_extract("span", r"^Category:([^|]*)", 1).alias("category")
    member = lk.link_spans(_pages(spark, tables_dir)).select("page_title", category).filter("category != ''").distinct()
    views = views_from_lines(read_table(spark, tables_dir, "view_lines"))
    daily = (
        views.groupBy("page_title", F.to_date("ts").alias("day"))
        .agg(F.sum("views").alias("views"))
        .groupBy(page_form(F.col("page_title")).alias("page_title"), "day")
        .agg(F.sum("views").alias("views"))
    )
    return member.join(daily, "page_title").groupBy("category", "day").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("views").cast("bigint").alias("views")
    )


def redirect_merged_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic credited to the article that redirects lead to.

    Returns ``page_title, total_views, redirect_views`` (the part from other titles)
    and ``n_titles`` (the titles that brought lines). A title whose redirects run in
    a circle keeps its views; of pages that share a title, the smallest id decides.
    """
    pages = _pages(spark, tables_dir).filter("page_title IS NOT NULL").groupBy("page_title")
    redirects = pages.agg(F.min_by("redirect_title", "page_id").alias("to")).filter("to IS NOT NULL")
    ends = g.redirect_ends(redirects).withColumnRenamed("page_title", "title")
    views = total_views(views_from_lines(read_table(spark, tables_dir, "view_lines")))
    titles = views.groupBy(page_form(F.col("page_title")).alias("title")).agg(F.sum("total_views").alias("v"))
    moved = titles.join(ends, "title", "left").withColumn("page_title", F.coalesce("to", "title"))
    return moved.groupBy("page_title").agg(
        F.sum("v").cast("bigint").alias("total_views"),
        F.sum(F.when(F.col("title") != F.col("page_title"), F.col("v")).otherwise(0)).cast("bigint").alias("redirect_views"),
        F.count("*").alias("n_titles"),
    )


def linked_spike_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that spike in the same hour and link to each other, directly or in a chain.

    Returns ``ts, event`` (the event's smallest title), ``page_title, views`` (the page's
    largest spike then) and ``n_pages`` (the event's pages, two or more).
    """
    _, titles, edges = _graph(spark, tables_dir)
    flagged = band_anomalies(views_from_lines(read_table(spark, tables_dir, "view_lines")))
    spikes = (
        flagged.filter(F.col("views") > BAND_HIGH * F.col("baseline"))
        .groupBy("ts", page_form(F.col("page_title")).alias("page_title"))
        .agg(F.max("views").alias("views"))
        .join(titles, "page_title", "left_semi")
    )
    # Spikes are few, so edges are first cut to those that leave a spiking page.
    at = lambda side: spikes.select("ts", F.col("page_title").alias(side))
    linked = edges.join(at("src_title"), "src_title").join(at("dst_title"), ["ts", "dst_title"])
    node = lambda side: F.struct("ts", F.col(side).alias("page_title")).alias(side)
    events = connected_components(linked.select(node("src_title"), node("dst_title"))).select(
        "node.ts", "node.page_title", F.col("root.page_title").alias("event")
    )
    sizes = events.groupBy("ts", "event").agg(F.count("*").alias("n_pages"))
    return events.join(spikes, ["ts", "page_title"]).join(sizes, ["ts", "event"]).select("ts", "event", "page_title", "views", "n_pages")
