"""URL filtering by rules, and by links between hosts where no rule applies.

Trust spreads along links from hosts that the rules allow (personalised PageRank).
Distrust spreads against them from hosts that the rules block: a host that leads its
readers to blocked hosts is distrusted itself.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegraph.session import checkpoint_dir

#: A reader follows a link with this chance, and else stops.
FOLLOW = 0.85
#: Scores are final once none moves by more than this in a round.
TOLERANCE = 1e-4
#: A host is blocked when its distrust exceeds its trust by more than this.
BLOCK_ABOVE = 0.5
ROUNDS_PER_CHECKPOINT = 4

#: The host of every absolute link in a page: ``href`` of an ``a`` tag, with or without a scheme.
LINKED_HOST = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""


class Rule(NamedTuple):
    """Allow or block all URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_part(url: Column, part: int) -> Column:
    """Part 1, the host in lower case, or part 2, the path; empty where ``url`` is null or has no ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return lower_ascii(found) if part == 1 else found


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The ``rule`` (host and path) and ``verdict`` of the longest rule that fits, else nulls.

    The rules become one expression, which suits up to some hundreds. Of rules of the same
    length the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, name, start in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: ``src, dst``, from ``host`` and ``html`` of each page."""
    found = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINKED_HOST), 1))
    links = pages.select(F.col("host").alias("src"), F.explode(found).alias("dst")).select("src", lower_ascii(F.col("dst")).alias("dst"))
    return links.filter("src != '' AND src != dst").distinct()


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` of every host in ``links`` (``src, dst``) or ``seeds`` (``host, allowed, blocked``).

    ``allowed`` and ``blocked`` are between 0 and 1. ``distrust`` is the share of blocked hosts
    among those where a reader who starts at the host stops. ``trust`` is how many of
    the readers who start at allowed hosts, one each, stop at it. Readers stop at hosts without links.
    """
    checkpoint_dir(links.sparkSession)
    out = links.groupBy("src").agg((F.lit(1.0) / F.count("*")).alias("share"))
    links = links.join(out, "src")
    # Trust travels from src to dst, distrust back; one table of both directions needs one join a round.
    ways = links.select(F.col("src").alias("at"), F.col("dst").alias("host"), "share", F.lit(True).alias("forth"))
    ways = ways.union(links.select("dst", "src", "share", F.lit(False))).checkpoint()
    known = seeds.select("host", "allowed", "blocked").union(ways.select("host", F.lit(0.0), F.lit(0.0)).distinct())
    hosts = known.groupBy("host").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    hosts = hosts.join(out.select(F.col("src").alias("host"), F.lit(True).alias("leads")), "host", "left")
    # In ``moving`` is what has not stopped yet: readers for trust, chances for distrust.
    stop = F.when(F.col("leads"), 1 - FOLLOW).otherwise(1.0)
    state = hosts.select("host", stop.alias("stop"), F.col("allowed").alias("t"), (F.col("blocked") * stop).alias("b")).withColumns(
        {"trust": F.col("t") * F.col("stop"), "distrust": F.col("b")}
    ).checkpoint()
    while (state.agg(F.max(F.greatest("t", "b"))).first()[0] or 0.0) > TOLERANCE:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            sent = ways.join(state.select(F.col("host").alias("at"), "t", "b"), "at").where("t > 0 OR b > 0")
            moved = sent.select(
                "host",
                F.when(F.col("forth"), FOLLOW * F.col("share") * F.col("t")).otherwise(0.0).alias("t"),
                F.when(F.col("forth"), 0.0).otherwise(FOLLOW * F.col("share") * F.col("b")).alias("b"),
            ).groupBy("host").agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
            state = state.drop("t", "b").join(moved, "host", "left").fillna(0.0, ["t", "b"]).withColumns(
                {"trust": F.col("trust") + F.col("t") * F.col("stop"), "distrust": F.col("distrust") + F.col("b")}
            )
        state = state.checkpoint()
    return state.select("host", "trust", "distrust")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Allow or block every page: ``page_id, host, path, rule, verdict``.

    The longest rule that fits a page's ``url`` decides. Where none does, the page is
    blocked if its host's distrust exceeds its trust by more than :data:`BLOCK_ABOVE`, and
    allowed otherwise. Seeds are the hosts with pages that rules decide, in the shares of
    all their pages that are allowed and blocked.

    A null url, or one without ``://``, has an empty host and path and is allowed; a null
    ``html`` has no links. Repeated rows stay. An empty table gives no rows. Other
    columns are not read.
    """
    url = F.col("url")
    parts = pages.select("page_id", "html", url_part(url, 1).alias("host"), url_part(url, 2).alias("path"))
    judged = parts.withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("_found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = judged.filter("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    scores = host_scores(host_links(parts), seeds)
    blocked = scores.filter(F.col("distrust") - F.col("trust") > BLOCK_ABOVE).select("host", F.lit("block").alias("_host_verdict"))
    verdict = F.coalesce("_found.verdict", "_host_verdict", F.lit("allow"))
    return judged.drop("html").join(blocked, "host", "left").select("page_id", "host", "path", F.col("_found.rule").alias("rule"), verdict.alias("verdict"))
