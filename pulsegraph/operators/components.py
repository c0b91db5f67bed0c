"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return moved.union(least.select("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has a link; ``root`` is its component's smallest node.

    ``links`` has two columns of one type that can be ordered, any names, in any
    direction. Structs work too and keep links of different groups apart. Repeated links
    and links of a node to itself are harmless. Each pass only keeps links that
    still point somewhere new, and is written to the checkpoint folder, so a lost
    executor costs one pass. The passes end when no link changes.
    """
    checkpoint_dir(links.sparkSession)
    links = links.toDF("u", "v").where("u != v").distinct().checkpoint()
    state = None
    while True:
        links = _small_star(_large_star(links)).distinct().checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.union(links.select("v", "v").distinct()).toDF("node", "root")
        state = seen
