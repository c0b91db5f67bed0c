"""Link distances between landmark pages and all others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.session import checkpoint_dir


def landmark_distances(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """The fewest links between each landmark and each page it reaches or that reaches it.

    ``edges`` has ``src_title, dst_title``, ``landmarks`` has ``page_title``. Returns ``landmark, page_title,
    clicks_from, clicks_to``, null where no path leads that way. The search goes level by
    level, for all landmarks and both directions at once; every level is checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    forth = edges.select(F.lit(True).alias("forth"), F.col("src_title").alias("page_title"), F.col("dst_title").alias("next"))
    ways = forth.union(edges.select(F.lit(False), "dst_title", "src_title")).checkpoint()
    start = landmarks.select(F.col("page_title").alias("landmark"), F.explode(F.array(F.lit(True), F.lit(False))).alias("forth"), "page_title")
    level = start.withColumn("clicks", F.lit(0)).checkpoint()
    levels = []
    while not level.isEmpty():
        levels.append(level)
        seen = reduce(DataFrame.union, levels).select("landmark", "forth", "page_title")
        ahead = level.join(ways, ["forth", "page_title"]).select("landmark", "forth", F.col("next").alias("page_title")).distinct()
        level = ahead.join(seen, ["landmark", "forth", "page_title"], "left_anti").withColumn("clicks", F.lit(len(levels))).checkpoint()
    found = reduce(DataFrame.union, levels or [level])
    clicks = lambda forth: F.max(F.when(F.col("forth") == forth, F.col("clicks")))
    return found.groupBy("landmark", "page_title").agg(clicks(True).alias("clicks_from"), clicks(False).alias("clicks_to"))
