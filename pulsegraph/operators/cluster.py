"""K-means over hourly totals: points ``(epoch seconds, total views)`` as unscaled doubles.

The heavy step is the hourly total (a partial-aggregated sum over all rows);
the points it yields are bounded by the hours covered, so clustering them is
cheap at any data volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.times import utc_epoch
from pulsegraph.operators.aggregates import hourly_totals

#: K-means defaults: clusters, iteration limit, seed.
CLUSTERS, MAX_ITER, SEED = 5, 20, 42
#: Hour points per fitting partition. Points are one per hour covered (8,760 a
#: year), so the fit runs on a few partitions whatever the data volume; this
#: removes per-task overhead from each of the iterations.
POINTS_PER_PARTITION = 100_000


def hour_points(views: DataFrame) -> DataFrame:
    """``ts, x, y``: one point per distinct timestamp, ``x`` its epoch seconds, ``y`` its total views."""
    return hourly_totals(views).select(
        "ts",
        F.unix_seconds("ts").cast("double").alias("x"),
        F.col("total_views").cast("double").alias("y"),
    )


def nearest_cost(points: DataFrame, centres: Column) -> DataFrame:
    """``n_points, cost``: the sum over points of the squared distance to the nearest centre.

    ``centres`` is an array of ``struct<x double, y double>`` (a handful of
    values), so each point is scored by an array expression, not a join.
    """
    d = F.array_min(
        F.transform("_centres", lambda c: (F.col("x") - c["x"]) ** 2 + (F.col("y") - c["y"]) ** 2)
    )
    return points.withColumn("_centres", centres).agg(F.count(F.lit(1)).alias("n_points"), F.sum(d).alias("cost")).select(
        "n_points", F.coalesce("cost", F.lit(0.0)).alias("cost")
    )


def spread_centres(points: DataFrame, k: int = CLUSTERS) -> Column:
    """``k`` centres at the midpoints of ``k`` equal slices of the whole UTC days the points span,
    each with the mean of all points' views (scalar subqueries over the points)."""
    start = points.select(F.unix_seconds(F.date_trunc("day", F.min("ts"))).cast("double")).scalar()
    end = points.select(
        F.unix_seconds(F.date_trunc("day", F.max("ts")) + F.expr("INTERVAL 1 DAY")).cast("double")
    ).scalar()
    mean = points.select(F.avg("y")).scalar()
    width = (end - start) / F.lit(float(k))
    return F.array(
        *[F.struct((start + width * (i + 0.5)).alias("x"), mean.alias("y")) for i in range(k)]
    )


def dated_centres(points: DataFrame, dates: list[datetime]) -> Column:
    """One centre at each of ``dates`` (UTC), each with the mean of all points' views."""
    mean = points.select(F.avg("y")).scalar()
    return F.array(*[F.struct(F.lit(float(utc_epoch(d))).alias("x"), mean.alias("y")) for d in dates])


def literal_centres(centres: list[tuple[float, float]]) -> Column:
    return F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in centres])


def kmeans_centres(points: DataFrame, k: int = CLUSTERS, max_iter: int = MAX_ITER, seed: int = SEED) -> list[tuple[float, float]]:
    """Fit k-means (squared Euclidean) on the points and return the centres, sorted by ``x``.

    With fewer than ``k`` distinct points, each distinct point is its own centre.
    """
    distinct = points.select("x", "y").distinct()
    few = distinct.limit(k).collect()
    if len(few) < k:
        return sorted((r.x, r.y) for r in few)
    n_parts = max(1, -(-points.count() // POINTS_PER_PARTITION))
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points.coalesce(n_parts))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="features").fit(feats)
    return sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())


def cluster_summary(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """``cluster, centre_epoch, centre_views, size, cost``: one row per centre (numbered by ``x``), none without centres."""
    spark = points.sparkSession
    if not centres:
        return spark.createDataFrame([], "cluster int, centre_epoch double, centre_views double, size bigint, cost double")
    arr = literal_centres(centres)
    nearest = F.array_min(
        F.transform(
            arr,
            lambda c, i: F.struct(
                ((F.col("x") - c["x"]) ** 2 + (F.col("y") - c["y"]) ** 2).alias("d"), i.alias("i")
            ),
        )
    )
    assigned = points.select(nearest["i"].alias("cluster"), nearest["d"].alias("d"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("d").alias("_cost"))
    table = spark.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(centres)], "cluster int, centre_epoch double, centre_views double"
    )
    joined = table.join(sizes, "cluster", "left").fillna(0, ["size"])
    total = sizes.select(F.coalesce(F.sum("_cost"), F.lit(0.0))).scalar()
    return joined.select(
        "cluster", "centre_epoch", "centre_views", F.col("size").cast("bigint"), total.alias("cost")
    )
