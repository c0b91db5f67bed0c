"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should take it. Among all
rates that meet the sources' word targets, entropy balancing picks those that
stay closest to taking everything once. They are exponentials of the constraints'
multipliers, which Newton's method finds by solving the convex dual. Rates are
then rounded into whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.llm.words import count_words
from pulsegraph.session import checkpoint_dir


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size, n)`` rows.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's size;
    what is left over goes to the others by weight until none is above. Ordered by
    size over weight, the sources that stop are the first ones, so running sums
    find where sharing settles.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    limit = F.col("source_size") * most
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = (
        sources.withColumn("weight", turn)
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("settled", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    )
    # Levels rise while sources stop and fall after, so the first that holds is the highest that holds.
    target = F.least("limit", F.coalesce(F.col("settled") * F.col("weight"), F.col("limit")))
    return shared.select("source", "source_size", target.alias("target"))


def tilted_rates(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``(source, rate)``: the balanced rates, by Newton steps on the dual.

    The dual of a source is ``sum(n * size * exp(multiplier)) - multiplier * target``.
    Every step sums slope and curvature over the table of sizes; the constraints
    share no document, so the curvature has no other terms. A source without words
    or target gets rate 0. Steps end when every slope is below ``tolerance`` of its
    target; they always do, since the dual is convex and smooth.
    """
    state = targets.withColumn("multiplier", F.when((F.col("target") > 0) & (F.col("source_size") > 0), F.lit(1.0)))
    while True:
        # Whole numbers are summed before they are tilted, so the order of rows can't change a digit.
        mass = F.sum(F.col("n") * F.col("size")) * F.exp("multiplier")
        sums = (
            sizes.join(state.select(F.col("source").alias("of"), "multiplier"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", "multiplier")
            .agg(mass.alias("curvature"))
            .drop("multiplier")
        )
        state = (
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("slope", F.col("curvature") - F.col("target"))
            .select("source", "source_size", "target", (F.col("multiplier") - F.col("slope") / F.col("curvature")).alias("multiplier"), "slope")
            .checkpoint()
        )
        if not state.where(F.abs("slope") > F.col("target") * tolerance).limit(1).count():
            return state.select("source", F.coalesce(F.exp("multiplier"), F.lit(0.0)).alias("rate"))
        state = state.drop("slope")


def _copies_by_size(rates: DataFrame, most: int) -> DataFrame:
    """Whole copies for all documents of one source and size together.

    From the longest size down, each takes about as many copies as the rates ask for
    so far, but leaves no more to the shorter ones than they can give. The shortest
    documents then leave an error of about their own length, unless one document
    makes up most of its source.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        words = rows["size"] * rows["n"]
        left, room, owed, copies = float((words * rows["rate"]).sum()), most * int(words.sum()), 0.0, []
        for size, n, rate in zip(rows["size"].tolist(), rows["n"].tolist(), rows["rate"].tolist()):
            if not size:
                copies.append(round(n * rate))
                continue
            owed += size * n * rate
            room -= most * size * n
            bounds = [min(max(x / size, 0), most * n) for x in (owed, left, left - room)]
            choices = {f(x) for x in bounds for f in (math.floor, math.ceil)}
            miss = lambda c: max(c * size - left, left - c * size - room, 0.0)
            copies.append(min(choices, key=lambda c: (miss(c), abs(c * size - owed), c)))
            owed -= size * copies[-1]
            left -= size * copies[-1]
        return rows.assign(copies=copies)[["source", "size", "n", "copies"]]

    return rates.groupBy("source").applyInPandas(run, "source string, size bigint, n bigint, copies bigint")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, group: int = 10_000) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` of every document.

    ``copies`` says how often the mix takes the document, at most ``most`` times.
    Documents of one source and size share their copies evenly, in an order set by
    a hash of their ids, so reruns agree; such a class is ranked in parts of about
    ``group`` documents. A null text has size 0; a null source is a source; repeated
    rows are ranked apart; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    rates = tilted_rates(sizes, targets).toDF("of", "rate")
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    classes = _copies_by_size(rated, most).toDF("of", "of_size", "n", "class_copies")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
    order = F.xxhash64("doc_id")
    parts = sized.join(classes, same).drop("of", "of_size").withColumn("part", F.pmod(order, F.ceil(F.col("n") / group)))
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(order, "doc_id")))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("source", "size", "part").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    counts = counts.select(F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("part").alias("of_part"), "before")
    placed = ranked.join(counts, same & (F.col("part") == F.col("of_part")))
    copies = F.expr("(before + rank) * class_copies div n - (before + rank - 1) * class_copies div n")
    ends = targets.withColumnRenamed("source", "of")
    return (
        placed.drop("of", "of_size")
        .withColumn("copies", copies)
        .join(ends, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; rows with a null or repeated id share its first row's copies."""
    taken = mix(docs, weights, share, most).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    again = F.explode(F.array_repeat(F.lit(1), F.col("taken_copies").cast("int")))
    return whole.join(taken, F.col("id").eqNullSafe(F.col("taken_id"))).select("row", again).select("row.*")
