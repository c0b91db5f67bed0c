"""Groups of vertices that link to each other more than to the rest.

Groups are found by their modularity: the share of links inside groups, less what
random links between vertices of the same degrees would give. Neighbouring groups merge
in parallel while that raises it, then single vertices change sides, then groups merge again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.operators.components import connected_components
from pulsegraph.session import stored

#: A group joins another together with others only if this share of its own gain is left.
LEAST_SHARE = 0.75
#: Vertices change sides in turns, so that neighbours seldom swap places.
TURNS = 3
#: Improvement by which another pass is worth its cost.
WORTH = 1e-3
#: Gains below this are rounding.
NOISE = 1e-12


def _gain(weight: Column, a: Column, b: Column, m: float) -> Column:
    """What joining two sides with degrees ``a`` and ``b`` and ``weight`` links between them adds to the modularity."""
    return weight / m - a * b / (2 * m * m)


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b, w``: the links from group ``a`` to group ``b``; those inside a group count twice."""
    side = lambda v, g: groups.select(F.col("id").alias(v), F.col("group").alias(g))
    return links.join(side("u", "a"), "u").join(side("v", "b"), "v").groupBy("a", "b").agg(F.sum("w").alias("w"))


def _modularity(between: DataFrame, m: float) -> float:
    sides = between.groupBy("a").agg(F.sum("w").alias("d"), F.sum(F.when(F.col("a") == F.col("b"), F.col("w"))).alias("inside"))
    share = F.coalesce(F.sum("inside"), F.lit(0)) / (2 * m) - F.sum(F.pow(F.col("d") / (2 * m), F.lit(2)))
    return sides.agg(share).first()[0]


def _merged(links: DataFrame, groups: DataFrame, m: float) -> DataFrame:
    """``groups`` after merging linked ones until no merger of two raises the modularity.

    Each group picks its best partner. Where two pick each other, the smaller id is the host, and
    others that picked it join too. How much the host grows by that is summed for classes of
    like gain, so a hub that thousands pick needs neither a sort nor thousands of rounds.
    """
    between = stored(_between(links, groups))
    while True:
        degrees = between.groupBy("a").agg(F.sum("w").alias("d"))
        ends = degrees.select(F.col("a").alias("b"), F.col("d").alias("d_b"))
        gains = between.filter("a != b").join(degrees, "a").join(ends, "b").withColumn("gain", _gain(F.col("w"), F.col("d"), F.col("d_b"), m))
        order = F.struct("gain", F.xxhash64(F.least("a", "b"), F.greatest("a", "b")), "b")
        picks = stored(gains.filter(F.col("gain") > NOISE).groupBy("a", "d").agg(F.max(order).alias("best")).select("a", "d", "best.gain", "best.b"))
        if picks.isEmpty():
            return groups
        pairs = stored(picks.groupBy(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("partner")).count().filter("count = 2").drop("count"))
        guests = picks.join(pairs, "b").withColumn("level", F.floor(F.log2("gain")))
        above = Window.partitionBy("b").orderBy(F.desc("level"))
        growth = guests.groupBy("b", "level").agg(F.sum("d").alias("grown")).withColumn("grown", F.sum("grown").over(above))
        left = F.col("gain") - F.col("d") * (F.col("grown") - F.col("d")) / (2 * m * m)
        joins = guests.join(growth, ["b", "level"]).filter((F.col("a") == F.col("partner")) | (left >= LEAST_SHARE * F.col("gain")))
        moves = stored(joins.select(F.col("a").alias("id"), F.col("b").alias("to")))
        moved = lambda df, c: df.join(moves.withColumnRenamed("id", c), c, "left").withColumn(c, F.coalesce("to", c)).drop("to")
        between = stored(moved(moved(between, "a"), "b").groupBy("a", "b").agg(F.sum("w").alias("w")))
        groups = stored(moved(groups, "group").select("id", "d", "group"))


def _turn(links: DataFrame, groups: DataFrame, turn: int, m: float) -> DataFrame:
    """``groups`` after every vertex whose turn it is went to the neighbouring group that suits it best."""
    movers = groups.filter(F.pmod(F.xxhash64("id"), F.lit(TURNS)) == turn)
    sizes = groups.groupBy(F.col("group").alias("to")).agg(F.sum("d").alias("size"))
    near = groups.select(F.col("id").alias("v"), F.col("group").alias("to"))
    toward = links.join(movers.withColumnRenamed("id", "u"), "u").join(near, "v").select(F.col("u").alias("id"), "d", "group", "to", "w")
    stay = movers.select("id", "d", "group", F.col("group").alias("to"), F.lit(0).alias("w"))
    options = toward.union(stay).groupBy("id", "d", "group", "to").agg(F.sum("w").alias("w")).join(sizes, "to")
    own = F.col("group") == F.col("to")
    others = F.col("size") - F.when(own, F.col("d")).otherwise(0)
    judged = options.withColumn("gain", _gain(F.col("w"), F.col("d"), others, m))
    best = judged.groupBy("id").agg(F.max(F.struct("gain", F.xxhash64("to"), "to")).alias("best"), F.max(F.when(own, F.col("gain"))).alias("now"))
    moves = best.filter(F.col("best.gain") > F.col("now") + NOISE).select("id", "best.to")
    return stored(groups.join(moves, "id", "left").select("id", "d", F.coalesce("to", "group").alias("group")))


def _settled(links: DataFrame, groups: DataFrame, m: float) -> DataFrame:
    """The best grouping seen while single vertices change sides, until a pass brings little."""
    kept, best = groups, _modularity(_between(links, groups), m)
    while True:
        for turn in range(TURNS):
            groups = _turn(links, groups, turn, m)
        found = _modularity(_between(links, groups), m)
        if found > best:
            kept = groups
        if found <= best * (1 + WORTH) + NOISE:
            return kept
        best = found


def communities(edges: DataFrame) -> tuple[DataFrame, float]:
    """``(id, group)`` of every vertex with a link to another, and the modularity of the grouping.

    Directions of ``edges`` (``src, dst``), repeated edges and edges to oneself do not count. Every
    group is connected by links inside it; ``group`` is its smallest id. Results
    depend on the edges alone, not on their order. Each step is stored.
    """
    pairs = edges.filter("src != dst").select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    links = stored(pairs.union(pairs.select("v", "u")).withColumn("w", F.lit(1)))
    m = links.count() / 2
    groups = stored(links.groupBy(F.col("u").alias("id")).agg(F.sum("w").alias("d")).withColumn("group", F.col("id")))
    if not m:
        return groups.select("id", "group"), 0.0
    groups = _merged(links, groups, m)
    best = _modularity(_between(links, groups), m)
    while True:
        again = _merged(links, _settled(links, groups, m), m)
        found = _modularity(_between(links, again), m)
        if found > best:
            groups = again
        if found <= best * (1 + WORTH) + NOISE:
            break
        best = found
    # A vertex that left may have held its group together. Parts without links between them do better apart.
    side = lambda v: groups.select(F.col("id").alias(v), F.col("group").alias(f"{v}_group"))
    inside = links.join(side("u"), "u").join(side("v"), "v").filter("u_group = v_group").select("u", "v")
    parts = connected_components(inside).withColumnRenamed("node", "id")
    final = stored(groups.join(parts, "id", "left").select("id", F.coalesce("root", "id").alias("group")))
    return final, _modularity(_between(links, final), m)
