"""Per-page series frames: the previous ``k`` values of every row of a page's series.

A page's series is its rows ordered by ``ts`` then ``views``; repeated rows stay
and frames count rows, not hours. Scores look back a fixed number of rows, so
every detector in this package is a function of ``(prev, views)`` where ``prev``
holds the previous values, oldest first.

Scale design
------------
Identical ``(page, ts, views)`` rows are interchangeable, so they are first
collapsed into *runs* with a count ``n``. That aggregate combines map-side, so a
hot group of copies never reaches a single task whole. The window that follows
is partitioned by page and day, so a page with a very long series is spread
over many tasks; the ``k`` rows each day's frames need from earlier days are
taken from a small per-page table of the last ``k`` runs of every day. Inside a run the ``j``-th copy
(``j < k``) gets its own frame; copies ``j >= k`` all have the frame ``[x] * k``
and are produced straight from the run table, expanded in blocks that are
spread over tasks. No Python runs anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest number of identical output rows made by one generated block.
EXPAND_BLOCK = 1 << 16
#: Width of the time chunks a page's series is split into for the window (one day).
CHUNK_SECONDS = 86_400


def runs(views: DataFrame, key: str = "page_title") -> DataFrame:
    """Collapse identical rows: ``key, ts, views, n``."""
    return views.groupBy(key, "ts", "views").agg(F.count(F.lit(1)).alias("n"))


def _values(runs_col, k: int):
    """Flatten an array of runs ``struct(v, c)`` into values, each run giving at most ``k`` copies."""
    return F.flatten(
        F.transform(runs_col, lambda s: F.array_repeat(s["v"], F.least(s["c"], F.lit(k)).cast("int")))
    )


def previous_frames(
    views: DataFrame,
    k: int,
    newest_first: bool = False,
    key: str = "page_title",
    run_table: DataFrame | None = None,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Attach ``prev``: the values of the up to ``k`` rows before each row, oldest first.

    Ordering is ``ts, views`` ascending, or its exact reverse when
    ``newest_first``. The result has ``key, ts, views, prev, mult``: each output
    row stands for ``mult`` identical series rows (``mult`` is 1 except for the
    long tails of repeated rows). Use :func:`expand` to get one row per series
    row, or weight aggregates by ``mult``.

    The window runs per ``(page, time chunk)``, so one page's series is spread
    over many tasks. The ``k`` values before each chunk (its halo) come from
    the last ``k`` runs of the earlier chunks: a small table of at most ``k``
    rows per chunk, ordered per page.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    r = run_table if run_table is not None else runs(views, key)
    r = r.withColumn("_chunk", F.floor(F.unix_seconds("ts") / F.lit(chunk_seconds)))
    order = [F.desc("ts"), F.desc("views")] if newest_first else [F.asc("ts"), F.asc("views")]
    run = F.struct(F.col("views").alias("v"), F.col("n").alias("c"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    framed = (
        r.withColumn("_prev_runs", F.collect_list(run).over(in_chunk.rowsBetween(-k, -1)))
        .withColumn("_pos", F.row_number().over(in_chunk))
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(key, "_chunk")))
    )
    # The last k runs of every chunk; per page this is at most k rows per chunk.
    tails_of_chunks = framed.filter(F.col("_cnt") - F.col("_pos") < k).select(key, "_chunk", "ts", "views", "n")
    per_page = Window.partitionBy(key).orderBy(*order)
    halos = (
        tails_of_chunks.withColumn("_halo_runs", F.collect_list(run).over(per_page.rowsBetween(-k, -1)))
        .withColumn("_first", F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order)))
        .filter("_first = 1")
        .select(key, "_chunk", _values(F.col("_halo_runs"), k).alias("_halo"))
    )
    before = F.concat(
        F.coalesce(F.col("_halo"), F.array().cast("array<bigint>")),
        _values(F.col("_prev_runs"), k),
    )
    heads = (
        framed.join(halos, [key, "_chunk"], "left")
        .withColumn("_before", before)
        .withColumn("_j", F.explode(F.sequence(F.lit(0), F.least(F.col("n"), F.lit(k)) - 1)))
        .withColumn("_all", F.concat("_before", F.array_repeat("views", F.col("_j").cast("int"))))
        .withColumn(
            "prev",
            F.slice("_all", F.greatest(F.size("_all") - k + 1, F.lit(1)), F.lit(k)),
        )
        .select(key, "ts", "views", "prev", F.lit(1).cast("bigint").alias("mult"))
    )
    tails = r.filter(F.col("n") > k).select(
        key,
        "ts",
        "views",
        F.array_repeat("views", k).alias("prev"),
        (F.col("n") - k).alias("mult"),
    )
    return heads.unionByName(tails)


def expand(df: DataFrame, mult: str = "mult") -> DataFrame:
    """One row per unit of ``mult``; the column is dropped.

    Rows with ``mult == 1`` pass through untouched. Larger multiplicities are cut
    into blocks of at most :data:`EXPAND_BLOCK` rows and the blocks are spread
    over tasks before they are generated, so a hot group is produced in parallel.
    """
    cols = [c for c in df.columns if c != mult]
    single = df.filter(F.col(mult) == 1).select(*cols)
    many = (
        df.filter(F.col(mult) > 1)
        .withColumn("_b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"({mult} - 1) div {EXPAND_BLOCK}"))))
        .withColumn("_c", F.least(F.lit(EXPAND_BLOCK), F.col(mult) - F.col("_b") * EXPAND_BLOCK))
        .repartition(F.xxhash64(*cols, "_b"))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_c").cast("int"))))
        .select(*cols)
    )
    return single.unionByName(many)
