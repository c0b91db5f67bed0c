"""Keyed result tables: ``views``, ``anomalies`` and ``trending``.

Each table is shaped to its SQL definition, identical rows are loaded once,
and every key that breaks a rule is quarantined whole: a key carrying two or
more different rows, a title longer than 512 characters, or a value outside
the 32-bit ``int`` range. Tables are replaced whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Longest title a table column holds (``varchar(512)``).
TITLE_LENGTH = 512
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

#: name -> (key columns, 32-bit integer columns, column order)
TABLES = {
    "views": (["page_title", "timestamp"], ["views"], ["page_title", "timestamp", "views"]),
    "anomalies": (
        ["page_title", "start_timestamp", "end_timestamp"],
        ["highest_value"],
        ["page_title", "start_timestamp", "end_timestamp", "highest_value"],
    ),
    "trending": (["page_title"], ["kdistance"], ["page_title", "kdistance"]),
}


def checked(df: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` with ``_ok`` (the row loads) and ``_reason`` (why its key is quarantined).

    Identical rows are collapsed first; a per-key check (row count and rule
    breaks) is then aggregated with map-side partial aggregation and joined
    back, so a key carrying very many rows is never gathered into one task.
    """
    key, ints, cols = TABLES[name]
    rows = df.select(*cols).distinct()
    out_of_range = F.lit(False)
    for c in ints:
        out_of_range = out_of_range | (F.col(c) < INT_MIN) | (F.col(c) > INT_MAX)
    key_check = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.length("page_title") > TITLE_LENGTH).cast("int")).alias("_long"),
        F.max(out_of_range.cast("int")).alias("_range"),
    )
    reason = (
        F.when(F.col("_rows") > 1, F.lit("conflicting_rows"))
        .when(F.col("_long") == 1, F.lit("title_too_long"))
        .when(F.col("_range") == 1, F.lit("int_range"))
    )
    return (
        rows.join(key_check.withColumn("_reason", reason), key)
        .withColumn("_ok", F.col("_reason").isNull())
        .drop("_rows", "_long", "_range")
    )


def loadable(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``name`` that load, with the table's column types."""
    _, ints, cols = TABLES[name]
    ok = checked(df, name).filter("_ok").select(*cols)
    for c in ints:
        ok = ok.withColumn(c, F.col(c).cast("int"))
    return ok


def replace_table(df: DataFrame, name: str, root: str) -> dict:
    """Replace table ``name`` of the current database and write its quarantined rows aside.

    The table's files lie under ``root``; anyone who shares the catalog reads it by name.

    Returns and logs the counts of loaded and quarantined rows.
    """
    _, ints, cols = TABLES[name]
    c = checked(df, name)
    obs = Observation(f"load_{name}")
    c = c.observe(
        obs,
        F.count(F.when(F.col("_ok"), 1)).alias("loaded"),
        F.count(F.when(~F.col("_ok"), 1)).alias("quarantined"),
    )
    c.cache()
    good = c.filter("_ok").select(*cols)
    for col in ints:
        good = good.withColumn(col, F.col(col).cast("int"))
    good.write.mode("overwrite").option("path", f"{root.rstrip('/')}/{name}").saveAsTable(name)
    c.filter(~F.col("_ok")).select(*cols, F.col("_reason").alias("reason")).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/_quarantine/{name}"
    )
    counts = obs.get
    c.unpersist()
    log.info("table %s: %s rows loaded, %s quarantined", name, counts.get("loaded"), counts.get("quarantined"))
    return counts


def replace_trending(scores: DataFrame, root: str) -> None:
    """Replace the SQL table ``trending`` (``page_title, kdistance``), whose files lie under ``root``, with every score."""
    scores.write.mode("overwrite").option("path", f"{root.rstrip('/')}/trending").saveAsTable("trending")
