"""Session helpers shared by every job."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All timestamps of the service are UTC; parse and format them that way."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Taken from the session: a directory already set on the SparkContext, else
    ``spark.checkpoint.dir``. When neither is set, a ``_checkpoints`` folder in
    the session's warehouse directory (the cluster's shared table storage) is
    used and a warning is logged. Iterative jobs cut their lineage there so that
    a lost executor only costs the current block of work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
        log.warning("spark.checkpoint.dir is not set; checkpointing under %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to the checkpoint folder and read again.

    A checkpoint keeps its plan's estimate of its size. Loops that join their own results
    multiply these estimates until planning stalls; a stored table has its true size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
