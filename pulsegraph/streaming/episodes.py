"""Outlier episodes kept up to date landing by landing, without reading the archive.

The ingest stream records what each landing sets a page's hour to (``changes``). A second
stream keeps every page's series as its state and tells which episodes each landing opened,
changed or withdrew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsegraph.operators.detection import EPISODE_GAP_SECONDS, OUTLIER_FRAME, OUTLIER_THRESHOLD
from pulsegraph.streaming.ingest import ANY_AGE

CHANGES = "page_title string, views array<bigint>, file_name string, hour bigint, landed bigint, taken bigint"
FOUND = "file_name string, landed bigint, page_title string, start bigint, change string, end bigint, highest_value bigint"


def series_episodes(hours: np.ndarray, views: np.ndarray, threshold: int, k: int = OUTLIER_FRAME, gap: int = EPISODE_GAP_SECONDS) -> dict[int, tuple[int, int]]:
    """The outlier episodes of one page: ``{start: (end, highest k-distance)}``.

    ``hours`` (epoch seconds) and ``views`` are its rows in order of both.
    """
    if len(views) <= k:
        return {}
    frames = np.lib.stride_tricks.sliding_window_view(views, k + 1)
    now, earlier = frames[:, -1:], frames[:, :-1]
    # Differences of 64-bit counts only fit without a sign.
    away = (np.maximum(now, earlier) - np.minimum(now, earlier)).view(np.uint64)
    size = np.abs(now).view(np.uint64)
    distance = (away // np.maximum(size, 1)).sum(1) // np.uint64(k)
    out = np.flatnonzero((size[:, 0] > 0) & (distance > threshold))
    if not len(out):
        return {}
    at, distance = hours[k:][out], distance[out]
    starts = np.flatnonzero(np.diff(at, prepend=at[0] - gap - 1) > gap)
    ends = np.append(starts[1:], len(at)) - 1
    return {int(at[a]): (int(at[b]), int(top)) for a, b, top in zip(starts, ends, np.maximum.reduceat(distance, starts))}


def never_out(views: np.ndarray, threshold: int) -> bool:
    """Whether no series made of some of these counts can have an outlier.

    A count is at most ``1 + largest / smallest`` times its own size away from any other.
    """
    size = np.abs(views.astype(np.float64))
    size = size[size > 0]
    return not len(size) or size.max() / size.min() + 2 < threshold


def compared(before: dict, after: dict) -> list[tuple[int, str, int | None, int | None]]:
    """``start, change, end, highest_value`` of every episode that differs."""
    gone = [(start, "withdrawn", None, None) for start in before.keys() - after.keys()]
    return gone + [(start, "changed" if start in before else "opened", *found) for start, found in after.items() if before.get(start) != found]


def episode_changes(changes: DataFrame, threshold: int = OUTLIER_THRESHOLD) -> DataFrame:
    """Follow a stream of page changes: one row for each landing and episode that it altered.

    ``file_name, landed_at, page_title, start_timestamp, change, end_timestamp, highest_value``;
    ``change`` is ``opened``, ``changed`` or ``withdrawn``, and then end and value are null.
    """

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        hours, views = (np.frombuffer(held, np.int64) for held in (state.get if state.exists else (b"", b"")))
        landed, rows = pd.concat(list(parts)).sort_values(["taken", "landed", "file_name"]), []
        quiet = never_out(np.concatenate([views, *landed["views"]]), threshold)
        if quiet:  # Only the last landing of each hour matters, and all of them are put in place at once.
            last = {row.hour: np.array(row.views, np.int64) for row in landed.itertuples()}
            stay = ~np.isin(hours, list(last))
            hours = np.concatenate([hours[stay], np.repeat(list(last), [len(v) for v in last.values()])])
            views = np.concatenate([views[stay], *last.values()])
            order = np.argsort(hours, kind="stable")
            hours, views = hours[order], views[order]
        current = {} if quiet else series_episodes(hours, views, threshold)
        for row in () if quiet else landed.itertuples():
            a, b = np.searchsorted(hours, [row.hour, row.hour + 1])
            hours = np.concatenate([hours[:a], np.full(len(row.views), row.hour), hours[b:]])
            views = np.concatenate([views[:a], np.array(row.views, np.int64), views[b:]])
            after = series_episodes(hours, views, threshold)
            rows += [(row.file_name, row.landed, key[0], *found) for found in compared(current, after)]
            current = after
        state.update((hours.astype(np.int64).tobytes(), views.tobytes()))
        if rows:
            found = pd.DataFrame(rows, columns=["file_name", "landed", "page_title", "start", "change", "end", "highest_value"])
            yield found.astype({"end": "Int64", "highest_value": "Int64"})

    kept = changes.groupBy("page_title").applyInPandasWithState(follow, FOUND, "hours binary, views binary", "append", GroupStateTimeout.NoTimeout)
    return kept.select(
        "file_name", F.timestamp_micros("landed").alias("landed_at"), "page_title", F.timestamp_seconds("start").alias("start_timestamp"),
        "change", F.timestamp_seconds("end").alias("end_timestamp"), "highest_value",
    )


def start_episode_changes(
    spark: SparkSession, root: str, checkpoint: str, threshold: int = OUTLIER_THRESHOLD, available_now: bool = True
) -> StreamingQuery:
    """Follow the ingest stream under ``root`` (started with ``changes=True``) and write ``episode_changes`` there.

    The written files and the checkpoint agree, so a restart loses and repeats no row.
    """
    root = root.rstrip("/")
    changes = spark.readStream.schema(CHANGES).option("maxFileAge", ANY_AGE).parquet(f"{root}/changes/*")
    writer = episode_changes(changes, threshold).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(f"{root}/episode_changes")


def read_episode_changes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/episode_changes")
