"""Traffic anomaly detectors over the per-page series.

All of them follow the same plan: one exchange on the page title (after the
run collapse of :mod:`pulsegraph.operators.series`), a sort, a bounded row
window and JVM array expressions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions import scores
from pulsegraph.functions.times import ts_lit
from pulsegraph.operators.series import expand, previous_frames, runs

#: Defaults of the moving-average band detector: frame rows, views floor, band.
BAND_FRAME, BAND_FLOOR, BAND_HIGH, BAND_LOW = 4, 150, 1.5, 0.5
#: Defaults of the outlier detector: frame rows, k-distance threshold, episode gap.
OUTLIER_FRAME, OUTLIER_THRESHOLD, EPISODE_GAP_SECONDS = 5, 2000, 6 * 3600
#: Defaults of the trending ranking: frame rows, days kept, minimum views.
TRENDING_FRAME, TRENDING_DAYS, TRENDING_MIN_VIEWS = 24, 3, 5

_OUT = ["page_title", "ts", "views"]


def _exact_ratio_test(x: Column, base: Column, ratio: float, greater: bool) -> Column:
    """``x > ratio * base`` (or ``<``) in exact arithmetic, for a ratio given as a decimal."""
    num, den = float(ratio).as_integer_ratio()
    # Counts reach 64 bits, so their products need more.
    lhs, rhs = (c.cast("decimal(20,0)") * F.lit(f).cast("decimal(17,0)") for c, f in ((x, den), (base, num)))
    return lhs > rhs if greater else lhs < rhs


def trailing_mean_rows(views: DataFrame, k: int = BAND_FRAME) -> DataFrame:
    """``page_title, ts, views, baseline`` for rows with ``k`` earlier rows.

    ``baseline = (x[i-k] + ... + x[i-1]) div k``; the current row is excluded and
    earlier anomalies stay in the frame.
    """
    f = previous_frames(views, k)
    out = f.withColumn("baseline", scores.trailing_mean("prev", k)).filter("baseline IS NOT NULL")
    return expand(out.select(*_OUT, "baseline", "mult"))


def band_anomalies(
    views: DataFrame,
    k: int = BAND_FRAME,
    min_views: int = BAND_FLOOR,
    high: float = BAND_HIGH,
    low: float = BAND_LOW,
) -> DataFrame:
    """Rows whose views leave the band around the trailing ``k``-row mean.

    Flag when ``views > min_views`` and (``views > high*baseline`` or
    ``views < low*baseline``); every bound is strict and the floor applies to
    drops too.
    """
    f = previous_frames(views, k).withColumn("baseline", scores.trailing_mean("prev", k))
    x, b = F.col("views"), F.col("baseline")
    flagged = f.filter(
        b.isNotNull()
        & (x > min_views)
        & (_exact_ratio_test(x, b, high, True) | _exact_ratio_test(x, b, low, False))
    )
    return expand(flagged.select(*_OUT, "baseline", "mult"))


def k_distance_rows(views: DataFrame, k: int = OUTLIER_FRAME, keep_all: bool = False) -> DataFrame:
    """``page_title, ts, views, kdistance`` for rows with ``k`` earlier rows (oldest first).

    ``kdistance`` is NULL when the current count is 0. Returns the frame-level
    rows with ``mult`` when ``keep_all`` is false, for callers that aggregate.
    """
    f = previous_frames(views, k)
    out = f.filter(F.size("prev") == k).withColumn("kdistance", scores.k_distance("prev", "views", k))
    out = out.select(*_OUT, "kdistance", "mult")
    return expand(out) if keep_all else out


def outlier_points(
    views: DataFrame, k: int = OUTLIER_FRAME, threshold: int = OUTLIER_THRESHOLD
) -> DataFrame:
    """Series rows whose k-distance exceeds ``threshold`` (strict): ``page_title, ts, views, kdistance``."""
    scored = k_distance_rows(views, k)
    return expand(scored.filter(F.col("kdistance") > threshold))


def episodes(
    points: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS, drop_last: bool = False
) -> DataFrame:
    """Merge each page's points into episodes.

    Points stay in one episode while each is at most ``gap_seconds`` after the
    previous one. One row per episode: ``page_title, start_timestamp,
    end_timestamp, highest_value`` (first point, last point, largest
    k-distance). ``drop_last`` reproduces the legacy output, which never
    emitted a page's last episode.
    """
    p = points.groupBy("page_title", "ts").agg(F.max("kdistance").alias("kdistance"))
    w = Window.partitionBy("page_title").orderBy("ts")
    gap = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w))
    starts = p.withColumn("_new", F.when(gap <= gap_seconds, 0).otherwise(1))
    numbered = starts.withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    ep = numbered.groupBy("page_title", "_episode").agg(
        F.min("ts").alias("start_timestamp"),
        F.max("ts").alias("end_timestamp"),
        F.max("kdistance").cast("bigint").alias("highest_value"),
    )
    if drop_last:
        last = Window.partitionBy("page_title")
        ep = ep.withColumn("_last", F.max("_episode").over(last)).filter(F.col("_episode") < F.col("_last"))
    return ep.select("page_title", "start_timestamp", "end_timestamp", "highest_value")


def outlier_episodes(
    views: DataFrame,
    k: int = OUTLIER_FRAME,
    threshold: int = OUTLIER_THRESHOLD,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    drop_last: bool = False,
) -> DataFrame:
    """Score, keep strong outliers and merge them into episodes (every episode by default)."""
    scored = k_distance_rows(views, k)
    pts = scored.filter(F.col("kdistance") > threshold).select(*_OUT, "kdistance")
    return episodes(pts, gap_seconds, drop_last)


def recent_views(views: DataFrame, as_of: Column | datetime | str, days: int = TRENDING_DAYS) -> DataFrame:
    """Rows with ``ts > as_of - days`` (strict); rows after ``as_of`` stay."""
    cut = _instant(as_of) - F.make_interval(days=F.lit(days))
    return views.filter(F.col("ts") > cut)


def active_pages(recent: DataFrame, min_views: int = TRENDING_MIN_VIEWS) -> DataFrame:
    """Drop every page that has any row below ``min_views``; keep all rows of the others."""
    low = recent.filter(F.col("views") < min_views).select("page_title").distinct()
    return recent.join(low, "page_title", "left_anti")


def trending(
    views: DataFrame,
    as_of: Column | datetime | str,
    k: int = TRENDING_FRAME,
    days: int = TRENDING_DAYS,
    min_views: int = TRENDING_MIN_VIEWS,
) -> DataFrame:
    """Pages whose views grew over the last ``days``: ``page_title, kdistance``.

    Recent rows of active pages are ordered newest first; each row with ``k``
    rows before it in that order is scored by k-distance, and a page's scores
    are summed. Comparing with the ``k`` *newer* rows rewards growth. Pages
    summing to 0, or without a scored row, are dropped.
    """
    recent = recent_views(views, as_of, days)
    r = runs(recent)
    r = active_pages(r, min_views)
    f = previous_frames(recent, k, newest_first=True, run_table=r)
    scored = f.filter(F.size("prev") == k).withColumn("_s", scores.k_distance("prev", "views", k))
    summed = scored.groupBy("page_title").agg(F.sum(F.col("_s") * F.col("mult")).alias("kdistance"))
    return summed.filter(F.col("kdistance") != 0).select("page_title", F.col("kdistance").cast("bigint"))


def weighted_average_rows(views: DataFrame, k: int = 3, legacy: bool = False) -> DataFrame:
    """``page_title, ts, views, wma``: weighted mean of the previous ``k`` rows.

    The default weighs the nearest row ``k`` and the oldest 1 and returns a
    double; ``legacy`` keeps the legacy integer form whose weights run
    ``k-1 .. 0``.
    """
    f = previous_frames(views, k)
    expr = scores.weighted_average_legacy("prev", k) if legacy else scores.weighted_average("prev", k)
    out = f.withColumn("wma", expr).filter("wma IS NOT NULL")
    return expand(out.select(*_OUT, "wma", "mult"))


def exponential_average_rows(views: DataFrame, k: int = 3, legacy: bool = False) -> DataFrame:
    """``page_title, ts, views, ema``: EMA over the last ``k`` rows, the current one included.

    The default uses ``alpha = 2/(k+1)`` as a real number; ``legacy`` keeps the
    legacy integer ``alpha = 2 div (k+1)``, which makes it the value ``k-1``
    rows back.
    """
    if k == 1:
        ema = F.col("views").cast("bigint" if legacy else "double")
        return views.select(*_OUT, ema.alias("ema"))
    f = previous_frames(views, k - 1)
    expr = (
        scores.exponential_average_legacy("prev", "views", k)
        if legacy
        else scores.exponential_average("prev", "views", k)
    )
    out = f.withColumn("ema", expr).filter("ema IS NOT NULL")
    return expand(out.select(*_OUT, "ema", "mult"))


def _instant(value) -> Column:
    return ts_lit(value)
