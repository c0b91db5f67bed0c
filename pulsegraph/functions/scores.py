"""Integer and real scores over a page's previous rows.

Every scorer takes ``prev``, an array of the previous values of the series
(oldest first, at most ``k`` of them), and ``x``, the current value. ``div``
truncates toward zero, matching the legacy integer scores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trailing_mean(prev: str, k: int) -> Column:
    """``(x[i-k] + ... + x[i-1]) div k``; NULL without a full frame.

    The mean of 64-bit counts fits 64 bits but their sum may not, so quotients and
    remainders are summed apart.
    """
    parts = f"aggregate({prev}, 0L, (acc, v) -> acc + v div {k}) + aggregate({prev}, 0L, (acc, v) -> acc + v % {k}) div {k}"
    return F.expr(f"CASE WHEN size({prev}) = {k} THEN {parts} END")


def k_distance(prev: str, x: str, k: int) -> Column:
    """``(sum_j abs((x - x[j]) div x)) div k`` over the previous ``k`` rows.

    Each term is truncated on its own, so for positive counts a term is 0 unless
    ``x[j] >= 2x``. NULL without a full frame or when ``x`` is 0.
    """
    return F.expr(
        f"CASE WHEN size({prev}) = {k} AND {x} != 0 THEN "
        f"aggregate({prev}, 0L, (acc, v) -> acc + abs(({x} - v) div {x})) div {k} END"
    )


def weighted_average(prev: str, k: int) -> Column:
    """Linearly weighted mean of the previous ``k`` rows, nearest weighted ``k``, as a double."""
    denom = k * (k + 1) // 2
    return F.expr(
        f"CASE WHEN size({prev}) = {k} THEN "
        f"CAST(aggregate(transform({prev}, (v, i) -> v * (i + 1)), 0L, (acc, t) -> acc + t) AS DOUBLE)"
        f" / {denom} END"
    )


def weighted_average_legacy(prev: str, k: int) -> Column:
    """The legacy integer weighted mean: weights ``k-1 .. 0`` (oldest weighs 0) over ``k(k+1)/2``."""
    denom = k * (k + 1) // 2
    return F.expr(
        f"CASE WHEN size({prev}) = {k} THEN "
        f"aggregate(transform({prev}, (v, i) -> v * i), 0L, (acc, t) -> acc + t) div {denom} END"
    )


def exponential_average(prev: str, x: str, k: int) -> Column:
    """Finite EMA over the last ``k`` rows including the current one, ``alpha = 2/(k+1)``.

    Starts at ``x[i-k+1]`` and applies ``e += alpha * (v - e)`` for each later row.
    ``prev`` holds the ``k-1`` previous values.
    """
    alpha = 2.0 / (k + 1)
    if k == 1:
        return F.expr(f"CAST({x} AS DOUBLE)")
    return F.expr(
        f"CASE WHEN size({prev}) = {k - 1} THEN "
        f"aggregate(concat(slice({prev}, 2, {k - 2}), array({x})), CAST({prev}[0] AS DOUBLE), "
        f"(e, v) -> e + {alpha!r} * (v - e)) END"
        if k > 2 else
        f"CASE WHEN size({prev}) = 1 THEN "
        f"CAST({prev}[0] AS DOUBLE) + {alpha!r} * ({x} - CAST({prev}[0] AS DOUBLE)) END"
    )


def exponential_average_legacy(prev: str, x: str, k: int) -> Column:
    """The legacy EMA with integer ``alpha = 2 div (k+1)``: ``x[i-k+1]`` for ``k >= 2``."""
    alpha = 2 // (k + 1)
    if k == 1:
        return F.expr(f"CAST({x} AS BIGINT)")
    return F.expr(
        f"CASE WHEN size({prev}) = {k - 1} THEN "
        f"aggregate(concat(slice({prev}, 2, {max(k - 2, 1)}), array({x})), {prev}[0], "
        f"(e, v) -> e + {alpha} * (v - e)) END"
        if k > 2 else
        f"CASE WHEN size({prev}) = 1 THEN {prev}[0] + {alpha} * ({x} - {prev}[0]) END"
    )
