"""Evaluate costly per-row expressions once.

Catalyst pushes filters below projections by copying the projected
expressions into the filter, and whole-stage code for a filter does not share
repeated subexpressions. A parse used both in a filter and in the output would
then run several times per row. Wrapping the expressions in a one-element
``inline`` (a generator) computes them once: filters on generated columns
stay above the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus one column per keyword, each expression computed once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
