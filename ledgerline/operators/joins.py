"""Joins: lookups, known/unknown splits and attaching a metric to a dimension.

No join carries a broadcast hint: Spark broadcasts a side when its size in bytes, estimated or
measured at run time, is below the session's thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, lookup: DataFrame, on: Sequence[tuple[str, str]],
           how: str = "left") -> DataFrame:
    """Attach ``lookup`` columns to ``df`` by exact equality of the paired columns.

    Unmatched rows keep null lookup columns (``how="left"``); the lookup's key columns are
    not repeated in the output.
    """
    cond = None
    for left, right in on:
        c = df[left] == lookup[right]
        cond = c if cond is None else cond & c
    rights = {r for _, r in on}
    return df.join(lookup, cond, how).select(df["*"], *[lookup[c] for c in lookup.columns if c not in rights])


def split_by_known_key(df: DataFrame, known: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``on`` values appear in ``known``, and the rest (nulls are never known)."""
    keys = known.select(*on).dropDuplicates()
    return df.join(keys, list(on), "left_semi"), df.join(keys, list(on), "left_anti")


def attach_metric(dim: DataFrame, metric: DataFrame, on: Sequence[str], value: str,
                  default: int = 0) -> DataFrame:
    """Every ``dim`` row with ``metric.value`` matched on ``on`` alone, or ``default``.

    Adaptive execution picks the join strategy from the metric's measured size.
    """
    joined = dim.join(metric.select(*on, value), list(on), "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)).cast("bigint"))
