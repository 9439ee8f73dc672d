"""Bounded-memory summaries: frequent items (Misra-Gries) and quantiles.

Frequent items: each partition folds its rows, one Arrow batch at a time, into at most
``k`` counters; the partition summaries are added up by key and reduced once more to
``k`` counters. Every estimate is at most the true count and at least the true count
minus N / (k + 1), N being the number of rows (the mergeable-summaries bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.tables import materialize


def _summariser(col: str, k: int):
    """The per-partition Misra-Gries fold, self-contained so that it is shipped to the Python
    workers by value and needs nothing but pandas there."""

    def summarise(batches):
        import pandas as pd

        def reduce(counts):
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            kept = counts - cut
            return kept[kept > 0]

        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch[col].value_counts(dropna=True)
            counters = reduce(counters.add(counts, fill_value=0).astype("int64"))
        items = pd.DataFrame({col: pd.Series(counters.index.values, dtype="object"),
                              "est_count": counters.values.astype("int64")})
        total = pd.DataFrame({col: pd.Series([None], dtype="object"), "est_count": [rows]})
        yield pd.concat([items, total], ignore_index=True)

    return summarise


def _summary(df: DataFrame, col: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries merged by item, landed once as a small table.

    The row with a null item carries the number of rows read, so one pass gives both.
    """
    field = df.schema[col]
    out_schema = T.StructType([T.StructField(col, field.dataType), T.StructField("est_count", T.LongType())])
    partial = df.select(col).mapInPandas(_summariser(col, k), out_schema)
    merged = partial.groupBy(col).agg(F.sum("est_count").alias("est_count"))
    return materialize(merged, "item_summary")


def frequent_items(df: DataFrame, col: str, k: int) -> tuple[DataFrame, int]:
    """Misra-Gries summary of ``col``: (``col``, est_count) for at most ``k`` items, and the
    number of rows read. Memory per task is O(k) counters plus one Arrow batch; the merge
    handles at most ``k`` rows per input partition.
    """
    merged = _summary(df, col, k)
    total_row = merged.filter(F.col(col).isNull()).select("est_count").first()
    total = int(total_row[0]) if total_row else 0
    items = merged.filter(F.col(col).isNotNull())
    top = items.orderBy(F.col("est_count").desc()).limit(k + 1)
    sizes = top.agg(F.count(F.lit(1)).alias("n"), F.min("est_count").alias("smallest")).first()
    cut = sizes["smallest"] if sizes["n"] > k else 0
    summary = (items.select(col, (F.col("est_count") - F.lit(cut)).alias("est_count"))
                    .filter(F.col("est_count") > 0))
    return summary, total


def heavy_hitters(df: DataFrame, col: str, report_share: float, error_share: float) -> DataFrame:
    """Items whose share of rows is at least ``report_share``, never below
    ``report_share - 2 * error_share``, with counts within ``error_share`` of all rows.

    Returns (``col``, est_entries DOUBLE). The input is read once.
    """
    k = int(1.0 / error_share)
    summary, total = frequent_items(df, col, k)
    threshold = report_share * total - total / (k + 1)
    return (summary.filter(F.col("est_count") >= F.lit(threshold))
                   .select(col, F.col("est_count").cast("double").alias("est_entries")))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per key, approximate quantiles of ``value`` from Spark's mergeable quantile summary
    (rank error about 1 / ``accuracy`` of the group's size), plus the exact group size."""
    summary = F.percentile_approx(F.col(value), quantiles, accuracy)
    grouped = df.groupBy(*keys).agg(summary.alias("_q"), F.count(F.lit(1)).alias("n"))
    return grouped.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)])
