"""Counting operators: de-duplication, event-time windows and per-key counts.

All of them are declarative aggregates, so Spark combines partial counts on the
map side before the shuffle; a hot key costs one partial row per task rather
than one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task that sorts a log or drops its copies holds about this many messages: some hundred megabytes.
MESSAGES_PER_TASK = 500_000


def tasks_for(log: DataFrame) -> int | None:
    """Partitions that keep each task small while ``log`` is shuffled; None if one for each core does.

    Without a number of their own, small partitions are joined until there is about one for each core.
    Counting a landed log reads only the row counts of its files.
    """
    if log.isStreaming:
        return None
    needed = -(-log.count() // MESSAGES_PER_TASK)
    return needed if needed > log.sparkSession.sparkContext.defaultParallelism else None


def distinct_messages(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per message key. Rows equal on ``keys`` must be copies (a landed log's redeliveries).

    A long log is dealt to more tasks first: as nearly all messages differ, looking for copies before
    a shuffle would only hold them in memory.
    """
    tasks = tasks_for(df)
    return (df.repartition(tasks, *keys) if tasks else df).dropDuplicates(list(keys))


def distinct_events(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols`` (nulls equal to nulls); works on a stream as well."""
    return df.select(*cols).dropDuplicates()


def with_lateness(df: DataFrame, time: str, delay: str | None) -> DataFrame:
    """Declare how late rows may arrive. ``None`` keeps every row and all window state."""
    return df if delay is None else df.withWatermark(time, delay)


def windowed_counts(df: DataFrame, time: str, size: str, keys: Sequence[str] = (),
                    out: str = "count") -> DataFrame:
    """Row counts per tumbling event-time window (half-open, aligned to the epoch) and keys.

    Rows with a null ``time`` fall in no window. The window is returned as
    ``window_start`` and ``window_end`` columns.
    """
    counted = df.groupBy(F.window(F.col(time), size).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias(out))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *keys, out)


def count_by_key(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str] | None = None) -> DataFrame:
    """The last row of each key in ``order``, as a table keyed by ``keys``.

    Uses ``max_by`` over a struct of the order columns: a declarative aggregate, so a
    hot key is reduced on the map side. Works on a stream in update or complete mode.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_last")).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 cols: Sequence[str] | None = None) -> DataFrame:
    """The first row of each key in ``order``."""
    cols = [c for c in (cols or df.columns) if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def count_current(df: DataFrame, row_key: Sequence[str], order: Sequence[str],
                  group: Sequence[str], out: str = "count") -> DataFrame:
    """Count rows per ``group`` after keeping only the latest row of each ``row_key``.

    This is a count over a table: a later row with the same key replaces an earlier one.
    """
    current = latest_by_key(df, row_key, order, list(group))
    return count_by_key(current, group, out)


def total_from_changelog(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                         mode: str = "latest", out: str = "total") -> DataFrame:
    """Fold a changelog of running totals into one figure per key.

    ``mode="latest"`` keeps the last value in ``order`` (right for running totals);
    ``mode="sum"`` adds all updates (right only for deltas).
    """
    if mode == "latest":
        agg = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order]))
    elif mode == "sum":
        agg = F.sum(F.col(value))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(out))
