"""Order-dependent operators: neighbours on a route, the previous row of an entity,
running counts and maxima, and display order.

Operators over fact data never put one key's whole history into one window
partition. They split each key's rows into buckets of a monotone function of the
order (for example the minute of the event time), work inside each bucket, and
carry one small per-bucket summary across buckets. A hot key is therefore spread
over as many tasks as it has buckets. The bucketed rows are written once under the
checkpoint folder, because both the per-bucket work and the carried summary read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.counts import tasks_for
from ledgerline.sinks.tables import materialize


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _bucketed(df: DataFrame, keys: Sequence[str], bucket: Column, distinct_rows: bool) -> DataFrame:
    """``df`` with ``_bucket``, hash-partitioned on (keys, _bucket). With ``distinct_rows``,
    exact copies are dropped inside those partitions (copies share their key and bucket),
    which saves the separate shuffle a de-duplication by message key would need. Partitions
    grow in number with the rows, not in size."""
    tasks = tasks_for(df)
    b = df.withColumn("_bucket", bucket).repartition(*([tasks] if tasks else []), *keys, "_bucket")
    return b.distinct() if distinct_rows else b


def _join_buckets(local: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows written by bucket, joined to the one row of ``summary`` for their bucket, in small partitions too."""
    tasks = tasks_for(local)
    rows = local.repartition(tasks, *keys, "_bucket") if tasks else local
    return rows.join(summary, [*keys, "_bucket"])


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  out: str = "running_count", distinct_rows: bool = False) -> DataFrame:
    """Number of rows of the same ``keys`` up to and including each row, in ``order``.

    ``bucket`` must not decrease along ``order`` (for example ``key_ms div 60000`` when the
    order starts with ``key_ms``). Counts restart nowhere: per key they run 1..n. Rows are
    numbered inside their bucket in one window pass, which also gives the bucket sizes; the
    numbered rows are written once to the checkpoint folder and both uses read them back.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order))
    whole = Window.partitionBy(*keys, "_bucket")
    local = materialize(_bucketed(df, keys, bucket, distinct_rows)
                        .withColumn("_rn", F.row_number().over(inside))
                        .withColumn("_n", F.count(F.lit(1)).over(whole)))
    sizes = local.filter(F.col("_rn") == 1).select(*keys, "_bucket", "_n")
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (_join_buckets(local, offsets, keys)
                 .withColumn(out, (F.col("_before") + F.col("_rn")).cast("bigint"))
                 .drop("_bucket", "_rn", "_n", "_before"))


def with_previous(df: DataFrame, entity: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: Column, prefix: str = "prev_", distinct_rows: bool = False) -> DataFrame:
    """Add, for each row, ``cols`` of the same entity's preceding row in ``order`` (null for
    its first row). ``bucket`` must not decrease along ``order``.

    Inside a bucket the previous row comes from ``lag``; the first row of a bucket takes the
    last row of the entity's preceding non-empty bucket, carried over by a window on the
    small table of per-bucket last rows. Both come from one window pass over the input,
    written once to the checkpoint folder.
    """
    entity, cols = list(entity), list(cols)
    inside = Window.partitionBy(*entity, "_bucket").orderBy(*_cols(order))
    whole = Window.partitionBy(*entity, "_bucket")
    local = (_bucketed(df, entity, bucket, distinct_rows)
               .withColumn("_rn", F.row_number().over(inside))
               .withColumn("_n", F.count(F.lit(1)).over(whole)))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(inside))
    local = materialize(local)
    last_of_bucket = local.filter(F.col("_rn") == F.col("_n")).select(
        *entity, "_bucket", F.struct(*_cols(cols)).alias("_last"))
    across = Window.partitionBy(*entity).orderBy("_bucket")
    carry = last_of_bucket.select(*entity, "_bucket", F.lag("_last").over(across).alias("_carry"))
    joined = _join_buckets(local, carry, entity)
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")))
    return joined.drop("_bucket", "_rn", "_n", "_carry", *[f"_lag_{c}" for c in cols])


def route_neighbours(df: DataFrame, route: str, position: str, node: str,
                     prev: str = "prev_station_id", nxt: str = "next_station_id") -> DataFrame:
    """Link each node of a route to the node before and after it by position (null at the ends).

    Routes are reference data (a handful of lines), so one window partition per route is bounded.
    """
    w = Window.partitionBy(route).orderBy(position)
    return df.withColumn(prev, F.lag(node).over(w)).withColumn(nxt, F.lead(node).over(w))


def order_within(df: DataFrame, group: str, group_order: Sequence[str], by: Sequence[Column],
                 position: str = "board_position", group_position: str = "line_position") -> DataFrame:
    """Number rows 1..n by group (in ``group_order``), then ``by`` within each group.

    ``group_position`` restarts at 1 per group. The overall ``position`` adds the sizes of the
    groups listed before, computed from a per-group count, so no window spans all rows.
    The per-group table has one row per group; adaptive execution broadcasts it by size.
    """
    rank = F.array_position(F.array(*[F.lit(g) for g in group_order]), F.col(group))
    within = Window.partitionBy(group).orderBy(*by)
    numbered = df.withColumn(group_position, F.row_number().over(within)).withColumn("_rank", rank)
    sizes = numbered.groupBy(group, "_rank").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, group)
                    .withColumn(position, (F.col("_offset") + F.col(group_position)).cast("int"))
                    .withColumn(group_position, F.col(group_position).cast("int"))
                    .drop("_rank", "_offset"))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column,
                out: str) -> DataFrame:
    """Greatest ``value`` of the same ``keys`` up to and including each row, in ``order``
    (nulls ignored). ``bucket`` must not decrease along ``order``.

    Inside a bucket a window gives the running maximum; the maximum of all earlier buckets
    comes from a window over the small table of per-bucket maxima.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = materialize(df.withColumn("_bucket", bucket).withColumn("_local", F.max(value).over(inside)))
    per_bucket = local.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    return (_join_buckets(local, carry, keys)
                 .withColumn(out, F.greatest("_local", "_carry"))
                 .drop("_bucket", "_local", "_carry"))


def with_next_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, width: int, out: str) -> DataFrame:
    """Add to each row the earliest ``at`` of the ``events`` of its keys that isn't before its own, or null.

    An as-of join that splits hot keys by time: rows and events are sorted together within buckets of
    ``width``. Rows with no later event in their bucket take the first event of the next bucket that has
    one, from a table with one row per key and bucket. Keys must not be null.
    """
    bucket = F.floor(F.col(at) / width).alias("_bucket")
    first = events.groupBy(*keys, bucket).agg(F.min(at).alias("_first"))
    seats = rows.select(*keys, bucket).distinct().join(first, [*keys, "_bucket"], "full")
    later = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    carry = seats.select(*keys, "_bucket", F.min("_first").over(later).alias("_carry"))
    marked = rows.withColumn("_event", F.lit(None).cast(events.schema[at].dataType)).unionByName(
        events.select(*keys, at, F.col(at).alias("_event")), allowMissingColumns=True)
    # At equal times, the event comes last, so that the row finds it.
    order = Window.partitionBy(*keys, "_bucket").orderBy(F.col(at), F.col("_event").asc_nulls_first())
    inside = F.min("_event").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = marked.withColumn("_bucket", bucket).withColumn("_next", inside).filter(F.col("_event").isNull())
    return found.join(carry, [*keys, "_bucket"]).withColumn(out, F.coalesce("_next", "_carry")).select(*rows.columns, out)
