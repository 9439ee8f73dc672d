"""Current-state operators: platform occupancy and the latest reading.

Each is an order-insensitive aggregate over the whole input (last write wins by an
explicit total order), so the result does not depend on how topics interleave and
the same expression serves a streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import title_label, truncate_to_int


def normalise_direction(col: str) -> F.Column:
    """Any direction but 'a' means 'b'; null stays null."""
    c = F.col(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == "a", F.lit("a")).otherwise(F.lit("b"))


def platform_writes(moves: DataFrame, group: str = "line", place: str = "station_id",
                    direction: str = "direction", prev_place: str = "prev_station_id",
                    prev_direction: str = "prev_direction", entity: str = "train_id",
                    status: str = "train_status", order: Sequence[str] = ("key_ms", "kafka_partition", "log_offset"),
                    ) -> DataFrame:
    """Split each move into the writes it makes: a clear of the platform it left (phase 0),
    when both previous fields are set, and a set of the platform it reached (phase 1).
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    clear = F.when(F.col(prev_place).isNotNull() & F.col(prev_direction).isNotNull(),
                   F.struct(F.col(prev_place).alias("station_id"),
                            normalise_direction(prev_direction).alias("direction"),
                            F.lit(None).cast("string").alias("train_id"),
                            F.lit(None).cast("string").alias("train_status"),
                            F.lit(0).alias("phase")))
    put = F.struct(F.col(place).alias("station_id"), normalise_direction(direction).alias("direction"),
                   F.col(entity).cast("string").alias("train_id"),
                   F.col(status).cast("string").alias("train_status"), F.lit(1).alias("phase"))
    writes = F.filter(F.array(clear, put), lambda w: w.isNotNull())
    return (moves.select(F.col(group).alias("line"), order_struct.alias("_order"),
                         F.explode(writes).alias("w"))
                 .select("line", "w.station_id", "w.direction", "w.train_id", "w.train_status",
                         F.struct(F.col("_order"), F.col("w.phase")).alias("_at")))


def occupancy(moves: DataFrame, **names) -> DataFrame:
    """Which entity holds each platform after all moves: the last write in order wins.

    A move clears the platform it left whichever entity stands there, then takes the
    platform it reached. Result: one row per platform ever written (train fields null
    when its last write was a clear).
    """
    writes = platform_writes(moves, **names)
    return fold_platform_writes(writes)


def fold_platform_writes(writes: DataFrame) -> DataFrame:
    """Reduce platform writes to the last one per platform (works as a streaming aggregate)."""
    last = F.max_by(F.struct("train_id", "train_status"), F.col("_at"))
    return (writes.groupBy("line", "station_id", "direction")
                  .agg(last.alias("_last"), F.max("_at").alias("_at"))
                  .select("line", "station_id", "direction", F.col("_last.train_id").alias("train_id"),
                          F.col("_last.train_status").alias("train_status"), "_at"))


def latest_reading(readings: DataFrame, order: Sequence[str], defaults: dict[str, object]) -> DataFrame:
    """One row holding, for each column in ``defaults``, its last non-null value in ``order``
    (the columns may come from different readings), or the default when there is none.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = []
    for col, default in defaults.items():
        last = F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order_struct))
        aggs.append(F.coalesce(last, F.lit(default).cast(readings.schema[col].dataType)).alias(col))
    return readings.agg(*aggs)


def weather_header(reading: DataFrame, temperature: str = "temperature", status: str = "status") -> DataFrame:
    """Add the board's header fields: temperature truncated toward zero and the status label."""
    return (reading.withColumn("temperature_shown", truncate_to_int(temperature))
                   .withColumn("status_shown", title_label(status)))
