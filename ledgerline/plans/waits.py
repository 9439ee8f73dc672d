"""How long riders wait for their train."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.operators.sequences import with_next_event
from ledgerline.tables import read_table

BUCKET_MS = 15 * 60 * 1000


def rider_waits(entries: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Distinct entries counted by station and moment, with ``next_ms``: the next train in service there, or null.

    Entries that share a station and moment also share their train, so they are counted before the search.
    """
    riders = entries.select("kafka_partition", "log_offset", "station_id", "key_ms").distinct() \
                    .groupBy("station_id", "key_ms").agg(F.count("*").alias("riders"))
    trains = arrivals.filter("train_status = 'in_service'").select("station_id", "key_ms").distinct()
    return with_next_event(riders, trains, ["station_id"], "key_ms", BUCKET_MS, "next_ms")


def rider_wait_times(spark: SparkSession, base: str) -> DataFrame:
    """Riders per station and hour of entry, and how long those with a later train waited for it."""
    waits = rider_waits(read_table(spark, base, "turnstile_entries"), read_table(spark, base, "arrivals"))
    wait_ms = F.col("next_ms") - F.col("key_ms")
    served = F.when(wait_ms.isNotNull(), F.col("riders"))
    hour = F.date_trunc("hour", epoch_ms_to_time("key_ms")).alias("hour_start")
    return waits.groupBy("station_id", hour).agg(
        F.sum("riders").alias("riders"), F.coalesce(F.sum(served), F.lit(0)).alias("served"),
        (F.sum(wait_ms * F.col("riders")) / F.sum(served) / 1000).alias("avg_wait_seconds"), (F.max(wait_ms) / 1000).alias("max_wait_seconds"))


RIDER_WAIT_TIMES_SQL = """
WITH e AS (SELECT DISTINCT ON (kafka_partition, log_offset) * FROM turnstile_entries),
t AS (SELECT DISTINCT station_id, key_ms AS train_ms FROM arrivals WHERE train_status = 'in_service'),
w AS (SELECT e.station_id, e.key_ms, t.train_ms - e.key_ms AS wait FROM e ASOF LEFT JOIN t ON e.station_id = t.station_id AND t.train_ms >= e.key_ms)
SELECT station_id, date_trunc('hour', make_timestamp(key_ms * 1000)) AS hour_start, count(*) AS riders, count(wait) AS served,
       avg(wait) / 1000 AS avg_wait_seconds, max(wait) / 1000 AS max_wait_seconds
FROM w GROUP BY ALL
"""
