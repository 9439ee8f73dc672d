"""Hours in which a station was much quieter or busier than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.tables import read_table

HOUR_MS = 3_600_000
LEAST_SPREAD = 2


def station_hours(entries: DataFrame) -> DataFrame:
    """Distinct entries of every station in every hour (from the epoch) that the log spans, 0 where it has none."""
    hour = F.expr(f"key_ms div {HOUR_MS}")
    counts = entries.select("kafka_partition", "log_offset", "station_id", hour.alias("hour")).distinct() \
                    .groupBy("station_id", "hour").agg(F.count("*").alias("entries"))
    first, last = entries.agg(F.min(hour), F.max(hour)).first()
    hours = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("hour")
    return entries.select("station_id").distinct().select("station_id", hours).join(counts, ["station_id", "hour"], "left").fillna(0, ["entries"])


def unusual_entry_hours(spark: SparkSession, base: str, times: float = 5) -> DataFrame:
    """Hours whose entries differ from the station's median by over ``times`` the median difference.

    An hour is held against the same hour of day on weekdays, Saturdays or Sundays. Medians aren't
    moved by the odd hours they are to reveal. Closed stations appear, as hours without entries count.
    """
    start = epoch_ms_to_time(F.col("hour") * HOUR_MS)
    hours = station_hours(read_table(spark, base, "turnstile_entries")).withColumn("hour_start", start)
    peers = Window.partitionBy("station_id", F.hour("hour_start"), F.greatest(F.weekday("hour_start"), F.lit(4)))
    usual = hours.withColumn("usual", F.median("entries").over(peers))
    apart = F.abs(F.col("entries") - F.col("usual"))
    return usual.withColumn("spread", F.median(apart).over(peers)).filter(apart > times * F.greatest("spread", F.lit(LEAST_SPREAD))) \
                .select("station_id", "hour_start", "entries", "usual", "spread")


UNUSUAL_ENTRY_HOURS_SQL = """
WITH e AS (SELECT DISTINCT ON (kafka_partition, log_offset) station_id, date_trunc('hour', make_timestamp(key_ms * 1000)) AS hour_start FROM turnstile_entries),
g AS (SELECT station_id, unnest(generate_series((SELECT min(hour_start) FROM e), (SELECT max(hour_start) FROM e), INTERVAL 1 HOUR)) AS hour_start
      FROM (SELECT DISTINCT station_id FROM e)),
c AS (SELECT g.station_id, g.hour_start, count(e.station_id) AS entries, hour(g.hour_start) AS h, greatest(isodow(g.hour_start), 5) AS kind
      FROM g LEFT JOIN e USING (station_id, hour_start) GROUP BY ALL),
u AS (SELECT station_id, h, kind, median(entries) AS usual FROM c GROUP BY ALL),
s AS (SELECT station_id, h, kind, usual, median(abs(entries - usual)) AS spread FROM c JOIN u USING (station_id, h, kind) GROUP BY ALL)
SELECT station_id, hour_start, entries, usual, spread FROM c JOIN s USING (station_id, h, kind) WHERE abs(entries - usual) > 5 * greatest(spread, 2)
"""
