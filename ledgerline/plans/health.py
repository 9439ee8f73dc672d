"""Daily health of the message feeds: volume, redelivered copies, rejects and silent hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.operators.counts import tasks_for
from ledgerline.operators.records import parse_json_column
from ledgerline.plans.arrivals import arrival_validity
from ledgerline.plans.weather import weather_with_validity
from ledgerline.schemas import CALL_WIRE_SCHEMA, MESSAGE_KEYS
from ledgerline.tables import read_table

FEEDS = ["calls", "arrivals", "entries", "weather"]


def feed_days(feed: str, messages: DataFrame, time: Column, rejected: Column) -> DataFrame:
    """Figures per UTC day of one feed. ``messages`` has one row per message, whose ``rows`` counts it and its copies.

    The hours with messages are held as the bits of one number.
    """
    seen = F.expr("bit_or(shiftleft(1, hour))")
    return messages.select(F.to_date(time).alias("day"), F.hour(time).alias("hour"), "rows", rejected.cast("long").alias("rejected")) \
        .groupBy("day").agg(F.count("*").alias("messages"), F.sum(F.col("rows") - 1).alias("copies"), F.sum("rejected").alias("rejected"),
                            (24 - F.bit_count(seen)).cast("int").alias("silent_hours")).withColumn("feed", F.lit(feed))


def feed_health_daily(spark: SparkSession, base: str) -> DataFrame:
    """One row per feed and day on which any feed has a message, to notice outages and faulty producers.

    Calls are dated by when they reached the log, the other feeds by their messages' own time.
    """
    def counted(table: str) -> DataFrame:
        rows = read_table(spark, base, table)
        # Nearly all messages differ, so counting them before a shuffle would only hold them in memory.
        if tasks := tasks_for(rows):
            rows = rows.repartition(tasks, *MESSAGE_KEYS[table])
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("rows"))

    at = epoch_ms_to_time("key_ms")
    calls = parse_json_column(read_table(spark, base, "call_feed").select("log_time", "value", F.lit(1).alias("rows")), CALL_WIRE_SCHEMA)
    days = [feed_days("calls", calls, F.col("log_time"), ~F.col("_parsed_ok")),
            feed_days("arrivals", arrival_validity(counted("arrivals")), at, F.col("failed_rule").isNotNull()),
            feed_days("entries", counted("turnstile_entries"), at, F.lit(False)),
            feed_days("weather", weather_with_validity(counted("weather_readings")), at, ~F.col("_valid"))]
    found = days[0].unionByName(days[1]).unionByName(days[2]).unionByName(days[3])
    # One row per day holds all feeds, and each feed is read from it.
    per_day = found.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("feed", F.struct("messages", "copies", "rejected", "silent_hours")))).alias("by"))
    rows = per_day.select("day", "by", F.explode(F.array(*map(F.lit, FEEDS))).alias("feed")).withColumn("own", F.try_element_at("by", F.col("feed")))
    filled = [F.coalesce(f"own.{c}", F.lit(0)).alias(c) for c in ("messages", "copies", "rejected")]
    return rows.select("feed", "day", *filled, F.coalesce("own.silent_hours", F.lit(24)).alias("silent_hours"))


FEED_HEALTH_SQL = """
WITH m AS (
  SELECT 'calls' AS feed, log_time AS moment, 1 AS n, coalesce(NOT (json_valid(value) AND json_type(try_cast(value AS JSON)) = 'OBJECT'), true) AS bad FROM call_feed
  UNION ALL SELECT 'arrivals', make_timestamp(any_value(key_ms) * 1000), count(*),
    coalesce(any_value(line) NOT IN ('red', 'blue', 'green'), true) OR any_value(direction) NOT IN ('a', 'b')
    OR coalesce(any_value(train_status) NOT IN ('in_service', 'out_of_service', 'broken_down'), false) FROM arrivals GROUP BY topic, kafka_partition, log_offset
  UNION ALL SELECT 'entries', make_timestamp(any_value(key_ms) * 1000), count(*), false FROM turnstile_entries GROUP BY kafka_partition, log_offset
  UNION ALL SELECT 'weather', make_timestamp(any_value(key_ms) * 1000), count(*),
    coalesce(any_value(status) NOT IN ('sunny', 'partly_cloudy', 'cloudy', 'windy', 'precipitation'), false) FROM weather_readings GROUP BY kafka_partition, log_offset
), d AS (SELECT DISTINCT moment::DATE AS day FROM m), f AS (SELECT unnest(['calls', 'arrivals', 'entries', 'weather']) AS feed)
SELECT f.feed, d.day, count(m.n) AS messages, coalesce(sum(m.n - 1), 0)::BIGINT AS copies, coalesce(sum(m.bad::INT), 0)::BIGINT AS rejected,
       (24 - count(DISTINCT hour(m.moment)))::INT AS silent_hours
FROM d CROSS JOIN f LEFT JOIN m ON m.feed = f.feed AND m.moment::DATE = d.day GROUP BY ALL
"""
