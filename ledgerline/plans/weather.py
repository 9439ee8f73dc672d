"""Weather readings: the board header, daily status counts, display labels and the
validated landing of the weather topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_ms_to_time, status_label, title_label
from ledgerline.operators.state import latest_reading, weather_header
from ledgerline.plans.entries import entry_messages, hourly_counts
from ledgerline.schemas import DEFAULT_TEMPERATURE, DEFAULT_WEATHER, MESSAGE_ORDER, WEATHER_STATUSES
from ledgerline.tables import read_table


def weather_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct weather messages (copies are equal rows, so whole rows are de-duplicated)."""
    return read_table(spark, base, "weather_readings").distinct()


def header_of(readings: DataFrame) -> DataFrame:
    """The single header row: last temperature and last status (each from its own last
    non-null reading), defaults before any, and how the board shows them."""
    last = latest_reading(readings, MESSAGE_ORDER,
                          {"temperature": DEFAULT_TEMPERATURE, "status": DEFAULT_WEATHER})
    return weather_header(last).select("temperature", "status", "temperature_shown", "status_shown")


def current_weather(spark: SparkSession, base: str) -> DataFrame:
    """The latest weather reading for the board header, with defaults before any reading."""
    return header_of(weather_messages(spark, base))


def weather_status_days(spark: SparkSession, base: str) -> DataFrame:
    """Readings per UTC day and reported status (as stored; null is its own group)."""
    msgs = weather_messages(spark, base)
    return (msgs.groupBy(F.to_date(epoch_ms_to_time("key_ms")).alias("day"), "status")
                .agg(F.count(F.lit(1)).alias("readings")))


def display_labels(spark: SparkSession, base: str) -> DataFrame:
    """Board labels of every train status and weather status that occurs."""
    trains = (read_table(spark, base, "arrivals").select(F.col("train_status").alias("value"))
              .filter(F.col("value").isNotNull()).dropDuplicates()
              .select(F.lit("train_status").alias("source"), "value", status_label("value").alias("label")))
    weather = (read_table(spark, base, "weather_readings").select(F.col("status").alias("value"))
               .filter(F.col("value").isNotNull()).dropDuplicates()
               .select(F.lit("weather").alias("source"), "value", title_label("value").alias("label")))
    return trains.unionByName(weather)


def weather_with_validity(msgs: DataFrame) -> DataFrame:
    """Readings with an event time and whether their status is one the producer may send."""
    ok = F.col("status").isNull() | F.col("status").isin(WEATHER_STATUSES)
    return (msgs.withColumn("event_time", epoch_ms_to_time("key_ms"))
                .withColumn("_valid", ok))


def valid_weather(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readings whose status is null or known (no write)."""
    checked = weather_with_validity(weather_messages(spark, base))
    return checked.filter("_valid").select("kafka_partition", "log_offset", "key_ms", "event_time",
                                           "temperature", "status")


# Expected rows of the weather reports, stated in DuckDB SQL for the tests.
WEATHER_SQL = """
w AS (SELECT DISTINCT ON (kafka_partition, log_offset) * FROM weather_readings)
"""

CURRENT_WEATHER_SQL = "WITH " + WEATHER_SQL + r""",
h AS (
  SELECT coalesce((SELECT temperature FROM w WHERE temperature IS NOT NULL
                   ORDER BY key_ms DESC, kafka_partition DESC, log_offset DESC LIMIT 1), 70.0)::FLOAT AS temperature,
         coalesce((SELECT status FROM w WHERE status IS NOT NULL
                   ORDER BY key_ms DESC, kafka_partition DESC, log_offset DESC LIMIT 1), 'sunny') AS status
)
SELECT temperature, status, trunc(temperature)::INT AS temperature_shown,
       array_to_string(list_transform(string_split(replace(status, '_', ' '), ' '),
                       lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ') AS status_shown
FROM h
"""

WEATHER_STATUS_DAYS_SQL = "WITH " + WEATHER_SQL + """
SELECT CAST(epoch_ms(key_ms) AS DATE) AS day, status, count(*)::BIGINT AS readings FROM w GROUP BY ALL
"""

DISPLAY_LABELS_SQL = """
SELECT DISTINCT 'train_status' AS source, train_status AS value, replace(train_status, '_', ' ') AS label
FROM arrivals WHERE train_status IS NOT NULL
UNION ALL
SELECT DISTINCT 'weather', status,
       array_to_string(list_transform(string_split(replace(status, '_', ' '), ' '),
                       lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ')
FROM weather_readings WHERE status IS NOT NULL
"""

VALID_WEATHER_SQL = "WITH " + WEATHER_SQL + """
SELECT kafka_partition, log_offset, key_ms, epoch_ms(key_ms) AS event_time, temperature, status
FROM w WHERE status IS NULL OR status IN ('sunny', 'partly_cloudy', 'cloudy', 'windy', 'precipitation')
"""


def weather_by_hour(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """The weather status in force during each hour of ``hours`` (column hour_start): the last
    reading with a status before the hour ends, carried forward through hours without one.

    ``hours`` spans the period of interest, so its size is set by the time span, not the data.
    """
    known = readings.filter(F.col("status").isNotNull())
    last_in_hour = known.groupBy(F.date_trunc("hour", epoch_ms_to_time("key_ms")).alias("hour_start")).agg(
        F.max_by("status", F.struct(*[F.col(c) for c in MESSAGE_ORDER])).alias("_status"))
    timeline = hours.join(last_in_hour, "hour_start", "full")
    carried = F.last("_status", ignorenulls=True).over(
        Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0))
    return (timeline.withColumn("status", carried).join(hours, "hour_start", "left_semi")
                    .select("hour_start", "status"))


def weather_entries_effect(spark: SparkSession, base: str) -> DataFrame:
    """Mean entries per station and hour under each weather status, to see how weather moves
    ridership. Hours before the first reading have a null status."""
    per_station_hour = hourly_counts(entry_messages(spark, base))
    span = per_station_hour.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    status = weather_by_hour(weather_messages(spark, base), hours)
    joined = per_station_hour.join(status, "hour_start", "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("station_hours"), F.sum("entries").alias("entries"),
        F.avg("entries").alias("avg_entries_per_station_hour"))


WEATHER_ENTRIES_EFFECT_SQL = "WITH " + WEATHER_SQL + """,
ent AS (SELECT DISTINCT ON (kafka_partition, log_offset) * FROM turnstile_entries),
sh AS (SELECT station_id, date_trunc('hour', epoch_ms(key_ms)) AS hour_start, count(*) AS entries FROM ent GROUP BY ALL),
hours AS (SELECT unnest(generate_series((SELECT min(hour_start) FROM sh), (SELECT max(hour_start) FROM sh),
                                        INTERVAL 1 HOUR)) AS hour_start),
last_in_hour AS (
  SELECT date_trunc('hour', epoch_ms(key_ms)) AS hour_start,
         arg_max(status, (key_ms, kafka_partition, log_offset)) AS s
  FROM w WHERE status IS NOT NULL GROUP BY 1
),
timeline AS (
  SELECT coalesce(h.hour_start, l.hour_start) AS hour_start, l.s
  FROM hours h FULL JOIN last_in_hour l ON h.hour_start = l.hour_start
),
carried AS (
  SELECT hour_start, last_value(s IGNORE NULLS) OVER (ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status
  FROM timeline
)
SELECT c.status, count(*)::BIGINT AS station_hours, sum(sh.entries)::BIGINT AS entries,
       avg(sh.entries) AS avg_entries_per_station_hour
FROM sh LEFT JOIN carried c ON c.hour_start = sh.hour_start
GROUP BY c.status
"""
