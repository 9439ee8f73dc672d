"""Turnstile entry reports: totals per station, hourly series, running totals,
the table-keyed count, and totals attached to the board's stations.

Entry messages are identified by (kafka_partition, log_offset). The hub station
carries a large share of all entries; every count here is a map-side combined
aggregate, and the running count splits each station's rows into minute buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import calendar_parts, epoch_ms_to_time
from ledgerline.operators.counts import count_by_key, count_current, distinct_messages, total_from_changelog
from ledgerline.operators.joins import attach_metric
from ledgerline.operators.sequences import running_count
from ledgerline.operators.sketches import approx_quantiles, heavy_hitters
from ledgerline.plans.stations import STOP_CHECKS_SQL, accepted_stops, board_stations, line_memberships
from ledgerline.schemas import MESSAGE_KEYS, MESSAGE_ORDER
from ledgerline.tables import read_table

# Running counts are computed inside buckets of this many milliseconds of key time.
ENTRY_BUCKET_MS = 60_000


def entry_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct turnstile entry messages."""
    return distinct_messages(read_table(spark, base, "turnstile_entries"), MESSAGE_KEYS["turnstile_entries"])


def station_totals(entries: DataFrame) -> DataFrame:
    return count_by_key(entries, ["station_id"], "entries")


def entries_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Entries per station over all time, including stations missing from the stop table."""
    return station_totals(entry_messages(spark, base))


def hourly_counts(entries: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", epoch_ms_to_time("key_ms")).alias("hour_start")
    return entries.groupBy("station_id", hour).agg(F.count(F.lit(1)).alias("entries"))


def hourly_entries_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Entries per station and UTC hour of the message key."""
    return hourly_counts(entry_messages(spark, base))


def entries_by_line_day(spark: SparkSession, base: str) -> DataFrame:
    """Entries per line value (as the gates report it) and UTC day.

    Copies of a message are equal rows, so the needed columns are de-duplicated as whole
    rows, which plans as a hash aggregate even with the text column.
    """
    entries = read_table(spark, base, "turnstile_entries").select(
        "kafka_partition", "log_offset", "key_ms", "line").distinct()
    return (entries.groupBy("line", F.to_date(epoch_ms_to_time("key_ms")).alias("day"))
                   .agg(F.count(F.lit(1)).alias("entries")))


def entries_latest_per_key_count(spark: SparkSession, base: str) -> DataFrame:
    """Entries per station when entries form a table keyed by message key (later replaces earlier)."""
    entries = entry_messages(spark, base)
    return count_current(entries, ["key_ms"], ["kafka_partition", "log_offset"], ["station_id"], "entries")


def running_totals(raw_entries: DataFrame) -> DataFrame:
    """Running count per distinct message of each station, in message order.

    Takes the raw entry log: copies of a message are equal rows, so they are dropped inside
    the (station, minute) partitions the count already needs, saving a shuffle. Only the
    key, order and station columns are carried, so the intermediate table stays narrow.
    """
    narrow = raw_entries.select(*MESSAGE_ORDER, "station_id")
    bucket = F.floor(F.col("key_ms") / F.lit(ENTRY_BUCKET_MS))
    return running_count(narrow, ["station_id"], MESSAGE_ORDER, bucket, "running_count", distinct_rows=True)


def entries_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each entry message with its station's running total in message order."""
    totals = running_totals(read_table(spark, base, "turnstile_entries"))
    return totals.select("kafka_partition", "log_offset", "key_ms", "station_id", "running_count")


def station_totals_from_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Fold the running-total changelog per station: last total, and the sum of all updates."""
    changes = running_totals(read_table(spark, base, "turnstile_entries"))
    latest = total_from_changelog(changes, ["station_id"], "running_count", MESSAGE_ORDER, "latest", "latest_total")
    summed = total_from_changelog(changes, ["station_id"], "running_count", MESSAGE_ORDER, "sum", "summed_total")
    return latest.join(summed, "station_id")


def board_station_keys(spark: SparkSession, base: str) -> DataFrame:
    return board_stations(accepted_stops(spark, base)).select("line", "station_id")


def station_entry_metric(spark: SparkSession, base: str) -> DataFrame:
    """Every board station with its station's entry total (line ignored), 0 when none."""
    totals = station_totals(entry_messages(spark, base))
    metric = attach_metric(board_station_keys(spark, base), totals, ["station_id"], "entries", 0)
    return metric.select("line", "station_id", "entries")


def stations_without_entries(spark: SparkSession, base: str) -> DataFrame:
    """Board stations whose station id has no entry at all."""
    seen = read_table(spark, base, "turnstile_entries").select("station_id").distinct()
    return board_station_keys(spark, base).join(seen, "station_id", "left_anti").select("line", "station_id")


def entry_calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    """Calendar attributes of every UTC hour in which entries occurred."""
    hours = (read_table(spark, base, "turnstile_entries")
             .select(F.date_trunc("hour", epoch_ms_to_time("key_ms")).alias("hour_start")).dropDuplicates())
    return calendar_parts(hours, "hour_start").select(
        "hour_start", "hour", "weekday", "day_type", "day_start", "top_of_hour", "season")


# Expected rows of the entry reports, stated in DuckDB SQL for the tests.
ENTRIES_SQL = """
ent AS (SELECT DISTINCT ON (kafka_partition, log_offset) * FROM turnstile_entries)
"""

ENTRIES_PER_STATION_SQL = "WITH " + ENTRIES_SQL + """
SELECT station_id, count(*)::BIGINT AS entries FROM ent GROUP BY station_id
"""

HOURLY_ENTRIES_SQL = "WITH " + ENTRIES_SQL + """
SELECT station_id, date_trunc('hour', epoch_ms(key_ms)) AS hour_start, count(*)::BIGINT AS entries
FROM ent GROUP BY ALL
"""

ENTRIES_BY_LINE_DAY_SQL = "WITH " + ENTRIES_SQL + """
SELECT line, CAST(epoch_ms(key_ms) AS DATE) AS day, count(*)::BIGINT AS entries FROM ent GROUP BY ALL
"""

LATEST_PER_KEY_SQL = "WITH " + ENTRIES_SQL + """
SELECT station_id, count(*)::BIGINT AS entries FROM (
  SELECT key_ms, arg_max(station_id, (kafka_partition, log_offset)) AS station_id FROM ent GROUP BY key_ms
) GROUP BY station_id
"""

RUNNING_TOTALS_SQL = "WITH " + ENTRIES_SQL + """
SELECT kafka_partition, log_offset, key_ms, station_id,
       count(*) OVER (PARTITION BY station_id ORDER BY key_ms, kafka_partition, log_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_count
FROM ent
"""

TOTALS_FROM_CHANGELOG_SQL = "WITH " + ENTRIES_SQL + """
SELECT station_id, count(*)::BIGINT AS latest_total, (count(*) * (count(*) + 1) // 2)::BIGINT AS summed_total
FROM ent GROUP BY station_id
"""

STATION_ENTRY_METRIC_SQL = "WITH " + STOP_CHECKS_SQL + "," + ENTRIES_SQL + """
SELECT b.line, b.station_id, coalesce(e.entries, 0)::BIGINT AS entries
FROM board b LEFT JOIN (SELECT station_id, count(*) AS entries FROM ent GROUP BY station_id) e
  ON b.station_id = e.station_id
"""

STATIONS_WITHOUT_ENTRIES_SQL = "WITH " + STOP_CHECKS_SQL + """
SELECT line, station_id FROM board b
WHERE NOT EXISTS (SELECT 1 FROM turnstile_entries e WHERE e.station_id = b.station_id)
"""

ENTRY_CALENDAR_PARTS_SQL = """
SELECT hour_start, hour(hour_start)::INT AS hour, (isodow(hour_start) - 1)::INT AS weekday,
       CASE WHEN isodow(hour_start) <= 5 THEN 'weekday' WHEN isodow(hour_start) = 6 THEN 'saturday'
            ELSE 'sunday' END AS day_type,
       date_trunc('day', hour_start) AS day_start, minute(hour_start) = 0 AS top_of_hour,
       CASE WHEN month(hour_start) IN (1, 2, 3, 10, 11, 12) THEN 'winter'
            WHEN month(hour_start) IN (6, 7, 8) THEN 'summer' ELSE 'other' END AS season
FROM (SELECT DISTINCT date_trunc('hour', epoch_ms(key_ms)) AS hour_start FROM turnstile_entries)
"""

TURNSTILE_INGEST_SQL = "WITH " + ENTRIES_SQL + """
SELECT kafka_partition, log_offset, key_ms, epoch_ms(key_ms) AS event_time, CAST(epoch_ms(key_ms) AS DATE) AS day,
       station_id, station_name, line
FROM ent
"""


def heavy_hitter_stations(spark: SparkSession, base: str, report_share: float = 0.025,
                          error_share: float = 0.0025) -> DataFrame:
    """Stations taking at least ``report_share`` of all entries, from a bounded-memory summary."""
    return heavy_hitters(entry_messages(spark, base), "station_id", report_share, error_share)


def approx_hourly_entries_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile of each station's hourly entry counts, from a quantile summary."""
    hourly = hourly_counts(entry_messages(spark, base))
    summary = approx_quantiles(hourly, ["station_id"], "entries", [0.5, 0.9], ["p50", "p90"])
    return summary.select("station_id", F.col("n").alias("hours"), "p50", "p90")


def line_load_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Entries per board line and UTC hour of day, counting each entry for every line its
    station serves (a transfer station loads both lines), to plan train frequency.

    Entries are first reduced to (station, hour of day) counts, so the join with the board's
    stations works on a table bounded by stations x 24, not on the entries.
    """
    per_station_hour = (entry_messages(spark, base)
                        .groupBy("station_id", F.hour(epoch_ms_to_time("key_ms")).alias("hour"))
                        .agg(F.count(F.lit(1)).alias("entries")))
    lines = line_memberships(spark, base).select("line", "station_id").distinct()
    return (per_station_hour.join(lines, "station_id")
                            .groupBy("line", "hour").agg(F.sum("entries").cast("bigint").alias("entries")))


LINE_LOAD_BY_HOUR_SQL = "WITH " + STOP_CHECKS_SQL + "," + ENTRIES_SQL + """
SELECT b.line, hour(epoch_ms(e.key_ms))::INT AS hour, count(*)::BIGINT AS entries
FROM ent e JOIN (SELECT DISTINCT line, station_id FROM members) b ON b.station_id = e.station_id
GROUP BY ALL
"""
