"""Incident statistics over the police call feed.

The feed is a landed message log: one JSON call per message, with producer retries,
truncated or empty values and calls that reach the log late. Calls are parsed once
against the declared schema; every report counts distinct (call time, type,
disposition) triples, so retried messages and same-time twins count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.counts import distinct_events, windowed_counts
from ledgerline.operators.joins import enrich
from ledgerline.operators.records import call_rejects, parse_calls
from ledgerline.schemas import CALL_FIELDS
from ledgerline.tables import read_table

TRIPLE = ["call_date_time", "original_crime_type_name", "disposition"]


def calls(spark: SparkSession, base: str, fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Typed calls of the call topic (one row per parseable message), with ``fields`` extracted."""
    return parse_calls(read_table(spark, base, "call_feed"), fields=fields)


def distinct_triples(calls_df: DataFrame) -> DataFrame:
    """Distinct (call time, type, disposition); the call id is ignored on purpose."""
    return distinct_events(calls_df, TRIPLE)


def hourly_type_counts(calls_df: DataFrame) -> DataFrame:
    """Distinct calls per UTC hour and exact type text, after dropping triples with any null."""
    complete = distinct_triples(calls_df).dropna(subset=TRIPLE)
    return windowed_counts(complete, "call_date_time", "1 hour", ["original_crime_type_name"])


def daily_disposition_counts(calls_df: DataFrame) -> DataFrame:
    """Distinct calls per UTC day and disposition; a null disposition is its own group."""
    triples = distinct_triples(calls_df).filter(F.col("call_date_time").isNotNull())
    return windowed_counts(triples, "call_date_time", "1 day", ["disposition"])


def describe_daily_counts(daily: DataFrame, codes: DataFrame) -> DataFrame:
    """Spell out the disposition from the code lookup (exact match); unknown codes give null.

    The code is not output, so two codes sharing a description stay two rows.
    """
    described = enrich(daily, codes, [("disposition", "disposition_code")])
    return described.select("window_start", "window_end", "description", "count")


def incident_hourly_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many distinct incidents of each type occurred each hour."""
    return hourly_type_counts(calls(spark, base, TRIPLE))


def incident_daily_disposition_report(spark: SparkSession, base: str) -> DataFrame:
    """How many distinct incidents occurred each day by outcome, with the outcome spelled out."""
    codes = read_table(spark, base, "disposition_codes")
    return describe_daily_counts(daily_disposition_counts(calls(spark, base, TRIPLE)), codes)


def distinct_calls(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct (call time, type, disposition)."""
    return distinct_triples(calls(spark, base, TRIPLE))


def calls_complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct calls that have a time, a type and a disposition (empty text counts as present)."""
    return distinct_triples(calls(spark, base, TRIPLE)).dropna(subset=TRIPLE)


def call_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct call with its disposition spelled out; unknown codes give a null description."""
    codes = read_table(spark, base, "disposition_codes")
    described = enrich(distinct_triples(calls(spark, base, TRIPLE)), codes, [("disposition", "disposition_code")])
    return described.select(*TRIPLE, "description")


def parsed_call_feed(spark: SparkSession, base: str) -> DataFrame:
    """Typed call rows of every topic, with their log position (no write)."""
    return parse_calls(read_table(spark, base, "call_feed"), topic=None)


def quarantined_call_feed(spark: SparkSession, base: str) -> DataFrame:
    """Messages of every topic that cannot be parsed as a call, with the reason (no write)."""
    return call_rejects(read_table(spark, base, "call_feed"))


def duplicate_call_report(spark: SparkSession, base: str) -> DataFrame:
    """Call ids that reached the log more than once, and how many distinct texts their copies have."""
    feed = read_table(spark, base, "call_feed")
    parsed = parse_calls(feed, keep=("msg_id", "value"), fields=["crime_id"])
    return (parsed.filter(F.col("crime_id").isNotNull())
                  .groupBy("crime_id")
                  .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("value").alias("distinct_values"))
                  .filter(F.col("messages") > 1))


def call_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Messages per whole hour of delay between call time and log time (negative when early)."""
    parsed = parse_calls(read_table(spark, base, "call_feed"), keep=("msg_id", "log_time"), fields=["call_date_time"])
    delay_us = F.unix_micros("log_time") - F.unix_micros("call_date_time")
    return (parsed.filter(F.col("call_date_time").isNotNull())
                  .groupBy(F.floor(delay_us / F.lit(3_600_000_000)).cast("bigint").alias("lateness_hours"))
                  .agg(F.count(F.lit(1)).alias("messages")))


def normalise_type(col: str) -> F.Column:
    """Type text without outer white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def incident_type_variants(spark: SparkSession, base: str) -> DataFrame:
    """Type spellings that differ only by case or outer white space, with their normal form."""
    triples = distinct_triples(calls(spark, base, TRIPLE)).filter(F.col("original_crime_type_name").isNotNull())
    return (triples.groupBy(F.col("original_crime_type_name").alias("variant"))
                   .agg(F.count(F.lit(1)).alias("calls"))
                   .select("variant", normalise_type("variant").alias("normalised"), "calls"))


def approx_distinct_calls_per_hour(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Distinct call ids per UTC hour, estimated with a HyperLogLog++ sketch per hour."""
    parsed = calls(spark, base, ["crime_id", "call_date_time"]).filter(F.col("call_date_time").isNotNull())
    return (parsed.groupBy(F.date_trunc("hour", "call_date_time").alias("hour_start"))
                  .agg(F.approx_count_distinct("crime_id", rsd).cast("double").alias("distinct_calls")))


# DuckDB statement of the typed calls of the call topic, used by the statements below.
CALLS_SQL = r"""
calls AS (
  SELECT msg_id, topic, kafka_partition, log_offset, log_time, value,
""" + ",\n".join(f"    value->>'{f}' AS {f}" for f in CALL_FIELDS if f != "call_date_time") + r""",
    CASE WHEN regexp_full_match(value->>'call_date_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
         THEN try_strptime(value->>'call_date_time', '%Y-%m-%dT%H:%M:%S.%g') END AS call_date_time
  FROM (SELECT * FROM call_feed
        WHERE topic = 'city.police.calls.v1'
          AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
),
triples AS (SELECT DISTINCT call_date_time, original_crime_type_name, disposition FROM calls)
"""

HOURLY_TYPE_COUNTS_SQL = "WITH " + CALLS_SQL + """
SELECT date_trunc('hour', call_date_time) AS window_start,
       date_trunc('hour', call_date_time) + INTERVAL 1 HOUR AS window_end,
       original_crime_type_name, count(*)::BIGINT AS count
FROM triples
WHERE call_date_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL
GROUP BY ALL
"""

DAILY_DISPOSITION_REPORT_SQL = "WITH " + CALLS_SQL + """,
daily AS (
  SELECT date_trunc('day', call_date_time) AS window_start, disposition, count(*)::BIGINT AS count
  FROM triples WHERE call_date_time IS NOT NULL GROUP BY ALL
)
SELECT d.window_start, d.window_start + INTERVAL 1 DAY AS window_end, c.description, d.count
FROM daily d LEFT JOIN disposition_codes c ON d.disposition = c.disposition_code
"""

DISTINCT_CALLS_SQL = "WITH " + CALLS_SQL + "SELECT * FROM triples"

COMPLETE_CALLS_SQL = "WITH " + CALLS_SQL + """
SELECT * FROM triples
WHERE call_date_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL
"""

CALL_DESCRIPTIONS_SQL = "WITH " + CALLS_SQL + """
SELECT t.*, c.description FROM triples t LEFT JOIN disposition_codes c ON t.disposition = c.disposition_code
"""

PARSED_CALL_FEED_SQL = "WITH " + CALLS_SQL.replace(
    "WHERE topic = 'city.police.calls.v1'\n          AND", "WHERE") + """
SELECT msg_id, topic, kafka_partition, log_offset, """ + ", ".join(CALL_FIELDS) + " FROM calls"

QUARANTINED_CALL_FEED_SQL = r"""
SELECT msg_id, topic, kafka_partition, log_offset, value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(value, '\s*') THEN 'empty'
            ELSE 'malformed' END AS reason
FROM call_feed
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)
"""

DUPLICATE_CALL_REPORT_SQL = "WITH " + CALLS_SQL + """
SELECT crime_id, count(*)::BIGINT AS messages, count(DISTINCT value)::BIGINT AS distinct_values
FROM calls WHERE crime_id IS NOT NULL GROUP BY crime_id HAVING count(*) > 1
"""

CALL_LATENESS_PROFILE_SQL = "WITH " + CALLS_SQL + """
SELECT floor((epoch_us(log_time) - epoch_us(call_date_time)) / 3600000000.0)::BIGINT AS lateness_hours,
       count(*)::BIGINT AS messages
FROM calls WHERE call_date_time IS NOT NULL GROUP BY 1
"""

INCIDENT_REPORTS_SQL = "WITH " + CALLS_SQL + """
SELECT 'hourly' AS report, date_trunc('hour', call_date_time) AS window_start,
       date_trunc('hour', call_date_time) + INTERVAL 1 HOUR AS window_end,
       original_crime_type_name AS label, count(*)::BIGINT AS count
FROM triples
WHERE call_date_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'daily', d.window_start, d.window_start + INTERVAL 1 DAY, c.description, d.count
FROM (SELECT date_trunc('day', call_date_time) AS window_start, disposition, count(*)::BIGINT AS count
      FROM triples WHERE call_date_time IS NOT NULL GROUP BY ALL) d
LEFT JOIN disposition_codes c ON d.disposition = c.disposition_code
"""


def incident_hour_of_day_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distinct incidents per exact type and UTC hour of day over the whole feed, with each
    hour's share of the type's incidents, for planning staff by time of day."""
    complete = distinct_triples(calls(spark, base, TRIPLE)).dropna(subset=TRIPLE)
    per_hour = complete.groupBy("original_crime_type_name", F.hour("call_date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("incidents"))
    totals = per_hour.groupBy("original_crime_type_name").agg(F.sum("incidents").alias("_total"))
    return (per_hour.join(totals, "original_crime_type_name")
                    .withColumn("share", F.col("incidents") / F.col("_total")).drop("_total"))


HOUR_OF_DAY_PROFILE_SQL = "WITH " + CALLS_SQL + """,
h AS (
  SELECT original_crime_type_name, hour(call_date_time)::INT AS hour, count(*)::BIGINT AS incidents
  FROM triples
  WHERE call_date_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL
  GROUP BY ALL
)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY original_crime_type_name) AS share FROM h
"""

INCIDENT_TYPE_VARIANTS_SQL = "WITH " + CALLS_SQL + r"""
SELECT original_crime_type_name AS variant,
       lower(regexp_replace(original_crime_type_name, '^\s+|\s+$', '', 'g')) AS normalised,
       count(*)::BIGINT AS calls
FROM triples WHERE original_crime_type_name IS NOT NULL GROUP BY original_crime_type_name
"""


def call_delay_by_disposition(spark: SparkSession, base: str, late_hours: int = 24) -> DataFrame:
    """How late call messages reach the log, per disposition as stored (null its own group):
    message count, mean and longest delay in hours, and the share later than ``late_hours``."""
    parsed = parse_calls(read_table(spark, base, "call_feed"), keep=("msg_id", "log_time"),
                         fields=["call_date_time", "disposition"])
    delay_h = (F.unix_micros("log_time") - F.unix_micros("call_date_time")) / F.lit(3_600_000_000)
    timed = parsed.filter(F.col("call_date_time").isNotNull()).withColumn("_delay", delay_h)
    return timed.groupBy("disposition").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("_delay").alias("avg_delay_hours"),
        F.max("_delay").alias("max_delay_hours"),
        F.avg((F.col("_delay") > late_hours).cast("double")).alias("share_late"))


CALL_DELAY_BY_DISPOSITION_SQL = "WITH " + CALLS_SQL + """,
d AS (SELECT disposition, (epoch_us(log_time) - epoch_us(call_date_time)) / 3600000000.0 AS h
      FROM calls WHERE call_date_time IS NOT NULL)
SELECT disposition, count(*)::BIGINT AS messages, avg(h) AS avg_delay_hours, max(h) AS max_delay_hours,
       avg(CASE WHEN h > 24 THEN 1.0 ELSE 0.0 END) AS share_late
FROM d GROUP BY disposition
"""


def call_type_trend(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Distinct incidents per UTC day and normalised type (case and outer spaces ignored),
    with the mean over the last ``days`` days (days without calls count as 0) to spot rising types.

    The moving window runs per type over its daily rows, one row per day, so a window
    partition is bounded by the number of days, whatever the volume of calls.
    """
    triples = distinct_triples(calls(spark, base, TRIPLE)).dropna(subset=TRIPLE)
    daily = (triples.groupBy(normalise_type("original_crime_type_name").alias("call_type"),
                             F.to_date("call_date_time").alias("day"))
                    .agg(F.count(F.lit(1)).alias("incidents")))
    span = Window.partitionBy("call_type").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("moving_avg", F.sum("incidents").over(span) / F.lit(days))


CALL_TYPE_TREND_SQL = "WITH " + CALLS_SQL + r""",
daily AS (
  SELECT lower(regexp_replace(original_crime_type_name, '^\s+|\s+$', '', 'g')) AS call_type,
         CAST(call_date_time AS DATE) AS day, count(*)::BIGINT AS incidents
  FROM triples
  WHERE call_date_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(incidents) OVER (PARTITION BY call_type ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
       / 7.0 AS moving_avg
FROM daily
"""
