"""A lateness allowance for the hourly incident report, applied call by call.

A call's lateness depends only on the calls ahead of it in the log, so results don't depend on how
the log is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.counts import windowed_counts
from ledgerline.operators.records import parse_calls
from ledgerline.operators.sequences import running_max
from ledgerline.plans.incidents import TRIPLE
from ledgerline.session import run_folder
from ledgerline.sinks.tables import read_table_version, write_table
from ledgerline.tables import read_table

ALLOWED_SECONDS = 3600
LOG_BUCKET_SECONDS = 600


def incident_lateness(feed: DataFrame) -> DataFrame:
    """One row per incident with time, type and disposition: its number of calls, when the first reached the log, and
    ``behind_seconds``: how far its least late call was behind the latest call time that the log had shown by then."""
    calls = parse_calls(feed, keep=("msg_id", "log_time"), fields=TRIPLE).filter("call_date_time is not null")
    bucket = F.floor(F.unix_seconds("log_time") / LOG_BUCKET_SECONDS)
    seen = running_max(calls, [], ["log_time", "msg_id"], "call_date_time", bucket, "latest")
    behind = (F.unix_micros("latest") - F.unix_micros("call_date_time")) / 1_000_000
    return seen.dropna(subset=TRIPLE).groupBy(*TRIPLE).agg(
        F.count("*").alias("messages"), F.min("log_time").alias("first_log_time"), F.min(behind).alias("behind_seconds"))


def incident_hourly_counts_late_cutoff(spark: SparkSession, base: str, allowed_seconds: int = ALLOWED_SECONDS) -> DataFrame:
    """Incidents per hour and type, without those that reached the log only after the allowed delay."""
    on_time = incident_lateness(read_table(spark, base, "call_feed")).filter(F.col("behind_seconds") <= allowed_seconds)
    return windowed_counts(on_time, "call_date_time", "1 hour", ["original_crime_type_name"])


def late_calls_set_aside(spark: SparkSession, base: str, allowed_seconds: int = ALLOWED_SECONDS) -> DataFrame:
    """Incidents that the allowance leaves out of the hourly report, written to a table of their own to be added later."""
    out = run_folder(spark, "late_calls")
    write_table(incident_lateness(read_table(spark, base, "call_feed")).filter(F.col("behind_seconds") > allowed_seconds), out)
    return read_table_version(spark, out)


LATE_CALLS_SQL = """
WITH p AS (
  SELECT msg_id, log_time, value->>'original_crime_type_name' AS t, value->>'disposition' AS d,
         CASE WHEN regexp_full_match(value->>'call_date_time', '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}')
              THEN try_strptime(value->>'call_date_time', '%Y-%m-%dT%H:%M:%S.%g') END AS c
  FROM (SELECT * FROM call_feed WHERE topic = 'city.police.calls.v1' AND json_valid(value) AND json_type(try_cast(value AS JSON)) = 'OBJECT')
), s AS (
  SELECT *, max(c) OVER (ORDER BY log_time, msg_id ROWS UNBOUNDED PRECEDING) AS latest FROM p
), i AS (
  SELECT c AS call_date_time, t AS original_crime_type_name, d AS disposition, count(*) AS messages, min(log_time) AS first_log_time,
         min(epoch_us(latest) - epoch_us(c)) / 1000000 AS behind_seconds
  FROM s WHERE c IS NOT NULL AND t IS NOT NULL AND d IS NOT NULL GROUP BY ALL
)
SELECT * FROM i WHERE behind_seconds > 3600
"""
