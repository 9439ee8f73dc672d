"""Reports for following up calls: open dispositions, and places with repeated incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.counts import latest_by_key
from ledgerline.operators.records import parse_calls
from ledgerline.tables import read_table

PENDING, HELD = "PND", "HLD"
REPEAT_SECONDS = 24 * 3600


def disposition_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Calls per day and type without a final disposition: pending, held, or none recorded.

    The last message of a call id says how the call stands; a message without id is a call of its own.
    """
    fields = ["crime_id", "original_crime_type_name", "call_date_time", "disposition"]
    messages = parse_calls(read_table(spark, base, "call_feed"), keep=("msg_id", "log_time"), fields=fields)
    alone = messages.withColumn("own_id", F.when(F.isnull("crime_id"), F.col("msg_id")))
    calls = latest_by_key(alone, ["crime_id", "own_id"], ["log_time", "msg_id"], fields[1:])
    state = F.when(F.isnull("disposition") | F.col("disposition").rlike(r"^\s*$"), "none").when(F.col("disposition").isin(PENDING, HELD), F.col("disposition"))
    open_calls = calls.withColumn("state", state).filter("state is not null")
    count = lambda value, name: F.count_if(F.col("state") == value).alias(name)
    return open_calls.groupBy(F.to_date("call_date_time").alias("day"), "original_crime_type_name").agg(
        count(PENDING, "pending"), count(HELD, "held"), count("none", "no_disposition"))


def repeat_call_places(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per place and type, and how many followed another one there within 24 hours.

    Case and the order of crossing streets don't matter. One place and type has at most one incident a
    minute, so a window over it stays small.
    """
    fields = ["original_crime_type_name", "call_date_time", "address"]
    calls = parse_calls(read_table(spark, base, "call_feed"), keep=(), fields=fields)
    streets = F.transform(F.split(F.lower("address"), "/"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    calls = calls.filter(~F.col("address").rlike(r"^\s*$")).withColumn("place", F.array_join(F.array_sort(streets), "/"))
    incidents = calls.dropna(subset=["call_date_time"]).select("place", *fields[:2]).distinct()
    before = F.lag("call_date_time").over(Window.partitionBy("place", fields[0]).orderBy("call_date_time"))
    again = F.unix_seconds("call_date_time") - F.unix_seconds(before) <= REPEAT_SECONDS
    return incidents.withColumn("again", again).groupBy("place", fields[0]).agg(
        F.count("*").alias("incidents"), F.count_if("again").alias("repeats"),
        F.min("call_date_time").alias("first_call"), F.max("call_date_time").alias("last_call"))


CALLS_SQL = """
WITH c AS (
  SELECT msg_id, log_time, value->>'crime_id' AS crime_id, value->>'original_crime_type_name' AS original_crime_type_name,
         value->>'disposition' AS disposition, value->>'address' AS address,
         CASE WHEN regexp_full_match(value->>'call_date_time', '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}')
              THEN try_strptime(value->>'call_date_time', '%Y-%m-%dT%H:%M:%S.%g') END AS moment
  FROM (SELECT * FROM call_feed WHERE topic = 'city.police.calls.v1' AND json_valid(value) AND json_type(try_cast(value AS JSON)) = 'OBJECT')
)"""

DISPOSITION_BACKLOG_SQL = CALLS_SQL + """, l AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY crime_id, CASE WHEN crime_id IS NULL THEN msg_id END ORDER BY log_time DESC, msg_id DESC) = 1
)
SELECT moment::DATE AS day, original_crime_type_name, count(*) FILTER (disposition = 'PND') AS pending, count(*) FILTER (disposition = 'HLD') AS held,
       count(*) FILTER (coalesce(trim(disposition), '') = '') AS no_disposition
FROM l WHERE coalesce(trim(disposition), '') IN ('', 'PND', 'HLD') AND (disposition IS NULL OR trim(disposition) = '' OR disposition IN ('PND', 'HLD')) GROUP BY ALL
"""

REPEAT_CALL_PLACES_SQL = CALLS_SQL + """, i AS (
  SELECT DISTINCT array_to_string(list_sort(list_transform(string_split(lower(address), '/'), lambda x: trim(x))), '/') AS place, original_crime_type_name, moment
  FROM c WHERE moment IS NOT NULL AND trim(address) <> ''
), r AS (SELECT *, moment - lag(moment) OVER (PARTITION BY place, original_crime_type_name ORDER BY moment) <= INTERVAL 24 HOUR AS again FROM i)
SELECT place, original_crime_type_name, count(*) AS incidents, count(*) FILTER (again) AS repeats, min(moment) AS first_call, max(moment) AS last_call FROM r GROUP BY ALL
"""
