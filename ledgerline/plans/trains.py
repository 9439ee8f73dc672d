"""The register of trains and their breakdowns, from what they report at stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import entity_code, epoch_ms_to_time
from ledgerline.operators.sequences import with_previous
from ledgerline.plans.arrivals import TRAIN_BUCKET_MS, arrival_messages
from ledgerline.schemas import DEFAULT_TRAIN_STATUS, FLAG_ORDER, MESSAGE_ORDER
from ledgerline.tables import read_table


def train_register(spark: SparkSession, base: str) -> DataFrame:
    """One row per train id with its home line, standard code and latest status, and how many ids share that code."""
    by_line = arrival_messages(spark, base).groupBy("train_id", "line").agg(
        F.count("*").alias("n"), F.min("key_ms").alias("first"), F.max("key_ms").alias("last"),
        F.max(F.struct(*MESSAGE_ORDER, "topic", "train_status")).alias("message"))
    # Of equally frequent lines, the alphabetically first has the smallest struct.
    home = F.min(F.when(F.col("line").isin(FLAG_ORDER), F.struct(-F.col("n"), "line")))["line"]
    trains = by_line.groupBy("train_id").agg(home.alias("home_line"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("message").alias("message"))
    digits = F.regexp_extract("train_id", r"([0-9]+)\z", 1)
    trains = trains.withColumn("standard_code", F.when(digits != "", entity_code("home_line", F.regexp_replace(digits, "^0+", ""))))
    shared = trains.groupBy("standard_code").agg(F.count("standard_code").alias("same_code")).filter("standard_code is not null")
    return trains.join(shared, "standard_code", "left").select(
        "train_id", "home_line", "standard_code", "same_code", epoch_ms_to_time("first").alias("first_seen"), epoch_ms_to_time("last").alias("last_seen"),
        F.coalesce("message.train_status", F.lit(DEFAULT_TRAIN_STATUS)).alias("last_status"))


def train_outages(spark: SparkSession, base: str) -> DataFrame:
    """Each breakdown of a train, from its first ``broken_down`` message to its next ``in_service`` one, or still open.

    Only these two statuses start or end an outage. Busy trains are split by time to find where the
    status changes; only these few changes of a train are then put in order together.
    """
    order = [*MESSAGE_ORDER, "topic"]
    told = read_table(spark, base, "arrivals").filter(F.col("train_status").isin("broken_down", "in_service")) \
        .select(*order, "train_id", "line", "station_id", "train_status")
    told = with_previous(told, ["train_id"], order, ["train_status"], F.expr(f"key_ms div {TRAIN_BUCKET_MS}"), distinct_rows=True)
    changes = told.filter(F.coalesce("prev_train_status", F.lit("in_service")) != F.col("train_status"))
    end_ms = F.lead("key_ms").over(Window.partitionBy("train_id").orderBy(*order))
    return changes.withColumn("end_ms", end_ms).filter("train_status = 'broken_down'").select(
        "topic", "kafka_partition", "log_offset", "train_id", "line", "station_id", epoch_ms_to_time("key_ms").alias("began_at"),
        epoch_ms_to_time("end_ms").alias("ended_at"), ((F.col("end_ms") - F.col("key_ms")) / 1000).alias("downtime_seconds"))


TRAIN_REGISTER_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, log_offset) * FROM arrivals),
h AS (SELECT train_id, line FROM m WHERE line IN ('red', 'blue', 'green') GROUP BY train_id, line QUALIFY row_number() OVER (PARTITION BY train_id ORDER BY count(*) DESC, line) = 1),
t AS (SELECT train_id, min(key_ms) AS a, max(key_ms) AS b, arg_max(coalesce(train_status, 'out_of_service'), (key_ms, kafka_partition, log_offset, topic)) AS s FROM m GROUP BY 1),
r AS (SELECT t.*, h.line, ltrim(nullif(regexp_extract(train_id, '[0-9]+$'), ''), '0') AS n FROM t LEFT JOIN h USING (train_id)),
c AS (SELECT *, upper(left(line, 1)) || 'L' || CASE WHEN length(n) < 3 THEN lpad(n, 3, '0') ELSE n END AS code FROM r)
SELECT train_id, line AS home_line, code AS standard_code, CASE WHEN code IS NOT NULL THEN count(*) OVER (PARTITION BY code) END AS same_code,
       make_timestamp(a * 1000) AS first_seen, make_timestamp(b * 1000) AS last_seen, s AS last_status FROM c
"""

TRAIN_OUTAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, log_offset) * FROM arrivals),
s AS (SELECT *, lag(train_status) OVER w AS before, min(key_ms) FILTER (train_status = 'in_service') OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_ms
      FROM m WHERE train_status IN ('broken_down', 'in_service') WINDOW w AS (PARTITION BY train_id ORDER BY key_ms, kafka_partition, log_offset, topic))
SELECT topic, kafka_partition, log_offset, train_id, line, station_id, make_timestamp(key_ms * 1000) AS began_at,
       make_timestamp(end_ms * 1000) AS ended_at, (end_ms - key_ms) / 1000 AS downtime_seconds
FROM s WHERE train_status = 'broken_down' AND before IS DISTINCT FROM 'broken_down'
"""
