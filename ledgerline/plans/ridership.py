"""Monthly ridership averages from counted entries, in the form of the ridership seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.schemas import MESSAGE_ORDER
from ledgerline.session import run_folder
from ledgerline.tables import read_table, table_path

DAY_TYPES = {"avg_weekday_rides": [0, 1, 2, 3, 4], "avg_saturday_rides": [5], "avg_sunday_holiday_rides": [6]}


def monthly_ridership(entries: DataFrame) -> DataFrame:
    """Average entries per station, month and type of day.

    Only dates on which any station has entries count, but those without entries at the station count as 0.
    """
    messages = entries.select("station_id", "station_name", *MESSAGE_ORDER).distinct()
    last = F.max(F.struct(*MESSAGE_ORDER, "station_name")).alias("last")
    daily = messages.groupBy("station_id", F.to_date(epoch_ms_to_time("key_ms")).alias("day")).agg(F.count("*").alias("entries"), last)
    daily = daily.withColumn("month", F.trunc("day", "month")).withColumn("weekday", F.weekday("day"))
    of = {name: F.col("weekday").isin(days) for name, days in DAY_TYPES.items()}
    dates = daily.select("month", "day", "weekday").distinct().groupBy("month").agg(*[F.count_if(test).alias(name) for name, test in of.items()])
    sums = daily.groupBy("station_id", "month").agg(
        F.max("last").alias("last"), F.sum("entries").alias("month_total"),
        *[F.sum(F.when(test, F.col("entries")).otherwise(0)).alias(f"sum_{name}") for name, test in of.items()])
    averages = [(F.col(f"sum_{name}") / F.nullif(name, F.lit(0))).alias(name) for name in of]
    return sums.join(dates, "month").select("station_id", "last.station_name", F.date_format("month", "MM/dd/yyyy").alias("month_beginning"), *averages, "month_total")


def write_monthly_ridership(spark: SparkSession, base: str, out: str) -> str:
    """Write the averages as table ``ridership_monthly`` of folder ``out``, which the demand reports can then read."""
    monthly_ridership(read_table(spark, base, "turnstile_entries")).write.parquet(table_path(out, "ridership_monthly"))
    return out


def monthly_ridership_from_entries(spark: SparkSession, base: str) -> DataFrame:
    """New ridership averages from counted entries, so that demand estimates follow actual use."""
    return read_table(spark, write_monthly_ridership(spark, base, run_folder(spark, "ridership")), "ridership_monthly")


MONTHLY_RIDERSHIP_SQL = """
WITH e AS (SELECT DISTINCT ON (kafka_partition, log_offset) *, make_timestamp(key_ms * 1000)::DATE AS day FROM turnstile_entries),
d AS (SELECT date_trunc('month', day) AS m, count(*) FILTER (isodow(day) < 6) AS w, count(*) FILTER (isodow(day) = 6) AS s, count(*) FILTER (isodow(day) = 7) AS h
      FROM (SELECT DISTINCT day FROM e) GROUP BY 1)
SELECT station_id, arg_max(station_name, (key_ms, kafka_partition, log_offset)) AS station_name, strftime(m, '%m/%d/%Y') AS month_beginning,
       count(*) FILTER (isodow(day) < 6) / nullif(any_value(w), 0) AS avg_weekday_rides, count(*) FILTER (isodow(day) = 6) / nullif(any_value(s), 0) AS avg_saturday_rides,
       count(*) FILTER (isodow(day) = 7) / nullif(any_value(h), 0) AS avg_sunday_holiday_rides, count(*) AS month_total
FROM e JOIN d ON date_trunc('month', day) = m GROUP BY station_id, m
"""
