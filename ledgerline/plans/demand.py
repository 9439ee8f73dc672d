"""Expected turnstile demand from monthly ridership averages and the hourly profile,
and its comparison with the entries actually counted.

For every station, date and hour the expected riders per 5-minute step are
floor(riders * hour share / steps per hour), where riders is the month's average
for the day type rounded half to even. The calendar is generated from a start date
and a number of days, joined to the ridership table on the month key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import day_type, round_half_even, weekday
from ledgerline.operators.records import expand_counts
from ledgerline.plans.entries import ENTRIES_SQL, entry_messages, hourly_counts
from ledgerline.tables import read_table

# The period the demand table covers: 28 days from 2 March 2026 (UTC).
DEMAND_START = dt.date(2026, 3, 2)
DEMAND_DAYS = 28
# Minutes per demand step; an hour has 60 / STEP_MINUTES steps.
STEP_MINUTES = 5


def ridership_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct monthly ridership rows (equal keys carry equal rows)."""
    return read_table(spark, base, "ridership_monthly").dropDuplicates()


def daily_riders(ridership: DataFrame) -> DataFrame:
    """Monthly averages rounded half to even to whole riders per day type."""
    return ridership.select(
        "station_id", "month_beginning",
        round_half_even("avg_weekday_rides").alias("weekday_riders"),
        round_half_even("avg_saturday_rides").alias("saturday_riders"),
        round_half_even("avg_sunday_holiday_rides").alias("sunday_riders"))


def daily_ridership_rounded(spark: SparkSession, base: str) -> DataFrame:
    return daily_riders(ridership_rows(spark, base))


def calendar(spark: SparkSession, start: dt.date, days: int) -> DataFrame:
    """One row per date and hour of the period, with its month key and day type."""
    end = start + dt.timedelta(days=days - 1)
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    hours = dates.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (hours.withColumn("month_beginning", F.date_format("day", "MM/01/yyyy"))
                 .withColumn("day_type", day_type(weekday("day"))))


def expected_demand(spark: SparkSession, ridership: DataFrame, profile: DataFrame,
                    start: dt.date = DEMAND_START, days: int = DEMAND_DAYS,
                    step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Expected entries per station, date and hour: riders and riders per step."""
    steps = 60 // step_minutes
    riders = daily_riders(ridership)
    cal = calendar(spark, start, days)
    joined = riders.join(cal, "month_beginning")
    riders_for_day = (F.when(F.col("day_type") == "weekday", F.col("weekday_riders"))
                       .when(F.col("day_type") == "saturday", F.col("saturday_riders"))
                       .otherwise(F.col("sunday_riders")))
    shares = profile.select("hour", "ridership_ratio")
    with_share = joined.withColumn("riders", riders_for_day).join(shares, "hour", "left")
    per_step = F.floor(F.col("riders") * F.col("ridership_ratio") / F.lit(steps)).cast("bigint")
    return with_share.select("station_id", "day", F.col("hour").cast("int").alias("hour"),
                             F.col("riders").cast("bigint").alias("riders"), per_step.alias("per_step"))


def expected_entries_demand(spark: SparkSession, base: str) -> DataFrame:
    """Expected entries per station for each 5-minute step of each hour of the period."""
    return expected_demand(spark, ridership_rows(spark, base), read_table(spark, base, "hour_profile"))


def expand_demand(demand: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """One synthetic entry row per expected rider and step."""
    steps = 60 // step_minutes
    hour_start = F.to_timestamp(F.col("day")) + F.make_interval(hours=F.col("hour"))
    with_steps = demand.select("station_id", hour_start.alias("hour_start"), "per_step",
                               F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k"))
    stepped = with_steps.withColumn(
        "step_start", F.col("hour_start") + F.make_interval(mins=F.col("k") * F.lit(step_minutes)))
    return expand_counts(stepped, "per_step", "seq").select("station_id", "step_start", F.col("seq").cast("int"))


def expand_demand_to_entries(spark: SparkSession, base: str) -> DataFrame:
    return expand_demand(expected_entries_demand(spark, base))


def demand_vs_actual_entries(spark: SparkSession, base: str) -> DataFrame:
    """Expected hourly entries against the entries counted, per station and hour of the period."""
    demand = expected_entries_demand(spark, base)
    hour_start = F.to_timestamp(F.col("day")) + F.make_interval(hours=F.col("hour"))
    expected = demand.select("station_id", hour_start.alias("hour_start"),
                             (F.col("per_step") * F.lit(60 // STEP_MINUTES)).cast("bigint").alias("expected"))
    actual = hourly_counts(entry_messages(spark, base)).withColumnRenamed("entries", "actual")
    joined = expected.join(actual, ["station_id", "hour_start"], "left")
    return joined.select("station_id", "hour_start", "expected",
                         F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))


# Expected rows of the demand tables, stated in DuckDB SQL for the tests.
DAILY_RIDERSHIP_ROUNDED_SQL = """
SELECT station_id, month_beginning, round_even(avg_weekday_rides, 0)::BIGINT AS weekday_riders,
       round_even(avg_saturday_rides, 0)::BIGINT AS saturday_riders,
       round_even(avg_sunday_holiday_rides, 0)::BIGINT AS sunday_riders
FROM (SELECT DISTINCT * FROM ridership_monthly)
"""

DEMAND_SQL = """
cal AS (
  SELECT CAST(d AS DATE) AS day, h AS hour, strftime(d, '%m/01/%Y') AS month_beginning, isodow(d) AS dow
  FROM range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-30', INTERVAL 1 DAY) t(d), range(0, 24) s(h)
),
r AS (SELECT DISTINCT * FROM ridership_monthly),
demand AS (
  SELECT r.station_id, cal.day, cal.hour::INT AS hour,
         round_even(CASE WHEN cal.dow <= 5 THEN r.avg_weekday_rides WHEN cal.dow = 6 THEN r.avg_saturday_rides
                         ELSE r.avg_sunday_holiday_rides END, 0)::BIGINT AS riders,
         p.ridership_ratio
  FROM r JOIN cal ON r.month_beginning = cal.month_beginning
  LEFT JOIN hour_profile p ON p.hour = cal.hour
),
demand_steps AS (
  SELECT station_id, day, hour, riders, floor(riders * ridership_ratio / 12)::BIGINT AS per_step FROM demand
)
"""

EXPECTED_ENTRIES_DEMAND_SQL = "WITH " + DEMAND_SQL + "SELECT * FROM demand_steps"

DEMAND_VS_ACTUAL_SQL = "WITH " + DEMAND_SQL + "," + ENTRIES_SQL + """,
actual AS (
  SELECT station_id, date_trunc('hour', epoch_ms(key_ms)) AS hour_start, count(*) AS n FROM ent GROUP BY ALL
)
SELECT d.station_id, CAST(d.day AS TIMESTAMP) + to_hours(d.hour) AS hour_start,
       (d.per_step * 12)::BIGINT AS expected, coalesce(a.n, 0)::BIGINT AS actual
FROM demand_steps d LEFT JOIN actual a
  ON a.station_id = d.station_id AND a.hour_start = CAST(d.day AS TIMESTAMP) + to_hours(d.hour)
"""

EXPAND_DEMAND_SQL = "WITH " + DEMAND_SQL + """
SELECT station_id, CAST(day AS TIMESTAMP) + to_hours(hour) + to_minutes(5 * k) AS step_start, seq::INT AS seq
FROM demand_steps, range(0, 12) s(k), range(1, per_step + 1) q(seq)
WHERE per_step > 0
"""
