"""Hourly entry forecasts per station from the same hour of the week in earlier weeks.

The model is a robust weekly profile: for each station and hour of the week it takes
the median of that hour's counts over the training weeks (hours without entries count
as 0). Everything is a Spark aggregation: each training hour is keyed by the forecast
hour it informs, so the per-key groups hold one value per training week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.operators.counts import distinct_messages
from ledgerline.schemas import MESSAGE_KEYS
from ledgerline.sinks.tables import materialize
from ledgerline.tables import read_table

# Training weeks start here; the forecast week follows them.
TRAINING_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TRAINING_WEEKS = 3
HOURS_PER_WEEK = 168


def _epoch_ms(moment: dt.datetime) -> int:
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def hourly_actuals(entries: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct entry messages per station and UTC hour in [start, end) (hour-aligned bounds).

    ``entries`` is the raw log. The period is filtered on the message key before copies are
    dropped (copies share their key), so the bounds reach the Parquet scan.
    """
    window = entries.filter((F.col("key_ms") >= F.lit(_epoch_ms(start))) & (F.col("key_ms") < F.lit(_epoch_ms(end))))
    msgs = distinct_messages(window, MESSAGE_KEYS["turnstile_entries"])
    timed = msgs.select("station_id", F.date_trunc("hour", epoch_ms_to_time("key_ms")).alias("hour_start"))
    return timed.groupBy("station_id", "hour_start").agg(F.count(F.lit(1)).alias("actual"))


def weekly_median_forecast(entries: DataFrame, start: dt.datetime = TRAINING_START,
                           weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Forecast for every station with training entries and every hour of the week after training.

    ``entries`` is the raw entry log. The hourly training table (stations x training hours)
    is landed once, since it feeds both the station list and the per-hour values.
    """
    week = dt.timedelta(days=7)
    start = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
    forecast_start = start + weeks * week
    train = materialize(hourly_actuals(entries, start, forecast_start), "forecast_training")
    week_index = F.floor((F.unix_seconds("hour_start") - F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp())))
                         / F.lit(7 * 24 * 3600))
    shifted = train.withColumn("target", F.col("hour_start") + F.make_interval(
        days=(F.lit(weeks) - week_index) * F.lit(7)))
    observed = shifted.groupBy("station_id", "target").agg(F.collect_list("actual").alias("values"))
    stations = train.select("station_id").dropDuplicates()
    grid = stations.select("station_id", F.explode(F.sequence(
        F.lit(forecast_start), F.lit(forecast_start + week - dt.timedelta(hours=1)),
        F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    joined = grid.join(observed, (grid["station_id"] == observed["station_id"])
                       & (grid["hour_start"] == observed["target"]), "left").select(
        grid["station_id"], grid["hour_start"], F.coalesce(observed["values"], F.array().cast("array<bigint>")).alias("values"))
    padded = F.concat(F.col("values"), F.array_repeat(F.lit(0).cast("bigint"), F.lit(weeks) - F.size("values")))
    ordered = F.array_sort(padded)
    median = F.element_at(ordered, F.lit(weeks // 2 + 1)).cast("double")
    return joined.select("station_id", "hour_start", median.alias("forecast"))


def entries_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Hourly entry forecast per station for the week after three weeks of history."""
    return weekly_median_forecast(read_table(spark, base, "turnstile_entries"))
