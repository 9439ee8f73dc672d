"""Held-out quality of the learned queries against the simple rules they must not lose to."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import classifier as cl
from ledgerline.plans import forecast as fc
from ledgerline.plans.incidents import calls
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_same_hour_last_week(spark, scale):
    base = scale_dir(scale)
    entries = spark.read.parquet(f"{base}/turnstile_entries.parquet")
    forecast = fc.entries_forecast(spark, base)
    start = dt.datetime(2026, 3, 23)
    assert forecast.count() == forecast.select("station_id").distinct().count() * 168
    assert forecast.filter(F.col("forecast") < 0).count() == 0
    actual = fc.hourly_actuals(entries, start, start + dt.timedelta(days=7))
    last_week = fc.hourly_actuals(entries, start - dt.timedelta(days=7), start).select(
        "station_id", (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"),
        F.col("actual").alias("naive"))
    scored = (forecast.join(actual, ["station_id", "hour_start"], "left")
                      .join(last_week, ["station_id", "hour_start"], "left").fillna(0, ["actual", "naive"]))
    errors = scored.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
                        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive")).first()
    assert errors["model"] <= errors["naive"]


def _type_majority_accuracy(train, test):
    counts = train.groupBy("original_crime_type_name", "disposition").agg(F.count(F.lit(1)).alias("n")).collect()
    per_type, overall = {}, {}
    for r in counts:
        overall[r.disposition] = overall.get(r.disposition, 0) + r.n
        if r.original_crime_type_name is not None:
            per_type.setdefault(r.original_crime_type_name, {})[r.disposition] = r.n

    def best(table):
        return min(table, key=lambda d: (-table[d], d))

    fallback = best(overall)
    rows = test.select("original_crime_type_name", "disposition").collect()
    hits = sum(1 for r in rows if (best(per_type[r.original_crime_type_name])
                                   if r.original_crime_type_name in per_type else fallback) == r.disposition)
    return hits / len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classifier_is_not_worse_than_type_majority(spark, scale):
    base = scale_dir(scale)
    examples = cl.labelled_examples(calls(spark, base))
    train = examples.filter(F.col("call_date_time") < F.lit(cl.TEST_START))
    test = examples.filter(F.col("call_date_time") >= F.lit(cl.TEST_START))
    predicted = cl.disposition_classifier(spark, base)
    assert predicted.count() == test.count() == predicted.select("crime_id").distinct().count()
    accuracy = predicted.join(test, "crime_id").agg(
        F.avg((F.col("predicted") == F.col("disposition")).cast("double"))).first()[0]
    assert accuracy >= _type_majority_accuracy(train, test) - 0.01
