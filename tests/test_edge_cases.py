"""Small hand-built inputs for behaviours that the landed tables exercise only in bulk."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    entity_code, epoch_ms_to_time, map_values, round_half_even, slug, time_to_epoch_ms, title_label,
)
from ledgerline.operators.counts import count_by_key, count_current, total_from_changelog
from ledgerline.operators.records import label_by_flags, members_by_flags
from ledgerline.plans import demand as dm
from ledgerline.plans import incidents as inc
from ledgerline.plans import weather as we
from ledgerline.schemas import CODES_SCHEMA, RIDERSHIP_SCHEMA, WEATHER_SCHEMA

T = dt.datetime(2026, 3, 5, 10, 5)


def _calls(spark, rows):
    schema = "call_date_time timestamp, original_crime_type_name string, disposition string, crime_id string"
    return spark.createDataFrame(rows, schema)


def test_twins_with_different_ids_count_once(spark):
    calls = _calls(spark, [(T, "Noise", "CLR", "1"), (T, "Noise", "CLR", "2"), (T, "Noise ", "CLR", "3")])
    got = {r.original_crime_type_name: r["count"] for r in inc.hourly_type_counts(calls).collect()}
    assert got == {"Noise": 1, "Noise ": 1}


def test_null_disposition_only_in_daily_and_null_time_in_neither(spark):
    calls = _calls(spark, [(T, "Noise", None, "1"), (None, "Noise", "CLR", "2"), (T, "Theft", "CLR", "3")])
    hourly = inc.hourly_type_counts(calls).collect()
    assert [(r.original_crime_type_name, r["count"]) for r in hourly] == [("Theft", 1)]
    daily = {r.disposition: r["count"] for r in inc.daily_disposition_counts(calls).collect()}
    assert daily == {None: 1, "CLR": 1}


def test_lookup_keeps_codes_apart_and_unknown_codes_null(spark):
    calls = _calls(spark, [(T, "A", "CNL", "1"), (T, "B", "X22", "2"), (T, "C", "zz", "3"), (T, "D", "cnl ", "4")])
    codes = spark.createDataFrame([("CNL", "Cancelled"), ("X22", "Cancelled")], CODES_SCHEMA)
    rows = inc.describe_daily_counts(inc.daily_disposition_counts(calls), codes).collect()
    assert sorted((r.description or "", r["count"]) for r in rows) == [("", 1), ("", 1), ("Cancelled", 1),
                                                                        ("Cancelled", 1)]


def test_first_flag_labels_and_every_flag_memberships(spark):
    stops = spark.createDataFrame([(1, True, True, False), (2, False, False, False), (3, False, False, True)],
                                  "stop_id long, red boolean, blue boolean, green boolean")
    assert sorted((r.stop_id, r.line) for r in label_by_flags(stops).collect()) == [(1, "red"), (3, "green")]
    assert sorted((r.stop_id, r.line) for r in members_by_flags(stops).collect()) == [
        (1, "blue"), (1, "red"), (3, "green")]


def test_key_collision_counts_events_but_one_table_row(spark):
    entries = spark.createDataFrame([(100, 0, 1, 7), (100, 0, 2, 7)],
                                    "key_ms long, kafka_partition int, log_offset long, station_id long")
    assert count_by_key(entries, ["station_id"]).first()["count"] == 2
    assert count_current(entries, ["key_ms"], ["kafka_partition", "log_offset"], ["station_id"]).first()["count"] == 1


def test_changelog_latest_and_sum(spark):
    log = spark.createDataFrame([(7, 1, 1), (7, 2, 2), (7, 3, 3)], "station_id long, total long, seq long")
    assert total_from_changelog(log, ["station_id"], "total", ["seq"], "latest").first()["total"] == 3
    assert total_from_changelog(log, ["station_id"], "total", ["seq"], "sum").first()["total"] == 6


def test_weather_defaults_then_latest_reading(spark):
    empty = spark.createDataFrame([], WEATHER_SCHEMA)
    header = we.header_of(empty).first()
    assert (header.temperature, header.status, header.temperature_shown, header.status_shown) == (
        70.0, "sunny", 70, "Sunny")
    readings = spark.createDataFrame([(1, 0, 0, 50.0, "windy"), (2, 0, 1, -3.7, "partly_cloudy"),
                                      (3, 0, 2, None, None)], WEATHER_SCHEMA)
    header = we.header_of(readings).first()
    assert header.temperature_shown == -3 and header.status_shown == "Partly Cloudy"


def test_saturday_demand_per_step(spark):
    ridership = spark.createDataFrame([(1, "x", "03/01/2026", 1000.0, 2400.0, 900.0, 1)], RIDERSHIP_SCHEMA)
    profile = spark.createDataFrame([(h, 0.125 if h == 8 else 0.01) for h in range(25)],
                                    "hour int, ridership_ratio double")
    demand = dm.expected_demand(spark, ridership, profile, dt.date(2026, 3, 7), 1)
    row = demand.filter(F.col("hour") == 8).first()
    assert (row.riders, row.per_step) == (2400, 25)


def test_column_functions(spark):
    df = spark.createDataFrame([("blue", 4, "Mill Rd/O'Hare-West", 602.5, "partly_cloudy", 1772417332081)],
                               "line string, n int, name string, x double, s string, k long")
    row = df.select(entity_code("line", "n").alias("code"), slug("name").alias("slug"),
                    round_half_even("x").alias("r"), round_half_even(F.lit(603.5)).alias("r2"),
                    title_label("s").alias("t"), map_values("line", {"blue": "#1E90FF"}, "0xFFFFFF").alias("c"),
                    map_values(F.lit(None).cast("string"), {"blue": "#1E90FF"}, "0xFFFFFF").alias("c2"),
                    time_to_epoch_ms(epoch_ms_to_time("k")).alias("k2")).first()
    assert row.code == "BL004"
    assert row.slug == "mill_rd_and_ohare_west"
    assert (row.r, row.r2) == (602, 604)
    assert row.t == "Partly Cloudy"
    assert (row.c, row.c2) == ("#1E90FF", "0xFFFFFF")
    assert row.k2 == 1772417332081
    wide = spark.createDataFrame([("green", 1234)], "line string, n int").select(entity_code("line", "n")).first()[0]
    assert wide == "GL1234"
