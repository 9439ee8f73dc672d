import pytest

from ledgerline.plans import arrivals as ar
from ledgerline.plans import demand as dm
from ledgerline.plans import entries as en
from ledgerline.plans import weather as we
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    (ar.train_status_defaults, ar.TRAIN_STATUS_DEFAULTS_SQL),
    (ar.broken_down_trains_daily, ar.BROKEN_DOWN_TRAINS_DAILY_SQL),
    (ar.arrival_event_times, ar.ARRIVAL_EVENT_TIMES_SQL),
    (ar.train_code_audit, ar.TRAIN_CODE_AUDIT_SQL),
    (ar.topic_routing, ar.TOPIC_ROUTING_SQL),
    (ar.read_topics_by_pattern, ar.READ_TOPICS_BY_PATTERN_SQL),
    (ar.line_colours, ar.LINE_COLOURS_SQL),
    (ar.arrivals_for_known_stations, ar.ARRIVALS_FOR_KNOWN_STATIONS_SQL),
    (ar.arrivals_unknown_station_report, ar.ARRIVALS_UNKNOWN_STATION_REPORT_SQL),
    (ar.train_previous_positions, ar.TRAIN_PREVIOUS_POSITIONS_SQL),
    (ar.arrival_prev_mismatch, ar.ARRIVAL_PREV_MISMATCH_SQL),
    (ar.train_segment_times, ar.TRAIN_SEGMENT_TIMES_SQL),
    (ar.platform_occupancy, ar.PLATFORM_OCCUPANCY_SQL),
    (en.entries_per_station, en.ENTRIES_PER_STATION_SQL),
    (en.hourly_entries_per_station, en.HOURLY_ENTRIES_SQL),
    (en.entries_by_line_day, en.ENTRIES_BY_LINE_DAY_SQL),
    (en.entries_latest_per_key_count, en.LATEST_PER_KEY_SQL),
    (en.entries_running_totals, en.RUNNING_TOTALS_SQL),
    (en.station_totals_from_changelog, en.TOTALS_FROM_CHANGELOG_SQL),
    (en.station_entry_metric, en.STATION_ENTRY_METRIC_SQL),
    (en.stations_without_entries, en.STATIONS_WITHOUT_ENTRIES_SQL),
    (en.entry_calendar_parts, en.ENTRY_CALENDAR_PARTS_SQL),
    (we.current_weather, we.CURRENT_WEATHER_SQL),
    (we.weather_status_days, we.WEATHER_STATUS_DAYS_SQL),
    (we.display_labels, we.DISPLAY_LABELS_SQL),
    (we.valid_weather, we.VALID_WEATHER_SQL),
    (dm.daily_ridership_rounded, dm.DAILY_RIDERSHIP_ROUNDED_SQL),
    (dm.expected_entries_demand, dm.EXPECTED_ENTRIES_DEMAND_SQL),
    (dm.demand_vs_actual_entries, dm.DEMAND_VS_ACTUAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    base = scale_dir(scale)
    assert_same_rows(query(spark, base), base, sql) >= 0


def test_expanded_demand_has_one_row_per_rider_and_step(spark):
    from pyspark.sql import functions as F
    base = scale_dir("sf0.001")
    demand = dm.expected_entries_demand(spark, base)
    expected_rows = demand.filter(F.col("per_step") > 0).agg(F.sum("per_step")).first()[0] * 12
    expanded = dm.expand_demand_to_entries(spark, base)
    assert expanded.count() == expected_rows
    per_step = expanded.groupBy("station_id", "step_start").agg(
        F.count(F.lit(1)).alias("n"), F.max("seq").alias("top"), F.min("seq").alias("low"))
    assert per_step.filter((F.col("n") != F.col("top")) | (F.col("low") != 1)).count() == 0
    assert expanded.select("station_id", "step_start", "seq").distinct().count() == expected_rows


def test_expand_counts_skips_zero_and_null(spark):
    from ledgerline.operators.records import expand_counts
    df = spark.createDataFrame([("x", 2), ("y", 0), ("z", None), ("w", 1)], "k string, n int")
    got = sorted((r.k, r.seq) for r in expand_counts(df, "n").collect())
    assert got == [("w", 1), ("x", 1), ("x", 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_platform_headways_match_expected_sql(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(ar.platform_headways(spark, base), base, ar.PLATFORM_HEADWAYS_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weather_entries_effect_matches_expected_sql(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(we.weather_entries_effect(spark, base), base, we.WEATHER_ENTRIES_EFFECT_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_load_by_hour_matches_expected_sql(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(en.line_load_by_hour(spark, base), base, en.LINE_LOAD_BY_HOUR_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_train_runs_match_expected_sql(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(ar.train_runs(spark, base), base, ar.TRAIN_RUNS_SQL) > 0


def test_running_max_across_buckets(spark):
    from pyspark.sql import functions as F
    from ledgerline.operators.sequences import running_max
    rows = [("t", 1, 5), ("t", 2, None), ("t", 70, None), ("t", 75, 3), ("t", 130, None), ("u", 1, None)]
    df = spark.createDataFrame(rows, "k string, ts long, v long")
    got = running_max(df, ["k"], ["ts"], "v", F.floor(F.col("ts") / 60), "best")
    assert sorted((r.k, r.ts, r.best) for r in got.collect()) == [
        ("t", 1, 5), ("t", 2, 5), ("t", 70, 5), ("t", 75, 5), ("t", 130, 5), ("u", 1, None)]
