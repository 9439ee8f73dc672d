"""Sketch-based reports checked against exact counts computed by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.sketches import frequent_items
from ledgerline.plans import entries as en
from ledgerline.plans import incidents as inc
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, scale):
    base = scale_dir(scale)
    msgs = en.entry_messages(spark, base)
    total = msgs.count()
    exact = {r.station_id: r.entries for r in en.entries_per_station(spark, base).collect()}
    got = {r.station_id: r.est_entries for r in en.heavy_hitter_stations(spark, base).collect()}
    for station, count in exact.items():
        if count >= 0.025 * total:
            assert station in got
    for station, est in got.items():
        assert exact[station] >= 0.015 * total
        assert abs(est - exact[station]) <= 0.005 * total


def test_frequent_items_error_bound_with_many_partitions(spark):
    # Skewed made-up keys: one key holds a third of the rows.
    rows = [(0,)] * 3000 + [(i % 97 + 1,) for i in range(6000)]
    df = spark.createDataFrame(rows, "k long").repartition(16)
    k = 20
    summary, total = frequent_items(df, "k", k)
    assert total == len(rows)
    got = {r.k: r.est_count for r in summary.collect()}
    exact = {r.k: r.c for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    bound = len(rows) / (k + 1)
    assert len(got) <= k
    for key, count in exact.items():
        est = got.get(key, 0)
        assert count - bound <= est <= count


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_quantiles_fall_in_the_allowed_ranks(spark, scale):
    base = scale_dir(scale)
    series = {}
    for r in en.hourly_entries_per_station(spark, base).collect():
        series.setdefault(r.station_id, []).append(r.entries)
    got = en.approx_hourly_entries_quantiles(spark, base).collect()
    assert len(got) == len(series)
    for r in got:
        values = sorted(series[r.station_id])
        n = len(values)
        assert r.hours == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            low = min(max(math.ceil((q - 0.01) * n), 1), n)
            high = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in values[low - 1:high]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_calls_per_hour_is_close(spark, scale):
    base = scale_dir(scale)
    calls = inc.calls(spark, base).filter(F.col("call_date_time").isNotNull())
    exact = {r.h: r.n for r in calls.groupBy(F.date_trunc("hour", "call_date_time").alias("h")).agg(
        F.count_distinct("crime_id").alias("n")).collect()}
    got = {r.hour_start: r.distinct_calls for r in inc.approx_distinct_calls_per_hour(spark, base).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        tolerance = 1 if n < 20 else 0.05 * n
        assert abs(got[hour] - n) <= tolerance
