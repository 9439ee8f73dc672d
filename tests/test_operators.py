"""Operator behaviour on small made-up inputs."""

import datetime as dt

from ledgerline.operators.counts import windowed_counts
from ledgerline.operators.records import merge_streams, route
from ledgerline.operators.validation import constraint_reason


def test_first_broken_constraint_is_reported(spark):
    rows = [(1, "N", "a"), (1, "S", "a"), (2, None, "b"), (3, "NE", None), (4, "E", "x" * 71), (5, "W", "ok"),
            (5, "W", "ok")]
    df = spark.createDataFrame(rows, "id long, dir string, name string")
    got = sorted((r.id, r.dir, r.reason) for r in constraint_reason(
        df, ["id"], ["id", "dir", "name"], {"dir": 1, "name": 70}).collect())
    assert got == [(1, "N", "duplicate_key"), (1, "S", "duplicate_key"), (2, None, "not_null"),
                   (3, "NE", "not_null"), (4, "E", "too_long"), (5, "W", None)]


def test_routing_takes_the_first_matching_rule(spark):
    df = spark.createDataFrame([("metro.station.arrivals.oak",), ("city.police.calls.v1",), ("other",),
                                ("metro.station.arrivals.city.police.calls.v1",)], "topic string")
    rules = [("metro.station.arrivals", "arrival"), ("city.police.calls.v1", "call")]
    got = {r.topic: r.kind for r in route(df, rules).collect()}
    assert got == {"metro.station.arrivals.oak": "arrival", "city.police.calls.v1": "call", "other": None,
                   "metro.station.arrivals.city.police.calls.v1": "arrival"}


def test_windows_are_half_open_and_drop_null_times(spark):
    t = dt.datetime(2026, 3, 5, 10, 0)
    rows = [(t,), (t + dt.timedelta(minutes=59, seconds=59),), (t + dt.timedelta(hours=1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = sorted((r.window_start, r["count"]) for r in windowed_counts(df, "ts", "1 hour").collect())
    assert got == [(t, 2), (t + dt.timedelta(hours=1), 1)]


def test_merging_differently_shaped_frames(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(2, 3.5)], "id long, value double")
    got = sorted(tuple(r) for r in merge_streams({"a": a, "b": b}).collect())
    assert got == [("a", 1, "x", None), ("b", 2, None, 3.5)]
