"""Streaming jobs: equal to batch, resumable from checkpoints, late data handled as declared."""

import datetime as dt
import json
import os
import random
import time

from pyspark.sql import functions as F

from ledgerline.operators.state import occupancy
from ledgerline.schemas import ARRIVALS_SCHEMA, ENTRIES_SCHEMA, STOPS_SCHEMA
from ledgerline.streaming import transit as tr
from ledgerline.streaming.ingest import land_batch, landed_table
from ledgerline.streaming.runner import CATCH_UP, publish_changes, read_changelog
from tests.conftest import rows_of_spark, scale_dir


def _feed(spark, base):
    return spark.read.parquet(f"{base}/call_feed.parquet")


def _write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _call(ts: str, crime_id: str) -> str:
    # A made-up call message for the test.
    fields = {"crime_id": crime_id, "original_crime_type_name": "Noise", "disposition": "CLR",
              "call_date_time": ts}
    return json.dumps(fields)


def _sequential_occupancy(moves):
    platforms = {}
    for m in sorted(moves, key=lambda m: (m["key_ms"], m["kafka_partition"], m["log_offset"])):
        if m["prev_station_id"] is not None and m["prev_direction"] is not None:
            d = "a" if m["prev_direction"] == "a" else "b"
            platforms[(m["line"], m["prev_station_id"], d)] = (None, None)
        d = "a" if m["direction"] == "a" else "b"
        platforms[(m["line"], m["station_id"], d)] = (m["train_id"], m["train_status"])
    return platforms


def _random_moves(seed, n):
    rng = random.Random(seed)
    moves = []
    for i in range(n):
        moves.append({"key_ms": rng.randint(0, 50), "topic": f"t{rng.randint(0, 2)}",
                      "kafka_partition": rng.randint(0, 1), "log_offset": i,
                      "station_id": rng.randint(1, 6), "train_id": f"T{rng.randint(1, 5)}",
                      "direction": rng.choice(["a", "b", "x"]), "line": rng.choice(["red", "blue"]),
                      "train_status": rng.choice(["in_service", None]),
                      "prev_station_id": rng.choice([None, rng.randint(1, 6)]),
                      "prev_direction": rng.choice([None, "a", "b"])})
    return moves


def test_occupancy_matches_a_sequential_model_in_any_input_order(spark):
    moves = _random_moves(7, 600)
    expected = _sequential_occupancy(moves)
    shuffled = moves[:]
    random.Random(3).shuffle(shuffled)
    df = spark.createDataFrame([tuple(m[f.name] for f in ARRIVALS_SCHEMA.fields) for m in shuffled], ARRIVALS_SCHEMA)
    got = {(r.line, r.station_id, r.direction): (r.train_id, r.train_status) for r in occupancy(df).collect()}
    assert got == expected


def test_occupancy_stream_over_many_batches_equals_the_model(spark, scratch_dir):
    moves = _random_moves(11, 300)
    expected = _sequential_occupancy(moves)
    random.Random(5).shuffle(moves)
    log = f"{scratch_dir}/log"
    rows = [tuple(m[f.name] for f in ARRIVALS_SCHEMA.fields) for m in moves]
    for i in range(3):
        spark.createDataFrame(rows[i * 100:(i + 1) * 100], ARRIVALS_SCHEMA).coalesce(1).write.parquet(f"{log}/p={i}")
    arrivals = tr.message_stream(spark, f"{log}/*", ARRIVALS_SCHEMA, ["topic", "kafka_partition", "log_offset"],
                                 max_files_per_trigger=1)
    tr.start_occupancy(arrivals, f"{scratch_dir}/changes", f"{scratch_dir}/ckpt", CATCH_UP).awaitTermination()
    held = read_changelog(spark, f"{scratch_dir}/changes", ["line", "station_id", "direction"])
    got = {(r.line, r.station_id, r.direction): (r.train_id, r.train_status) for r in held.collect()}
    assert got == expected
    assert spark.read.parquet(f"{scratch_dir}/changes").select("batch_id").distinct().count() == 3


def test_entry_totals_changelog_survives_restart_and_counts_copies_once(spark, scratch_dir):
    base = scale_dir("sf0.001")
    entries = spark.read.parquet(f"{base}/turnstile_entries.parquet")
    log = f"{scratch_dir}/log"
    cut = entries.approxQuantile("key_ms", [0.5], 0.0)[0]
    entries.filter(F.col("key_ms") <= cut).coalesce(1).write.parquet(f"{log}/p=1")
    schema = entries.schema

    def run():
        stream = tr.message_stream(spark, f"{log}/*", schema, ["kafka_partition", "log_offset"])
        tr.start_entry_totals(stream, f"{scratch_dir}/changes", f"{scratch_dir}/ckpt", CATCH_UP).awaitTermination()

    run()
    # The second file also carries copies of messages already counted.
    entries.coalesce(1).write.parquet(f"{log}/p=2")
    run()
    got = read_changelog(spark, f"{scratch_dir}/changes", ["station_id"])
    want = entries.dropDuplicates(["kafka_partition", "log_offset"]).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("entries"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_a_retried_batch_replaces_its_changes(spark, scratch_dir):
    target, seen = f"{scratch_dir}/changes", []

    def publish(batch_id, rows):
        publish_changes(spark.createDataFrame(rows, "station_id long, entries long"), target, batch_id, ["station_id"],
                        lambda changed, number: seen.append((number, sorted(map(tuple, changed.collect())))))

    publish(0, [(1, 1), (2, 5)])
    publish(1, [(1, 3), (3, 9)])
    publish(1, [(1, 4)])
    # An attempt that a crash cut off has no success marker.
    spark.createDataFrame([(2, 77)], "station_id long, entries long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/batch_id=1/attempt=2")
    got = {r.station_id: r.entries for r in read_changelog(spark, target, ["station_id"]).collect()}
    assert got == {1: 4, 2: 5}
    # The caller's function gets every batch once.
    assert seen == [(0, [(1, 1), (2, 5)]), (1, [(1, 3), (3, 9)])]


def test_a_compacted_changelog_is_read_from_its_base(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("ledgerline.streaming.runner.COMPACT_EVERY", 3)
    target = f"{scratch_dir}/changes"
    for i in range(9):
        publish_changes(spark.createDataFrame([(i % 4, i)], "station_id long, entries long"), target, i, ["station_id"])
    log = read_changelog(spark, target, ["station_id"])
    assert {r.station_id: r.entries for r in log.collect()} == {0: 8, 1: 5, 2: 6, 3: 7}
    read = {name.split("batch_id=")[1].split("/")[0] for name in log.inputFiles() if "batch_id=" in name}
    assert read == {"6", "7", "8"} and any("_base" in name for name in log.inputFiles())


def test_late_messages_land_once_and_copies_do_not(spark, scratch_dir):
    day = 86_400_000
    rows = lambda *messages: spark.createDataFrame([(key, 0, offset, 1, "Hub", None) for key, offset in messages], ENTRIES_SCHEMA)
    target, keys = f"{scratch_dir}/landed", ["kafka_partition", "log_offset"]
    land_batch(rows((5 * day, 1), (5 * day, 1), (4 * day, 2)), target, keys, 0)
    # Three days late: one new message, and copies of landed ones.
    land_batch(rows((8 * day, 3), (5 * day, 4), (5 * day, 1), (4 * day, 2)), target, keys, 1)
    # A retry of the batch, as after a crash before its commit.
    land_batch(rows((8 * day, 3), (5 * day, 4), (5 * day, 1), (4 * day, 2)), target, keys, 1)
    assert sorted(r.log_offset for r in landed_table(spark, target).collect()) == [1, 2, 3, 4]


def test_the_board_follows_new_stops_and_arrivals_while_it_runs(spark, scratch_dir):
    source, base, out = scale_dir("sf0.001"), f"{scratch_dir}/tables", f"{scratch_dir}/board"
    for name in ["stops", *tr.BOARD_LOGS]:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    # A made-up stop, station and train.
    stop = (999_999, "N", "New", "New", "New (Red)", 999_999, 999, True, False, False)
    move = (4_000_000_000_000, "metro.station.arrivals.new", 0, 10 ** 9, 999_999, "RL99999", "a", "red", "in_service", None, None)
    boards = []

    def show(board):
        boards.append({r.station_id: r.train_a for r in board.collect()})
        if len(boards) == 1:
            spark.createDataFrame([stop], STOPS_SCHEMA).write.mode("append").parquet(f"{base}/stops.parquet")
            spark.createDataFrame([move], ARRIVALS_SCHEMA).write.mode("append").parquet(f"{base}/arrivals.parquet")

    limit = time.monotonic() + 120
    tr.run_board(spark, base, out, show, seconds=0.5, trigger={"processingTime": "1 second"},
                 until=lambda: time.monotonic() > limit or bool(boards) and boards[-1].get(999_999) == "RL99999")
    assert 999_999 not in boards[0] and boards[-1][999_999] == "RL99999"
    from ledgerline.plans.board import status_board
    tr.run_board_changelogs(spark, base, out)
    assert rows_of_spark(tr.board_from_changelogs(spark, out)) == rows_of_spark(status_board(spark, base))


def test_board_inputs_must_exist(spark, scratch_dir):
    import pytest
    with pytest.raises(FileNotFoundError):
        tr.run_board_changelogs(spark, os.path.join(scratch_dir, "nowhere"), f"{scratch_dir}/out")


def test_board_changelogs_resume_after_restart(spark, scratch_dir):
    from ledgerline.plans.board import status_board
    source = scale_dir("sf0.01")
    base = f"{scratch_dir}/tables"
    for name in ["stops", "disposition_codes"]:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    logs = ["arrivals", "turnstile_entries", "weather_readings"]
    frames = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in logs}
    cuts = {name: frames[name].approxQuantile("key_ms", [0.5], 0.0)[0] for name in logs}
    for name in logs:
        frames[name].filter(F.col("key_ms") <= cuts[name]).write.parquet(f"{base}/{name}.parquet")
    out = f"{scratch_dir}/board"
    tr.run_board_changelogs(spark, base, out)
    first_mark = tr.read_mark(spark, f"{out}/stop_mark")
    for name in logs:
        frames[name].filter(F.col("key_ms") > cuts[name]).write.mode("append").parquet(f"{base}/{name}.parquet")
    tr.run_board_changelogs(spark, base, out)
    assert tr.read_mark(spark, f"{out}/stop_mark") == first_mark
    got = tr.board_from_changelogs(spark, out)
    assert rows_of_spark(got) == rows_of_spark(status_board(spark, source))


def test_hourly_entries_stream_equals_batch(spark):
    from ledgerline.plans.entries import hourly_entries_per_station
    base = scale_dir("sf0.01")
    got = tr.hourly_entries_per_station_stream(spark, base)
    assert rows_of_spark(got) == rows_of_spark(hourly_entries_per_station(spark, base))


def test_board_shows_default_weather_when_no_reading_arrived(spark, scratch_dir):
    source = scale_dir("sf0.001")
    base = f"{scratch_dir}/tables"
    for name in ["stops", "arrivals", "turnstile_entries"]:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    empty = spark.read.parquet(f"{source}/weather_readings.parquet").limit(0)
    empty.write.parquet(f"{base}/weather_readings.parquet")
    out = f"{scratch_dir}/board"
    tr.run_board_changelogs(spark, base, out)
    rows = tr.board_from_changelogs(spark, out).select("temperature", "weather").distinct().collect()
    assert [(r.temperature, r.weather) for r in rows] == [(70, "Sunny")]
