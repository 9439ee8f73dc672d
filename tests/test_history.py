"""The board's history: versions equal boards of earlier input, late messages revise them, restarts add only what is new."""

import datetime as dt
import time

from pyspark.sql import functions as F

from ledgerline.plans.board import status_board
from ledgerline.streaming.history import HOUR_MS, catch_up_history, read_versions, run_history, status_board_history
from ledgerline.streaming.transit import BOARD_LOGS
from tests.conftest import rows_of_spark, scale_dir

SHARED = ["line", "station_id", "station_name", "train_a", "status_a", "train_b", "status_b", "entries", "temperature", "weather"]


def copy_tables(spark, source, base, condition="true", mode="errorifexists"):
    for name in BOARD_LOGS:
        spark.read.parquet(f"{source}/{name}.parquet").filter(condition).write.mode(mode).parquet(f"{base}/{name}.parquet")


def board_before(spark, source, folder, end_ms):
    copy_tables(spark, source, folder, f"key_ms < {end_ms}")
    spark.read.parquet(f"{source}/stops.parquet").write.parquet(f"{folder}/stops.parquet")
    return rows_of_spark(status_board(spark, folder).select(*SHARED))


def test_versions_equal_boards_of_earlier_input(spark, scratch_dir):
    source = scale_dir("sf0.001")
    versions = status_board_history(spark, source).cache()
    times = sorted(r.as_of for r in versions.select("as_of").distinct().collect())
    hours = {r.h for name in BOARD_LOGS for r in spark.read.parquet(f"{source}/{name}.parquet").select(F.expr(f"key_ms div {HOUR_MS}").alias("h")).distinct().collect()}
    assert len(times) == len(hours)
    for i, at in enumerate([times[0], times[len(times) // 2], times[-1]]):
        end = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert rows_of_spark(versions.filter(F.unix_millis("as_of") == end).select(*SHARED)) == board_before(spark, source, f"{scratch_dir}/{i}", end)


def test_late_messages_revise_later_versions_only(spark, scratch_dir):
    source, base, out = scale_dir("sf0.001"), f"{scratch_dir}/tables", f"{scratch_dir}/out"
    spark.read.parquet(f"{source}/stops.parquet").write.parquet(f"{base}/stops.parquet")
    low, high = spark.read.parquet(f"{source}/turnstile_entries.parquet").agg(F.min("key_ms"), F.max("key_ms")).first()
    late = f"key_ms between {(low + high) // 2} and {(low + high) // 2 + 3 * HOUR_MS}"
    copy_tables(spark, source, base, f"not ({late})")
    handled = []
    note = lambda rows, number: handled.append((number, rows.agg(F.min(F.unix_millis("as_of"))).first()[0]))
    catch_up_history(spark, base, out, note)
    catch_up_history(spark, base, out, note)
    copy_tables(spark, source, base, late, "append")
    catch_up_history(spark, base, out, note)
    assert [number for number, _ in handled] == [0, 1]
    assert handled[0][1] < (low + high) // 2 < handled[1][1]
    assert rows_of_spark(read_versions(spark, out)) == rows_of_spark(status_board_history(spark, source))


def test_versions_are_added_while_the_job_runs(spark, scratch_dir):
    source, base, out = scale_dir("sf0.001"), f"{scratch_dir}/tables", f"{scratch_dir}/out"
    spark.read.parquet(f"{source}/stops.parquet").write.parquet(f"{base}/stops.parquet")
    high = spark.read.parquet(f"{source}/turnstile_entries.parquet").agg(F.max("key_ms")).first()[0]
    copy_tables(spark, source, base, f"key_ms < {high - 5 * HOUR_MS}")
    latest = []

    def note(rows, number):
        latest.append(rows.agg(F.max(F.unix_millis("as_of"))).first()[0] or 0)
        if len(latest) == 1:
            copy_tables(spark, source, base, f"key_ms >= {high - 5 * HOUR_MS}", "append")

    limit = time.monotonic() + 150
    run_history(spark, base, out, note, 0.5, {"processingTime": "1 second"}, lambda: time.monotonic() > limit or max(latest, default=0) > high)
    assert max(latest) > high >= latest[0]
