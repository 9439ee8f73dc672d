"""Dwell alerts against SQL over the whole log, in any order of arrival, and with timers on a running stream."""

import time

import pytest
from pyspark.sql import functions as F

from ledgerline.schemas import ARRIVALS_SCHEMA
from ledgerline.streaming.dwell import DWELL_ALERTS_SQL, ONE_BATCH, dwell_alerts, platform_dwell_alerts, start_dwell
from tests.conftest import assert_same_rows, duckdb_rows, rows_of_spark, scale_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alerts_match_sql(spark, name):
    assert assert_same_rows(platform_dwell_alerts(spark, scale_dir(name)), scale_dir(name), DWELL_ALERTS_SQL) > 0


def test_order_of_arrival_and_restarts_change_nothing(spark, scratch_dir):
    base = scale_dir("sf0.001")
    moves = spark.read.parquet(f"{base}/arrivals.parquet").dropDuplicates(["topic", "kafka_partition", "log_offset"]).cache()
    for part in range(3):
        moves.filter(F.pmod(F.xxhash64("log_offset", "topic"), F.lit(3)) == part).coalesce(1).write.parquet(f"{scratch_dir}/log/part={part}")
        stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(f"{scratch_dir}/log/*")
        start_dwell(stream, f"{scratch_dir}/gaps", f"{scratch_dir}/ckpt", trigger=ONE_BATCH).awaitTermination()
    got = dwell_alerts(spark, f"{scratch_dir}/gaps", moves.agg(F.max("key_ms")).first()[0])
    assert rows_of_spark(got) == duckdb_rows(base, DWELL_ALERTS_SQL)


def test_an_alert_comes_while_the_train_stands_and_a_late_message_withdraws_it(spark, scratch_dir):
    limit = 4000
    start = int(time.time() * 1000)

    def send(number, key_ms, train):
        # A made-up arrival at one platform.
        row = (key_ms, "metro.station.arrivals.x", 0, number, 1, train, "a", "red", "in_service", None, None)
        spark.createDataFrame([row], ARRIVALS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/log/part={number}")

    def alerts():
        return [r.train_id for r in dwell_alerts(spark, f"{scratch_dir}/gaps", int(time.time() * 1000), limit).collect()]

    def wait(wanted):
        end = time.monotonic() + 60
        while alerts() != wanted and time.monotonic() < end:
            time.sleep(0.3)
        return alerts()

    send(0, start + 3000, "T1")
    stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(f"{scratch_dir}/log/*")
    query = start_dwell(stream, f"{scratch_dir}/gaps", f"{scratch_dir}/ckpt", limit, {"processingTime": "500 milliseconds"})
    try:
        assert wait(["T1"]) == ["T1"] and time.time() * 1000 > start + 3000 + limit
        # Another train took the platform soon after, but its message comes late; later trains follow closely.
        send(1, start + 4000, "T2")
        assert wait(["T2"]) == ["T2"]
    finally:
        query.stop()
