"""Late messages, strict call parsing and time zones, on rows made up for the test."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import types as T

from ledgerline.operators.records import parse_json_column
from ledgerline.schemas import ENTRIES_SCHEMA, MESSAGE_KEYS
from ledgerline.streaming.runner import CATCH_UP, read_changelog
from ledgerline.streaming.transit import message_stream, start_entry_totals
from tests.conftest import scale_dir

DAY_MS = 86_400_000


def test_late_message_counts_once_after_a_restart(spark, scratch_dir):
    def land(*rows):
        spark.createDataFrame([(9 * DAY_MS + day * DAY_MS, 0, offset, 1, "a", None) for day, offset in rows],
                              "key_ms long, kafka_partition int, log_offset long, station_id long, station_name string, line string") \
             .write.mode("append").parquet(f"{scratch_dir}/log")
        entries = message_stream(spark, f"{scratch_dir}/log", ENTRIES_SCHEMA, MESSAGE_KEYS["turnstile_entries"])
        start_entry_totals(entries, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", CATCH_UP).awaitTermination()
        return read_changelog(spark, f"{scratch_dir}/out", ["station_id"]).first().entries

    assert land((5, 1), (5, 1)) == 1
    assert land((2, 2), (5, 1)) == 2
    assert land((2, 2), (5, 3)) == 3


def test_only_one_whole_object_parses(spark):
    good = ['{"a":"1"}', '\t\n {"a":"1"}\r\n', '{"a":null}', "{}", '{"b":[{"c":"}"}]}']
    bad = ['{"a":"1"} xx}', '{"a":"1"}{"a":"2"}', '{"a":"1"},{"a":"2"}', "{'a':'1'}", '{"a":"1"', '["a"]', "1", "", None, "null", '{"a":"1"}] x}',
           '{"a":"1"},{}]}', '{"a":"1"},{}] x }', '{"a":"1"},{"_end":"1"}]}']
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    parsed = parse_json_column(df, T.StructType([T.StructField("a", T.StringType())])).collect()
    assert {r.value for r in parsed if r._parsed_ok} == set(good)


def test_learned_reports_do_not_depend_on_the_local_time_zone(spark):
    code = ("from ledgerline.session import build_session\nfrom ledgerline.plans import classifier, forecast\n"
            f"s = build_session('local[4]', shuffle_partitions=4); b = {scale_dir('sf0.001')!r}\n"
            "print('rows', classifier.disposition_classifier(s, b).count(), forecast.entries_forecast(s, b).selectExpr('min(unix_seconds(hour_start))').first()[0])")
    said = {zone: [line for line in subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": zone, "PYTHONPATH": os.getcwd()},
                                                   capture_output=True, text=True, timeout=200).stdout.splitlines() if line.startswith("rows")]
            for zone in ("UTC", "Pacific/Auckland")}
    assert said["UTC"] == said["Pacific/Auckland"]
    assert said["UTC"][0].endswith(str(int(dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc).timestamp())))
