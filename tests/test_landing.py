import pytest
from pyspark.sql import functions as F

from ledgerline.plans import incidents as inc
from ledgerline.plans import landing as ld
from ledgerline.plans import stations as st
from ledgerline.plans import weather as we
from ledgerline.schemas import CALL_FIELDS, CALL_SCHEMA, TABLE_SCHEMAS

CALL_SCHEMA_TEXT = CALL_SCHEMA
from ledgerline.sources.files import read_csv, read_json_array
from tests.conftest import assert_same_rows, rows_of_spark, scale_dir

CASES = [
    (ld.call_feed_parse, inc.PARSED_CALL_FEED_SQL),
    (ld.call_feed_quarantine, inc.QUARANTINED_CALL_FEED_SQL),
    (ld.stops_load_validated, st.STOPS_VALIDATED_SQL),
    (ld.ridership_load_validated, ld.RIDERSHIP_VALIDATED_SQL),
    (ld.arrivals_ingest, ld.ARRIVALS_INGEST_SQL),
    (ld.weather_ingest, we.VALID_WEATHER_SQL),
    (ld.stops_incremental_capture, ld.STOPS_INCREMENTAL_CAPTURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    base = scale_dir(scale)
    assert_same_rows(query(spark, base), base, sql) > 0


def test_parse_and_quarantine_partition_the_feed(spark):
    base = scale_dir("odd")
    parsed = ld.call_feed_parse(spark, base).select("msg_id")
    rejected = ld.call_feed_quarantine(spark, base).select("msg_id")
    feed = spark.read.parquet(f"{base}/call_feed.parquet").select("msg_id")
    assert parsed.join(rejected, "msg_id").count() == 0
    assert rows_of_spark(parsed.unionByName(rejected)) == rows_of_spark(feed)


def test_rerun_replaces_landed_tables_without_deleting(spark, scratch_dir):
    from ledgerline.sinks.tables import read_table_version
    base = scale_dir("sf0.001")
    ld.ingest_weather(spark, base, scratch_dir)
    first = rows_of_spark(read_table_version(spark, f"{scratch_dir}/weather"))
    ld.ingest_weather(spark, base, scratch_dir)
    assert rows_of_spark(read_table_version(spark, f"{scratch_dir}/weather")) == first
    import os
    assert sorted(os.listdir(f"{scratch_dir}/weather")) == ["version=0", "version=1"]


def test_republished_json_parses_back_to_the_same_rows(spark):
    base = scale_dir("odd")
    msgs = ld.calls_republish_json(spark, base)
    assert msgs.filter(F.col("key").isNotNull()).count() == 0
    back = msgs.select("msg_id", F.from_json("value", CALL_SCHEMA_TEXT).alias("r")).select(
        "msg_id", *[F.col(f"r.{f}").alias(f) for f in CALL_FIELDS])
    original = inc.parsed_call_feed(spark, base).select("msg_id", *CALL_FIELDS)
    assert rows_of_spark(back) == rows_of_spark(original)


def test_incremental_capture_advances_the_mark(spark):
    base = scale_dir("sf0.01")
    first = ld.stops_incremental_capture(spark, base)
    mark = first.select("next_mark").first()[0]
    middle = sorted(r[0] for r in first.select("stop_id").collect())[len(first.collect()) // 2]
    later = ld.stops_incremental_capture(spark, base, after=middle)
    assert later.select(F.min("stop_id")).first()[0] > middle
    assert later.select("next_mark").distinct().collect()[0][0] == mark
    nothing = ld.stops_incremental_capture(spark, base, after=mark)
    assert nothing.count() == 0


def test_json_array_lookup_round_trip(spark, scratch_dir):
    # A lookup written as one JSON array over many lines; codes such as '08' must stay text.
    path = f"{scratch_dir}/codes.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[\n  {"disposition_code": "08", "description": "Unable To Locate"},\n'
                 '  {"disposition_code": "CNL", "description": "Cancelled"},\n'
                 '  {"disposition_code": "X22", "description": "Cancelled"}\n]\n')
    got = read_json_array(spark, path, TABLE_SCHEMAS["disposition_codes"])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("08", "Unable To Locate"), ("CNL", "Cancelled"), ("X22", "Cancelled")]
    inferred = read_json_array(spark, path)
    assert "08" in {r["disposition_code"] for r in inferred.collect()}


def test_csv_round_trip_keeps_repeats_nulls_and_doubles(spark, scratch_dir):
    schema = TABLE_SCHEMAS["ridership_monthly"]
    rows = [(1, "Oak, West", "03/01/2026", 602.5, 0.1 + 0.2, None, 10),
            (1, "Oak, West", "03/01/2026", 602.5, 0.1 + 0.2, None, 10),
            (2, 'Say "hi"', "04/01/2026", 1e-7, 123456.789, 5.0, None)]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/ridership_csv"
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    assert rows_of_spark(read_csv(spark, path, schema)) == rows_of_spark(df)


def test_capture_commits_rows_before_the_mark_and_repeats_nothing(spark, scratch_dir):
    from ledgerline.plans.landing import capture_stop_increment, read_mark, write_mark
    from ledgerline.plans.stations import accepted_stops
    accepted = accepted_stops(spark, scale_dir("sf0.01"))
    ids = sorted(r.stop_id for r in accepted.select("stop_id").collect())
    middle = ids[len(ids) // 2]
    out = f"{scratch_dir}/capture"
    # A crash after landing the first poll and before storing its mark: the next run repeats
    # the same poll folder (overwritten), so nothing is duplicated.
    write_mark(spark, f"{out}/stop_mark", middle)
    first = capture_stop_increment(spark, accepted, out)
    write_mark(spark, f"{out}/stop_mark", middle)
    again = capture_stop_increment(spark, accepted, out)
    assert first == again == ids[-1] == read_mark(spark, f"{out}/stop_mark")
    landed = spark.read.parquet(f"{out}/polls").select("stop_id")
    assert sorted(r.stop_id for r in landed.collect()) == [i for i in ids if i > middle]
    assert capture_stop_increment(spark, accepted, out) == ids[-1]
    assert spark.read.parquet(f"{out}/polls").count() == len([i for i in ids if i > middle])


def test_arrivals_land_once_as_valid_or_rejected(spark, scratch_dir):
    columns = ["key_ms", "topic", "kafka_partition", "log_offset", "station_id", "train_id", "direction", "line",
               "train_status", "prev_station_id", "prev_direction"]
    # Messages made up for the test; the second repeats the first.
    lines = [(0, "a", "red", None), (0, "a", "red", None), (1, "b", "blue", "in_service"), (2, "a", "RED", None),
             (3, "a", "", None), (4, "a", None, None), (5, "x", "green", None), (6, "a", "green", "lost")]
    rows = [(1, "t", 0, at, 7, "RL1", direction, line, status, None, None) for at, direction, line, status in lines]
    spark.createDataFrame(rows, TABLE_SCHEMAS["arrivals"]).write.parquet(f"{scratch_dir}/in/arrivals.parquet")
    ld.ingest_arrivals(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    valid = ld.landed_arrivals(spark, f"{scratch_dir}/out")
    assert sorted(valid.columns) == sorted(columns)
    assert sorted((r.log_offset, r.line) for r in valid.collect()) == [(0, "red"), (1, "blue")]
    rejects = ld.landed_arrival_rejects(spark, f"{scratch_dir}/out").collect()
    assert sorted((r.log_offset, r.line, r.failed_rule) for r in rejects) == [
        (2, "RED", "line"), (3, "", "line"), (4, None, "line"), (5, "green", "direction"), (6, "green", "train_status")]


def test_capture_goes_on_after_a_crash_while_writing(spark, scratch_dir):
    import os
    from ledgerline.plans.stations import accepted_stops
    accepted = accepted_stops(spark, scale_dir("sf0.01"))
    polls = f"{scratch_dir}/polls"
    # What a crashed write leaves: some rows and no success marker.
    accepted.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{polls}/after=start")
    assert not os.path.exists(f"{polls}/after=start/_SUCCESS")
    mark = ld.capture_stops(spark, accepted, polls, None)
    assert ld.capture_stops(spark, accepted, polls, None) == mark
    assert rows_of_spark(ld.landed_polls(spark, polls)) == rows_of_spark(accepted)


def test_copies_are_looked_for_after_the_shuffle(spark):
    from ledgerline.streaming.ingest import once_each
    log = spark.range(20).selectExpr("id % 10 as log_offset", "string(id % 10) as line")
    once = once_each(log, ["log_offset"])
    assert once.count() == 10
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange", 1)[1]
