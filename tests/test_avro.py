"""Decoding registry-framed Avro with Spark's Avro functions; skipped without the package."""

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.avro import avro_available, avro_messages, read_avro_log

KEY_SCHEMA = '{"type": "record", "name": "arrival_key", "fields": [{"name": "timestamp", "type": "long"}]}'
VALUE_SCHEMA = ('{"type": "record", "name": "arrival", "fields": ['
                '{"name": "station_id", "type": "long"}, {"name": "train_id", "type": "string"},'
                '{"name": "prev_station_id", "type": ["null", "long"]}]}')


def test_framed_avro_round_trip(spark):
    if not avro_available(spark):
        pytest.skip("the Spark Avro package is not on the classpath")
    rows = spark.createDataFrame([(1772417332081, 40010, "BL004", None), (1772417332082, 40020, "RL012", 40010)],
                                 "timestamp long, station_id long, train_id string, prev_station_id long")
    msgs = avro_messages(rows, KEY_SCHEMA, VALUE_SCHEMA, {"key": 1, "value": 2})
    assert msgs.select(F.substring("value", 1, 1)).first()[0] == bytearray(b"\x00")
    decoded = read_avro_log(msgs, {2: VALUE_SCHEMA}).select("schema_id", "record_2.*")
    got = sorted((r.schema_id, r.station_id, r.train_id, r.prev_station_id) for r in decoded.collect())
    assert got == [(2, 40010, "BL004", None), (2, 40020, "RL012", 40010)]
