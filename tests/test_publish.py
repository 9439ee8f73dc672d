"""Published Avro messages decode back to the rows they came from."""

import io
import json
import struct

import pytest

from ledgerline.plans import publish
from ledgerline.sources.avro import avro_available
from tests.conftest import scale_dir


def _long(buf):
    shift, acc = 0, 0
    while True:
        b = buf.read(1)[0]
        acc |= (b & 127) << shift
        shift += 7
        if not b & 128:
            return (acc >> 1) ^ -(acc & 1)


def _value(buf, avro_type):
    if isinstance(avro_type, list):
        return _value(buf, avro_type[_long(buf)])
    if avro_type == "null":
        return None
    if avro_type == "long":
        return _long(buf)
    if avro_type == "string":
        return buf.read(_long(buf)).decode("utf-8")
    if avro_type == "float":
        return struct.unpack("<f", buf.read(4))[0]
    raise AssertionError(avro_type)


def _decode(message, schema):
    assert message[0] == 0
    schema_id = int.from_bytes(message[1:5], "big")
    buf = io.BytesIO(bytes(message[5:]))
    record = {f["name"]: _value(buf, f["type"]) for f in json.loads(schema)["fields"]}
    assert buf.read() == b""
    return schema_id, record


def test_publishing_without_the_avro_package_says_so(spark):
    if avro_available(spark):
        pytest.skip("the Avro package is installed")
    with pytest.raises(RuntimeError, match="spark-avro"):
        publish.avro_log(spark, scale_dir("odd"))


def test_messages_decode_to_their_source_rows(spark):
    if not avro_available(spark):
        pytest.skip("needs the Spark Avro package")
    base = scale_dir("odd")
    published = publish.arrivals_publish_avro(spark, base).collect()
    schemas = {2: publish.ARRIVAL_SCHEMA, 3: publish.ENTRY_SCHEMA, 4: publish.WEATHER_VALUE_SCHEMA}
    decoded = {}
    for row in published:
        key_id, key = _decode(row.key, publish.KEY_SCHEMA)
        assert key_id == 1
        value_id = int.from_bytes(row.value[1:5], "big")
        _, value = _decode(row.value, schemas[value_id])
        decoded[(value_id, row.topic, row.kafka_partition, row.log_offset)] = (key["timestamp"], value)

    arrivals = spark.read.parquet(f"{base}/arrivals.parquet").dropDuplicates(["topic", "kafka_partition", "log_offset"])
    for r in arrivals.collect():
        ts, value = decoded.pop((2, r.topic, r.kafka_partition, r.log_offset))
        assert ts == r.key_ms
        assert value == {k: r[k] for k in value}
    entries = spark.read.parquet(f"{base}/turnstile_entries.parquet").dropDuplicates(["kafka_partition", "log_offset"])
    for r in entries.collect():
        ts, value = decoded.pop((3, publish.ENTRY_TOPIC, r.kafka_partition, r.log_offset))
        assert ts == r.key_ms and value == {k: r[k] for k in value}
    weather = spark.read.parquet(f"{base}/weather_readings.parquet").dropDuplicates(["kafka_partition", "log_offset"])
    for r in weather.collect():
        ts, value = decoded.pop((4, publish.WEATHER_TOPIC, r.kafka_partition, r.log_offset))
        assert ts == r.key_ms and value["status"] == r.status
        assert value["temperature"] == (None if r.temperature is None else struct.unpack("<f", struct.pack("<f", r.temperature))[0])
    assert not decoded
