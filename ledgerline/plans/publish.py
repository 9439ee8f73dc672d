"""Publishing the transit logs as registry-framed Avro messages, each keyed by a record
holding the epoch-millisecond timestamp, as the station producers send them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.arrivals import arrival_messages
from ledgerline.plans.entries import entry_messages
from ledgerline.plans.weather import weather_messages
from ledgerline.session import run_folder
from ledgerline.sinks.tables import read_table_version, write_table
from ledgerline.sources.avro import avro_messages


def _record(name: str, fields: list[tuple[str, object]]) -> str:
    return json.dumps({"type": "record", "name": name, "namespace": "metro",
                       "fields": [{"name": n, "type": t} for n, t in fields]})


# Record schemas of the published messages: the key, and the value of each log.
KEY_SCHEMA = _record("message_key", [("timestamp", "long")])
ARRIVAL_SCHEMA = _record("arrival", [
    ("station_id", "long"), ("train_id", "string"), ("direction", "string"), ("line", ["null", "string"]),
    ("train_status", ["null", "string"]), ("prev_station_id", ["null", "long"]),
    ("prev_direction", ["null", "string"])])
ENTRY_SCHEMA = _record("turnstile_entry", [
    ("station_id", "long"), ("station_name", "string"), ("line", ["null", "string"])])
WEATHER_VALUE_SCHEMA = _record("weather_reading", [
    ("temperature", ["null", "float"]), ("status", ["null", "string"])])

# Registry ids of the schemas, and the topics entries and readings are published to.
SCHEMA_IDS = {"key": 1, "arrival": 2, "entry": 3, "weather": 4}
ENTRY_TOPIC = "metro.turnstile.entries"
WEATHER_TOPIC = "metro.weather.readings"

POSITION = ["topic", "kafka_partition", "log_offset"]


def avro_log(spark: SparkSession, base: str) -> DataFrame:
    """Framed Avro messages of every distinct arrival, entry and weather message."""
    arrivals = arrival_messages(spark, base).withColumnRenamed("key_ms", "timestamp")
    entries = (entry_messages(spark, base).withColumnRenamed("key_ms", "timestamp")
               .withColumn("topic", F.lit(ENTRY_TOPIC)))
    readings = (weather_messages(spark, base).withColumnRenamed("key_ms", "timestamp")
                .withColumn("topic", F.lit(WEATHER_TOPIC)))
    parts = [
        avro_messages(arrivals, KEY_SCHEMA, ARRIVAL_SCHEMA, {"key": SCHEMA_IDS["key"], "value": SCHEMA_IDS["arrival"]},
                      POSITION),
        avro_messages(entries, KEY_SCHEMA, ENTRY_SCHEMA, {"key": SCHEMA_IDS["key"], "value": SCHEMA_IDS["entry"]},
                      POSITION),
        avro_messages(readings, KEY_SCHEMA, WEATHER_VALUE_SCHEMA,
                      {"key": SCHEMA_IDS["key"], "value": SCHEMA_IDS["weather"]}, POSITION),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def arrivals_publish_avro(spark: SparkSession, base: str) -> DataFrame:
    """Publish arrivals, entries and weather readings as framed Avro messages to a folder of
    message files (one folder per topic), and return what was written."""
    out = run_folder(spark, "avro_publish")
    write_table(avro_log(spark, base), out, partition_by=["topic"])
    return read_table_version(spark, out).select(*POSITION, "key", "value")
