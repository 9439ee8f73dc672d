"""The live station board.

One row per line and station: the train at each platform and its status, the
station's entry total and the current weather, in display order. The board is a
join of four current-state tables, each an order-insensitive aggregate over its own
input, so the result does not depend on how the input topics interleave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import status_label
from ledgerline.operators.counts import tasks_for
from ledgerline.operators.joins import attach_metric
from ledgerline.operators.records import merge_streams
from ledgerline.operators.sequences import order_within
from ledgerline.plans.arrivals import OCCUPANCY_SQL, arrival_messages, occupancy_on_board
from ledgerline.plans.entries import ENTRIES_SQL, entry_messages, station_totals
from ledgerline.plans.stations import accepted_stops, board_stations
from ledgerline.plans.weather import WEATHER_SQL, header_of, weather_messages
from ledgerline.schemas import BOARD_LINE_ORDER
from ledgerline.tables import read_table

BOARD_COLUMNS = ["line", "station_id", "station_name", "order", "train_a", "status_a", "train_b", "status_b",
                 "entries", "temperature", "weather", "board_position"]


def platforms_side_by_side(held: DataFrame) -> DataFrame:
    """One row per station with the a and b platforms as columns (status shown with spaces)."""
    def pick(direction: str, col: str):
        return F.max(F.when(F.col("direction") == direction, F.col(col)))
    return held.groupBy("line", "station_id").agg(
        pick("a", "train_id").alias("train_a"), status_label(pick("a", "train_status")).alias("status_a"),
        pick("b", "train_id").alias("train_b"), status_label(pick("b", "train_status")).alias("status_b"))


def assemble_board(stations: DataFrame, held: DataFrame, totals: DataFrame, header: DataFrame) -> DataFrame:
    """Join the board's current-state tables into display rows.

    ``stations`` has (line, station_id, station_name, order); ``held`` one row per board platform;
    ``totals`` (station_id, entries); ``header`` a single row with temperature_shown and status_shown.
    """
    head = header.select("temperature_shown", "status_shown").first()
    rows = (stations.join(platforms_side_by_side(held), ["line", "station_id"], "left"))
    rows = attach_metric(rows, totals, ["station_id"], "entries", 0)
    rows = (rows.withColumn("temperature", F.lit(head["temperature_shown"]).cast("int"))
                .withColumn("weather", F.lit(head["status_shown"]).cast("string")))
    ordered = order_within(rows, "line", BOARD_LINE_ORDER, [F.col("order").asc_nulls_last(), F.col("station_id")])
    return ordered.select(*BOARD_COLUMNS)


def status_board(spark: SparkSession, base: str) -> DataFrame:
    """The station board after all arrivals, entries and weather readings."""
    stations = board_stations(accepted_stops(spark, base))
    held = occupancy_on_board(arrival_messages(spark, base), stations.select("line", "station_id"))
    totals = station_totals(entry_messages(spark, base))
    header = header_of(weather_messages(spark, base))
    return assemble_board(stations, held, totals, header)


# Expected rows of the board, stated in DuckDB SQL for the tests.
STATUS_BOARD_SQL = "WITH " + OCCUPANCY_SQL + "," + ENTRIES_SQL + "," + WEATHER_SQL + """,
head AS (
  SELECT trunc(coalesce((SELECT temperature FROM w WHERE temperature IS NOT NULL
                         ORDER BY key_ms DESC, kafka_partition DESC, log_offset DESC LIMIT 1), 70.0))::INT AS t,
         coalesce((SELECT status FROM w WHERE status IS NOT NULL
                   ORDER BY key_ms DESC, kafka_partition DESC, log_offset DESC LIMIT 1), 'sunny') AS s
),
totals AS (SELECT station_id, count(*) AS n FROM ent GROUP BY station_id)
SELECT b.line, b.station_id, b.station_name, b."order",
       oa.train_id AS train_a, replace(oa.train_status, '_', ' ') AS status_a,
       ob.train_id AS train_b, replace(ob.train_status, '_', ' ') AS status_b,
       coalesce(tt.n, 0)::BIGINT AS entries, head.t AS temperature,
       array_to_string(list_transform(string_split(replace(head.s, '_', ' '), ' '),
                       lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ') AS weather,
       row_number() OVER (ORDER BY CASE b.line WHEN 'blue' THEN 1 WHEN 'green' THEN 2 ELSE 3 END,
                          b."order" ASC NULLS LAST, b.station_id)::INT AS board_position
FROM board b
JOIN occupancy oa ON oa.line = b.line AND oa.station_id = b.station_id AND oa.direction = 'a'
JOIN occupancy ob ON ob.line = b.line AND ob.station_id = b.station_id AND ob.direction = 'b'
LEFT JOIN totals tt ON tt.station_id = b.station_id
CROSS JOIN head
"""


FEED_COLUMNS = ["kind", "topic", "kafka_partition", "log_offset", "key_ms", "station_id", "station_name", "line",
                "train_id", "direction", "train_status", "prev_station_id", "prev_direction", "temperature", "status"]


def board_feed_union(spark: SparkSession, base: str) -> DataFrame:
    """Arrival, entry and weather messages merged into one feed ordered by message time.

    Each message keeps its own columns; columns its kind lacks are null. The three logs are
    merged first and range-partitioned once on the feed order. Copies of a message are
    equal in every column, so they share a range partition and are removed there, and the
    order then needs only a sort within each partition: one shuffle in all, into more
    partitions the longer the logs are.
    """
    logs = {"arrival": read_table(spark, base, "arrivals"),
            "entry": read_table(spark, base, "turnstile_entries"),
            "weather": read_table(spark, base, "weather_readings")}
    merged = merge_streams(logs).select(*FEED_COLUMNS)
    order = ["key_ms", "kind", "kafka_partition", "log_offset", "topic"]
    tasks = tasks_for(merged)
    return merged.repartitionByRange(*([tasks] if tasks else []), *order).distinct().sortWithinPartitions(*order)


BOARD_FEED_UNION_SQL = """
SELECT 'arrival' AS kind, topic, kafka_partition, log_offset, key_ms, station_id, NULL::VARCHAR AS station_name, line,
       train_id, direction, train_status, prev_station_id, prev_direction, NULL::FLOAT AS temperature,
       NULL::VARCHAR AS status
FROM (SELECT DISTINCT ON (topic, kafka_partition, log_offset) * FROM arrivals)
UNION ALL
SELECT 'entry', NULL, kafka_partition, log_offset, key_ms, station_id, station_name, line, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL
FROM (SELECT DISTINCT ON (kafka_partition, log_offset) * FROM turnstile_entries)
UNION ALL
SELECT 'weather', NULL, kafka_partition, log_offset, key_ms, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       temperature, status
FROM (SELECT DISTINCT ON (kafka_partition, log_offset) * FROM weather_readings)
"""
