"""The stop table and everything derived from it: the validated load, line labels,
board stations, routes and their neighbours, machine names and the network graph.

The stop export is reference data of fixed size, but every step is still a
DataFrame job so that nothing depends on it fitting one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import slug
from ledgerline.operators.counts import first_by_key, latest_by_key
from ledgerline.operators.graph import hops_on_routes
from ledgerline.operators.records import label_by_flags, members_by_flags
from ledgerline.operators.sequences import order_within, route_neighbours as link_neighbours
from ledgerline.operators.validation import load_table
from ledgerline.schemas import (
    BOARD_LINE_ORDER, FLAG_ORDER, STOP_COLUMNS, STOP_MAX_LENGTHS, STOP_NULLABLE,
)
from ledgerline.tables import read_table
from pyspark.sql import Window

HUB_STATION = 41180


def validate_stops(stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted stops and rejected stop rows, enforcing the stop table's constraints."""
    required = [c for c in STOP_COLUMNS if c not in STOP_NULLABLE]
    return load_table(stops.select(*STOP_COLUMNS), ["stop_id"], required, STOP_MAX_LENGTHS)


def accepted_stops(spark: SparkSession, base: str) -> DataFrame:
    return validate_stops(read_table(spark, base, "stops"))[0]


def labelled_stops(stops: DataFrame) -> DataFrame:
    """Stops labelled by their first true flag (red, blue, green); unflagged stops dropped."""
    return label_by_flags(stops, FLAG_ORDER, "line")


def board_stations(accepted: DataFrame) -> DataFrame:
    """One row per (line, station_id) of labelled stops, with station_name and order taken
    from the pair's stop with the greatest stop_id."""
    labelled = labelled_stops(accepted)
    return latest_by_key(labelled, ["line", "station_id"], ["stop_id"], ["station_name", "order"])


def stops_load_validated(spark: SparkSession, base: str) -> DataFrame:
    """Stops that satisfy the key, not-null and length constraints (no write)."""
    return accepted_stops(spark, base)


def stops_load_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stop rows the validated load refuses, with the first broken constraint."""
    return validate_stops(read_table(spark, base, "stops"))[1]


def line_stations(spark: SparkSession, base: str) -> DataFrame:
    """Station table keyed by station_id alone: the labelled stop with the greatest stop_id wins."""
    labelled = labelled_stops(accepted_stops(spark, base))
    return latest_by_key(labelled, ["station_id"], ["stop_id"], ["station_name", "order", "line"])


def line_memberships(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted stop on every line whose flag is set."""
    members = members_by_flags(accepted_stops(spark, base), FLAG_ORDER, "line")
    return members.select("line", "stop_id", "station_id", "station_name", "direction_id", "order")


def route_stations_of(memberships: DataFrame) -> DataFrame:
    """Ordered station list per line, grouping stops by station id (smallest stop_id names it)."""
    stations = first_by_key(memberships, ["line", "station_id"], ["stop_id"], ["station_name", "order"])
    w = Window.partitionBy("line").orderBy(F.col("order").asc_nulls_last(), F.col("station_id"))
    return stations.withColumn("position", F.row_number().over(w).cast("int"))


def route_stations(spark: SparkSession, base: str) -> DataFrame:
    return route_stations_of(line_memberships(spark, base))


def route_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Each station with the one before (direction a) and after (direction b) on its line."""
    stations = route_stations(spark, base)
    linked = link_neighbours(stations, "line", "position", "station_id")
    return linked.select("line", "station_id", "position", "prev_station_id", "next_station_id")


def station_slugs(spark: SparkSession, base: str) -> DataFrame:
    """Machine name of every station name in the raw export."""
    names = (read_table(spark, base, "stops").select("station_name")
             .filter(F.col("station_name").isNotNull()).dropDuplicates())
    return names.withColumn("slug", slug("station_name"))


def board_ordering(spark: SparkSession, base: str) -> DataFrame:
    """Board stations in display order: lines blue, green, red; then order, nulls last; then id."""
    board = board_stations(accepted_stops(spark, base))
    ordered = order_within(board, "line", BOARD_LINE_ORDER,
                           [F.col("order").asc_nulls_last(), F.col("station_id")])
    return ordered.select("line", "station_id", "order", "board_position", "line_position")


def network_edges(spark: SparkSession, base: str) -> DataFrame:
    """Undirected station-to-station links of neighbours on any line, as (src, dst) both ways."""
    linked = route_neighbours(spark, base).filter(F.col("next_station_id").isNotNull())
    forward = linked.select(F.col("station_id").alias("src"), F.col("next_station_id").alias("dst"))
    backward = linked.select(F.col("next_station_id").alias("src"), F.col("station_id").alias("dst"))
    return forward.unionByName(backward).dropDuplicates()


def hops_from_hub(spark: SparkSession, base: str, source: int = HUB_STATION) -> DataFrame:
    """Fewest hops from the hub to every reachable station; line changes at shared stations are free."""
    return hops_on_routes(spark, route_stations(spark, base), source)


# Expected rows of the stop-derived tables, stated in DuckDB SQL for the tests.
STOP_CHECKS_SQL = """
d AS (SELECT DISTINCT * FROM stops),
v AS (SELECT stop_id, count(*) AS n FROM d GROUP BY stop_id),
checked AS (
  SELECT d.*, CASE
      WHEN v.n > 1 THEN 'duplicate_key'
      WHEN d.stop_id IS NULL OR d.direction_id IS NULL OR d.stop_name IS NULL OR d.station_name IS NULL
        OR d.station_descriptive_name IS NULL OR d.station_id IS NULL OR d.red IS NULL OR d.blue IS NULL
        OR d.green IS NULL THEN 'not_null'
      WHEN length(d.direction_id) > 1 OR length(d.stop_name) > 70 OR length(d.station_name) > 70
        OR length(d.station_descriptive_name) > 200 THEN 'too_long'
    END AS reason
  FROM d LEFT JOIN v ON d.stop_id IS NOT DISTINCT FROM v.stop_id
),
accepted AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL),
labelled AS (
  SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line
  FROM accepted WHERE red OR blue OR green
),
board AS (
  SELECT line, station_id, w.station_name, w."order"
  FROM (SELECT line, station_id, arg_max({'station_name': station_name, 'order': "order"}, stop_id) AS w
        FROM labelled GROUP BY line, station_id)
),
members AS (
  SELECT 'red' AS line, * FROM accepted WHERE red
  UNION ALL SELECT 'blue', * FROM accepted WHERE blue
  UNION ALL SELECT 'green', * FROM accepted WHERE green
),
route AS (
  SELECT line, station_id, w.station_name, w."order"
  FROM (SELECT line, station_id, arg_min({'station_name': station_name, 'order': "order"}, stop_id) AS w
        FROM members GROUP BY line, station_id)
),
route_pos AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY "order" ASC NULLS LAST, station_id)::INT AS position
  FROM route
)
"""

STOPS_VALIDATED_SQL = "WITH " + STOP_CHECKS_SQL + "SELECT * FROM accepted"

STOPS_REJECTS_SQL = "WITH " + STOP_CHECKS_SQL + "SELECT * FROM checked WHERE reason IS NOT NULL"

LINE_STATIONS_SQL = "WITH " + STOP_CHECKS_SQL + """
SELECT station_id, w.station_name, w."order", w.line
FROM (SELECT station_id, arg_max({'station_name': station_name, 'order': "order", 'line': line}, stop_id) AS w
      FROM labelled GROUP BY station_id)
"""

LINE_MEMBERSHIPS_SQL = "WITH " + STOP_CHECKS_SQL + """
SELECT line, stop_id, station_id, station_name, direction_id, "order" FROM members
"""

ROUTE_STATIONS_SQL = "WITH " + STOP_CHECKS_SQL + "SELECT * FROM route_pos"

ROUTE_NEIGHBOURS_SQL = "WITH " + STOP_CHECKS_SQL + """
SELECT line, station_id, position,
       lag(station_id) OVER (PARTITION BY line ORDER BY position) AS prev_station_id,
       lead(station_id) OVER (PARTITION BY line ORDER BY position) AS next_station_id
FROM route_pos
"""

STATION_SLUGS_SQL = """
SELECT station_name,
       replace(replace(replace(replace(lower(station_name), '/', '_and_'), ' ', '_'), '-', '_'), '''', '') AS slug
FROM (SELECT DISTINCT station_name FROM stops WHERE station_name IS NOT NULL)
"""

BOARD_ORDERING_SQL = "WITH " + STOP_CHECKS_SQL + """
SELECT line, station_id, "order",
       row_number() OVER (ORDER BY CASE line WHEN 'blue' THEN 1 WHEN 'green' THEN 2 ELSE 3 END,
                          "order" ASC NULLS LAST, station_id)::INT AS board_position,
       row_number() OVER (PARTITION BY line ORDER BY "order" ASC NULLS LAST, station_id)::INT AS line_position
FROM board
"""

HOPS_FROM_HUB_SQL = "WITH RECURSIVE " + STOP_CHECKS_SQL + """,
links AS (
  SELECT station_id AS src, lead(station_id) OVER (PARTITION BY line ORDER BY position) AS dst FROM route_pos
),
edges AS (
  SELECT src, dst FROM links WHERE dst IS NOT NULL
  UNION SELECT dst, src FROM links WHERE dst IS NOT NULL
),
walk(station_id, hops) AS (
  SELECT DISTINCT station_id, 0 FROM route_pos WHERE station_id = 41180
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON w.station_id = e.src
  WHERE w.hops < (SELECT count(DISTINCT station_id) FROM route_pos)
)
SELECT station_id, min(hops)::INT AS hops FROM walk GROUP BY station_id
"""
