"""Every hourly version of the station board, revised by late messages.

Streams keep what each hour changed: the last write to each platform, entries per station and the
last weather values, with state per hour, not per message. A version shows the sum of all changes
up to its hour's end. When an hour changes, its version and all later ones are published again; a
new stop revises all versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import status_label, title_label, truncate_to_int
from ledgerline.operators.counts import count_by_key
from ledgerline.operators.state import platform_writes
from ledgerline.plans.landing import capture_stop_increment
from ledgerline.plans.stations import accepted_stops
from ledgerline.schemas import DEFAULT_TEMPERATURE, DEFAULT_WEATHER, MESSAGE_ORDER, TABLE_SCHEMAS
from ledgerline.session import run_folder
from ledgerline.sinks.tables import latest_version_folder, read_table_version, write_table
from ledgerline.streaming.ingest import landed_stream
from ledgerline.streaming.runner import (
    CATCH_UP, changes_after, keep_refreshed, last_batch, publish_changes, read_changelog, run_queries, write_changelog,
)
from ledgerline.streaming.transit import (
    BOARD_LOGS, PLATFORM, STATION_RECORD_SCHEMA, land_logs, landing_queries, poll_stream, prepare_board, start_station_records,
)

HOUR_MS = 3_600_000
VERSION_KEY = ["as_of", "line", "station_id"]
HOURLY = {"platforms": ["hour", *PLATFORM], "entries": ["hour", "station_id"], "weather": ["hour"]}


def _hour(key_ms: str = "key_ms") -> F.Column:
    return F.expr(f"{key_ms} div {HOUR_MS}").alias("hour")


def hourly_changes(arrivals: DataFrame, entries: DataFrame, readings: DataFrame) -> dict[str, DataFrame]:
    """What each hour changed on the board; aggregates that serve batches and streams."""
    writes = platform_writes(arrivals).withColumn("hour", _hour("_at._order.key_ms"))
    held = writes.groupBy(*HOURLY["platforms"]).agg(F.max_by(F.struct("train_id", "train_status"), "_at").alias("held"))
    order = F.struct(*MESSAGE_ORDER)
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("temperature", "status")]
    return {"platforms": held, "entries": count_by_key(entries.withColumn("hour", _hour()), HOURLY["entries"], "entries"),
            "weather": readings.groupBy(_hour()).agg(*last)}


def board_versions(stations: DataFrame, platforms: DataFrame, entries: DataFrame, weather: DataFrame) -> DataFrame:
    """The board at the end of every hour in which anything changed.

    ``stations`` has line, station_id and station_name; the others are :func:`hourly_changes`. Each
    station's versions form one window, whose size is the number of hours.
    """
    hours = platforms.select("hour").union(entries.select("hour")).union(weather.select("hour")).distinct()
    span = hours.agg(F.min("hour"), F.max("hour")).first()
    if span[0] is None:
        return stations.sparkSession.createDataFrame([], "as_of timestamp, line string, station_id long, station_name string, train_a string, "
                                                     "status_a string, train_b string, status_b string, entries long, temperature int, weather string")
    held = platforms.groupBy("hour", "line", "station_id").agg(
        *[F.max(F.when(F.col("direction") == d, F.col("held"))).alias(d) for d in ("a", "b")])
    rows = stations.select("line", "station_id", "station_name", F.explode(F.sequence(*[F.lit(hour).cast("long") for hour in span])).alias("hour"))
    rows = rows.join(hours, "hour").join(held, ["hour", "line", "station_id"], "left") \
               .join(entries, ["hour", "station_id"], "left").join(weather, "hour", "left")
    so_far = Window.partitionBy("line", "station_id").orderBy("hour")
    last = lambda c: F.last(c, ignorenulls=True).over(so_far)
    rows = rows.select(F.timestamp_millis((F.col("hour") + 1) * HOUR_MS).alias("as_of"), "line", "station_id", "station_name",
                       last("a").alias("a"), last("b").alias("b"), F.coalesce(F.sum("entries").over(so_far), F.lit(0)).alias("entries"),
                       F.coalesce(last("temperature"), F.lit(DEFAULT_TEMPERATURE).cast("float")).alias("temperature"),
                       F.coalesce(last("status"), F.lit(DEFAULT_WEATHER)).alias("status"))
    return rows.select(*VERSION_KEY, "station_name", F.col("a.train_id").alias("train_a"), status_label("a.train_status").alias("status_a"),
                       F.col("b.train_id").alias("train_b"), status_label("b.train_status").alias("status_b"), "entries",
                       truncate_to_int("temperature").alias("temperature"), title_label("status").alias("weather"))


def history_queries(spark: SparkSession, out: str, trigger: dict | None = None) -> list[Callable[[], StreamingQuery]]:
    """Starters of the queries that keep station records and hourly changes from landed messages."""
    changes = hourly_changes(*(landed_stream(spark, f"{out}/landed/{name}", TABLE_SCHEMAS[name]) for name in BOARD_LOGS))
    polls = poll_stream(spark, f"{out}/polls")
    starters = [lambda name=name: write_changelog(changes[name], f"{out}/hourly-{name}", f"{out}/checkpoints/hourly-{name}", HOURLY[name], trigger,
                                                  f"hourly-{name}") for name in HOURLY]
    return [*starters, lambda: start_station_records(polls, f"{out}/stations", f"{out}/checkpoints/stations", ["line", "station_id"], trigger)]


def publish_versions(spark: SparkSession, out: str, on_versions: Callable[[DataFrame, int], None] | None = None) -> bool:
    """Publish the versions that changes since the last call revise; says whether there were any.

    How far each changelog was read is stored after publishing. A crash in between makes the next
    call publish the same versions again, in place of the first ones.
    """
    names = [*(f"hourly-{name}" for name in HOURLY), "stations"]
    now = {name: last_batch(spark, f"{out}/{name}") for name in names}
    marks = f"{out}/history-marks"
    seen = {name: -1 for name in names} | {"published": -1}
    if latest_version_folder(spark, marks):
        seen = {row["name"]: row["batch"] for row in read_table_version(spark, marks).collect()}
    if now["stations"] < 0 or all(now[name] == seen[name] for name in names):
        return False
    stations = read_changelog(spark, f"{out}/stations", ["line", "station_id"], STATION_RECORD_SCHEMA)
    changes = [read_changelog(spark, f"{out}/hourly-{name}", keys, EMPTY[name]) for name, keys in HOURLY.items()]
    versions = board_versions(stations, *changes)
    if now["stations"] == seen["stations"]:
        fresh = [changes_after(spark, f"{out}/{name}", seen[name]) for name in names[:-1]]
        since = min((hour for rows in fresh if rows is not None for (hour,) in rows.agg(F.min("hour")).collect() if hour is not None), default=None)
        versions = versions.filter(F.unix_millis("as_of") > since * HOUR_MS) if since is not None else versions.limit(0)
    number = seen["published"] + 1
    publish_changes(versions, f"{out}/history", number, VERSION_KEY, on_versions)
    write_table(spark.createDataFrame([*now.items(), ("published", number)], "name string, batch long").coalesce(1), marks)
    return True


EMPTY = {"platforms": "hour long, line string, station_id long, direction string, held struct<train_id: string, train_status: string>",
         "entries": "hour long, station_id long, entries long", "weather": "hour long, temperature float, status string"}


def read_versions(spark: SparkSession, out: str) -> DataFrame:
    """All versions of the board, each as last published."""
    return read_changelog(spark, f"{out}/history", VERSION_KEY)


def catch_up_history(spark: SparkSession, base: str, out: str, on_versions: Callable[[DataFrame, int], None] | None = None) -> None:
    """Bring the history up to date with all inputs, then stop. A later call reads only what is new."""
    prepare_board(spark, base, out)
    land_logs(spark, base, out, BOARD_LOGS, CATCH_UP)
    run_queries(spark, history_queries(spark, out, CATCH_UP), drain=True)
    publish_versions(spark, out, on_versions)


def run_history(spark: SparkSession, base: str, out: str, on_versions: Callable[[DataFrame, int], None] | None = None,
                seconds: float = 60.0, trigger: dict | None = None, until: Callable[[], bool] | None = None) -> None:
    """Keep adding and revising versions while the inputs grow, until a query fails or ``until`` gives true."""
    prepare_board(spark, base, out)

    def refresh() -> None:
        capture_stop_increment(spark, accepted_stops(spark, base), out)
        publish_versions(spark, out, on_versions)

    keep_refreshed(spark, landing_queries(spark, base, out, BOARD_LOGS, trigger) + history_queries(spark, out, trigger), refresh, seconds, until)


def status_board_history(spark: SparkSession, base: str) -> DataFrame:
    """What the station board showed at the end of every hour with messages, to look back at."""
    out = run_folder(spark, "board_history")
    catch_up_history(spark, base, out)
    return read_versions(spark, out)
