"""Transit status as Structured Streaming queries.

Each input log keeps its own changelog: station records (from captured stop polls),
platform occupancy (from arrivals), entry totals (from turnstile entries) and the
weather header. All four are order-insensitive aggregates, so they do not depend on
how the topics interleave or on whether an arrival comes before its station record.
The board is rebuilt from the current rows of the four changelogs, as often as wanted while
the queries run.

Message logs are landed once (:mod:`ledgerline.streaming.ingest`), which drops redelivered
copies; the aggregates read the landed messages and hold one row per key, not per message.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.operators.counts import count_by_key, latest_by_key, windowed_counts
from ledgerline.operators.records import label_by_flags
from ledgerline.operators.state import fold_platform_writes, latest_reading, platform_writes
from ledgerline.plans.arrivals import board_platforms
from ledgerline.plans.landing import capture_stop_increment, read_mark
from ledgerline.plans.board import assemble_board
from ledgerline.plans.stations import accepted_stops, board_stations
from ledgerline.schemas import (
    ARRIVALS_SCHEMA, DEFAULT_TEMPERATURE, DEFAULT_WEATHER, ENTRIES_SCHEMA, FLAG_ORDER, MESSAGE_KEYS,
    MESSAGE_ORDER, STOPS_SCHEMA, TABLE_SCHEMAS,
)
from ledgerline.session import prepare, run_folder
from ledgerline.operators.state import weather_header
from ledgerline.sinks.tables import read_table_version, write_table
from ledgerline.sources.logs import read_log
from ledgerline.streaming.ingest import landed_stream, landed_table, start_landing
from ledgerline.streaming.runner import (
    CATCH_UP, keep_refreshed, last_batch, read_changelog, require_inputs, run_queries, write_changelog,
)
from ledgerline.tables import table_stream_path

# Schemas of the published changelog rows, used when a changelog is still empty.
STATION_RECORD_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()), T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()), T.StructField("order", T.IntegerType())])
PLATFORM_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()), T.StructField("station_id", T.LongType()),
    T.StructField("direction", T.StringType()), T.StructField("train_id", T.StringType()),
    T.StructField("train_status", T.StringType())])
TOTALS_SCHEMA = T.StructType([T.StructField("station_id", T.LongType()), T.StructField("entries", T.LongType())])
WEATHER_STATE_SCHEMA = T.StructType([T.StructField("temperature", T.FloatType()),
                                     T.StructField("status", T.StringType())])


PLATFORM = ["line", "station_id", "direction"]


def message_stream(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                   delay: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct messages of a landed log read as a stream, with ``event_time`` from ``key_ms``.

    However late a message lands, it counts once; for that the state store holds the position of
    every message. With ``delay`` it holds only that span, and messages further behind the latest
    event time are dropped.
    """
    prepare(spark)
    log = read_log(spark, path, stream=True, schema=schema, max_files_per_trigger=max_files_per_trigger)
    timed = log.withColumn("event_time", epoch_ms_to_time("key_ms"))
    if delay is None:
        return timed.dropDuplicates(list(keys))
    return timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(list(keys))


def start_turnstile_ingest(entries: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
                           ) -> StreamingQuery:
    """Land entry messages once each, as a table partitioned by the UTC day of their key."""
    return start_landing(entries, target, checkpoint, MESSAGE_KEYS["turnstile_entries"], trigger, "turnstile_ingest")


def start_entry_totals(entries: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
                       ) -> StreamingQuery:
    """Publish each station's updated entry total on every trigger."""
    return write_changelog(count_by_key(entries, ["station_id"], "entries"), target, checkpoint, ["station_id"], trigger,
                           "entry_totals")


def start_hourly_entries(entries: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
                         ) -> StreamingQuery:
    """Publish each (station, UTC hour) entry count whenever it changes.

    If ``entries`` has a watermark, a window's state is released once that has passed its end.
    """
    counts = windowed_counts(entries, "event_time", "1 hour", ["station_id"], "entries")
    rows = counts.select("station_id", F.col("window_start").alias("hour_start"), "entries")
    return write_changelog(rows, target, checkpoint, ["station_id", "hour_start"], trigger, "hourly_entries")


def start_occupancy(arrivals: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
                    ) -> StreamingQuery:
    """Publish every platform whose last write changed on a trigger (any station, known or not)."""
    writes = platform_writes(arrivals.filter(F.col("line").isin(FLAG_ORDER)))
    return write_changelog(fold_platform_writes(writes), target, checkpoint, PLATFORM, trigger, "occupancy")


def start_weather(readings: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
                  ) -> StreamingQuery:
    """Publish the weather header whenever a reading arrives."""
    last = latest_reading(readings, MESSAGE_ORDER, {"temperature": DEFAULT_TEMPERATURE, "status": DEFAULT_WEATHER})
    return write_changelog(last, target, checkpoint, [], trigger, "weather")


def start_station_records(polls: DataFrame, target: str, checkpoint: str, keys: Sequence[str],
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert labelled station records keyed by ``keys``; the stop with the greatest stop_id wins."""
    labelled = label_by_flags(polls, FLAG_ORDER, "line")
    cols = [c for c in ["station_name", "order", "line"] if c not in keys]
    return write_changelog(latest_by_key(labelled, list(keys), ["stop_id"], cols), target, checkpoint, keys, trigger,
                           "station_records")


def poll_stream(spark: SparkSession, polls: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STOPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{polls}/*")


def turnstile_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Entry messages landed once each, by a checkpointed stream, partitioned by day."""
    out = run_folder(spark, "turnstile_ingest")
    land_logs(spark, base, out, ["turnstile_entries"], CATCH_UP)
    return landed_table(spark, f"{out}/landed/turnstile_entries").withColumn("event_time", epoch_ms_to_time("key_ms")).select(
        "kafka_partition", "log_offset", "key_ms", "event_time", "day", "station_id", "station_name", "line")


def entries_per_station_stream(spark: SparkSession, base: str) -> DataFrame:
    """The compacted changelog of per-station entry totals kept by a stream."""
    out = run_folder(spark, "entry_totals")
    land_logs(spark, base, out, ["turnstile_entries"], CATCH_UP)
    entries = landed_stream(spark, f"{out}/landed/turnstile_entries", ENTRIES_SCHEMA)
    start_entry_totals(entries, f"{out}/changes", f"{out}/checkpoint", CATCH_UP).awaitTermination()
    return read_changelog(spark, f"{out}/changes", ["station_id"])


def hourly_entries_per_station_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly entries per station kept by a windowed stream over the entry log, compacted."""
    out = run_folder(spark, "hourly_entries")
    land_logs(spark, base, out, ["turnstile_entries"], CATCH_UP)
    entries = landed_stream(spark, f"{out}/landed/turnstile_entries", ENTRIES_SCHEMA)
    start_hourly_entries(entries, f"{out}/changes", f"{out}/checkpoint", CATCH_UP).awaitTermination()
    return read_changelog(spark, f"{out}/changes", ["station_id", "hour_start"])


def occupancy_from_changelog(spark: SparkSession, changes: str, board: DataFrame) -> DataFrame:
    held = read_changelog(spark, changes, PLATFORM, PLATFORM_SCHEMA)
    return (board_platforms(board).join(held, PLATFORM, "left")
            .select("line", "station_id", "direction", "train_id", "train_status"))


def platform_occupancy_stream(spark: SparkSession, base: str) -> DataFrame:
    """Platform occupancy kept by a stream over the arrival log, shown for the board's stations."""
    out = run_folder(spark, "occupancy")
    land_logs(spark, base, out, ["arrivals"], CATCH_UP)
    arrivals = landed_stream(spark, f"{out}/landed/arrivals", ARRIVALS_SCHEMA)
    start_occupancy(arrivals, f"{out}/changes", f"{out}/checkpoint", CATCH_UP).awaitTermination()
    board = board_stations(accepted_stops(spark, base)).select("line", "station_id")
    return occupancy_from_changelog(spark, f"{out}/changes", board)


def line_stations_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The station table kept as an upserted changelog over captured stop polls, compacted."""
    out = run_folder(spark, "line_stations")
    capture_stop_increment(spark, accepted_stops(spark, base), out)
    start_station_records(poll_stream(spark, f"{out}/polls", 1), f"{out}/changes", f"{out}/checkpoint",
                          ["station_id"], CATCH_UP).awaitTermination()
    return read_changelog(spark, f"{out}/changes", ["station_id"]).select("station_id", "station_name", "order", "line")


def landing_queries(spark: SparkSession, base: str, out: str, tables: Sequence[str], trigger: dict | None = None
                    ) -> list[Callable[[], StreamingQuery]]:
    """Starters of the queries that land message tables under ``out/landed``."""
    def starter(name: str) -> Callable[[], StreamingQuery]:
        log = read_log(spark, table_stream_path(base, name), stream=True, schema=TABLE_SCHEMAS[name])
        return lambda: start_landing(log, f"{out}/landed/{name}", f"{out}/checkpoints/landed-{name}", MESSAGE_KEYS[name],
                                     trigger, f"land-{name}")
    return [starter(name) for name in tables]


def land_logs(spark: SparkSession, base: str, out: str, tables: Sequence[str], trigger: dict | None = None) -> None:
    """Land what the message tables hold now."""
    run_queries(spark, landing_queries(spark, base, out, tables, trigger), drain=True)


BOARD_LOGS = ["arrivals", "turnstile_entries", "weather_readings"]


def board_queries(spark: SparkSession, out: str, trigger: dict | None = None) -> list[Callable[[], StreamingQuery]]:
    """Starters of the queries that keep the board's four changelogs from landed messages and stop polls."""
    arrivals, entries, readings = (landed_stream(spark, f"{out}/landed/{name}", TABLE_SCHEMAS[name]) for name in BOARD_LOGS)
    polls = poll_stream(spark, f"{out}/polls")
    return [
        lambda: start_station_records(polls, f"{out}/stations", f"{out}/checkpoints/stations",
                                      ["line", "station_id"], trigger),
        lambda: start_occupancy(arrivals, f"{out}/occupancy", f"{out}/checkpoints/occupancy", trigger),
        lambda: start_entry_totals(entries, f"{out}/entries", f"{out}/checkpoints/entries", trigger),
        lambda: start_weather(readings, f"{out}/weather", f"{out}/checkpoints/weather", trigger),
    ]


def prepare_board(spark: SparkSession, base: str, out: str) -> None:
    """Check that the board's inputs exist, and capture the stops that are there."""
    require_inputs(spark, [table_stream_path(base, name) for name in ["stops", *BOARD_LOGS]])
    capture_stop_increment(spark, accepted_stops(spark, base), out)


def run_board_changelogs(spark: SparkSession, base: str, out: str) -> None:
    """Bring the four changelogs behind the board up to date with all inputs, then stop."""
    prepare_board(spark, base, out)
    land_logs(spark, base, out, BOARD_LOGS, CATCH_UP)
    run_queries(spark, board_queries(spark, out, CATCH_UP), drain=True)


def run_board(spark: SparkSession, base: str, out: str, on_board: Callable[[DataFrame], None], seconds: float = 15.0,
              trigger: dict | None = None, until: Callable[[], bool] | None = None) -> None:
    """Keep the board current while its inputs grow, until a query fails or ``until`` gives true.

    Every ``seconds``, newly added stops are captured, and if a changelog has grown, the board is
    written as the next version of ``out/board`` and passed to ``on_board``.
    """
    prepare_board(spark, base, out)
    shown = []

    def refresh() -> None:
        capture_stop_increment(spark, accepted_stops(spark, base), out)
        batches = [last_batch(spark, f"{out}/{name}") for name in ["stations", "occupancy", "entries", "weather"]]
        if batches[0] >= 0 and batches != shown:
            write_table(board_from_changelogs(spark, out), f"{out}/board")
            on_board(read_table_version(spark, f"{out}/board"))
            shown[:] = batches

    keep_refreshed(spark, landing_queries(spark, base, out, BOARD_LOGS, trigger) + board_queries(spark, out, trigger),
                   refresh, seconds, until)


def current_header(spark: SparkSession, changes: str) -> DataFrame:
    """The board header from the weather changelog, with the defaults before any reading."""
    state = read_changelog(spark, changes, [], WEATHER_STATE_SCHEMA)
    last = state.agg(F.first("temperature", ignorenulls=True).alias("temperature"),
                     F.first("status", ignorenulls=True).alias("status"))
    filled = last.select(
        F.coalesce("temperature", F.lit(DEFAULT_TEMPERATURE).cast("float")).alias("temperature"),
        F.coalesce("status", F.lit(DEFAULT_WEATHER)).alias("status"))
    return weather_header(filled)


def board_from_changelogs(spark: SparkSession, out: str) -> DataFrame:
    """Rebuild the board from the current rows of the four changelogs."""
    stations = read_changelog(spark, f"{out}/stations", ["line", "station_id"], STATION_RECORD_SCHEMA)
    held = occupancy_from_changelog(spark, f"{out}/occupancy", stations.select("line", "station_id"))
    totals = read_changelog(spark, f"{out}/entries", ["station_id"], TOTALS_SCHEMA)
    return assemble_board(stations, held, totals, current_header(spark, f"{out}/weather"))


def status_board_incremental(spark: SparkSession, base: str) -> DataFrame:
    """The board rebuilt from streamed changelogs after every input has been read."""
    out = run_folder(spark, "board")
    run_board_changelogs(spark, base, out)
    return board_from_changelogs(spark, out)


