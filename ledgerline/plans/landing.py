"""Landing jobs: raw logs and exports become typed tables plus reject tables.

Every job writes each table as a new version under the folder it is given and readers
take the latest complete version, so a rerun on the same input replaces what readers see
and changes nothing, and no earlier output is deleted. The registered forms write
under a fresh folder beneath the checkpoint root and return the landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.records import parse_json_column, reject_reason, typed_call_time
from ledgerline.operators.validation import load_table
from ledgerline.plans.arrivals import arrival_messages, arrival_validity
from ledgerline.plans.incidents import parsed_call_feed
from ledgerline.plans.stations import STOP_CHECKS_SQL, accepted_stops, validate_stops
from ledgerline.plans.weather import weather_messages, weather_with_validity
from ledgerline.schemas import CALL_FIELDS, CALL_WIRE_SCHEMA, STOP_COLUMNS, STOPS_SCHEMA
from ledgerline.session import run_folder
from ledgerline.sinks.messages import json_messages
from ledgerline.sinks.tables import latest_version_folder, list_children, path_exists, read_table_version, write_table
from ledgerline.tables import read_table

POSITION = ["msg_id", "topic", "kafka_partition", "log_offset"]
RIDERSHIP_KEY = ["station_id", "month_beginning"]


def land_call_feed(spark: SparkSession, base: str, out: str) -> str:
    """Parse the call log once and write typed calls and quarantined messages in one pass.

    Output is one table partitioned by ``outcome`` ('parsed' or 'quarantined'); parsed rows
    carry the call fields, quarantined rows the raw value and the reason.
    """
    feed = read_table(spark, base, "call_feed")
    parsed = parse_json_column(feed, CALL_WIRE_SCHEMA, "value")
    ok = F.col("_parsed_ok")
    fields = [F.when(ok, typed_call_time("_parsed.call_date_time")).alias(f) if f == "call_date_time"
              else F.when(ok, F.col(f"_parsed.{f}")).alias(f) for f in CALL_FIELDS]
    rows = parsed.select(*POSITION, *fields,
                         F.when(~ok, F.col("value")).alias("value"),
                         F.when(~ok, reject_reason("value")).alias("reason"),
                         F.when(ok, F.lit("parsed")).otherwise(F.lit("quarantined")).alias("outcome"))
    return write_table(rows, out, partition_by=["outcome"])


def landed_calls(spark: SparkSession, out: str) -> DataFrame:
    return read_table_version(spark, out).filter(F.col("outcome") == "parsed").select(*POSITION, *CALL_FIELDS)


def landed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return (read_table_version(spark, out).filter(F.col("outcome") == "quarantined")
            .select(*POSITION, "value", "reason"))


def call_feed_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed call rows of every topic, landed as a table beside the quarantine table."""
    out = run_folder(spark, "call_feed_landing")
    land_call_feed(spark, base, out)
    return landed_calls(spark, out)


def call_feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Call messages that cannot be parsed, landed as the quarantine table, with the reason."""
    out = run_folder(spark, "call_feed_landing")
    land_call_feed(spark, base, out)
    return landed_quarantine(spark, out)


def load_stops(spark: SparkSession, base: str, out: str) -> str:
    """Write the validated stop table and its rejects (``out/stops``, ``out/stop_rejects``)."""
    accepted, rejected = validate_stops(read_table(spark, base, "stops"))
    write_table(accepted, f"{out}/stops")
    write_table(rejected, f"{out}/stop_rejects")
    return out


def stops_load_validated(spark: SparkSession, base: str) -> DataFrame:
    """The keyed stop table as landed by the validated load."""
    out = load_stops(spark, base, run_folder(spark, "stop_load"))
    return read_table_version(spark, f"{out}/stops").select(*STOP_COLUMNS)


def validate_ridership(ridership: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted ridership rows (one per station and month) and rejected rows of broken keys."""
    return load_table(ridership, RIDERSHIP_KEY, RIDERSHIP_KEY, {})


def load_ridership(spark: SparkSession, base: str, out: str) -> str:
    accepted, rejected = validate_ridership(read_table(spark, base, "ridership_monthly"))
    write_table(accepted, f"{out}/ridership")
    write_table(rejected, f"{out}/ridership_rejects")
    return out


def ridership_load_validated(spark: SparkSession, base: str) -> DataFrame:
    """The monthly ridership seed keyed by station and month, as landed."""
    out = load_ridership(spark, base, run_folder(spark, "ridership_load"))
    cols = read_table(spark, base, "ridership_monthly").columns
    return read_table_version(spark, f"{out}/ridership").select(*cols)


def ingest_arrivals(spark: SparkSession, base: str, out: str) -> str:
    """Write valid arrival messages, split by line, and rejected ones with the failed rule, in one pass.

    Output is one table partitioned by ``outcome`` ('valid' or 'rejected') and ``line``. A rejected
    message keeps its line, which may be any text, as ``rejected_line``.
    """
    checked = arrival_validity(arrival_messages(spark, base))
    valid = F.col("failed_rule").isNull()
    rows = checked.select("*", F.when(~valid, F.col("line")).alias("rejected_line"),
                          F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"))
    return write_table(rows.withColumn("line", F.when(valid, F.col("line"))), out, partition_by=["outcome", "line"])


def landed_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Valid arrival messages as landed (the line comes back from the partition folders)."""
    return read_table_version(spark, out).filter("outcome = 'valid'").drop("outcome", "failed_rule", "rejected_line")


def landed_arrival_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Rejected arrival messages as they came, with the rule that each breaks."""
    rejected = read_table_version(spark, out).filter("outcome = 'rejected'")
    return rejected.withColumn("line", F.col("rejected_line")).drop("outcome", "rejected_line")


def arrivals_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Valid arrival messages of every topic, landed as a table beside the rejected ones."""
    out = run_folder(spark, "arrivals_ingest")
    ingest_arrivals(spark, base, out)
    return landed_arrivals(spark, out).select(*read_table(spark, base, "arrivals").columns)


def ingest_weather(spark: SparkSession, base: str, out: str) -> str:
    """Write valid weather readings and the readings with an unknown status."""
    checked = weather_with_validity(weather_messages(spark, base))
    cols = ["kafka_partition", "log_offset", "key_ms", "event_time", "temperature", "status"]
    write_table(checked.filter("_valid").select(*cols), f"{out}/weather")
    write_table(checked.filter(~F.col("_valid")).select(*cols), f"{out}/weather_rejects")
    return out


def weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = ingest_weather(spark, base, run_folder(spark, "weather_ingest"))
    return read_table_version(spark, f"{out}/weather")


def republish_calls(calls: DataFrame) -> DataFrame:
    """One unkeyed JSON message per typed call row, with all fourteen fields."""
    return json_messages(calls, CALL_FIELDS).select("msg_id", "key", "value")


def calls_republish_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed calls published back out as JSON messages, written to a folder of message files."""
    out = run_folder(spark, "calls_republish")
    write_table(republish_calls(parsed_call_feed(spark, base)), out)
    return read_table_version(spark, out)


# Rows per stop poll, as the capture connector fetches them.
ROWS_PER_POLL = 500


def capture_stops(spark: SparkSession, accepted: DataFrame, polls: str, after: int | None,
                  rows_per_poll: int = ROWS_PER_POLL) -> int | None:
    """Write accepted stops with stop_id above ``after`` as poll files of at most ``rows_per_poll``
    rows in stop_id order, under a folder named by ``after``; return the next mark.

    The caller stores the returned mark only after this returns. A crash before that leaves a
    committed poll folder, which the next run reuses instead of writing again, so rows are
    neither skipped nor repeated. A crash while a poll is written leaves an incomplete folder; the
    next run writes the poll to another one, and :func:`landed_polls` reads complete ones only.
    """
    name = f"after={after if after is not None else 'start'}"
    attempts = [x for x in list_children(spark, polls) if x == name or x.startswith(f"{name}-attempt")]
    for attempt in attempts:
        if path_exists(spark, f"{polls}/{attempt}/_SUCCESS"):
            # This poll was committed by a run that stopped before storing its mark: reuse it.
            return int(spark.read.parquet(f"{polls}/{attempt}").agg(F.max("stop_id")).first()[0])
    folder = f"{polls}/{name}" + (f"-attempt{len(attempts)}" if attempts else "")
    rows = accepted if after is None else accepted.filter(F.col("stop_id") > F.lit(after))
    top = rows.agg(F.max("stop_id")).first()[0]
    if top is None:
        return after
    ordered = rows.repartitionByRange("stop_id").sortWithinPartitions("stop_id")
    ordered.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_poll).parquet(folder)
    return int(top)


def landed_polls(spark: SparkSession, polls: str) -> DataFrame:
    """The stops of all complete polls."""
    complete = [f"{polls}/{x}" for x in list_children(spark, polls) if path_exists(spark, f"{polls}/{x}/_SUCCESS")]
    return spark.read.schema(STOPS_SCHEMA).parquet(*complete) if complete else spark.createDataFrame([], STOPS_SCHEMA)


def read_mark(spark: SparkSession, path: str) -> int | None:
    """The last committed capture mark stored at ``path``, or None before the first capture."""
    if latest_version_folder(spark, path) is None:
        return None
    row = read_table_version(spark, path).first()
    return None if row is None or row["mark"] is None else int(row["mark"])


def write_mark(spark: SparkSession, path: str, mark: int | None) -> None:
    """Store a capture mark as the next version of the mark table at ``path``."""
    write_table(spark.createDataFrame([(mark,)], "mark long").coalesce(1), path)


def capture_stop_increment(spark: SparkSession, accepted: DataFrame, out: str) -> int | None:
    """One capture poll: rows above the stored mark land under ``out/polls``, then the new
    mark is stored under ``out/stop_mark``. A crash between the two leaves a committed poll
    that the next run reuses, so rows are neither skipped nor duplicated."""
    after = read_mark(spark, f"{out}/stop_mark")
    mark = capture_stops(spark, accepted, f"{out}/polls", after)
    if mark != after:
        write_mark(spark, f"{out}/stop_mark", mark)
    return mark


def stops_incremental_capture(spark: SparkSession, base: str, after: int | None = None) -> DataFrame:
    """One capture poll of stops added since the mark ``after`` (all stops when None): the
    rows are landed, then the next mark is stored; returns the landed rows with that mark."""
    out = run_folder(spark, "stop_capture")
    if after is not None:
        write_mark(spark, f"{out}/stop_mark", after)
    mark = capture_stop_increment(spark, accepted_stops(spark, base), out)
    rows = landed_polls(spark, f"{out}/polls").select(*STOP_COLUMNS)
    return rows.withColumn("next_mark", F.lit(mark).cast("bigint"))


# Expected rows of the landed tables, stated in DuckDB SQL for the tests.
RIDERSHIP_VALIDATED_SQL = """
WITH d AS (SELECT DISTINCT * FROM ridership_monthly),
k AS (SELECT station_id, month_beginning FROM d GROUP BY ALL HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (station_id, month_beginning)
"""

ARRIVALS_INGEST_SQL = """
SELECT * FROM (SELECT DISTINCT ON (topic, kafka_partition, log_offset) * FROM arrivals)
WHERE line IN ('red', 'blue', 'green') AND direction IN ('a', 'b')
  AND (train_status IS NULL OR train_status IN ('in_service', 'out_of_service', 'broken_down'))
"""


STOPS_INCREMENTAL_CAPTURE_SQL = "WITH " + STOP_CHECKS_SQL + """
SELECT *, (SELECT max(stop_id) FROM accepted) AS next_mark FROM accepted
"""
