"""Reports over the train arrival log: occupancy of platforms, previous positions,
segment times, code and status audits, topic routing and ingestion checks.

Arrival messages are identified by (topic, kafka_partition, log_offset); copies of
a message are dropped before anything is counted. Where order matters it is the
total order (key_ms, kafka_partition, log_offset), never the landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_ms_to_time, map_values, time_to_epoch_ms
from ledgerline.operators.joins import split_by_known_key
from ledgerline.operators.records import route
from ledgerline.operators.sequences import running_max, with_previous
from ledgerline.operators.state import occupancy
from ledgerline.plans.stations import STOP_CHECKS_SQL, accepted_stops, board_stations
from ledgerline.schemas import (
    ARRIVAL_TOPIC_PATTERN, DEFAULT_COLOUR, DEFAULT_TRAIN_STATUS, DIRECTIONS, FLAG_ORDER,
    LINE_COLOURS, MESSAGE_ORDER, TOPIC_RULES, TRAIN_STATUSES,
)
from ledgerline.tables import read_table

# Arrivals of one train are compared within buckets of this many milliseconds of key time.
TRAIN_BUCKET_MS = 3_600_000
# Longest gap between consecutive arrivals that still counts as one segment.
SEGMENT_GAP_MS = 30 * 60 * 1000


def arrival_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct arrival messages.

    Rows sharing (topic, kafka_partition, log_offset) are exact copies, so removing equal
    rows is the same as keeping one row per message key; it plans as a hash aggregate,
    where keeping the first row per key over text columns would need a sort.
    """
    return read_table(spark, base, "arrivals").distinct()


def board_platforms(board: DataFrame) -> DataFrame:
    """Both platforms (directions a and b) of every board station."""
    return board.select("line", "station_id", F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])).alias("direction"))


def occupancy_on_board(moves: DataFrame, board: DataFrame) -> DataFrame:
    """Train and status at each board platform after all moves; null when empty.

    Writes to platforms outside the board are computed but dropped by the final join,
    so a move to an unknown station still clears the platform it left.
    """
    known_lines = moves.filter(F.col("line").isin(FLAG_ORDER))
    held = occupancy(known_lines)
    platforms = board_platforms(board)
    return (platforms.join(held, ["line", "station_id", "direction"], "left")
                     .select("line", "station_id", "direction", "train_id", "train_status"))


def platform_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Which train stands at each platform of each board station after all arrivals."""
    board = board_stations(accepted_stops(spark, base)).select("line", "station_id")
    return occupancy_on_board(arrival_messages(spark, base), board)


def arrival_event_times(spark: SparkSession, base: str) -> DataFrame:
    """Event time of each arrival from its epoch-millisecond key, and the key recovered from it."""
    msgs = arrival_messages(spark, base)
    return (msgs.select("topic", "kafka_partition", "log_offset", "key_ms",
                        epoch_ms_to_time("key_ms").alias("event_time"))
                .withColumn("key_again", time_to_epoch_ms("event_time")))


def train_code_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether each train id on a known line is the line's initial, 'L', then 3+ digits."""
    pairs = (read_table(spark, base, "arrivals").select("line", "train_id")
             .filter(F.col("line").isin(FLAG_ORDER)).dropDuplicates())
    prefix = F.concat(F.upper(F.substring("line", 1, 1)), F.lit("L"))
    digits = F.expr("substring(train_id, 3)")
    matches = F.col("train_id").startswith(prefix) & digits.rlike(r"^[0-9]{3,}\z")
    return pairs.select("line", "train_id", prefix.alias("expected_prefix"),
                        F.coalesce(matches, F.lit(False)).alias("matches"))


def train_status_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Messages per train and status, a missing status read as out of service."""
    msgs = arrival_messages(spark, base)
    return (msgs.groupBy("train_id", F.coalesce("train_status", F.lit(DEFAULT_TRAIN_STATUS)).alias("train_status"))
                .agg(F.count(F.lit(1)).alias("messages")))


def broken_down_trains_daily(spark: SparkSession, base: str) -> DataFrame:
    """Trains and messages reporting a breakdown, per UTC day and line."""
    broken = arrival_messages(spark, base).filter(F.col("train_status") == "broken_down")
    return (broken.groupBy(F.to_date(epoch_ms_to_time("key_ms")).alias("day"), "line")
                  .agg(F.count_distinct("train_id").alias("trains"), F.count(F.lit(1)).alias("messages")))


def topic_routing(spark: SparkSession, base: str) -> DataFrame:
    """Each topic of the arrival and call logs, the kind of handler it goes to, and its message count."""
    logs = [read_table(spark, base, "arrivals"), read_table(spark, base, "call_feed")]
    counts = None
    for log in logs:
        per_topic = (log.select("topic", "kafka_partition", "log_offset").dropDuplicates()
                        .groupBy("topic").agg(F.count(F.lit(1)).alias("messages")))
        counts = per_topic if counts is None else counts.unionByName(per_topic)
    merged = counts.groupBy("topic").agg(F.sum("messages").cast("bigint").alias("messages"))
    return route(merged, TOPIC_RULES, "topic", "kind").select("topic", "kind", "messages")


def read_topics_by_pattern(spark: SparkSession, base: str, pattern: str = ARRIVAL_TOPIC_PATTERN) -> DataFrame:
    """Per topic whose whole name matches ``pattern``: distinct messages and first/last key."""
    from ledgerline.sources.logs import read_log
    log = read_log(spark, f"{base.rstrip('/')}/arrivals.parquet", pattern=pattern)
    msgs = log.select("topic", "kafka_partition", "log_offset", "key_ms").dropDuplicates(
        ["topic", "kafka_partition", "log_offset"])
    return msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"),
                                     F.min("key_ms").alias("first_key_ms"), F.max("key_ms").alias("last_key_ms"))


def line_colours(spark: SparkSession, base: str) -> DataFrame:
    """Display colour of every line value met in arrivals (null included), with message counts."""
    msgs = arrival_messages(spark, base)
    per_line = msgs.groupBy("line").agg(F.count(F.lit(1)).alias("messages"))
    return per_line.select("line", map_values("line", LINE_COLOURS, DEFAULT_COLOUR).alias("colour_code"), "messages")


def arrivals_split_by_board(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    board = board_stations(accepted_stops(spark, base)).select("line", "station_id")
    return split_by_known_key(arrival_messages(spark, base), board, ["line", "station_id"])


def arrivals_for_known_stations(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals at a station the board knows on that line."""
    known, _ = arrivals_split_by_board(spark, base)
    return known.select("topic", "kafka_partition", "log_offset", "key_ms", "station_id", "line",
                        "train_id", "direction", "train_status")


def arrivals_unknown_station_report(spark: SparkSession, base: str) -> DataFrame:
    """Messages per line and station for arrivals the board does not know."""
    _, unknown = arrivals_split_by_board(spark, base)
    return unknown.groupBy("line", "station_id").agg(F.count(F.lit(1)).alias("messages"))


def previous_positions(log: DataFrame) -> DataFrame:
    """Each distinct arrival with the same train's preceding station and direction in message
    order. Takes the raw arrival log: copies are equal rows and are dropped inside the
    (train, hour) partitions the lookup already needs, saving a shuffle."""
    bucket = F.floor(F.col("key_ms") / F.lit(TRAIN_BUCKET_MS))
    return with_previous(log, ["train_id"], MESSAGE_ORDER, ["station_id", "direction", "key_ms", "line"],
                         bucket, prefix="derived_prev_", distinct_rows=True)


def train_previous_positions(spark: SparkSession, base: str) -> DataFrame:
    """Previous station and direction of each arrival, derived from the log itself."""
    derived = previous_positions(read_table(spark, base, "arrivals"))
    return derived.select("topic", "kafka_partition", "log_offset", "train_id", "key_ms",
                          "derived_prev_station_id", "derived_prev_direction")


def arrival_prev_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals whose reported previous station or direction differs from the derived one."""
    derived = previous_positions(read_table(spark, base, "arrivals"))
    same = (F.col("prev_station_id").eqNullSafe(F.col("derived_prev_station_id"))
            & F.col("prev_direction").eqNullSafe(F.col("derived_prev_direction")))
    return derived.filter(~same).select("topic", "kafka_partition", "log_offset", "train_id", "prev_station_id",
                                        "prev_direction", "derived_prev_station_id", "derived_prev_direction")


def train_segment_times(spark: SparkSession, base: str, max_gap_ms: int = SEGMENT_GAP_MS) -> DataFrame:
    """Trips and mean travel seconds between consecutive stations of one train on one line."""
    derived = previous_positions(read_table(spark, base, "arrivals"))
    gap = F.col("key_ms") - F.col("derived_prev_key_ms")
    segments = derived.filter(F.col("line").isNotNull() & (F.col("line") == F.col("derived_prev_line"))
                              & (F.col("station_id") != F.col("derived_prev_station_id")) & (gap <= max_gap_ms))
    return (segments.groupBy("line", F.col("derived_prev_station_id").alias("from_station_id"),
                             F.col("station_id").alias("to_station_id"))
                    .agg(F.count(F.lit(1)).alias("trips"), (F.avg(gap) / 1000.0).alias("avg_seconds")))


def arrival_validity(msgs: DataFrame) -> DataFrame:
    """The first rule each arrival message breaks, or null: 'line', 'direction' or 'train_status'."""
    rule = (F.when(~F.coalesce(F.col("line").isin(FLAG_ORDER), F.lit(False)), F.lit("line"))
             .when(~F.coalesce(F.col("direction").isin(DIRECTIONS), F.lit(False)), F.lit("direction"))
             .when(F.col("train_status").isNotNull() & ~F.col("train_status").isin(TRAIN_STATUSES),
                   F.lit("train_status")))
    return msgs.withColumn("failed_rule", rule)


def valid_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Arrival messages that pass every rule (no write)."""
    checked = arrival_validity(arrival_messages(spark, base))
    return checked.filter(F.col("failed_rule").isNull()).drop("failed_rule")


# Expected rows of the arrival reports, stated in DuckDB SQL for the tests.
ARRIVALS_SQL = """
msgs AS (SELECT DISTINCT ON (topic, kafka_partition, log_offset) * FROM arrivals)
"""

TRAIN_STATUS_DEFAULTS_SQL = "WITH " + ARRIVALS_SQL + """
SELECT train_id, coalesce(train_status, 'out_of_service') AS train_status, count(*)::BIGINT AS messages
FROM msgs GROUP BY ALL
"""

BROKEN_DOWN_TRAINS_DAILY_SQL = "WITH " + ARRIVALS_SQL + """
SELECT CAST(epoch_ms(key_ms) AS DATE) AS day, line, count(DISTINCT train_id)::BIGINT AS trains,
       count(*)::BIGINT AS messages
FROM msgs WHERE train_status = 'broken_down' GROUP BY ALL
"""

ARRIVAL_EVENT_TIMES_SQL = "WITH " + ARRIVALS_SQL + """
SELECT topic, kafka_partition, log_offset, key_ms, epoch_ms(key_ms) AS event_time, key_ms AS key_again FROM msgs
"""

TRAIN_CODE_AUDIT_SQL = """
SELECT line, train_id, upper(left(line, 1)) || 'L' AS expected_prefix,
       coalesce(regexp_full_match(train_id, upper(left(line, 1)) || 'L[0-9]{3,}'), false) AS matches
FROM (SELECT DISTINCT line, train_id FROM arrivals WHERE line IN ('red', 'blue', 'green'))
"""

TOPIC_ROUTING_SQL = """
WITH t AS (
  SELECT topic, count(*)::BIGINT AS messages FROM (SELECT DISTINCT topic, kafka_partition, log_offset FROM arrivals) GROUP BY topic
  UNION ALL
  SELECT topic, count(*)::BIGINT FROM (SELECT DISTINCT topic, kafka_partition, log_offset FROM call_feed) GROUP BY topic
)
SELECT topic, CASE WHEN contains(topic, 'metro.station.arrivals') THEN 'arrival'
                   WHEN contains(topic, 'city.police.calls.v1') THEN 'call' END AS kind,
       sum(messages)::BIGINT AS messages
FROM t GROUP BY topic
"""

READ_TOPICS_BY_PATTERN_SQL = "WITH " + ARRIVALS_SQL + r"""
SELECT topic, count(*)::BIGINT AS messages, min(key_ms) AS first_key_ms, max(key_ms) AS last_key_ms
FROM msgs WHERE regexp_full_match(topic, 'metro\.station\.arrivals\..*') GROUP BY topic
"""

LINE_COLOURS_SQL = "WITH " + ARRIVALS_SQL + """
SELECT line, CASE line WHEN 'blue' THEN '#1E90FF' WHEN 'red' THEN '#DC143C' WHEN 'green' THEN '#32CD32'
                  ELSE '0xFFFFFF' END AS colour_code, count(*)::BIGINT AS messages
FROM msgs GROUP BY line
"""

PREVIOUS_SQL = ARRIVALS_SQL + """,
derived AS (
  SELECT *, lag(station_id) OVER w AS derived_prev_station_id, lag(direction) OVER w AS derived_prev_direction,
         lag(key_ms) OVER w AS derived_prev_key_ms, lag(line) OVER w AS derived_prev_line
  FROM msgs WINDOW w AS (PARTITION BY train_id ORDER BY key_ms, kafka_partition, log_offset)
)
"""

TRAIN_PREVIOUS_POSITIONS_SQL = "WITH " + PREVIOUS_SQL + """
SELECT topic, kafka_partition, log_offset, train_id, key_ms, derived_prev_station_id, derived_prev_direction
FROM derived
"""

ARRIVAL_PREV_MISMATCH_SQL = "WITH " + PREVIOUS_SQL + """
SELECT topic, kafka_partition, log_offset, train_id, prev_station_id, prev_direction,
       derived_prev_station_id, derived_prev_direction
FROM derived
WHERE prev_station_id IS DISTINCT FROM derived_prev_station_id OR prev_direction IS DISTINCT FROM derived_prev_direction
"""

TRAIN_SEGMENT_TIMES_SQL = "WITH " + PREVIOUS_SQL + """
SELECT line, derived_prev_station_id AS from_station_id, station_id AS to_station_id, count(*)::BIGINT AS trips,
       avg(key_ms - derived_prev_key_ms) / 1000.0 AS avg_seconds
FROM derived
WHERE line IS NOT NULL AND line = derived_prev_line AND station_id <> derived_prev_station_id
  AND key_ms - derived_prev_key_ms <= 1800000
GROUP BY ALL
"""


BOARD_ARRIVALS_SQL = STOP_CHECKS_SQL + "," + ARRIVALS_SQL

ARRIVALS_FOR_KNOWN_STATIONS_SQL = "WITH " + BOARD_ARRIVALS_SQL + """
SELECT topic, kafka_partition, log_offset, key_ms, station_id, line, train_id, direction, train_status
FROM msgs m WHERE EXISTS (SELECT 1 FROM board b WHERE b.line = m.line AND b.station_id = m.station_id)
"""

ARRIVALS_UNKNOWN_STATION_REPORT_SQL = "WITH " + BOARD_ARRIVALS_SQL + """
SELECT line, station_id, count(*)::BIGINT AS messages
FROM msgs m WHERE NOT EXISTS (SELECT 1 FROM board b WHERE b.line = m.line AND b.station_id = m.station_id)
GROUP BY ALL
"""

OCCUPANCY_SQL = BOARD_ARRIVALS_SQL + """,
writes AS (
  SELECT line, prev_station_id AS station_id, CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
         NULL::VARCHAR AS train_id, NULL::VARCHAR AS train_status, key_ms, kafka_partition, log_offset, 0 AS phase
  FROM msgs WHERE line IN ('red', 'blue', 'green') AND prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
  UNION ALL
  SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, train_id, train_status,
         key_ms, kafka_partition, log_offset, 1
  FROM msgs WHERE line IN ('red', 'blue', 'green')
),
last_write AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line, station_id, direction
                                 ORDER BY key_ms DESC, kafka_partition DESC, log_offset DESC, phase DESC) AS rn
    FROM writes) WHERE rn = 1
),
occupancy AS (
  SELECT b.line, b.station_id, d.direction, w.train_id, w.train_status
  FROM board b CROSS JOIN (VALUES ('a'), ('b')) d(direction)
  LEFT JOIN last_write w ON w.line = b.line AND w.station_id = b.station_id AND w.direction = d.direction
)
"""

PLATFORM_OCCUPANCY_SQL = "WITH " + OCCUPANCY_SQL + "SELECT * FROM occupancy"


def platform_headways(spark: SparkSession, base: str) -> DataFrame:
    """Gaps between successive train arrivals at each platform of each known line.

    For every platform (line, station, direction a or b), arrivals are taken in message
    order; each arrival after the first gives one headway, the time since the previous
    arrival there. Returns the number of headways and their mean and longest length in seconds.
    """
    msgs = (arrival_messages(spark, base).filter(F.col("line").isin(FLAG_ORDER))
            .withColumn("direction", F.when(F.col("direction") == "a", F.lit("a")).otherwise(F.lit("b"))))
    bucket = F.floor(F.col("key_ms") / F.lit(TRAIN_BUCKET_MS))
    previous = with_previous(msgs, ["line", "station_id", "direction"], MESSAGE_ORDER, ["key_ms", "train_id"],
                             bucket, prefix="prev_at_platform_")
    gaps = previous.filter(F.col("prev_at_platform_key_ms").isNotNull())
    gap_s = (F.col("key_ms") - F.col("prev_at_platform_key_ms")) / 1000.0
    return gaps.groupBy("line", "station_id", "direction").agg(
        F.count(F.lit(1)).alias("headways"), F.avg(gap_s).alias("avg_headway_seconds"),
        F.max(gap_s).alias("max_headway_seconds"))


PLATFORM_HEADWAYS_SQL = "WITH " + ARRIVALS_SQL + """,
p AS (
  SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS direction, key_ms, train_id,
         lag(train_id) OVER w AS prev_train, lag(key_ms) OVER w AS prev_key
  FROM (SELECT *, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS dir FROM msgs WHERE line IN ('red', 'blue', 'green'))
  WINDOW w AS (PARTITION BY line, station_id, dir ORDER BY key_ms, kafka_partition, log_offset)
)
SELECT line, station_id, direction, count(*)::BIGINT AS headways, avg((key_ms - prev_key) / 1000.0) AS avg_headway_seconds,
       max((key_ms - prev_key) / 1000.0) AS max_headway_seconds
FROM p WHERE prev_key IS NOT NULL GROUP BY ALL
"""


# A gap longer than this between two arrivals of a train starts a new service run.
RUN_GAP_MS = 30 * 60 * 1000


def train_runs(spark: SparkSession, base: str, gap_ms: int = RUN_GAP_MS) -> DataFrame:
    """Service runs of each train: maximal stretches of its arrivals (in message order) with
    no gap over ``gap_ms``. Per run: start and end time, minutes, arrivals and stations served.
    """
    timed = previous_positions(read_table(spark, base, "arrivals"))
    starts = timed.withColumn("_start", F.when(
        F.col("derived_prev_key_ms").isNull() | (F.col("key_ms") - F.col("derived_prev_key_ms") > gap_ms),
        F.col("key_ms")))
    bucket = F.floor(F.col("key_ms") / F.lit(TRAIN_BUCKET_MS))
    tagged = running_max(starts, ["train_id"], MESSAGE_ORDER, "_start", bucket, "run_start_ms")
    runs = tagged.groupBy("train_id", "run_start_ms").agg(
        F.max("key_ms").alias("run_end_ms"), F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct("station_id").alias("stations"))
    return runs.select("train_id", epoch_ms_to_time("run_start_ms").alias("run_start"),
                       epoch_ms_to_time("run_end_ms").alias("run_end"),
                       ((F.col("run_end_ms") - F.col("run_start_ms")) / 60000.0).alias("minutes"),
                       "arrivals", "stations")


TRAIN_RUNS_SQL = "WITH " + PREVIOUS_SQL + """,
flagged AS (
  SELECT *, sum(CASE WHEN derived_prev_key_ms IS NULL OR key_ms - derived_prev_key_ms > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY train_id ORDER BY key_ms, kafka_partition, log_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM derived
)
SELECT train_id, epoch_ms(min(key_ms)) AS run_start, epoch_ms(max(key_ms)) AS run_end,
       (max(key_ms) - min(key_ms)) / 60000.0 AS minutes, count(*)::BIGINT AS arrivals,
       count(DISTINCT station_id)::BIGINT AS stations
FROM flagged GROUP BY train_id, run_no
"""
