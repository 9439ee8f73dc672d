"""Alerts for trains that stand at a platform for too long.

A stay at a platform ends with the next message of the same train, or of any train at that platform.
So messages are followed in two ways, by train and by platform, and a stay is too long if it is in
both. Per train or platform, state holds segments: runs of messages that follow one another within
the limit. The last message of a segment is followed by a gap beyond the limit; messages inside a
segment can't matter any more, however late others come, so they aren't held.

For a stay that nothing has ended yet, a timer raises the alert once the limit has passed. A late
message that falls into a gap shortens it; if the limit isn't passed any more, the alert is withdrawn.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.operators.state import normalise_direction
from ledgerline.schemas import ARRIVALS_SCHEMA
from ledgerline.session import run_folder
from ledgerline.streaming.ingest import landed_stream, landed_table
from ledgerline.streaming.runner import CATCH_UP, read_changelog, write_changelog
from ledgerline.streaming.transit import land_logs

# With timers there could always be another batch, so the usual catch-up trigger would never stop.
ONE_BATCH = {"once": True}
LIMIT_MS = 30 * 60 * 1000
# Messages are ordered by the first four columns.
MESSAGE = ["key_ms", "kafka_partition", "log_offset", "topic", "line", "station_id", "direction", "train_id", "train_status"]
MESSAGE_TYPES = ("key_ms long, kafka_partition int, log_offset long, topic string, line string, station_id long, direction string, "
                 "train_id string, train_status string")
GAP_KEY = ["followed", "topic", "kafka_partition", "log_offset"]
GAP_TYPES = f"followed string, {MESSAGE_TYPES}, until_ms long, withdrawn boolean"


def merge_segments(segments: list[list[list]], limit_ms: int) -> list[list[list]]:
    """Join segments, each a first and a last message, that overlap or follow one another within the limit."""
    merged: list[list[list]] = []
    for first, last in sorted(segments, key=lambda s: s[0][:4]):
        if merged and first[0] - merged[-1][1][0] <= limit_ms:
            merged[-1][1] = max(merged[-1][1], last, key=lambda m: m[:4])
        else:
            merged.append([first, last])
    return merged


def _gaps(segments: list[list[list]], timed_out: bool) -> dict[tuple, tuple[list, int | None]]:
    """Messages followed by a gap beyond the limit, and when it ended. The last one counts once its timer has run out."""
    ends = [following[0][0] for _, following in zip(segments, segments[1:])]
    found = [(last, end) for (_, last), end in zip(segments, [*ends, None]) if end is not None or timed_out]
    return {tuple(last[:4]): (last, end) for last, end in found}


def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, limit_ms: int) -> Iterator[pd.DataFrame]:
    """Gaps of one train or platform that appeared, changed or went with new messages or with time."""
    held = json.loads(state.get[0]) if state.exists else {"segments": [], "timed_out": False}
    before = _gaps(held["segments"], held["timed_out"])
    segments = held["segments"]
    for frame in frames:
        if frame.empty:
            continue
        frame = frame.sort_values(MESSAGE[:4])
        breaks = (frame["key_ms"].diff() > limit_ms).to_numpy().nonzero()[0].tolist()
        rows = lambda at: frame.iloc[at][MESSAGE].astype(object).where(frame.iloc[at][MESSAGE].notna(), None).values.tolist()
        segments = segments + [list(pair) for pair in zip(rows([0, *breaks]), rows([*(b - 1 for b in breaks), len(frame) - 1]))]
    segments = merge_segments(segments, limit_ms)
    left_ms = segments[-1][1][0] + limit_ms - int(time.time() * 1000)
    after = _gaps(segments, left_ms < 0)
    state.update((json.dumps({"segments": segments, "timed_out": left_ms < 0}),))
    if left_ms >= 0:
        state.setTimeoutDuration(left_ms + 1)
    changed = [[key[0], *last, end, False] for at, (last, end) in after.items() if before.get(at) != (last, end)]
    changed += [[key[0], *last, end, True] for at, (last, end) in before.items() if at not in after]
    columns = ["followed", *MESSAGE, "until_ms", "withdrawn"]
    yield pd.DataFrame(changed, columns=columns).astype({"until_ms": "Int64", "station_id": "Int64"})


def start_dwell(arrivals: DataFrame, target: str, checkpoint: str, limit_ms: int = LIMIT_MS, trigger: dict | None = None) -> StreamingQuery:
    """Publish every change to the gaps beyond ``limit_ms`` after distinct arrival messages."""
    moves = arrivals.withColumn("direction", F.coalesce(normalise_direction("direction"), F.lit("b"))).select(*MESSAGE)
    platform = F.to_json(F.struct("line", "station_id", "direction"))
    views = F.array(F.struct(F.lit("train").alias("followed"), F.col("train_id").alias("name")),
                    F.struct(F.lit("platform").alias("followed"), platform.alias("name")))
    gaps = moves.withColumn("view", F.explode(views)).select("view.*", *MESSAGE).groupBy("followed", "name").applyInPandasWithState(
        partial(follow, limit_ms=limit_ms), GAP_TYPES, "held string", "update", GroupStateTimeout.ProcessingTimeTimeout)
    return write_changelog(gaps, target, checkpoint, GAP_KEY, trigger, "dwell")


def dwell_alerts(spark: SparkSession, changes: str, now_ms: int, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Stays longer than ``limit_ms``, with ``left_at`` null while nothing has ended them by ``now_ms``."""
    gaps = read_changelog(spark, changes, GAP_KEY, GAP_TYPES).filter("not withdrawn")
    platforms = gaps.filter("followed = 'platform'").select(*GAP_KEY[1:], F.col("until_ms").alias("taken_ms"))
    stays = gaps.filter("followed = 'train'").join(platforms, GAP_KEY[1:]).withColumn("left_ms", F.least("until_ms", "taken_ms"))
    return stays.filter(F.coalesce("left_ms", F.lit(now_ms)) - F.col("key_ms") > limit_ms).select(
        *[F.col(c) for c in ["topic", "kafka_partition", "log_offset", "line", "station_id", "direction", "train_id", "train_status"]],
        epoch_ms_to_time("key_ms").alias("arrived_at"), epoch_ms_to_time("left_ms").alias("left_at"))


def platform_dwell_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Trains that stood at a platform for over 30 minutes, found by a stream over the arrival log."""
    out = run_folder(spark, "dwell")
    land_logs(spark, base, out, ["arrivals"], CATCH_UP)
    landed = f"{out}/landed/arrivals"
    start_dwell(landed_stream(spark, landed, ARRIVALS_SCHEMA), f"{out}/gaps", f"{out}/checkpoints/dwell", trigger=ONE_BATCH).awaitTermination()
    return dwell_alerts(spark, f"{out}/gaps", landed_table(spark, landed).agg(F.max("key_ms")).first()[0] or 0)


DWELL_ALERTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, log_offset) * REPLACE (CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS direction) FROM arrivals
), n AS (
  SELECT *, lead(key_ms) OVER (PARTITION BY train_id ORDER BY key_ms, kafka_partition, log_offset, topic) AS by_train,
         lead(key_ms) OVER (PARTITION BY line, station_id, direction ORDER BY key_ms, kafka_partition, log_offset, topic) AS by_platform,
         max(key_ms) OVER () AS latest
  FROM m
)
SELECT topic, kafka_partition, log_offset, line, station_id, direction, train_id, train_status, make_timestamp(key_ms * 1000) AS arrived_at,
       make_timestamp(least(by_train, by_platform) * 1000) AS left_at
FROM n WHERE coalesce(least(by_train, by_platform), latest) - key_ms > 1800000
"""
