"""Landing message logs once each, without state that grows with the log.

Each micro-batch drops the messages that are already landed. Copies of a message carry the same
event time, so only the landed keys of the days that a batch touches are read. A table has one
folder per day and batch. A batch's folder gets its name when it is complete, in one step, so that
readers, streams included, see whole batches, and a retried batch finds its own work done.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import epoch_ms_to_time
from ledgerline.session import prepare
from ledgerline.sinks.tables import list_children, move_folder
from ledgerline.sources.logs import read_log
from ledgerline.streaming.runner import _start


def once_each(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per message. Nearly all messages differ, so copies are looked for once, after the shuffle."""
    return messages.repartition(*keys).dropDuplicates(list(keys))


def land_batch(batch: DataFrame, target: str, keys: Sequence[str], batch_id: int) -> None:
    """Add the messages of one batch that ``target`` doesn't hold yet; ``key_ms`` gives their day."""
    spark = batch.sparkSession
    dated = batch.withColumn("day", F.to_date(epoch_ms_to_time("key_ms")))
    landed = []
    # One row per day that the batch touches.
    for row in dated.select("day").distinct().collect():
        folder = f"{target}/day={row['day']}"
        landed += [f"{folder}/{name}" for name in list_children(spark, folder) if name != f"batch={batch_id}"]
    fresh = once_each(dated, keys)
    if landed:
        fresh = fresh.join(spark.read.schema(batch.schema).parquet(*landed).select(*keys), list(keys), "left_anti")
    attempt = f"{target}/_attempts/{uuid.uuid4().hex}"
    fresh.select(*batch.columns, "day").write.partitionBy("day").parquet(attempt)
    for name in list_children(spark, attempt):
        if name.startswith("day="):
            move_folder(spark, f"{attempt}/{name}", f"{target}/{name}/batch={batch_id}")


def start_landing(log: DataFrame, target: str, checkpoint: str, keys: Sequence[str], trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Land every message of a log stream once, however late it or a copy of it comes."""
    writer = log.writeStream.option("checkpointLocation", checkpoint) \
                .foreachBatch(lambda batch, batch_id: land_batch(batch, target, keys, batch_id))
    return _start(writer, trigger, name, log.sparkSession)


def landed_stream(spark: SparkSession, target: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed messages as a stream, with ``event_time``. The table may still be empty."""
    prepare(spark)
    log = read_log(spark, f"{target}/day=*/batch=*", stream=True, schema=schema, max_files_per_trigger=max_files_per_trigger)
    return log.withColumn("event_time", epoch_ms_to_time("key_ms"))


def landed_table(spark: SparkSession, target: str) -> DataFrame:
    """All landed messages, with their ``day``."""
    return spark.read.parquet(target).drop("batch")
