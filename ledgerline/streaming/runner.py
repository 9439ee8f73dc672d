"""Starting, running and stopping streaming queries, and the two table sinks they share.

* Snapshot sink: each trigger writes the whole result table as a new version folder
  (a retried trigger writes a new attempt folder of the same version); readers take the
  latest complete version, so a reader never sees a half-written or mixed snapshot and no
  rows of an earlier snapshot remain in view.
* Changelog sink: each trigger writes the rows that changed to a new attempt folder of its
  batch; readers take a batch's last complete attempt, so a retry replaces what it wrote
  before. Every ``COMPACT_EVERY`` batches the current rows are written as a base, and readers
  add only the batches after it, so reading doesn't slow down with age. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sinks.tables import latest_version_folder, list_children, make_folder, path_exists, read_latest_version

# The trigger of a long-running job, and the one that drains what is available and stops.
PROCESSING_TRIGGER = {"processingTime": "15 seconds"}
CATCH_UP = {"availableNow": True}
COMPACT_EVERY = 20


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Cut the state of queries started inside into ``most`` parts, or fewer if the session shuffles to fewer.

    A query keeps the number it was first started with, also after a restart.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _start(writer, trigger: dict | None, name: str | None, spark: SparkSession | None = None
           ) -> StreamingQuery:
    writer = writer.trigger(**(trigger or PROCESSING_TRIGGER))
    if name:
        active = {q.name for q in spark.streams.active} if spark is not None else set()
        if name in active:
            name = f"{name}-{uuid.uuid4().hex[:8]}"
        writer = writer.queryName(name)
    return writer.start()


def write_snapshot(df: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                   name: str | None = None, transform: Callable[[DataFrame], DataFrame] | None = None
                   ) -> StreamingQuery:
    """Write the whole result of an aggregating stream on every trigger as version ``batch_id``.

    ``transform`` runs on each batch's rows before they are written (a hook for callers).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        attempt = uuid.uuid4().hex[:12]
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("errorifexists").parquet(f"{target}/version={batch_id}-{attempt}")

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger, name, df.sparkSession)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The latest complete snapshot written by :func:`write_snapshot`."""
    return read_latest_version(spark, target)


def _numbered(name: str) -> int:
    """The number in a folder name such as ``batch_id=7`` or ``version=7-3f``."""
    return int(name.split("=", 1)[1].split("-", 1)[0])


def _base(spark: SparkSession, target: str) -> tuple[str | None, int]:
    """Folder of a changelog's last compacted base, and the last batch that it covers (-1 without one)."""
    folder = latest_version_folder(spark, f"{target}/_base")
    return folder, -1 if folder is None else _numbered(folder.rsplit("/", 1)[1])


def last_batch(spark: SparkSession, target: str) -> int:
    """Number of the newest batch of a changelog, -1 before the first."""
    return max((_numbered(x) for x in list_children(spark, target) if x.startswith("batch_id=")), default=-1)


def changes_after(spark: SparkSession, target: str, batch_id: int, before: float = float("inf")) -> DataFrame | None:
    """The rows of all batches after ``batch_id`` and ``before`` another, with their ``batch_id``; None if there are none."""
    found = []
    for name in list_children(spark, target):
        if name.startswith("batch_id=") and batch_id < _numbered(name) < before:
            attempts = sorted(list_children(spark, f"{target}/{name}"), key=_numbered)
            complete = [x for x in attempts if path_exists(spark, f"{target}/{name}/{x}/_SUCCESS")]
            found += [f"{target}/{name}/{x}" for x in complete[-1:]]
    return spark.read.option("basePath", target).parquet(*found).drop("attempt") if found else None


def publish_changes(rows: DataFrame, target: str, batch_id: int, keys: Sequence[str],
                    on_change: Callable[[DataFrame, int], None] | None = None) -> None:
    """Write the changed rows of one batch, each with its own ``keys``; a retry replaces them.

    ``on_change`` then gets the written rows and the batch number, once for each batch. Only a crash
    within that call or right after it makes it come again, with the same number.
    """
    spark, folder = rows.sparkSession, f"{target}/batch_id={batch_id}"
    attempt = f"{folder}/attempt={len(list_children(spark, folder))}"
    rows.write.mode("errorifexists").parquet(attempt)
    # Earlier batches are committed, so they can't be retried any more.
    if batch_id - 1 - _base(spark, target)[1] >= COMPACT_EVERY:
        current = read_changelog(spark, target, keys, before=batch_id)
        current.write.mode("errorifexists").parquet(f"{target}/_base/version={batch_id - 1}-{uuid.uuid4().hex[:12]}")
    handled = f"{target}/_handled/{batch_id}"
    if on_change and not path_exists(spark, handled):
        on_change(spark.read.parquet(attempt), batch_id)
        make_folder(spark, handled)


def write_changelog(df: DataFrame, target: str, checkpoint: str, keys: Sequence[str], trigger: dict | None = None,
                    name: str | None = None, mode: str = "update",
                    on_change: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Publish the rows that each trigger changed, as :func:`publish_changes` does."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_changes(batch, target, batch_id, keys, on_change)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger, name, df.sparkSession)


def read_changelog(spark: SparkSession, target: str, keys: Sequence[str],
                   schema: T.StructType | None = None, before: float = float("inf")) -> DataFrame:
    """The current rows of a changelog, or those ``before`` some batch: the last published one per key.

    When nothing has been published yet and ``schema`` (of the published rows) is given,
    the result is empty with that schema.
    """
    folder, covered = _base(spark, target)
    log = changes_after(spark, target, covered, before)
    if folder is not None:
        base = spark.read.parquet(folder)
        log = base.withColumn("batch_id", F.lit(-1)) if log is None else log.unionByName(base.withColumn("batch_id", F.lit(-1)))
    if log is None:
        if schema is None:
            raise FileNotFoundError(f"no complete batch under {target}")
        return spark.createDataFrame([], schema)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id"))
    return log.groupBy(*keys).agg(last.alias("_last")).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def write_files(df: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                name: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to Parquet files; the file sink's log makes each batch land exactly once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", target)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, trigger, name, df.sparkSession)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query stops; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))


def run_queries(spark: SparkSession, starters: Sequence[Callable[[], StreamingQuery]],
                drain: bool = False) -> list[StreamingQuery]:
    """Start several queries together and wait until any of them stops.

    With ``drain`` (the catch-up trigger) the others are then awaited, since each stops once
    its input is read. Otherwise the first stop ends the job: the others are stopped and a
    failure is re-raised. Each query keeps its own checkpoint, so a restart resumes all.
    """
    # Forget queries that ended earlier in the session, or waiting for any end would return at once.
    spark.streams.resetTerminated()
    queries = [start() for start in starters]
    try:
        spark.streams.awaitAnyTermination()
        if drain:
            await_all(queries)
    finally:
        if not drain:
            for query in queries:
                if query.isActive:
                    query.stop()
        spark.streams.resetTerminated()
    for query in queries:
        if query.exception():
            raise RuntimeError(str(query.exception()))
    return queries


def require_inputs(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail before starting when an input log (a path or a pattern) matches nothing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        found = hpath.getFileSystem(conf).globStatus(hpath)
        if found is None or len(found) == 0:
            missing.append(path)
    if missing:
        raise FileNotFoundError(f"input logs not found: {missing}")


def keep_refreshed(spark: SparkSession, starters: Sequence[Callable[[], StreamingQuery]], refresh: Callable[[], None],
                   seconds: float = 15.0, until: Callable[[], bool] | None = None) -> None:
    """Run several queries, and ``refresh`` what is built from them every ``seconds``.

    Ends when a query stops, raising its failure, or when ``until`` gives true; all queries are then stopped.
    """
    queries = [start() for start in starters]
    try:
        while all(query.isActive for query in queries) and not (until and until()):
            refresh()
            time.sleep(seconds)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        if query.exception():
            raise RuntimeError(str(query.exception()))
    refresh()
