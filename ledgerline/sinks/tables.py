"""Writing tables without ever deleting what is already there.

Each write of a table lands as a new ``version=<n>`` folder under the table's path and
readers take the latest complete version (one with Spark's success marker). A rerun
therefore replaces the table for every reader without removing earlier output, and a
half-written version is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                max_records_per_file: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path`` and return that folder.

    Nothing is overwritten: read the table back with :func:`read_table_version`.
    """
    target = f"{path}/version={next_version(df.sparkSession, path)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(target)
    return target


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name in one step, unless that name is taken."""
    fs, hpath = _fs(spark, target)
    if not fs.exists(hpath):
        fs.mkdirs(hpath.getParent())
        fs.rename(_fs(spark, source)[1], hpath)


def _versions(spark: SparkSession, target: str) -> list[tuple[int, str, bool]]:
    """(number, folder name, complete) of every version folder under ``target``.

    A folder is ``version=<n>`` or, for a retried write of the same version,
    ``version=<n>-<attempt>``.
    """
    found = []
    for name in list_children(spark, target):
        if name.startswith("version="):
            number = int(name.split("=", 1)[1].split("-", 1)[0])
            found.append((number, name, path_exists(spark, f"{target}/{name}/_SUCCESS")))
    return found


def next_version(spark: SparkSession, target: str) -> int:
    versions = _versions(spark, target)
    return max(n for n, _, _ in versions) + 1 if versions else 0


def latest_version_folder(spark: SparkSession, target: str) -> str | None:
    """Path of the greatest complete version under ``target``, or None."""
    complete = sorted((n, name) for n, name, done in _versions(spark, target) if done)
    return f"{target}/{complete[-1][1]}" if complete else None


def read_table_version(spark: SparkSession, target: str) -> DataFrame:
    """The latest complete version of a table written by :func:`write_table`."""
    folder = latest_version_folder(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no complete version under {target}")
    return spark.read.parquet(folder)


read_latest_version = read_table_version


def materialize(df: DataFrame, job: str = "intermediate") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and read it back.

    Used where a computed table feeds two branches of a plan: it is computed once, and its
    lineage is cut, so a lost executor does not force the inputs to be read again.
    A streaming frame is returned unchanged.
    """
    if df.isStreaming:
        return df
    from ledgerline.session import run_folder
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
