"""Loading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import prepare


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_stream_path(base: str, name: str) -> str:
    """Path that a file stream can read for table ``name`` under ``base``.

    A file stream needs a folder or a pattern; the table is one Parquet file or a folder
    named ``<name>.parquet``, and the brace pattern names exactly that entry.
    """
    return f"{base.rstrip('/')}/{name}.{{parquet}}"
