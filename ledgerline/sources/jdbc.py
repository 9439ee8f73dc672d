"""Incremental capture from a database table by an increasing id column over JDBC.

The upper bound is fixed before reading, the range predicate is pushed to the database,
and the read is split into ranges so several tasks fetch in parallel. The caller stores
the returned mark only after the rows are committed, so a crash repeats the same range
instead of skipping it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_incremental(spark: SparkSession, url: str, table: str, column: str, after: int | None,
                     properties: Mapping[str, str] | None = None, partitions: int = 8,
                     fetchsize: int = 500) -> tuple[DataFrame, int | None]:
    """Rows with ``column`` above ``after`` (all rows when None) up to the current maximum,
    and the next mark (``after`` when nothing is new)."""
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    floor = after if after is not None else None
    bound_query = f"(SELECT MAX({column}) AS top FROM {table}) bounds"
    top = spark.read.jdbc(url, bound_query, properties=props).first()["top"]
    if top is None or (floor is not None and top <= floor):
        return spark.read.jdbc(url, table, properties=props).filter(F.lit(False)), after
    low = (floor + 1) if floor is not None else spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS low FROM {table}) bounds", properties=props).first()["low"]
    rows = spark.read.jdbc(url, table, column=column, lowerBound=low, upperBound=int(top) + 1,
                           numPartitions=partitions, properties=props)
    rows = rows.filter((F.col(column) >= F.lit(low)) & (F.col(column) <= F.lit(top)))
    return rows, int(top)
