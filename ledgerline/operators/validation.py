"""Constraint checks for loading an export into a keyed table.

The checks are plain aggregates and filters: duplicate keys are found with a
``groupBy(key)`` over the distinct rows, never by collecting rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constraint_reason(df: DataFrame, key: Sequence[str], not_null: Sequence[str],
                      max_len: Mapping[str, int], out: str = "reason") -> DataFrame:
    """Distinct rows of ``df`` with the first constraint each breaks, or null.

    Order of checks: 'duplicate_key' (the key has more than one distinct row),
    'not_null' (a required column is null), 'too_long' (a text column exceeds its
    length in characters).
    """
    rows = df.dropDuplicates()
    versions = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"))
    checked = rows.join(versions, list(key), "left")
    null_hit: Column = F.lit(False)
    for c in not_null:
        null_hit = null_hit | F.col(c).isNull()
    long_hit: Column = F.lit(False)
    for c, limit in max_len.items():
        long_hit = long_hit | (F.char_length(F.col(c)) > limit)
    reason = (F.when(F.col("_versions") > 1, F.lit("duplicate_key"))
               .when(null_hit, F.lit("not_null"))
               .when(F.coalesce(long_hit, F.lit(False)), F.lit("too_long")))
    return checked.withColumn(out, reason).select(*df.columns, out)


def load_table(df: DataFrame, key: Sequence[str], not_null: Sequence[str],
               max_len: Mapping[str, int], target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted distinct rows, and distinct rejected rows with a ``reason`` column.

    With ``target``, both are written as new versions of ``<target>/accepted`` and
    ``<target>/rejected`` (an earlier load is superseded, not deleted) and the landed tables
    are returned.
    """
    checked = constraint_reason(df, key, not_null, max_len)
    accepted = checked.filter(F.col("reason").isNull()).drop("reason")
    rejected = checked.filter(F.col("reason").isNotNull())
    if target is None:
        return accepted, rejected
    from ledgerline.sinks.tables import read_table_version, write_table
    write_table(accepted, f"{target}/accepted")
    write_table(rejected, f"{target}/rejected")
    spark = df.sparkSession
    return read_table_version(spark, f"{target}/accepted"), read_table_version(spark, f"{target}/rejected")
