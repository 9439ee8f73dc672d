"""File sources: a JSON file holding one array of records, and header CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of JSON files each holding one array of objects, spread over many lines.

    A multi-line JSON file cannot be split, so each file is read by one task; keep such
    files to lookup-table size and land large data as line-delimited JSON or Parquet.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("primitivesAsString", True)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of header CSV files. With a schema nothing is inferred; empty fields are null."""
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
