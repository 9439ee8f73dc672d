"""Registry-framed Avro messages: a zero magic byte, a 4-byte big-endian schema id, then
the Avro binary body. Encoding and decoding use Spark's Avro functions, which need the Spark
Avro package on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _avro_functions():
    try:
        from pyspark.sql.avro.functions import from_avro, to_avro
    except ImportError as err:
        raise RuntimeError("Avro support needs PySpark's Avro functions") from err
    return to_avro, from_avro


def frame(body: Column, schema_id: int) -> Column:
    """Prefix an Avro body with the registry header for ``schema_id``."""
    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    return F.concat(header, body)


def avro_available(spark) -> bool:
    """Whether Spark's Avro functions can run in this session."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def avro_messages(df: DataFrame, key_schema: str, value_schema: str, schema_ids: Mapping[str, int],
                  keep: list[str] | None = None) -> DataFrame:
    """Rows as framed Avro messages: ``key`` and ``value`` encoded from the columns named by
    the two record schemas, plus the ``keep`` columns.

    Fails with a clear error when the Spark Avro package is not on the classpath.
    """
    keep = keep or []
    key_fields = [f["name"] for f in json.loads(key_schema)["fields"]]
    value_fields = [f["name"] for f in json.loads(value_schema)["fields"]]
    if not avro_available(df.sparkSession):
        raise RuntimeError("publishing Avro messages needs the Spark Avro package (spark-avro) on the classpath")
    to_avro, _ = _avro_functions()
    bodies = df.select(*keep, to_avro(F.struct(*key_fields), key_schema).alias("_key"),
                       to_avro(F.struct(*value_fields), value_schema).alias("_value"))
    return bodies.select(*keep, frame(F.col("_key"), schema_ids["key"]).alias("key"),
                         frame(F.col("_value"), schema_ids["value"]).alias("value"))


def read_avro_log(log: DataFrame, schemas_by_id: Mapping[int, str]) -> DataFrame:
    """Decode framed Avro values of a log, choosing the reader schema by the framed id.

    Returns one column per schema id (``record_<id>``), null where the id differs.
    """
    _, from_avro = _avro_functions()
    schema_id = F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("int")
    body = F.expr("substring(value, 6)")
    decoded = [F.when(schema_id == F.lit(i), from_avro(body, s)).alias(f"record_{i}")
               for i, s in schemas_by_id.items()]
    return log.select("*", schema_id.alias("schema_id"), *decoded)
