"""Record-level operators: parsing message text, splitting off bad records,
labelling rows by flags and routing messages by topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import (
    CALL_FIELDS, CALL_TIME_FORMAT, CALL_TIME_PATTERN, CALL_TOPIC, CALL_WIRE_SCHEMA,
    FLAG_ORDER,
)


def parse_json_column(df: DataFrame, schema: T.StructType, value: str = "value",
                      into: str = "_parsed") -> DataFrame:
    """Parse the text column ``value`` against ``schema`` into struct column ``into``.

    Adds ``<into>_ok``: true when the text is one well-formed JSON object. Fields are matched by
    exact name; missing fields and JSON nulls become null. Malformed text (truncated, empty, an
    array or a scalar) leaves ``<into>_ok`` false instead of failing the job.
    """
    # Spark ignores what follows a complete value. So the text is parsed as an element of an array
    # that ends with the text's own hash: both are found only if the text is one whole value.
    text = F.btrim(F.col(value).cast("string"), F.lit(" \t\r\n"))
    end = F.xxhash64(text).cast("string")
    ended = T.StructType([*schema.fields, T.StructField("_end", T.StringType())])
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), end, F.lit('"}]')), T.ArrayType(ended), {"allowSingleQuotes": "false"})
    is_object = ((F.size("_elements") == 2) & F.get("_elements", F.lit(0)).isNotNull()
                 & (F.get("_elements", F.lit(1))["_end"] == end) & text.startswith("{") & text.endswith("}"))
    # The parse goes through a one-element generator so that it runs once per row: a plain
    # projection would be copied into every filter pushed below it.
    once = df.select("*", F.explode(F.array(parsed)).alias("_elements"))
    return once.withColumns({into: F.get("_elements", F.lit(0)), f"{into}_ok": F.coalesce(is_object, F.lit(False))}).drop("_elements")


def reject_reason(value: str | Column = "value") -> Column:
    """Why a message text could not be parsed: 'null', 'empty' (blank) or 'malformed'."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v.isNull(), F.lit("null"))
             .when(v.rlike(r"^\s*$"), F.lit("empty"))
             .otherwise(F.lit("malformed")))


def split_bad_records(df: DataFrame, schema: T.StructType, value: str = "value",
                      keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split a log into parsed rows (``keep`` columns plus the schema's fields) and rejects.

    Rejects keep ``keep`` columns, the raw ``value`` and a ``reason``. Together the two outputs
    partition the input rows.
    """
    parsed = parse_json_column(df, schema, value)
    good = parsed.filter(F.col("_parsed_ok")).select(
        *keep, *[F.col(f"_parsed.{f.name}").alias(f.name) for f in schema.fields])
    bad = parsed.filter(~F.col("_parsed_ok")).select(
        *keep, F.col(value), reject_reason(value).alias("reason"))
    return good, bad


def typed_call_time(col: str | Column) -> Column:
    """call_date_time text to a UTC timestamp, null unless it has the exact form yyyy-MM-ddTHH:mm:ss.SSS."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(CALL_TIME_PATTERN), F.try_to_timestamp(c, F.lit(CALL_TIME_FORMAT)))


def parse_calls(feed: DataFrame, topic: str | None = CALL_TOPIC,
                keep: Sequence[str] = ("msg_id", "topic", "kafka_partition", "log_offset"),
                fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Typed call rows from a call log: one row per message whose value is a JSON object.

    ``topic=None`` reads every topic. Repeated messages stay separate rows. Only ``fields``
    are extracted; whether a value is a well-formed object is decided on the whole text.
    """
    df = feed if topic is None else feed.filter(F.col("topic") == topic)
    wire = T.StructType([f for f in CALL_WIRE_SCHEMA.fields if f.name in fields])
    good, _ = split_bad_records(df, wire, "value", keep)
    if "call_date_time" in fields:
        good = good.withColumn("call_date_time", typed_call_time("call_date_time"))
    return good.select(*keep, *[f for f in CALL_FIELDS if f in fields])


def call_rejects(feed: DataFrame, topic: str | None = None) -> DataFrame:
    """Call messages that cannot be parsed, with their log position and a reason."""
    df = feed if topic is None else feed.filter(F.col("topic") == topic)
    _, bad = split_bad_records(df, CALL_WIRE_SCHEMA, "value",
                               ("msg_id", "topic", "kafka_partition", "log_offset"))
    return bad


def first_flag(flags: Sequence[str] = FLAG_ORDER) -> Column:
    """Name of the first flag column that is true, else null."""
    expr = None
    for flag in flags:
        expr = (F.when(F.col(flag), F.lit(flag)) if expr is None
                else expr.when(F.col(flag), F.lit(flag)))
    return expr


def label_by_flags(df: DataFrame, flags: Sequence[str] = FLAG_ORDER, out: str = "line") -> DataFrame:
    """Label each row by its first true flag (in ``flags`` order); rows with none are dropped."""
    return df.withColumn(out, first_flag(flags)).filter(F.col(out).isNotNull())


def members_by_flags(df: DataFrame, flags: Sequence[str] = FLAG_ORDER, out: str = "line") -> DataFrame:
    """One row per row and flag that is true, with the flag's name in ``out``."""
    chosen = F.filter(F.array(*[F.when(F.col(f), F.lit(f)) for f in flags]),
                      lambda x: x.isNotNull())
    return df.withColumn(out, F.explode(chosen))


def route(df: DataFrame, rules: Sequence[tuple[str, str]], col: str = "topic",
          out: str = "kind") -> DataFrame:
    """Classify rows by the first rule whose text ``col`` contains (case-sensitive); else null."""
    expr = None
    for needle, kind in rules:
        cond = F.col(col).contains(needle)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return df.withColumn(out, expr)


def merge_streams(frames: dict[str, DataFrame], kind: str = "kind") -> DataFrame:
    """Union differently shaped frames by column name, tagging each row with its frame's name."""
    merged = None
    for name, frame in frames.items():
        tagged = frame.select(F.lit(name).alias(kind), *frame.columns)
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    return merged


def expand_counts(df: DataFrame, count: str, out: str = "seq") -> DataFrame:
    """Turn a row with count n into n rows numbered 1..n; counts of 0 or null give no rows."""
    return (df.filter(F.col(count) > 0)
              .withColumn(out, F.explode(F.sequence(F.lit(1), F.col(count).cast("int")))))
