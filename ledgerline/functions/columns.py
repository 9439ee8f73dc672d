"""Scalar column functions used by the station board, the demand model and the incident job.

Each returns a Column built from Spark built-ins, never a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import SUMMER_MONTHS, WINTER_MONTHS


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def slug(col: str | Column) -> Column:
    """Machine name of a station: lower-cased, '/' as '_and_', spaces and '-' as '_', no apostrophes."""
    lowered = F.lower(_c(col))
    return F.translate(F.replace(lowered, F.lit("/"), F.lit("_and_")), " -'", "__")


def status_label(col: str | Column) -> Column:
    """Show a status code with spaces for underscores, case kept ('in_service' -> 'in service')."""
    return F.replace(_c(col), F.lit("_"), F.lit(" "))


def title_label(col: str | Column) -> Column:
    """Spaces for underscores, then each word capitalised ('partly_cloudy' -> 'Partly Cloudy')."""
    return F.initcap(status_label(col))


def display_label(col: str | Column, title: bool = False) -> Column:
    """Label shown on the board for a status code; ``title`` capitalises each word."""
    return title_label(col) if title else status_label(col)


def entity_code(group: str | Column, number: str | Column) -> Column:
    """Code of an entity in a group: upper-case initial of the group, 'L', number of at least 3 digits.

    ``number`` may be text of any number of digits.
    """
    digits = _c(number).cast("string")
    return F.concat(F.upper(F.substring(_c(group), 1, 1)), F.lit("L"),
                    F.lpad(digits, F.greatest(F.length(digits), F.lit(3)), F.lit("0")))


def map_values(col: str | Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Look a value up in a fixed mapping; values not in it (and null) give ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.try_element_at(F.create_map(*pairs), _c(col))
    return found if default is None else F.coalesce(found, F.lit(default))


def epoch_ms_to_time(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp instant."""
    return F.timestamp_millis(_c(col))


def time_to_epoch_ms(col: str | Column) -> Column:
    """Timestamp to epoch milliseconds, rounding sub-millisecond parts half to even."""
    micros = F.unix_micros(_c(col)).cast("decimal(24,3)")
    return F.bround(micros / F.lit(1000), 0).cast("bigint")


def round_half_even(col: str | Column) -> Column:
    """Round to a whole number with halves to even (602.5 -> 602), as a BIGINT; null stays null."""
    return F.bround(_c(col), 0).cast("bigint")


def truncate_to_int(col: str | Column) -> Column:
    """Truncate toward zero (-3.7 -> -3)."""
    return _c(col).cast("double").cast("int")


def weekday(col: str | Column) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(_c(col))


def day_type(weekday_col: Column) -> Column:
    """'weekday' for Monday-Friday, 'saturday', 'sunday'."""
    return (F.when(weekday_col <= 4, F.lit("weekday"))
            .when(weekday_col == 5, F.lit("saturday"))
            .otherwise(F.lit("sunday")))


def season(month_col: str | Column, winter: Sequence[int] = WINTER_MONTHS,
           summer: Sequence[int] = SUMMER_MONTHS) -> Column:
    """'winter', 'summer' or 'other' for a 1-based month number."""
    m = _c(month_col)
    return (F.when(m.isin(list(winter)), F.lit("winter"))
            .when(m.isin(list(summer)), F.lit("summer"))
            .otherwise(F.lit("other")))


def calendar_parts(df: DataFrame, time: str, prefix: str = "") -> DataFrame:
    """Add hour, weekday, day type, start of day, top-of-hour flag and season of ``time``."""
    t = F.col(time)
    wd = weekday(t)
    return (df.withColumn(f"{prefix}hour", F.hour(t))
              .withColumn(f"{prefix}weekday", wd)
              .withColumn(f"{prefix}day_type", day_type(wd))
              .withColumn(f"{prefix}day_start", F.date_trunc("day", t))
              .withColumn(f"{prefix}top_of_hour", (F.minute(t) == 0) & (F.second(t) == 0))
              .withColumn(f"{prefix}season", season(F.month(t))))
