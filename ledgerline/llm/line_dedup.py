"""Deleting runs of lines that already stand earlier in the corpus.

Blank lines don't count: neighbours are lines with nothing but blank lines between them. Every two
neighbouring lines hash to one value, and every value is compared with its first place in the corpus.
A run that stands earlier consists of such pairs, so all of it goes, wherever its parts stand besides.
A line of ``PASSAGE_WORDS`` words or ``PASSAGE_CHARS`` characters (not all scripts part words) is a
passage, which also has a value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import once
from ledgerline.sinks.tables import materialize

GUARANTEED = 2
PASSAGE_WORDS = 50
PASSAGE_CHARS = 500


def _written(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r")) != ""


def _passage(line: Column) -> Column:
    # Words are only counted where the length leaves it open.
    return F.when(F.length(line) >= PASSAGE_CHARS, True).when(F.length(line) < 2 * PASSAGE_WORDS - 1, False).otherwise(
        F.size(F.split(F.trim(line, F.lit(" \t\r")), r"\s+")) >= PASSAGE_WORDS)


def _marks(lines: Column) -> Column:
    """A key for every two neighbouring lines and every passage, with the numbers of its first and last line."""
    mark = lambda key, line, last: F.struct(key.alias("key"), line.alias("line"), last.alias("last"))
    pairs = F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0))),
                        lambda x, i: mark(F.xxhash64(x["hash"], F.get(lines, i + 1)["hash"]), i, i + 1))
    passages = F.transform(lines, lambda x, i: F.when(x["passage"], mark(x["hash"], i, i)))
    return F.concat(pairs, F.filter(passages, lambda x: x.isNotNull()))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus.

    Gives one row per input row: ``doc`` (its columns), ``text`` (what is left), ``n_lines`` and
    ``n_removed``. Earlier means in a document with a smaller id, or further up in the same one;
    null ids come last, and of repeated rows one keeps its lines. Runs of ``GUARANTEED`` lines or
    more and single lines that are passages always go, with the blank lines in and below them.
    Other single lines and texts of blank lines stay. A null text has no lines and stays null.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.lit("")).alias("id_key"))
    lines = F.split("text", "\n")
    written = F.transform(F.filter(lines, _written), lambda x: F.struct(F.xxhash64(x).alias("hash"), _passage(x).alias("passage")))
    marks = rows.select("doc_id", "id_key", "text_key", F.explode(once(written, _marks)).alias("mark"))
    marks = marks.select("mark.key", F.struct(F.isnull("doc_id"), "doc_id", "id_key", "text_key", "mark.line").alias("place"), "mark.last")
    marks = materialize(marks, "line-marks")
    first = marks.groupBy("key").agg(F.count("*").alias("places"), F.min("place").alias("first")).filter("places > 1").drop("places")
    later = marks.join(first, "key").filter(F.col("place") > F.col("first"))
    run = later.select("place.id_key", "place.text_key", F.explode(F.sequence("place.line", "last")).alias("line"))
    removed = run.groupBy("id_key", "text_key").agg(F.array_sort(F.collect_set(F.col("line").cast("int"))).alias("removed"))
    # A row that repeats another's id and text loses all lines, if it has two or more or is a passage.
    copy = F.row_number().over(Window.partitionBy("id_key", "text_key").orderBy("text_key"))
    repeated = (F.col("copy") > 1) & F.exists(lines, _written) & ((F.size(lines) > 1) | F.exists(lines, _passage))
    # Blank lines go with the line above them, those at the top with the first line.
    numbers = F.filter(F.transform(lines, lambda x, i: F.when(_written(x), i)), lambda i: i.isNotNull())
    starts = F.concat(F.array(F.lit(0)), F.slice(numbers, 2, F.size(lines)), F.array(F.size(lines)))
    gone = once(starts, lambda held: F.flatten(F.transform("removed", lambda i: F.sequence(F.get(held, i), F.get(held, i + 1) - 1))))
    # What is kept lies between neighbouring removed lines, with bounds before the first and after the last line.
    bounds = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size(lines)))
    gaps = once(F.struct(lines.alias("lines"), bounds.alias("bounds")), lambda held: F.transform(
        F.slice(held["bounds"], 1, F.size("gone") + 1),
        lambda at, i: F.slice(held["lines"], at + 2, F.get(held["bounds"], i + 1) - at - 1)))
    left = rows.join(removed, ["id_key", "text_key"], "left") \
               .select("doc", "text", F.when(F.isnotnull("removed"), gone).alias("gone"), copy.alias("copy"))
    return left.select("doc", F.when(repeated, "").when(F.isnull("gone"), F.col("text")).otherwise(F.array_join(F.flatten(gaps), "\n")).alias("text"),
                       F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                       F.when(repeated, F.size(lines)).otherwise(F.coalesce(F.size("gone"), F.lit(0))).alias("n_removed"))
