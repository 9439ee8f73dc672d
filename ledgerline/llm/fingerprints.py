"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``K`` smallest distinct hashes of a text's shingles, in order. Sketches of
parts merge into that of the whole, and two of them estimate resemblance, containment and the
number of distinct shingles. A text with fewer shingles than ``K`` is held in full, so its
figures are exact. All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import once

K = 128
WORDS = 5
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def sketch(text: Column, words: int = WORDS, k: int = K) -> Column:
    """Sketch of a text. Null and blank texts have an empty one; a text of fewer words has one shingle, all of it."""
    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")
    hashed = once(split, lambda held: F.transform(held, lambda _, i: F.when(
        (i == 0) | (i <= F.size(held) - words), F.xxhash64(F.slice(held, i + 1, words)))))
    return F.slice(F.sort_array(F.array_distinct(F.array_compact(hashed))), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(sketches: DataFrame, key: str, column: str = "sketch", k: int = K) -> DataFrame:
    """One sketch per ``key``; groups of any size are cut to ``k`` hashes before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy("hash"))
    smallest = sketches.select(key, F.explode(column).alias("hash")).distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of all shingles of both texts that both have; 1 for two empty texts."""
    return once(merge(a, b, k), lambda whole: F.when(F.size(whole) == 0, 1.0).otherwise(
        F.size(F.array_intersect(whole, F.array_intersect(a, b))) / F.size(whole)))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as text: its hashes, parted by blanks."""
    return F.array_join(a.cast("array<string>"), " ")
