"""Mixing sources to target weights by fitting each source's word budget.

Each source gets a share of all words by its weight, at most ``most_copies`` times what it has.
A budget is met with whole copies of the source and, for the rest, with some documents taken once
more. Those are found on counts of documents by exact length: each length gives its share rounded
down, and a bounded-knapsack dynamic program fits the remaining budget, to the word where lengths
allow. The documents of each length are then picked by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sinks.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
KNAPSACK_BUDGET = 1 << 16
SLOT_DOCUMENTS = 10_000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size), which together keep the total size.

    Sources in code point order, null last, take the weights in turn. No target exceeds
    ``most_copies`` times its source's size; what is over goes to the other sources by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cap = most_copies * F.col("source_size")
    # By rising cap per weight, a source is capped if the level that the rest would share reaches its cap.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
                   .withColumn("cap", cap)
                   .withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
                   .withColumn("turn", F.row_number().over(by_cap)))
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("turn", "level"))
    level = F.min(free).over(everything)["level"]
    return ranked.select("source", "source_size",
                         F.coalesce(F.least(F.col("cap").cast("double"), level * F.col("weight")), F.col("cap").cast("double")).alias("target"))


def fill_budget(size: np.ndarray, room: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``.

    A bounded knapsack: each length is cut into parcels of 1, 2, 4... documents, and for every sum
    the first parcel that reaches it is kept.
    """
    taken = np.zeros(len(size), np.int64)
    parcel_of = np.full(budget + 1, -1, np.int32)
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    parcels: list[tuple[int, int]] = []
    for i in np.argsort(-size, kind="stable"):
        left = min(int(room[i]), budget // int(size[i])) if size[i] else 0
        step = 1
        while left > 0 and not reached[budget]:
            step = min(step, left)
            words = step * int(size[i])
            fresh = reached[:budget + 1 - words] & ~reached[words:]
            parcel_of[words:][fresh] = len(parcels)
            reached[words:] |= fresh
            parcels.append((int(i), step))
            left, step = left - step, step * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, step = parcels[parcel_of[at]]
        taken[i] += step
        at -= step * int(size[i])
    return taken


def plan_lengths(size: np.ndarray, count: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """Whole copies of a source, and how many documents of each length to take once more."""
    total = int((size * count).sum())
    extra = np.zeros(len(size), np.int64)
    if not total:
        return 0, extra
    copies, budget = divmod(round(target), total)
    share = count * (budget / total)
    extra = np.minimum(np.floor(share).astype(np.int64), count)
    left = budget - int((extra * size).sum())
    for i in np.argsort(extra - share, kind="stable"):
        if left - size[i] >= KNAPSACK_BUDGET and extra[i] < count[i]:
            extra[i] += 1
            left -= int(size[i])
    return copies, extra + fill_budget(size, count - extra, max(left, 0))


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    copies, extra = plan_lengths(rows["size"].to_numpy(), rows["count"].to_numpy(), rows["target"].iloc[0])
    return rows.assign(copies=copies, extra=extra)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 0,
                carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """How many times the mix takes each document.

    Gives one row per input row: ``doc`` (the ``carried`` columns of the row, all by default), ``size`` (its words, 0 for a
    null text), ``source_size``, ``target`` and ``copies``. The same rows and seed give the same
    mix. Null sources form one source; texts without words are taken as often as their source is
    copied whole. A source's counts by length have fewer rows than the square root of twice its
    words, so one task can plan a source of any size.
    """
    rows = materialize(docs.select(F.struct(*carried).alias("doc"), "source", word_count(F.col("text")).alias("size"),
                                   F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "mix-rows")
    lengths = rows.groupBy("source", "size").count()
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")), weights, most_copies)
    same = lambda a, b, *more: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"] if "size" in b.columns else F.lit(True))
    planned = lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    kind = rows.schema["source"].dataType.simpleString()
    plan = materialize(planned.groupBy("source").applyInPandas(
        _plan, f"source {kind}, size long, count long, source_size long, target double, copies long, extra long"), "mix-plan")
    # A length that many documents share is dealt into slots, each of which takes its part of the extra documents.
    placed = rows.join(plan, same(rows, plan)).drop(plan["source"]).drop(plan["size"]) \
                 .withColumn("slot", F.pmod("draw", F.ceil(F.col("count") / SLOT_DOCUMENTS)))
    slots = placed.filter("extra > 0 and extra < count").groupBy("source", "size", "slot") \
                  .agg(F.count("*").alias("here"), F.first("extra").alias("extra"), F.first("count").alias("count"))
    upto = F.sum("here").over(Window.partitionBy("source", "size").orderBy("slot"))
    part = lambda n: F.floor(n * F.col("extra") / F.col("count"))
    quota = slots.withColumn("upto", upto).select("source", "size", "slot", (part(F.col("upto")) - part(F.col("upto") - F.col("here"))).alias("quota"))
    place = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("draw", "doc"))
    whole = placed.filter("extra = 0 or extra = count").withColumn("more", F.when(F.col("extra") > 0, 1).otherwise(0))
    some = placed.filter("extra > 0 and extra < count").withColumn("place", place)
    some = some.join(quota, same(some, quota) & (some["slot"] == quota["slot"])) \
               .drop(quota["source"]).drop(quota["size"]).drop(quota["slot"]) \
               .withColumn("more", (F.col("place") <= F.col("quota")).cast("int"))
    columns = ["doc", "size", "source_size", "target", (F.col("copies") + F.col("more")).alias("copies")]
    return whole.select(*columns).union(some.select(*columns))
