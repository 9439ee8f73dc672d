"""Packing tokenized documents into sequences of fixed length by a grouping genetic algorithm.

Documents longer than a sequence are cut; pieces that fill a sequence stand alone. The others are
dealt by hash into shards of some thousand pieces. Each shard is packed by a few islands: an
island breeds packings by injecting whole well-filled sequences of one packing into another,
removing what is then there twice, and putting displaced pieces where they fit best. Between
epochs, each island passes its best packing on to the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import byte_bpe
from ledgerline.sinks.tables import materialize

SHARD_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 5
GENERATIONS = 12

def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter than ``most``."""
    first = length % most or most
    return [(0, min(first, length))] + [(start, most) for start in range(first, length, most)]


def tokenize(docs: DataFrame, tokenizer_path: str, length: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` token ids for every document, each document ending with ``end``.

    Gives ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.
    A null or empty text is one piece holding only ``end``. The tokenizer's control strings in a text get
    their own ids, and texts and runs of white space may have any length. ``tokenizer_path`` names a
    byte-level BPE tokenizer's JSON file that the driver can read; its contents (under 2 MB) go to the executors.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(tokenizer.value).encode
        for batch in batches:
            for low in range(0, len(batch), 512):
                part = batch.slice(low, 512)
                rows, ids = [], []
                for i, text in enumerate(part.column("text")):
                    tokens = np.append(encode(text.as_py() or ""), end).astype("<u4")
                    for piece, (start, size) in enumerate(cut(len(tokens), length)):
                        own = tokens[start:start + size]
                        rows.append((i, piece, start, size, zlib.crc32(own.tobytes())))
                        if with_ids:
                            ids.append(own.astype(np.int32))
                owner, *columns = np.array(rows, np.int64).reshape(-1, 5).T
                arrays = [part.column("doc_id").take(pa.array(owner)), *map(pa.array, columns)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    at = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(ids))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = f"doc_id {kind}, piece long, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("piece", F.col("piece").cast("int"))


def best_fit(bins: np.ndarray, items: np.ndarray, lengths: np.ndarray, free: np.ndarray, capacity: int) -> int:
    """Put ``items`` in turn where they leave the least room, opening bins as needed.

    ``free`` holds the room left in the bins that are open; ``bins`` gets the bin of each item.
    Returns the number of bins. Bit ``r`` of a mask says whether a bin with room ``r`` is open.
    """
    by_room: dict[int, list[int]] = {}
    mask = 0
    for at in np.flatnonzero(free).tolist():
        by_room.setdefault(int(free[at]), []).append(at)
    for room in by_room:
        mask |= 1 << room
    count = len(free)
    for item, size in zip(items.tolist(), lengths[items].tolist()):
        fitting = mask >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            held = by_room[room]
            at = held.pop()
            if not held:
                mask ^= 1 << room
        else:
            at, room, count = count, capacity, count + 1
        bins[item] = at
        room -= size
        if room:
            held = by_room.setdefault(room, [])
            held.append(at)
            mask |= 1 << room
    return count


def score(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones."""
    fill = np.bincount(bins, weights=lengths)
    return -int((fill > 0).sum()), float((fill ** 2).sum())


def cross(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, draw: np.random.Generator) -> np.ndarray:
    """A child of packing ``a`` with some of the best-filled bins of ``b``."""
    fill = np.bincount(b, weights=lengths)
    full = fill >= np.quantile(fill, 0.5)
    injected = (full & (draw.random(len(fill)) < draw.uniform(0.05, 0.4)))[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[injected]] = True
    broken |= (np.bincount(a, weights=lengths) < capacity / 2) & (draw.random(len(broken)) < 0.5)
    displaced = broken[a] & ~injected
    child = np.where(injected, b + len(broken), a)
    child[displaced] = -1
    kept = np.flatnonzero(~displaced)
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    free = capacity - np.bincount(child[kept], weights=lengths[kept]).astype(np.int64)
    loose = np.flatnonzero(displaced)
    best_fit(child, loose[np.argsort(-lengths[loose], kind="stable")], lengths, free, capacity)
    return child


def evolve(lengths: np.ndarray, settlers: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing that an island breeds from its settlers and packings of its own."""
    draw = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    people = list(settlers)
    while len(people) < POPULATION:
        noise = draw.random(len(lengths)) * (0.2 if people or seed % ISLANDS else 0)
        packed = np.empty(len(lengths), np.int64)
        best_fit(packed, np.argsort(-lengths * (1 - noise), kind="stable"), lengths, np.zeros(0, np.int64), capacity)
        people.append(packed)
        if packed.max() + 1 == least:
            return packed
    ranked = sorted(((score(p, lengths), i, p) for i, p in enumerate(people)), key=lambda x: x[:2], reverse=True)
    for born in range(GENERATIONS):
        if -ranked[0][0][0] == least:
            break
        first, second = draw.choice(POPULATION, 2, replace=False)
        child = cross(ranked[min(first, second)][2], ranked[max(first, second)][2], lengths, capacity, draw)
        ranked[-1] = max(ranked[-1], (score(child, lengths), POPULATION + born, child), key=lambda x: x[:2])
        ranked.sort(key=lambda x: x[:2], reverse=True)
    return ranked[0][2]


def _epoch(batches: Iterator[pa.RecordBatch], capacity: int, epoch: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            seed = (row["shard"] * EPOCHS + epoch) * ISLANDS + row["island"]
            best = evolve(lengths, [np.array(p, np.int64) for p in row["settlers"]], capacity, seed)
            bins, fill = score(best, lengths)
            yield pa.RecordBatch.from_pylist([row | {"settlers": [best.tolist()], "bins": bins, "fill": fill}],
                                             schema=batch.schema.append(pa.field("bins", pa.int64())).append(pa.field("fill", pa.float64())))


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies in which sequence.

    Every row gets a place, repeated rows too. Numbers of sequences are unique, not consecutive.
    """
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pack-pieces")
    loose = pieces.filter(F.col("length") < length).select("row", "length")
    shards = loose.count() // SHARD_PIECES + 1
    dealt = loose.groupBy(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")) \
                 .agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("held"))
    state = "shard long, island long, rows array<long>, lengths array<long>, settlers array<array<long>>"
    world = dealt.select("shard", F.explode(F.array(*[F.lit(i).cast("long") for i in range(ISLANDS)])).alias("island"),
                         "held.row", "held.length", F.array().cast("array<array<long>>").alias("settlers")).toDF(
                             "shard", "island", "rows", "lengths", "settlers")
    for epoch in range(EPOCHS):
        if epoch:
            world = world.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS))) \
                         .groupBy("shard", "island").agg(F.first("rows").alias("rows"), F.first("lengths").alias("lengths"),
                                                         F.flatten(F.collect_list("settlers")).alias("settlers"))
        world = materialize(world.repartition("shard", "island").mapInArrow(
            lambda batches, epoch=epoch: _epoch(batches, length, epoch), state + ", bins long, fill double"), "pack-epoch")
    best = world.groupBy("shard").agg(F.max_by(F.struct("rows", "settlers"), F.struct("bins", "fill", "island")).alias("best"))
    placed = best.select("shard", F.explode(F.arrays_zip(F.col("best.rows").alias("row"), F.col("best.settlers")[0].alias("bin"))).alias("at")) \
                 .select("at.row", (F.col("shard") * (1 << 32) + F.col("at.bin")).alias("sequence"))
    before = F.sum("length").over(Window.partitionBy("sequence").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    placed = loose.join(placed, "row").select("row", "sequence", F.coalesce(before, F.lit(0)).alias("offset"))
    return pieces.join(placed, "row", "left").withColumns({
        "sequence_id": F.coalesce("sequence", -1 - F.col("row")), "offset": F.coalesce("offset", F.lit(0))}).drop("row", "sequence")
