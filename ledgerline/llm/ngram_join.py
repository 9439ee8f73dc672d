"""Joining documents whose sets of word n-grams overlap: an exact Jaccard self-join.

The join is a sparse product of the document by n-gram incidence matrix with its transpose,
computed only where it can hold a link:

1. Documents with equal n-gram sets become one node.
2. Two linked sets differ in at most ``d`` n-grams, a bound that follows from their sizes. Each
   set is cut by hash into a few more than ``d`` parts, so linked sets agree in at least one part
   that isn't empty. Hashes of parts bring candidates together; components of these give clusters,
   separately for each class of sizes.
3. Within clusters, blocks of documents are multiplied by blocks of n-gram columns. Overlap counts
   add up block by block, and documents are dropped once no partner can reach the bound any more.
   In a cluster beyond one block's size, column blocks first tell how many n-grams of a document
   others have too, and those with too few leave. Blocks of the rest are multiplied by themselves
   and by a few pivots, then by one another as far as documents are still apart.

No step lists the pairs of a group: steps give one row per document and part, or per document.

Tables with a row for each document are joined by sorting, as their hints say. Their files are so compact
that Spark would take them for small ones and gather them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.text_kernels import mix, shingle_sets, sums
from ledgerline.sinks.tables import materialize

BLOCK_DOCUMENTS = 1024
BLOCK_NGRAMS = 1 << 20
COLUMNS = 8192
SPARE_PARTS = 4
PIVOTS = 4
KEY_BUCKETS = 1 << 22


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of the size classes, so that linked sets lie in one class or in neighbouring ones.

    Sets below the first bound link only with equal sets. Sets of the first class differ from
    linked sets of that class by one n-gram at most.
    """
    bounds = [-(-percent // (100 - percent))]
    bounds.append(-(-(100 + percent) // (100 - percent)))
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def _part_hashes(values: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, size class, hash) for the parts by which a set can be found by all sets that it links with."""
    size = np.diff(at)
    bounds = size_classes(percent, int(size.max(initial=0)) * 2 + 2)
    own = np.searchsorted(bounds, size, "right") - 1
    owner = np.repeat(np.arange(len(size)), size)
    spread = mix(values)
    whole = sums(spread, at)
    texts, levels, hashes = [], [], []
    small = np.flatnonzero(own == 0)
    if len(small):
        member = own[owner] == 0
        texts += [small, owner[member]]
        levels += [np.zeros(len(small) + member.sum(), np.int64)]
        hashes += [mix(whole[small]), mix(whole[owner[member]] - spread[member])]
    for step in (0, 1):
        level = own + step
        used = (own >= 0) & (level >= 1)
        used &= size * 100 >= percent * bounds[np.maximum(level, 0)]
        highest = bounds[np.maximum(level, 0) + 1] - 1
        # Spare parts grow with the sets, so that long sets need no empty parts, which unrelated sets share.
        spare = SPARE_PARTS + highest // 50
        parts = np.where(used, 2 * highest * (100 - percent) // (100 + percent) + 1 + spare, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        member = used[owner]
        who = owner[member]
        slot = first[who] + (spread[member] % parts[who].astype(np.uint64)).astype(np.int64)
        total, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
        np.add.at(total, slot, mix(spread[member]))
        filled[slot] = True
        text = np.repeat(np.arange(len(size)), parts)
        empty = parts - np.bincount(text[filled], minlength=len(size))
        kept = filled | (empty > spare)[text]
        label = (np.arange(first[-1]) - first[text]) * 1024 + level[text]
        texts.append(text[kept])
        levels.append(level[text[kept]])
        hashes.append(mix(total[kept] ^ mix(label[kept].astype(np.uint64))))
    return np.concatenate(texts), np.concatenate(levels), np.concatenate(hashes)


def _node(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set as a whole."""
    return mix(sums(mix(values ^ np.uint64(0x5DEECE66D)), at) + np.diff(at).astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, values, at in shingle_sets(batch.column("text"), words):
            size = np.diff(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(a, b - a), batch.column("text_key").slice(a, b - a), pa.array(size),
                 pa.array(_node(values, at), mask=size == 0)], ["doc_id", "text_key", "n_shingles", "node"])


def _find_parts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Part hashes of every set that this task meets for the first time."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for _, _, values, at in shingle_sets(batch.column("text"), words):
            node = _node(values, at)
            fresh = np.zeros(len(node), bool)
            fresh[np.unique(node, return_index=True)[1]] = True
            fresh &= ~np.isin(node, seen)
            seen = np.concatenate([seen, node[fresh]])
            text, level, hashes = _part_hashes(values, at, percent)
            kept = fresh[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[kept].view(np.int64)), pa.array(node[text[kept]]), pa.array(level[kept])], ["part", "node", "level"])


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            front = np.zeros(len(linked), bool)
            front[i] = True
            while front.any():
                root[front] = i
                front = linked[front].any(axis=0) & (root < 0)
    return root


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets link with one another, as a square matrix.

    Counts add up over blocks of n-gram columns. A row takes part in further blocks only while
    its count and what is left of both sets can still reach the bound with some other row.
    """
    size = np.array([len(s) for s in sets])
    need = percent * (size[:, None] + size[None, :]) / (100 + percent)
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    count = np.zeros((len(sets), len(sets)), np.float32)
    left = np.bincount(row, minlength=len(sets))
    live = np.arange(len(sets))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, column[-1] + 1 - low)), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        count[np.ix_(live, live)] += block[live] @ block[live].T
        left -= np.bincount(row[a:b], minlength=len(sets))
        reach = count[np.ix_(live, live)] + np.minimum(left[live][:, None], left[live][None, :])
        possible = reach >= need[np.ix_(live, live)] - 1e-3
        np.fill_diagonal(possible, False)
        live = live[possible.any(axis=1)]
    union = size[:, None] + size[None, :] - count
    linked = 100 * count.astype(np.float64) >= percent * union.astype(np.float64)
    np.fill_diagonal(linked, True)
    return linked


def _link(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links that hold together the components within each cluster of a group of documents."""
    sets: list[np.ndarray] = []
    for a, b, values, at in shingle_sets(table.column("text"), words):
        sets += [values[at[i]:at[i + 1]] for i in range(b - a)]
    node, cluster = (table.column(c).to_numpy() for c in ("node", "cluster"))
    order = np.argsort(cluster, kind="stable")
    edges = np.flatnonzero(np.diff(cluster[order])) + 1
    ends, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for member in np.split(order, edges):
        if len(member) > 1:
            root = _forest(overlaps([sets[i] for i in member], percent))
            ends.append(node[member])
            others.append(node[member[root]])
    ends, others = np.concatenate(ends), np.concatenate(others)
    kept = ends != others
    return pa.table({"node": ends[kept], "other": others[kept]})


def _deal_ngrams(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of every document, cut into the column blocks of its cluster."""
    for batch in batches:
        columns = batch.column("columns").to_numpy()
        for a, b, values, at in shingle_sets(batch.column("text"), words):
            short = values.astype(np.uint32)
            rows, numbers, held = [], [], []
            for i in range(b - a):
                n = int(columns[a + i])
                edges = np.arange(n + 1, dtype=np.float64) * 2.0 ** 52 / n
                edges = at[i] + np.searchsorted(values[at[i]:at[i + 1]], edges.astype(np.uint64))
                filled = np.flatnonzero(np.diff(edges))
                rows += [a + i] * len(filled)
                numbers += filled.tolist()
                held += [short[edges[j]:edges[j + 1]].tobytes() for j in filled]
            yield pa.RecordBatch.from_arrays([batch.column("cluster").take(pa.array(rows, pa.int64())), batch.column("node").take(pa.array(rows, pa.int64())),
                                              pa.array(numbers, pa.int64()), pa.array(held, pa.binary())], ["cluster", "node", "column", "ngrams"])


def _count_shared(table: pa.Table) -> pa.Table:
    """How many n-grams of each document another one has too, within one column block."""
    held = table.column("ngrams").to_pylist()
    ngrams = np.frombuffer(b"".join(held), np.uint32)
    _, column, count = np.unique(ngrams, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(held)), [len(x) // 4 for x in held])
    shared = np.bincount(row, count[column] > 1, len(held)).astype(np.int64)
    return pa.table({"cluster": table.column("cluster"), "node": table.column("node"), "shared": shared})


def maybe_among(docs: DataFrame, rows: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The ``docs`` whose ``key`` may be one of ``rows``, or with "left_anti" those whose key isn't.

    Keys are dealt into ``KEY_BUCKETS`` buckets, and the broadcast side has a bit for each: at most
    ``KEY_BUCKETS`` / 64 rows of two numbers, however many ``rows`` there are.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    marks = rows.select(F.shiftright(bucket, 6).alias("marked"), (bucket % 64).cast("int").alias("bit")) \
                .groupBy("marked").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return docs.join(F.broadcast(marks), (F.shiftright(bucket, 6) == F.col("marked")) & (F.getbit("bits", (bucket % 64).cast("int")) == 1), how)


def _with_texts(texts: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``texts`` joined with ``rows``. Texts whose ``key`` can't be among them leave before the shuffle."""
    return maybe_among(texts, rows, key).join(rows, key)


def _sized(members: DataFrame) -> DataFrame:
    """``members`` with the number of blocks of their cluster, and the few documents that all its blocks get."""
    pivots = F.array(*[F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(PIVOTS)])
    sizes = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n") / BLOCK_NGRAMS)).alias("blocks"), pivots.alias("pivots"))
    return members.join(sizes.hint("merge"), "cluster")


def _links(texts: DataFrame, members: DataFrame, total: int, words: int, percent: int) -> DataFrame:
    """Links between the documents of each cluster, whose texts are in ``texts``.

    Clusters of one block share tasks. In a larger one, each block is multiplied by itself and by
    the pivots, which ties the blocks of a group of near copies together. Only documents outside
    the cluster's largest group are then multiplied by all blocks.
    """
    link = lambda rows: rows.groupBy("task").applyInArrow(lambda table: _link(table, words, percent), "node long, other long")
    shared_task = F.xxhash64(F.pmod(F.xxhash64("cluster"), F.lit(total // BLOCK_NGRAMS * 4 + 12)))
    own = F.pmod(F.xxhash64("node"), "blocks")
    seat = F.explode(F.when(F.array_contains("pivots", F.col("node")), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own)))
    seated = members.withColumn("block", seat).select(
        "node", "cluster", F.when(F.col("blocks") == 1, shared_task).otherwise(F.xxhash64("cluster", "block")).alias("task"))
    links = materialize(link(_with_texts(texts, seated, "node")), "ngram-links")
    wide = members.filter("blocks > 1")
    if wide.isEmpty():
        return links
    grouped = wide.join(connected_components(links).hint("merge"), "node", "left").select("node", "cluster", "n", "blocks", F.coalesce("root", "node").alias("root"))
    groups = grouped.groupBy("cluster", "root").agg(F.count("*").alias("size"), F.sum("n").alias("n"))
    rest = groups.groupBy("cluster").agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.sum("size").alias("size"), F.sum("n").alias("n"),
                                         F.max(F.struct("size", "root", "n")).alias("most"))
    left = F.greatest(F.ceil((F.col("size") - F.col("most.size")) / BLOCK_DOCUMENTS), F.ceil((F.col("n") - F.col("most.n")) / BLOCK_NGRAMS))
    grouped = materialize(grouped.join(rest.select("cluster", "largest", left.alias("rest")).filter("rest > 0"), "cluster"), "ngram-rest")
    across = grouped.select("node", "cluster", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("rest") - 1)).alias("other"))
    along = grouped.filter("root <> largest").select("node", "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                                     F.pmod(F.xxhash64("node"), "rest").alias("other"))
    pairs = across.union(along).distinct().select("node", "cluster", F.xxhash64("cluster", "block", "other").alias("task"))
    return links.union(materialize(link(_with_texts(texts, pairs, "node")), "ngram-links"))


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The result has one row per
    input row: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words) and ``component_id``,
    the smallest id that links reach. A null or blank text has no shingles and links with nothing;
    a text with fewer words than ``words`` has one, its whole sequence. Repeated rows stay, and a
    null id is never a group's smallest unless the group has no other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
               .withColumn("text_key", F.xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = materialize(docs.mapInArrow(partial(_describe, words=words),
                                            f"doc_id {id_type}, text_key long, n_shingles long, node long"), "ngram-sets")
    parts = docs.select("text").mapInArrow(partial(_find_parts, words=words, percent=percent),
                                           "part long, node long, level long")
    # Links of one size class, and of its neighbour below, form clusters of their own, so that
    # passages which texts of all sizes share don't chain them together.
    block = Window.partitionBy("part").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    near = parts.select("node", F.first("node").over(block).alias("root"), "level").filter("node <> root").distinct()
    seat = lambda node: F.struct(F.xxhash64(node, "level").alias("seat"), F.col(node).alias("node"))
    near = materialize(near.select(seat("node").alias("one"), seat("root").alias("root")), "ngram-candidates")
    rooted = connected_components(near.select(F.col("one.seat").alias("a"), F.col("root.seat").alias("b")))
    seats = near.select("one.*").union(near.select("root.*")).distinct()
    cluster = seats.join(rooted.toDF("seat", "cluster").hint("merge"), "seat", "left").select("node", F.coalesce("cluster", "seat").alias("cluster"))
    # One row stands for each node. Its text is found again by id and text hash, as ids may repeat or be null.
    texts = described.filter("node is not null").groupBy("node") \
                     .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("row"), F.first("n_shingles").alias("n")) \
                     .select("node", "row.doc_id", "row.text_key", "n")
    members = materialize(_sized(texts.join(cluster.hint("merge"), "node")), "ngram-members")
    row = F.xxhash64("doc_id", "text_key").alias("row")
    clustered = _with_texts(docs.select(row, "text"), members.select(row, "node").distinct(), "row").dropDuplicates(["row"])
    clustered = materialize(clustered.select("node", "text"), "ngram-texts")
    members = members.select("node", "n", "cluster", "blocks", "pivots")
    # In clusters of many blocks, a document stays only if others have enough of its n-grams.
    dealt = _with_texts(clustered, members.filter("blocks > 1").select("node", "cluster", F.col("blocks").alias("columns")), "node") \
                     .mapInArrow(partial(_deal_ngrams, words=words), "cluster long, node long, column long, ngrams binary")
    shared = dealt.groupBy("cluster", "column").applyInArrow(lambda table: _count_shared(table), "cluster long, node long, shared long") \
                  .groupBy("cluster", "node").agg(F.sum("shared").alias("shared"))
    kept = members.filter("blocks > 1").join(shared.hint("merge"), ["cluster", "node"]).filter(F.col("shared") * 100 >= F.col("n") * percent)
    members = materialize(_sized(members.filter("blocks = 1").unionByName(kept.drop("shared")).select("node", "n", "cluster")), "ngram-members")
    links = _links(clustered, members, members.agg(F.sum("n")).first()[0] or 0, words, percent)
    roots = connected_components(links)
    placed = texts.select("node", "doc_id").join(roots.hint("merge"), "node", "left") \
                  .select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = placed.select("node", "root").join(lowest.hint("merge"), "root").select("node", "component_id")
    return described.join(component.hint("merge"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
