"""Aligning the tokens that two tokenizers cut the same texts into.

Texts are shuffled by their full text, so that each distinct one is tokenized once, whatever the
number of its copies; the counts of linked ids are weighted with that number. Two tokens are
linked where they end at the same byte. Then one's bytes end with the other's, so the number of
distinct id pairs is below the summed length of all tokens of both vocabularies (some 500,000),
whatever the corpus. Only this table of pairs is held in whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import byte_bpe, parts
from ledgerline.sinks.tables import materialize

TEXT_KEY = ["text_key", "text_key2"]
FREQUENT = 1000
SEAT_DOCUMENTS = 50_000
BATCH_TEXTS = 256


class Aligner:
    """A byte-level BPE (A) and a SentencePiece model (B) that puts a blank before each text.

    Control strings of either tokenizer that stand in a text are plain text.
    """

    def __init__(self, byte_file: bytes, piece_file: bytes):
        from sentencepiece import SentencePieceProcessor
        self.a = byte_bpe(byte_file, special=False)
        self.b = SentencePieceProcessor(model_proto=piece_file)
        self.piece = [self._bytes_of(i) for i in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.array([len(token) for token in tokens]) for tokens in (self.a.tokens, self.piece))
        # Every id as text, followed by what may stand behind it in a list of groups.
        self.names = np.array([f"{i}{mark}" for i in range(max(len(self.a.tokens), len(self.piece))) for mark in ",|;"], object)

    def _bytes_of(self, i: int) -> bytes:
        name = self.b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()

    def align(self, text: str) -> tuple[int, int, np.ndarray, np.ndarray, str] | None:
        """Numbers of A and B tokens, ids of each link, and a digest of the groups; None if B changes the text.

        A long text is aligned in parts, which both tokenizers cut alike.
        """
        n_a = n_b = 0
        links, digest = [], hashlib.sha256()
        for number, part in enumerate(parts(text)):
            part = " " + part
            a, b = self.a.encode_part(part).astype(np.int64), self.b.encode(part[1:])
            if b"".join([self.piece[i] for i in b]) != part.encode():
                return None
            b = np.array(b, np.int64)
            at_a, at_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
            shared_a = at_b[np.searchsorted(at_b, at_a)] == at_a
            shared_b = at_a[np.searchsorted(at_a, at_b)] == at_b
            links.append((a[shared_a], b[shared_b]))
            # Each group's A ids, then its B ids.
            written = np.empty(len(a) + len(b), object)
            ends_a, ends_b = np.flatnonzero(shared_a) + 1, np.flatnonzero(shared_b) + 1
            before = np.concatenate([[0], ends_b])[np.cumsum(shared_a) - shared_a]
            written[np.arange(len(a)) + before] = self.names[3 * a + shared_a]
            written[np.arange(len(b)) + ends_a[np.cumsum(shared_b) - shared_b]] = self.names[3 * b + 2 * shared_b]
            digest.update((";" * (number > 0) + "".join(written.tolist())[:-1]).encode())
            n_a, n_b = n_a + len(a), n_b + len(b)
        return n_a, n_b, *(np.concatenate(ids) for ids in zip(*links)), digest.hexdigest()


@lru_cache(maxsize=2)
def aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    """Built once per Python process."""
    return Aligner(byte_file, piece_file)


def _align(batches: Iterator[pa.RecordBatch], files: Broadcast) -> Iterator[pa.RecordBatch]:
    tool = aligner(*files.value)
    for batch in batches:
        for low in range(0, len(batch), BATCH_TEXTS):
            held = batch.slice(low, BATCH_TEXTS)
            found = [tool.align(text.as_py()) for text in held.column("text")]
            held = held.filter(pa.array([x is not None for x in found], pa.bool_()))
            found = [x for x in found if x is not None]
            ids_a, ids_b = ([x[i].astype(np.int32) for x in found] for i in (2, 3))
            at = np.concatenate([[0], np.cumsum([len(x) for x in ids_a])]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))) for ids in (ids_a, ids_b)]
            counts = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*(held.column(c) for c in [*TEXT_KEY, "copies"]), *counts, *lists, pa.array([x[4] for x in found], pa.string())],
                [*TEXT_KEY, "copies", "n_a", "n_b", "a", "b", "groups_sha256"])


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per distinct text that both tokenizers keep byte by byte, written to the checkpoint folder.

    Gives the text's key, its number of ``copies``, the numbers of tokens ``n_a`` and ``n_b``, the ids
    ``a`` and ``b`` of each link in order, and ``groups_sha256``. Null and empty texts have no row.
    """
    contents = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(tuple(contents))
    distinct = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    kept = distinct.select(*text_key(), "copies", "text")
    return materialize(kept.mapInArrow(
        lambda batches: _align(batches, files),
        "text_key long, text_key2 long, copies long, n_a long, n_b long, a array<int>, b array<int>, groups_sha256 string"), "alignment-texts")


def text_key() -> list:
    """Two hashes that stand for column ``text``."""
    return [F.xxhash64("text").alias(TEXT_KEY[0]), F.xxhash64(F.lit(1), "text").alias(TEXT_KEY[1])]


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every link of a batch as one number, and how many links each text has."""
    a, b = batch.column("a"), batch.column("b")
    return a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), np.diff(a.offsets.to_numpy())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each id pair, summed over all texts of a task."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for low in range(0, len(batch), BATCH_TEXTS):
            held = batch.slice(low, BATCH_TEXTS)
            flat, size = _flat(held)
            order = np.argsort(flat, kind="stable")
            weight = np.repeat(held.column("copies").to_numpy(), size)[order]
            first = np.flatnonzero(np.diff(flat[order], prepend=-1))
            merged = np.concatenate([pairs, flat[order][first]])
            pairs, place = np.unique(merged, return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, np.concatenate([counts, np.add.reduceat(weight, first) if len(first) else first]))
            counts = total
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "links"])


def link_counts(texts: DataFrame) -> DataFrame:
    """How often each A id ``a`` is linked with each B id ``b`` in the whole corpus, copies of texts included.

    ``most`` marks the links of a B id that no other link of it outnumbers.
    """
    pairs = texts.select("copies", "a", "b").mapInArrow(_count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    pairs = pairs.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b"), "links")
    best = pairs.groupBy("b").agg(F.max("links").alias("best"))
    return pairs.join(best, "b").select("a", "b", "links", (F.col("links") == F.col("best")).alias("most"))


def _measure(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs, links, most = table.value
    for batch in batches:
        flat, size = _flat(batch)
        place = np.searchsorted(pairs, flat)
        at = np.concatenate([[0], np.cumsum(size)])
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[place])])[at]) for values in (most, links)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in TEXT_KEY), pa.array(size.astype(np.int64)), *map(pa.array, sums)], [*TEXT_KEY, "n_links", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    ``byte_file`` names a byte-level BPE tokenizer's JSON file (A), ``piece_file`` a SentencePiece model
    (B); the driver reads both. One row per row of ``docs``, repeated rows and null ids included:

    * ``doc_id``, and the numbers of tokens ``n_a`` and ``n_b``;
    * ``n_groups``: how many stretches the byte offsets where both tokenizers end a token cut the text into;
    * ``n_links``: pairs of an A and a B token that end together;
    * ``n_best``: those whose id pair is the commonest of its B id in the corpus, ties included;
    * ``count_sum``: the sum, over the links, of their id pair's number of links in the corpus;
    * ``groups_sha256``: a digest of the groups, written as ``a1,a2|b1;a3|b2,b3`` in ids.

    A text that is null or empty, or that B changes before it tokenizes, has zeros and an empty digest.
    """
    texts = align_texts(docs, byte_file, piece_file)
    counted = link_counts(texts).select(F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b")).alias("pair"), "links", F.col("most").cast("long").alias("most"))
    counted = counted.toArrow().sort_by("pair")
    table = docs.sparkSession.sparkContext.broadcast(tuple(counted.column(c).to_numpy() for c in ("pair", "links", "most")))
    matched = texts.select(*TEXT_KEY, "a", "b").mapInArrow(
        lambda batches: _measure(batches, table), "text_key long, text_key2 long, n_links long, n_best long, count_sum long")
    measures = matched.join(texts.select(*TEXT_KEY, "copies", "n_a", "n_b", "groups_sha256"), TEXT_KEY)
    return _join_documents(docs, measures, texts.select(*TEXT_KEY, "copies"))


def _join_documents(docs: DataFrame, measures: DataFrame, copies: DataFrame) -> DataFrame:
    """Every document with its text's measures. Documents with a frequent text are dealt over several seats.

    A text is frequent if it has over a ``FREQUENT``-th of all copies, so that there are fewer than
    ``FREQUENT`` of them to broadcast.
    """
    total = copies.agg(F.sum("copies")).first()[0] or 0
    seats = F.ceil(F.col("copies") / SEAT_DOCUMENTS)
    often = F.col("copies") * FREQUENT > total
    frequent = copies.filter(often).select(*TEXT_KEY, seats.alias("seats"))
    seated = docs.select("doc_id", *text_key()).join(F.broadcast(frequent), TEXT_KEY, "left") \
                 .withColumn("seat", F.coalesce(F.pmod(F.xxhash64("doc_id"), "seats"), F.lit(0)))
    spread = measures.withColumn("seat", F.explode(F.sequence(F.lit(0).cast("long"), F.when(often, seats - 1).otherwise(0))))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_links", "n_best", "count_sum")]
    # Links and groups correspond: every group ends with one link.
    return seated.join(spread, [*TEXT_KEY, "seat"], "left").select("doc_id", *zero, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")) \
                 .select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
