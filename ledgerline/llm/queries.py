"""Corpus jobs over the landed tables: each takes (spark, base) and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.alignment import align_tokenizers
from ledgerline.llm.labelled import fold
from ledgerline.llm.licenses import scan_licenses
from ledgerline.llm.line_dedup import dedup_lines
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import jaccard_groups
from ledgerline.llm.packing import pack, tokenize
from ledgerline.llm.quality import score_quality, train_quality
from ledgerline.llm.suffix_dedup import remove_repeats
from ledgerline.llm.toxicity import score_toxicity, train_toxicity
from ledgerline.llm.whitening import whiten
from ledgerline.tables import read_table

# Phrases that every licence report counts, by label.
LICENCE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def byte_tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word runs, to keep one text of each."""
    return jaccard_groups(read_table(spark, base, "documents"), words=4, percent=85)


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out, doc_held_out = (fold(F.col(c), 3) == 1 for c in ("doc_id", "doc.doc_id"))
    return _judged(score_quality(docs, train_quality(docs, labels.filter(~held_out)), ("doc_id",)), doc_held_out)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from training."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out, doc_held_out = (fold(F.col(c), 5) == 0 for c in ("doc_id", "doc.doc_id"))
    return _judged(score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)), ("doc_id",)), doc_held_out)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    mixed = mix_sources(read_table(spark, base, "documents"), carried=("doc_id",))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without runs of lines that stand earlier in the corpus."""
    return dedup_lines(read_table(spark, base, "documents")).select("doc.doc_id", "text", "n_lines", "n_removed")


def without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document has."""
    return remove_repeats(read_table(spark, base, "documents"), ("doc_id",)).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack(tokenize(read_table(spark, base, "documents"), byte_tokenizer_path()))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How well the tokens of a byte-level BPE and a SentencePiece model match in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, base, "documents"), byte_tokenizer_path(), pieces)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 16 whitened components of every embedding. ``deviation`` is null where 64 bits can't hold it."""
    white = whiten(read_table(spark, base, "embeddings"), carried=("vec_id",))
    return white.select("row.vec_id", "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", "explained", "identity_error")


def licence_report(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document: places of three common phrases, and labels of all notices found."""
    scanned = scan_licenses(read_table(spark, base, "documents"), LICENCE_PHRASES, carried=("doc_id",))
    places = F.filter("notices", lambda x: x["phrase"])
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return scanned.withColumn("places", places).select(
        "doc.doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"), listed(F.col("places")).alias("base_labels"), listed(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"))
