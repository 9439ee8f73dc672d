"""Drawing bounded training samples of labelled documents, and scoring all documents with a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_kernels import blocks, text_bytes


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number for an id: the CRC-32 of its text form, modulo ``folds``; null ids count as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, documents: int, longest: int = 20_000) -> pa.Table:
    """``text`` and ``label`` of at most ``documents`` labelled rows, half of each class if there are enough.

    Rows are chosen by a hash of their id. Texts over ``longest`` code points aren't used for
    training, so the sample has a fixed bound; rows without text or label aren't either.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    texts = docs.filter(F.length("text") <= longest)
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    ids = texts.select("doc_id").join(known, "doc_id")
    some = [ids.filter(F.col("label") == k).orderBy(*order).limit(documents // 2) for k in (0, 1)]
    # At most ``documents`` pairs of numbers.
    chosen = F.broadcast(some[0].union(some[1]).distinct())
    return texts.select("doc_id", "text").join(chosen, "doc_id").orderBy(*order).limit(documents).select("text", "label").toArrow()


def score_texts(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], carried: tuple[str, ...]) -> DataFrame:
    """``doc`` (the ``carried`` columns) and ``score`` for every row; ``score`` takes the bytes and offsets of some texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            for a, b in blocks(at):
                scores = score(data[at[a]:at[b]], at[a:b + 1] - at[a]).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(a, b - a), pa.array(scores)], ["doc", "score"])

    rows = docs.select(F.struct(*carried).alias("doc"), "text")
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, score double")
