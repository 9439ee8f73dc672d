"""Whitening of embeddings: components of equal variance that don't correlate.

Entries become integers, so sums, products and the covariance are exact, in any order of rows and
at any offset from zero. Each distinct vector is counted once. What reaches the driver has the size
of the covariance matrix, whatever the number of rows: its characteristic polynomial is found
modulo one prime per row of a small table, and each component by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.characteristic import eigenpair, from_residues, polynomial_modulo, primes_for, roots_above
from ledgerline.sinks.tables import materialize

SCALE = 64
COMPONENTS = 16
BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with ``sums`` per dimension, and a scaled direction per component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]
    identity_error: float = 0.0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact product of ``x`` transposed with itself, in floating point as far as that is exact."""
    if len(x) * int(np.abs(x).max(initial=0)) ** 2 < 1 << 53:
        x = x.astype(np.float64)
        return (x.T @ x).astype(np.int64).astype(object)
    if len(x) > 1:
        return _products(x[::2]) + _products(x[1::2])
    return np.outer(x[0].astype(object), x[0].astype(object))


def _scatter(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Products of all dimensions, summed over a task's vectors. Dimension 0 is always 1, so its row holds count and sums."""
    total = np.zeros((size + 1, size + 1), object)
    for batch in batches:
        for low in range(0, len(batch), BLOCK_ROWS):
            x = _matrix(batch.column("x").slice(low, BLOCK_ROWS))
            total = total + _products(np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1))
    i, j = np.triu_indices(size + 1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j]])], ["i", "j", "product"])


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """n * x - sums, exactly: on Python integers where 64 bits might not hold the sum of their squares."""
    most = model.n * int(np.abs(x).max(initial=0)) + int(abs(model.sums).max(initial=0))
    if most * most * x.shape[1] < 1 << 63:
        return model.n * x - model.sums.astype(np.int64)
    return model.n * x.astype(object) - model.sums


def _project(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Squared deviation and whitened components of each vector."""
    for batch in batches:
        for low in range(0, len(batch), BLOCK_ROWS):
            held = batch.slice(low, BLOCK_ROWS)
            off = _deviations(_matrix(held.column("x")), model)
            white = off.astype(np.float64) @ model.directions
            at = np.arange(len(held) + 1, dtype=np.int32) * white.shape[1]
            names = [name for name in held.schema.names if name != "x"]
            yield pa.RecordBatch.from_arrays(
                [*(held.column(name) for name in names), pa.array([str(v) for v in (off * off).sum(axis=1)]),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(white.ravel()))], [*names, "squared", "white"])


def _spread(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Products of the whitened components, summed over a task's vectors; component 0 is always 1."""
    size = model.directions.shape[1] + 1
    total = np.zeros((size, size))
    for batch in _project(batches, model):
        white = np.concatenate([np.ones((len(batch), 1)), _matrix(batch.column("white"))], axis=1)
        total += white.T @ white
    i, j = np.indices((size, size)).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "product"])


def _square(sums: DataFrame, size: int) -> np.ndarray:
    """The summed products of :func:`_scatter` or :func:`_spread` as a matrix."""
    found = np.zeros((size, size), object)
    for i, j, value in sums.groupBy("i", "j").agg(F.sum("product")).collect():
        found[i, j] = found[j, i] = value
    return found


def _polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The characteristic polynomial, with one row per prime spread over the cluster."""
    primes = primes_for(int(matrix.trace()), len(matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, primes[i]).tolist() for i in batch.column("id").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "residues"])

    rows = spark.range(0, len(primes), 1, -(-len(primes) // 8)).mapInArrow(run, "id long, residues array<long>")
    return from_residues(primes, [row["residues"] for row in sorted(rows.collect())])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits to the distinct rows of ``vectors``, whose column ``x`` holds integers, all rows as many.

    There are at most ``components``, fewer if the vectors span fewer dimensions, and None if all are equal.
    """
    spark = vectors.sparkSession
    distinct = materialize(vectors.select("x").distinct(), "whitening-vectors")
    first = distinct.first()
    if first is None:
        return None
    size = len(first["x"])
    products = distinct.mapInArrow(lambda batches: _scatter(batches, size), "i long, j long, product string")
    total = _square(products.withColumn("product", F.col("product").cast("decimal(38,0)")), size + 1)
    n, sums = int(total[0, 0]), np.array([int(v) for v in total[0, 1:]], object)
    # n^2 times the covariance.
    matrix = n * np.vectorize(int, otypes=[object])(total[1:, 1:]) - np.outer(sums, sums)
    polynomial = _polynomial(spark, matrix)
    count = min(components, roots_above(polynomial, 0, 0))
    if not count:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank in batch.column("id").to_pylist():
                root, places, vector = eigenpair(matrix, polynomial, rank)
                value = root / (1 << places) if places > 0 else float(root << -places)
                yield pa.RecordBatch.from_pydict({"id": [rank], "value": [value], "vector": [vector]})

    found = spark.range(1, count + 1, 1, count).mapInArrow(run, "id long, value double, vector array<double>").collect()
    found.sort()
    values = np.array([row["value"] for row in found])
    model = Whitening(n, sums, np.array([row["vector"] for row in found]).T / np.sqrt(values), (values / float(matrix.trace())).tolist())
    white = _square(distinct.mapInArrow(lambda batches: _spread(batches, model), "i long, j long, product double"), count + 1).astype(float) / n
    covariance = white[1:, 1:] - np.outer(white[0, 1:], white[0, 1:])
    model.identity_error = float(np.abs(covariance - np.eye(count)).max())
    return model


def whiten(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS, carried: Sequence[str] | None = None) -> DataFrame:
    """Whitened components of the vectors in ``column``, fitted to the distinct ones.

    Each entry ``c`` counts as ``floor(64 * c)``. One row per row and component, numbered from 1 by
    falling variance: ``row`` (a struct of the columns ``carried``, all by default), ``component``, ``n``
    (number of distinct vectors), ``deviation`` (exact sum over dimensions of (n * x - S)^2, S being
    the sums of x over distinct vectors), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (largest difference of the whitened covariance from the identity matrix).

    Left out are rows whose vector is null or holds null, NaN or infinite entries, and those whose
    length isn't the commonest one (of equally common ones, the greatest). Repeated rows and null ids
    stay. If no two vectors differ, there are no components, so the result is empty.
    """
    row = F.struct(*[F.col(c) for c in carried or rows.columns]).alias("row")
    finite = F.forall("values", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    kept = rows.select(row, F.col(column).cast("array<double>").alias("values")).filter(F.size("values") > 0).filter(finite)
    lengths = kept.groupBy(F.size("values").alias("size")).agg(F.count("*").alias("rows"))
    size = lengths.agg(F.max_by("size", F.struct("rows", "size"))).first()[0] or 0
    kept = kept.filter(F.size("values") == size).select("row", F.transform("values", lambda c: F.floor(c * SCALE)).alias("x"))
    model = fit_whitening(kept, components)
    kind = kept.schema["row"].dataType.simpleString()
    if model is None:
        return rows.sparkSession.createDataFrame(
            [], f"row {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    white = kept.mapInArrow(lambda batches: _project(batches, model), f"row {kind}, squared string, white array<double>")
    explained = F.array(*[F.lit(share) for share in model.explained])
    return white.select("row", F.col("squared").cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("at", "whitened")) \
                .select("row", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
