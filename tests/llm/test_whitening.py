"""Exact eigenvalues against numpy and known matrices, and whitening against a plain computation."""

import numpy as np
import pytest

from ledgerline.llm.characteristic import eigenpair, from_residues, nth_root, polynomial_modulo, primes_for, roots_above
from ledgerline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, row string, x string"


def polynomial_of(matrix):
    primes = primes_for(int(matrix.trace()), len(matrix))
    return from_residues(primes, [polynomial_modulo(matrix, p).tolist() for p in primes])


def test_polynomial_of_known_matrices():
    assert polynomial_of(np.array([[2, 1], [1, 2]], object)) == [3, -4, 1]
    assert polynomial_of(np.diag([7, 7, 7, 3, 3, 0]).astype(object)) == [0, -3087, 3381, -1414, 282, -27, 1]
    assert polynomial_of(np.array([[10 ** 30]], object)) == [-10 ** 30, 1]


def test_equal_eigenvalues_have_vectors_at_right_angles():
    matrix = np.kron(np.eye(3, dtype=int), np.array([[2, 1], [1, 2]])).astype(object)
    polynomial = polynomial_of(matrix)
    assert roots_above(polynomial, 0, 0) == 6
    pairs = [eigenpair(matrix, polynomial, rank) for rank in range(1, 7)]
    vectors = np.array([v for _, _, v in pairs])
    assert np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-14)
    assert np.allclose([root / 2 ** places for root, places, _ in pairs], [3, 3, 3, 1, 1, 1], rtol=1e-15)
    assert np.allclose(matrix.astype(float) @ vectors[0], 3 * vectors[0], atol=1e-14)


def test_close_roots_are_told_apart():
    """Two eigenvalues that differ by less than double precision can tell."""
    big = 10 ** 20
    root = [nth_root(polynomial_of(np.diag([big + 1, big, 5]).astype(object)), rank) for rank in (1, 2, 3)]
    assert [abs(number - (value << places)) for value, (number, places, *_) in zip((big + 1, big, 5), root)] == [1, 1, 1]
    assert [larger for *_, larger, _ in root] == [0, 1, 2] and all(equal == 1 for *_, equal in root)


def expected(rows, components):
    kept = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([np.floor(np.float32(v).astype(float) * 64) for _, v in kept]).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:components]
    white = (x - sums / n) @ vectors[:, order] / np.sqrt(values[order])
    return kept, n, ((n * x - sums) ** 2).sum(axis=1), white, values[order] / values.sum()


@pytest.mark.parametrize("size,count", [(5, 40), (24, 300)])
def test_whitening_matches_a_plain_computation(spark, size, count):
    draw = np.random.default_rng(size)
    rows = [(i, (draw.normal(0.3, 0.2, size) * np.linspace(1, 3, size)).tolist()) for i in range(count)]
    rows += [(None, rows[0][1]), (3, rows[3][1]), (900, None), (901, [None] * size), (902, [float("nan")] * size), (903, [float("-inf")] + [0.0] * (size - 1))]
    df = spark.createDataFrame([(i, v, "a", "b", "c") for i, v in rows + [(904, []), (905, [1.0])]], SCHEMA).repartition(4)
    got = whiten(df, components=16, carried=("vec_id",)).collect()
    kept, n, deviation, white, explained = expected(rows, 16)
    by_id = {}
    for r in got:
        by_id.setdefault(r["row"]["vec_id"], {}).setdefault(r["component"], []).append(r)
    assert len(got) == len(kept) * min(16, size)
    signs = {}
    for at, (vec_id, _) in enumerate(kept):
        for c, found in by_id[vec_id].items():
            assert {r["n"] for r in found} == {n} and {int(r["deviation"]) for r in found} == {deviation[at]}
            assert found[0]["explained"] == pytest.approx(explained[c - 1], rel=1e-9) and found[0]["identity_error"] < 1e-10
            sign = signs.setdefault(c, np.sign(found[0]["whitened"] * white[at, c - 1]))
            assert found[0]["whitened"] == pytest.approx(sign * white[at, c - 1], abs=1e-7)


def test_vectors_without_variance_and_in_few_dimensions(spark):
    make = lambda vectors: spark.createDataFrame([(i, v, "a", "b", "c") for i, v in enumerate(vectors)], SCHEMA)
    assert whiten(make([])).collect() == []
    assert whiten(make([[1.0, 2.0]] * 3)).collect() == []
    line = whiten(make([[float(i), 2.0 * i, 5.0] for i in range(4)])).collect()
    assert len(line) == 4 and {r["component"] for r in line} == {1} and {r["explained"] for r in line} == {1.0}
    assert sorted(abs(r["whitened"]) for r in line) == pytest.approx([0.2 ** 0.5, 0.2 ** 0.5, 1.8 ** 0.5, 1.8 ** 0.5])


def test_sums_stay_exact_for_huge_entries(spark):
    df = spark.createDataFrame([(1, [2.0 ** 40, 0.0], "a", "b", "c"), (2, [0.0, 2.0 ** 40], "a", "b", "c"), (3, [0.0, 0.0], "a", "b", "c")], SCHEMA)
    got = {r["row"]["vec_id"]: int(r["deviation"]) for r in whiten(df).collect()}
    assert got == {1: 5 * 2 ** 92, 2: 5 * 2 ** 92, 3: 2 * 2 ** 92}
