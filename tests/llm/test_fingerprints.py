"""Sketches against exact shingle sets; texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import containment, distinct_shingles, merge_groups, resemblance, sketch


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates(spark):
    draw = random.Random(4)
    word = lambda: f"w{draw.randrange(10 ** 6)}"
    pairs = [("", None), (" \n", "x"), ("a b", "a b"), ("a b", "a  b\t"), ("a b c d e f", "b c d e f g")]
    for size in (60, 900, 4000):
        base = [word() for _ in range(size)]
        pairs += [(" ".join(base), " ".join(base[:int(size * keep)] + [word() for _ in range(size - int(size * keep))])) for keep in (0, .3, .75, .95, 1)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    df = df.withColumns({"a": sketch(F.col("a")), "b": sketch(F.col("b"))})
    got = df.select("id", resemblance(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b")), distinct_shingles(F.col("a")), "a", "b").collect()
    for i, alike, within, count, x, y in got:
        a, b = map(shingles, pairs[i])
        exact = len(a | b) < 128
        near = lambda value: pytest.approx(value, abs=1e-9 if exact else 0.16)
        assert alike == near(len(a & b) / len(a | b) if a | b else 1) and within == near(len(a & b) / len(a) if a else 1)
        assert count == pytest.approx(len(a), rel=1e-9 if len(a) < 128 else 0.3)
        assert (x == y) or a != b


def test_merged_parts_equal_the_whole(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["a", "b", None]), " ".join(f"w{draw.randrange(500)}" for _ in range(80))) for _ in range(40)]
    df = spark.createDataFrame(rows, "key string, text string").withColumn("sketch", sketch(F.col("text")))
    want = {}
    for key, _, own in df.collect():
        want.setdefault(key, set()).update(own)
    assert {r.key: r.sketch for r in merge_groups(df, "key").collect()} == {k: sorted(v)[:128] for k, v in want.items()}
