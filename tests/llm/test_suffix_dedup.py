"""Removal of repeated byte strings against a set of all strings of earlier documents; texts are made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from ledgerline.llm import suffix_dedup
from ledgerline.llm.suffix_dedup import LENGTH, remove_repeats, sort_suffixes


def brute_force(rows):
    first = {}
    data = [(i if i is not None else 2 ** 63 - 1, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for p in range(len(text) - LENGTH + 1):
            string = text[p:p + LENGTH]
            first[string] = min(first.get(string, i), i)
    out = []
    for (i, text), (doc_id, _) in zip(data, rows):
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - LENGTH + 1):
            if first[text[p:p + LENGTH]] < i:
                gone[p:p + LENGTH] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for p in range(len(text)) if gone[p] and (p == 0 or not gone[p - 1]))
        out.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_removal_matches_brute_force(spark):
    draw = random.Random(3)
    passages = ["".join(draw.choice("abcdé \n") for _ in range(draw.randrange(30, 200))) for _ in range(12)]
    rows = []
    for i in range(150):
        text = "".join(draw.choice([draw.choice(passages), "".join(draw.choice("xyzü ") for _ in range(draw.randrange(1, 90)))]) for _ in range(draw.randrange(1, 5)))
        cut = draw.randrange(len(text))
        rows.append((i, text if i % 3 else text[:cut] + "#" + text[cut:]))
    rows += [(200, None), (201, ""), (202, "ab " * 200), (203, "ab " * 100), (204, "x" * 49), (205, "x" * 50), (206, "x" * 300), (207, rows[5][1]),
             (None, rows[5][1]), (208, rows[6][1]), (208, rows[6][1]), (208, "same id, other text " * 4), (5, passages[0] * 2)]
    df = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, row string, place int").repartition(6)
    got = sorted(((r.doc.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(df).collect()), key=str)
    assert got == brute_force(rows)
    assert remove_repeats(df.filter("false")).collect() == []


def test_suffixes_are_sorted():
    draw = np.random.default_rng(0)
    data = np.concatenate([draw.integers(97, 99, 60), np.tile([97, 98], 200), draw.integers(97, 100, 300), np.tile([97, 98], 90)]).astype(np.uint8)
    start = np.arange(len(data) - LENGTH)
    order, group = sort_suffixes(data, start)
    strings = [data[s:s + LENGTH].tobytes() for s in start[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(group, group[1:])] == [a == b for a, b in zip(strings, strings[1:])]


def test_frequent_keys_are_sorted_in_turns(monkeypatch):
    draw = random.Random(8)
    common = "".join(draw.choice("abcdefgh ") for _ in range(70))
    texts = [draw.choice("xyz") * draw.randrange(20) + common[draw.randrange(9):] + str(draw.randrange(9)) * 30 for _ in range(300)]
    numbers = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([pa.array(texts), numbers, numbers], ["text", "place", "row"])
    all_shared = type("Shared", (), {"value": b"\xff" * (suffix_dedup.FILTER_BITS // 8)})
    table = pa.Table.from_batches(suffix_dedup._shared_stretches([batch], all_shared))
    at_once = suffix_dedup._repeats(table)
    monkeypatch.setattr(suffix_dedup, "SORTED_STRINGS", 50)
    assert at_once.num_rows > 200 and suffix_dedup._repeats(table).equals(at_once)


def test_keys_survive_packing_and_spread_over_the_bitmap():
    key, form = np.random.default_rng(2).integers(0, 1 << suffix_dedup.KEY_BITS, (2, 10_000), np.uint64)
    assert (suffix_dedup.unpack_keys(suffix_dedup.pack_keys(key, form)) == [key, form]).all()
    bits = suffix_dedup.key_bit(key)
    assert len(np.unique(bits)) > 9_990 and bits.max() < suffix_dedup.FILTER_BITS
