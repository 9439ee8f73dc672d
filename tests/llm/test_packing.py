"""Packing: an exact round trip of token ids, few sequences, and the same ids as the reference tokenizer library."""

import os
import zlib

import numpy as np
import pytest

from ledgerline.llm.byte_bpe import byte_bpe
from ledgerline.llm.packing import cut, evolve, pack, tokenize
from ledgerline.llm.queries import byte_tokenizer_path

SCHEMA = "doc_id long, text string, sequence_id string, row string"


def ids_of(text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_cut():
    assert cut(5, 5) == [(0, 5)] and cut(4, 5) == [(0, 4)]
    assert cut(12, 5) == [(0, 2), (2, 5), (7, 5)]


def test_round_trip(spark):
    draw = np.random.default_rng(0)
    rows = [(i, " ".join(f"Wörter{draw.integers(99)}\n" for _ in range(int(draw.exponential(40))))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "long " * 900), (502, "long " * 900), (None, "no id 1234 it's\t\x0b ünï 😀"), (503, "end <|endoftext"),
             (504, "a <|endoftext|> b<|endoftext|>\n<|endoftext|>")]
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA).repartition(4)
    got = [r.asDict() for r in pack(tokenize(df, byte_tokenizer_path(), 128, with_ids=True), 128).collect()]
    want = []
    for i, text in rows:
        ids = ids_of(text)
        want += [(i, n, start, size, zlib.crc32(np.array(ids[start:start + size], "<u4").tobytes()), ids[start:start + size])
                 for n, (start, size) in enumerate(cut(len(ids), 128))]
    found = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"], list(r["ids"])) for r in got]
    assert sorted(map(str, found)) == sorted(map(str, want))
    by = {}
    for r in got:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in by.values():
        end = 0
        for offset, size in sorted(held):
            assert offset == end
            end += size
        assert end <= 128
    total = sum(r["length"] for r in got)
    assert len(by) <= -(-total // 128) * 1.03 + 1


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert pack(tokenize(df, byte_tokenizer_path())).collect() == []


def test_long_texts_have_the_ids_of_the_whole_text():
    with open(byte_tokenizer_path(), "rb") as file:
        encode = byte_bpe(file.read()).encode
    words = " ".join(f"it's  {i}\n <|endoftext|>" for i in range(60_000))
    for text in (words, "x" + " " * 2_000_000 + "y", "\n" * 300_000, "a" * 600_000 + " b"):
        assert encode(text).tolist() == ids_of(text)[:-1]


@pytest.mark.parametrize("seed", range(4))
def test_evolved_packings_are_valid_and_no_worse_than_best_fit(seed):
    lengths = np.random.default_rng(seed).integers(300, 900, 400)
    lone = evolve(lengths, [], 2048, 0)
    best = evolve(lengths, [lone], 2048, seed + 1)
    assert len(best) == 400 and np.bincount(best, weights=lengths).max() <= 2048
    assert len(np.unique(best)) <= len(np.unique(lone))
