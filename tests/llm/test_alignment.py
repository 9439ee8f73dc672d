"""Alignment of two tokenizers against a plain model of it, on small texts made up for the test."""

import hashlib
import os
from collections import Counter


from ledgerline.llm.alignment import align_tokenizers

SCHEMA = "doc_id long, text string, copies string, a string, seat string"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(text):
    """(id, bytes) of every token of both tokenizers, each by its own library."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    found = a.encode(" " + text, add_special_tokens=False)
    raw = (" " + text).encode()
    # Bytes of a token: a character cut between tokens has its offsets in each of them, so count letters instead.
    first = [(i, len(token)) for i, token in zip(found.ids, found.tokens)]
    second = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(x for _, x in second) != raw:
        return [], []
    return first, [(i, len(x)) for i, x in second]


def model(rows):
    linked, texts = Counter(), {}
    for _, text in rows:
        first, second = tokens(text) if text else ([], [])
        ends = {}
        for side, found in enumerate((first, second)):
            at = 0
            for i, size in found:
                at += size
                ends.setdefault(at, {})[side] = i
        links = [(x[0], x[1]) for _, x in sorted(ends.items()) if len(x) == 2]
        groups, at_a, at_b = [], 0, 0
        for end in sorted(e for e, x in ends.items() if len(x) == 2):
            left = [[], []]
            for side, found in enumerate((first, second)):
                at = 0
                for i, size in found:
                    at += size
                    if (at_a if side == 0 else at_b) < at <= end:
                        left[side].append(str(i))
            at_a = at_b = end
            groups.append(",".join(left[0]) + "|" + ",".join(left[1]))
        texts[text] = len(first), len(second), links, groups
        linked.update(links)
    best = {}
    for (_, b), n in linked.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for doc_id, text in rows:
        n_a, n_b, links, groups = texts[text]
        out.append((doc_id, n_a, n_b, len(groups), len(links), sum(linked[x] == best[x[1]] for x in links), sum(linked[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return sorted(out, key=str)


ODD = ["", None, " ", "  two  blanks \n", "▁ changed by the pieces", "it's <s> </s> <unk> <|endoftext|> <0x41>", "Übergrößenträger 😀👍🏽 ไทย",
       "a\u0000b", "\r\n\t", "é ﬁ", "repeated text"]


def test_measures_match_a_plain_model(spark):
    rows = list(enumerate(ODD)) + [(40 + i, "repeated text") for i in range(30)] + [(None, "no id"), (3, "same id"), (3, "same id")]
    rows += [(100 + i, f"Numbers {i * 7919} and worte wie Straßenbahn{i}, tokenization of unbelievable things") for i in range(20)]
    df = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(5)
    assert sorted((tuple(r) for r in align_tokenizers(df, *FILES).collect()), key=str) == model(rows)


def test_frequent_texts_are_spread(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.alignment.SEAT_DOCUMENTS", 7)
    rows = [(i, "one text for most" if i % 3 else f"text {i}") for i in range(90)]
    df = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)
    assert sorted((tuple(r) for r in align_tokenizers(df, *FILES).collect()), key=str) == model(rows)


def test_parts_of_a_long_text_give_the_same_result(spark, monkeypatch):
    rows = [(1, " ".join(f"wörd{i}  it's\n{i}" for i in range(700))), (2, "x" + " " * 200_000 + "y")]
    df = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)
    whole = sorted(map(tuple, align_tokenizers(df, *FILES).collect()))
    monkeypatch.setattr("ledgerline.llm.byte_bpe.parts.__defaults__", (50,))
    from ledgerline.llm.alignment import aligner
    tool = aligner(*(open(path, "rb").read() for path in FILES))
    for row, (_, text) in zip(whole, rows):
        n_a, n_b, a, b, digest = tool.align(text)
        assert (n_a, n_b, len(a), digest) == (row[1], row[2], row[4], row[7])


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *FILES).collect() == []
