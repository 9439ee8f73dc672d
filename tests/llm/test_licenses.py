"""Licence scans against a plain search for word sequences, on texts made up for the test."""

import random
import re

from ledgerline.llm.licenses import scan_licenses, words_of

SCHEMA = "doc_id long, text string, doc string, notices string, word string"
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
TEXTS = [
    "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.", "© 2020 A. All rights reserved.", None, "", " .,\n", "CC", "by cc by cc by",
    "ALL\n\nRIGHTS--RESERVED all rights, reserved. All rights reserveds", "cc-by", "ccby", "écc by", "cc0by general public licenses", "all rights",
    "general public license general public license version 3", "nothing of that kind at all", "k" * 300_000 + " cc by " + "- " * 300_000 + "all rights reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and more",
    "(free of charge, to any person obtaining a copy of this software)", "free of charge to any person", "İ CC BY K"]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], SCHEMA)


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_are_found_at_every_place(spark):
    draw = random.Random(5)
    bits = "cc by CC all Rights reserved general public License x 3".split()
    rows = list(enumerate(TEXTS)) + [(None, "cc by"), (7, "same"), (7, "same")]
    rows += [(100 + i, draw.choice([" ", "-", ". "]).join(draw.choice(bits) for _ in range(draw.randrange(60)))) for i in range(200)]
    got = scan_licenses(frame(spark, rows).repartition(6), PHRASES).collect()
    found = sorted(((r["doc"]["doc_id"], r["n_words"], sorted((n["word"], n["label"]) for n in r["notices"] if n["phrase"])) for r in got), key=str)
    assert found == sorted(((i, *plain_places(text)) for i, text in rows), key=str)
    assert all(0 < n["share"] <= 1 and (n["share"] > 0.999 or not n["phrase"]) for r in got for n in r["notices"])


def test_notices_get_their_labels(spark):
    got = {r["doc"]["doc_id"]: {n["label"] for n in r["notices"]} for r in scan_licenses(frame(spark, list(enumerate(TEXTS)))).collect()}
    assert [got[i] for i in range(6)] == [{"apache-2"}, {"mit"}, {"cc-by-nc"}, {"gpl-3"}, set(), set()]
    # A notice is found though its beginning or end is missing, but not without a mandatory phrase.
    assert got[19] == got[20] == {"mit"} and got[21] == set() and got[17] == set()


def test_words_and_empty_table(spark):
    assert words_of("Ab-c 1.0 É") == ["ab", "c", "1", "0", "É"]
    assert scan_licenses(frame(spark, []), PHRASES).collect() == []
