"""Finding licence notices in texts by an index of their rare words.

Each notice is a template with mandatory key phrases. The index leads from a word to the place it
has in the templates; a template is entered under the word of its mandatory phrases that fewest
documents of the corpus have. Where that word stands in a text, the template's other words must
stand at their places relative to it: all words of mandatory phrases, and words that carry at least
half of the template's weight. A word weighs more the fewer documents have it.

Words are runs of digits, letters and other characters beyond ASCII; case A-Z doesn't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_kernels import LOWER, blocks, find_words, mix, text_bytes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BETWEEN = np.array([not WORD.match(chr(byte)) if byte < 128 else False for byte in range(256)])
LEAST_SHARE = 0.5

# Licence notices, each after its label. Mandatory key phrases stand in brackets.
NOTICES = """
agpl-3: [GNU Affero General Public License]
apache-2: Licensed under the [Apache License], Version [2.0]
apache-2: [Apache License 2.0]
apache-2: [Apache-2.0]
artistic-2: [Artistic License 2.0]
boost: [Boost Software License]
bsd: [BSD License]
bsd: [Redistribution and use in source and binary forms], with or without modification, are permitted
bsd-2: [BSD 2-Clause]
bsd-3: [BSD 3-Clause]
bsd-3: [Neither the name of] the copyright holder nor the names of its contributors may be used to [endorse or promote products]
cc-0: [CC0 1.0]
cc-by: [Creative Commons Attribution]
cc-by-nc: [CC BY-NC]
cc-by-nc: [Creative Commons Attribution-NonCommercial]
cc-by-nd: [CC BY-ND]
cc-by-sa: [CC BY-SA]
cc-by-sa: [Creative Commons Attribution-ShareAlike]
epl: [Eclipse Public License]
gpl-2: [General Public License], version [2]
gpl-2: [GPL-2.0]
gpl-3: [General Public License], version [3]
gpl-3: [GPL-3.0]
isc: [ISC License]
isc: [Permission to use, copy, modify], and/or [distribute this software for any purpose] with or without fee is hereby granted
lgpl: [GNU Lesser General Public License]
mit: Released under the [MIT License]
mit: Permission is hereby granted, [free of charge, to any person obtaining a copy of this software]
mpl-2: [Mozilla Public License]
ofl: [SIL Open Font License]
public-domain: [released into the public domain]
public-domain: [dedicated to the public domain]
unlicense: [free and unencumbered software released into the public domain]
zlib: This software is provided 'as-is', [without any express or implied warranty]. In no event will the [authors be held liable]
"""


@dataclass
class Template:
    """Words of a notice, which of them are mandatory, and whether it is a plain phrase that a caller looks for."""

    label: str
    words: list[str]
    mandatory: np.ndarray
    phrase: bool


def words_of(text: str) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))


def read_templates(notices: str, phrases: Mapping[str, str]) -> list[Template]:
    """Templates of ``notices``, written as above, and one for each label and phrase of ``phrases``."""
    found = [Template(label, words_of(text), np.ones(len(words_of(text)), bool), True) for label, text in phrases.items()]
    for line in notices.strip().splitlines():
        label, text = line.split(": ", 1)
        pieces = [words_of(piece) for piece in re.split(r"[\[\]]", text)]
        mandatory = [i % 2 == 1 for i, piece in enumerate(pieces) for _ in piece]
        found.append(Template(label, sum(pieces, []), np.array(mandatory), False))
    return found


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word. Work grows with the longest of them."""
    total = length.astype(np.uint64)
    for k in range(int(length.max(initial=0))):
        reached = np.flatnonzero(length > k)
        total[reached] = mix(total[reached] + data[start[reached] + k] * np.uint64(0x9E3779B97F4A7C15))
    return total


class Index:
    """Template words by number, and the templates under their lead words once documents are counted."""

    def __init__(self, templates: Sequence[Template]):
        self.templates = list(templates)
        self.vocabulary = sorted({word for t in templates for word in t.words})
        number = {word: i for i, word in enumerate(self.vocabulary)}
        self.ids = [np.array([number[word] for word in t.words]) for t in templates]
        raw = [word.encode() for word in self.vocabulary]
        length = np.array([len(word) for word in raw])
        hashes = _hashes(np.frombuffer(b"".join(raw), np.uint8), np.cumsum(length) - length, length)
        self.order = np.argsort(hashes)
        self.hashes, self.longest = hashes[self.order], int(length.max())

    def weigh(self, documents: int, having: Mapping[int, int]) -> None:
        """Set each word's weight from the number of documents that have it, and each template's lead word."""
        idf = np.log1p(documents / (1 + np.array([having.get(i, 0) for i in range(len(self.vocabulary))])))
        self.weights = [idf[ids] / idf[ids].sum() if idf[ids].sum() else np.full(len(ids), 1 / len(ids)) for ids in self.ids]
        self.lead = [int(np.argmax(np.where(t.mandatory, weight, -1))) for t, weight in zip(self.templates, self.weights)]

    def word_ids(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of a block of texts, -1 if no template has it, and each text's first word."""
        start, end, first = find_words(data, at, BETWEEN)
        ids = np.full(len(start), -1, np.int32)
        short = np.flatnonzero(end - start <= self.longest)
        hashes = _hashes(data, start[short], (end - start)[short])
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[place] == hashes
        ids[short[known]] = self.order[place[known]]
        return ids, first

    def matches(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows (text, first word, template, share of the template's weight), by text and word."""
        leads = np.zeros(len(self.vocabulary) + 1, bool)
        leads[[t_ids[lead] for t_ids, lead in zip(self.ids, self.lead)]] = True
        hits = np.flatnonzero(leads[ids])
        text = np.searchsorted(first, hits, "right") - 1
        found = []
        for number, (template, own, weight, lead) in enumerate(zip(self.templates, self.ids, self.weights, self.lead)):
            of = np.flatnonzero(ids[hits] == own[lead])
            begin, owner = hits[of] - lead, text[of]
            place = begin[:, None] + np.arange(len(own))
            inside = (place >= first[owner][:, None]) & (place < first[owner + 1][:, None])
            same = inside & (ids[np.clip(place, 0, len(ids) - 1)] == own)
            share = np.minimum(same @ weight, 1.0)
            kept = same[:, template.mandatory].all(axis=1) & (share >= LEAST_SHARE)
            # A notice cut off at the start of a text begins with the text.
            word = np.maximum(begin[kept] - first[owner[kept]], 0)
            found.append(np.stack([owner[kept], word, np.full(kept.sum(), number), share[kept]], axis=1))
        found = np.concatenate(found)
        return found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]


def _count_documents(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have each template word; word -1 stands for all documents."""
    having, documents = np.zeros(len(index.vocabulary), np.int64), 0
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        documents += len(batch)
        for a, b in blocks(at):
            ids, first = index.word_ids(LOWER[data[at[a]:at[b]]], at[a:b + 1] - at[a])
            known = np.flatnonzero(ids >= 0)
            text = np.searchsorted(first, known, "right") - 1
            having += np.bincount(np.unique(text * len(having) + ids[known]) % len(having), minlength=len(having))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(having))), pa.array(np.append(documents, having))], ["word", "documents"])


def _scan(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    labels = pa.array([t.label for t in index.templates])
    sizes, phrase = np.array([len(t.words) for t in index.templates]), np.array([t.phrase for t in index.templates])
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        for a, b in blocks(at):
            ids, first = index.word_ids(LOWER[data[at[a]:at[b]]], at[a:b + 1] - at[a])
            text, word, number, share = index.matches(ids, first).T
            number = number.astype(np.int64)
            held = pa.StructArray.from_arrays(
                [labels.take(pa.array(number)), pa.array(word.astype(np.int64)), pa.array(sizes[number]), pa.array(share), pa.array(phrase[number])],
                ["label", "word", "length", "share", "phrase"])
            ends = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(a, b - a), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(ends), held)],
                                             ["doc", "n_words", "notices"])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] | None = None, notices: str = NOTICES, carried: Sequence[str] | None = None) -> DataFrame:
    """Licence notices in each text, and every place of the given phrases.

    ``docs`` has ``text``. One row per row of ``docs``: ``doc`` (a struct of the columns ``carried``, all by
    default), ``n_words``, and ``notices``, in order of their first words, with ``label``, ``word`` (number of the
    first word, from 0), ``length`` in words, ``share`` of the template's weight found there, and ``phrase``:
    whether it is one of ``phrases`` (a phrase for each label), all of whose words stand there. A null or empty
    text has no words. Repeated rows and null ids stay.
    """
    index = Index(read_templates(notices, phrases or {}))
    counted = docs.select("text").mapInArrow(lambda batches: _count_documents(batches, index), "word long, documents long")
    # One row per template word.
    having = {row["word"]: row["n"] for row in counted.groupBy("word").agg(F.sum("documents").alias("n")).collect()}
    index.weigh(having.get(-1, 0), having)
    doc = F.struct(*[F.col(c) for c in carried or docs.columns]).alias("doc")
    rows = docs.select(doc, "text")
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _scan(batches, index), f"doc {kind}, n_words long, "
                           "notices array<struct<label string, word long, length long, share double, phrase boolean>>")
