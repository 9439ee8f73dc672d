"""Removing byte strings that an earlier document already has, by sorting suffixes.

Every string of ``LENGTH`` bytes has a key: the smallest hash of its ``GRAM``-byte pieces. Neighbouring
strings mostly share it, so texts are cut into stretches of equal key, about one for 17 bytes. A first
pass finds keys that stand in several texts; a second one brings the stretches under these keys together.
Where all stretches of a key are equal, the smallest document id decides and no bytes are sent. For the
others the suffixes are sorted deep-shallow: by eight bytes at a time down to a shallow depth, and
by a blind trie where longer prefixes agree. Equal strings then lie side by side, and again the
smallest document id among them decides which stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_kernels import blocks, hash_ranges, mix, text_bytes
from ledgerline.sinks.tables import materialize

LENGTH = 50
GRAM = 16
STRETCH = LENGTH - GRAM + 1
SHALLOW = 2
FILTER_BITS = 1 << 27
GROUP_BYTES = 1 << 23
STEP_BYTES = 1 << 19
PACKED_STEPS = 8
KEY_BITS = 40
SORTED_STRINGS = 100_000


def string_keys(data: np.ndarray) -> np.ndarray:
    """Key of the ``LENGTH`` bytes from each place on, over texts laid end to end."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    # The two halves of each piece are read as numbers at every byte and mixed, mostly in place.
    halves = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    low = halves[GRAM - 8:] * np.uint64(0x9E3779B97F4A7C15)
    low ^= halves[:len(low)]
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        low *= np.uint64(factor)
        low ^= low >> np.uint64(32)
    width = 1
    while width < STRETCH:
        step = min(width, STRETCH - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first place, number of strings, key) of runs of at most ``STRETCH`` strings with one key."""
    keys = string_keys(data)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))[:len(keys)]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(fresh)
    # Long runs, as in periodic text, are cut.
    pieces = -(-np.diff(np.append(start, len(keys))) // STRETCH)
    start = np.repeat(start, pieces) + STRETCH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    # Strings that would reach into the next text don't count.
    stop = np.minimum(np.append(start[1:], len(keys)), at[text[start] + 1] - LENGTH + 1)
    kept = np.flatnonzero(stop > start)
    start, count = start[kept], (stop - start)[kept]
    return text[start].astype(np.int64), start, count, keys[start]


def _find_keys(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Every key of every text, with each form (a hash of the stretch) that it has there, packed by range of keys.

    Both keep 40 bits, to send less. Keys taken for one only cost work; two forms of one key that
    agree in 40 bits would lose a repeat, at odds of one in 10^12 for each key.
    """
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        found, last_text = [], len(at) - 1
        for a, b in blocks(at, STEP_BYTES):
            part = data[at[a]:at[b]]
            text, start, count, key = stretches(part, at[a:b + 1] - at[a])
            form = hash_ranges(part, start, start + count + LENGTH - 1)
            one = np.unique(mix(key + mix(text.astype(np.uint64))) ^ form, return_index=True)[1]
            found.append(np.stack([mix(key[one]), form[one]]) >> np.uint64(64 - KEY_BITS))
            if len(found) == PACKED_STEPS or b == last_text:
                yield _pack_found(np.concatenate(found, axis=1), parts)
                found = []


def _pack_found(found: np.ndarray, parts: int) -> pa.RecordBatch:
    key, form, first, last = outer_forms(*found)
    # Two rows tell of a key that it stands in several texts, and whether it has several forms.
    kept = np.unique(np.concatenate([first, last]))
    key, form = key[kept], form[kept]
    cut = np.searchsorted(key * np.uint64(parts) >> np.uint64(KEY_BITS), np.arange(parts + 1))
    filled = np.flatnonzero(np.diff(cut))
    packed = [pack_keys(key[cut[i]:cut[i + 1]], form[cut[i]:cut[i + 1]]) for i in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(packed, pa.binary())], ["part", "packed"])


def outer_forms(key: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both columns sorted, and where each key has its first and its last form."""
    order = np.lexsort([form, key])
    key, form = key[order], form[order]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    return key, form, first, np.append(first[1:], len(key))[:len(first)] - 1


def pack_keys(key: np.ndarray, form: np.ndarray) -> bytes:
    """The low bytes of both columns, place by place, as sorted keys compress well so."""
    return b"".join(x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8].T.tobytes() for x in (key, form))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Keys and forms, as two rows."""
    planes = np.frombuffer(packed, np.uint8).reshape(2, KEY_BITS // 8, -1)
    out = np.zeros((2, planes.shape[2], 8), np.uint8)
    out[:, :, :KEY_BITS // 8] = planes.transpose(0, 2, 1)
    return out.view("<u8")[:, :, 0].astype(np.uint64)


def _mark_keys(table: pa.Table) -> pa.Table:
    """For each key of several texts the number of a bit: an even one if it has one form, else the odd one after it."""
    key, form, first, last = outer_forms(*np.concatenate([unpack_keys(x.as_py()) for x in table.column("packed")], axis=1))
    shared = first < last
    bit = key_bit(key[first[shared]]) + (form[first[shared]] != form[last[shared]])
    return pa.table({"bit": np.unique(bit).view(np.int64)})


def key_bit(key: np.ndarray) -> np.ndarray:
    """The first of the two bits of a key of ``KEY_BITS`` bits."""
    return key // np.uint64((1 << KEY_BITS) // (FILTER_BITS // 2)) * np.uint64(2)


def _shared_stretches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Stretches whose key some other text may have, with their bytes if the key has several forms.

    Of equal stretches in a block, only those of the smallest document go this way. The others are known
    to be repeats, and go as ranges with null ``bytes``.
    """
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        places, rows = batch.column("place").to_numpy(), batch.column("row").to_numpy()
        for a, b in blocks(at, STEP_BYTES):
            part, own = data[at[a]:at[b]], at[a:b + 1] - at[a]
            text, start, count, key = stretches(part, own)
            bit = key_bit(mix(key) >> np.uint64(64 - KEY_BITS))
            mixed = has_bit(shared.value, bit + np.uint64(1))
            kept = np.flatnonzero(mixed | has_bit(shared.value, bit))
            text, start, count, key, mixed = text[kept], start[kept], count[kept], key[kept], mixed[kept]
            end, place = start + count + LENGTH - 1, places[text + a]
            done = place > least_of_equals(hash_ranges(part, start, end) ^ key, place)
            who, begin, stop = join_ranges(text[done], start[done], end[done])
            yield _stretch_batch(rows[who + a], rows[who + a], places[who + a], begin - own[who], stop - begin - LENGTH + 1, pa.nulls(len(who), pa.binary()))
            text, start, count, key, end, place = (x[~done] for x in (text, start, count, key, end, place))
            size = np.where(mixed[~done], end - start, 0)
            offsets = np.concatenate([[0], np.cumsum(size)])
            held = part[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
            strings = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(held)])
            yield _stretch_batch(key.view(np.int64), rows[text + a], place, start - own[text], count, strings)


def _stretch_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["key", "row", "place", "start", "count", "bytes"])


def has_bit(bits: bytes, number: np.ndarray) -> np.ndarray:
    """Whether the bits of these numbers are set in a bitmap."""
    return (np.frombuffer(bits, np.uint8)[number >> np.uint64(3)] >> (number & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def collect_bits(numbers: DataFrame) -> bytes:
    """A bitmap of ``FILTER_BITS`` bits (16 MB) of the numbers in column ``bit``, from 0."""
    bit = F.col("bit") + 1
    maps = numbers.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = bytearray(FILTER_BITS // 8)
    for row in maps.toLocalIterator():
        bits[(row.bucket - 1) * 4096:row.bucket * 4096] = row.bits
    return bytes(bits)


def join_ranges(who: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges sorted by owner and begin, with those that touch or overlap made one."""
    new = np.ones(len(who), bool)
    new[1:] = (who[1:] != who[:-1]) | (begin[1:] > end[:-1])
    head = np.flatnonzero(new)
    return who[head], begin[head], np.maximum.reduceat(end, head) if len(head) else end


def least_of_equals(value: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each element, the smallest place among elements of the same value."""
    _, group = np.unique(value, return_inverse=True)
    least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, place)
    return least[group]


class BlindTrie:
    """A trie that keeps only the depths where strings part, and compares whole strings once on insertion."""

    def __init__(self, first: bytes):
        self.root: tuple | bytes = first

    def add(self, new: bytes) -> None:
        node = self.root
        while isinstance(node, tuple):
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        if node == new:
            return
        depth = next(i for i, (a, b) in enumerate(zip(node, new)) if a != b)
        parent, at = None, self.root
        while isinstance(at, tuple) and at[0] < depth:
            parent, at = at, at[1][new[at[0]]]
        if isinstance(at, tuple) and at[0] == depth:
            at[1][new[depth]] = new
            return
        branch = (depth, {node[depth]: at, new[depth]: new})
        if parent is None:
            self.root = branch
        else:
            parent[1][new[parent[0]]] = branch

    def ordered(self) -> Iterator[bytes]:
        pending = [self.root]
        while pending:
            node = pending.pop()
            if isinstance(node, tuple):
                pending += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                yield node


def sort_suffixes(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the ``LENGTH``-byte strings at ``start``, and for each in that order the number of its class of equals."""
    width = -(-LENGTH // 8) * 8
    strings = np.zeros((len(start), width), np.uint8)
    strings[:, :LENGTH] = data[start[:, None] + np.arange(LENGTH)]
    chars = strings.view(">u8").astype(np.uint64)
    order, group = np.arange(len(start)), np.zeros(len(start), np.int64)
    for depth in range(SHALLOW):
        step = np.lexsort([chars[order, depth], group])
        order, group = order[step], group[step]
        char, new = chars[order, depth], np.zeros(len(order), bool)
        new[1:] = (char[1:] != char[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
    # Ties whose rest is equal throughout are done; a blind trie orders the others.
    rest = chars[order, SHALLOW:]
    differs = np.zeros(len(order), bool)
    differs[1:] = (rest[1:] != rest[:-1]).any(axis=1) & (group[1:] == group[:-1])
    mixed = np.unique(group[differs])
    finer = np.zeros(len(order), np.int64)
    for a, b in zip(np.searchsorted(group, mixed), np.searchsorted(group, mixed, "right")):
        own = [strings[i].tobytes() for i in order[a:b]]
        trie = BlindTrie(own[0])
        for string in dict.fromkeys(own):
            trie.add(string)
        rank = {string: n for n, string in enumerate(trie.ordered())}
        ranks = np.array([rank[s] for s in own])
        step = np.argsort(ranks, kind="stable")
        order[a:b], finer[a:b] = order[a:b][step], ranks[step]
    new = (np.diff(group, prepend=0) != 0) | (np.diff(finer, prepend=0) != 0)
    new[:1] = False
    return order, np.cumsum(new)


def _repeats(table: pa.Table) -> pa.Table:
    """Byte ranges that repeat an earlier text, among the stretches of some keys."""
    key, place, start, count = (table.column(c).to_numpy() for c in ("key", "place", "start", "count"))
    strings = table.column("bytes").combine_chunks() if table.num_rows else pa.array([], pa.binary())
    done = strings.is_null().to_numpy(zero_copy_only=False)
    data, at = text_bytes(strings.cast(pa.binary()).view(pa.string()))
    # Stretches without bytes are equal if their keys are.
    open_ = np.flatnonzero(~done)
    form = [hash_ranges(data[at[a]:at[b]], at[a:b] - at[a], at[a + 1:b + 1] - at[a]) for a, b in blocks(at, STEP_BYTES, len(key))]
    form = np.concatenate([np.zeros(0, np.uint64), *form]) ^ key.view(np.uint64)
    done[open_] = place[open_] > least_of_equals(form[open_], place[open_])
    # What is left needs a look inside, unless all of it under one key is of one text.
    left = np.flatnonzero(~done & (np.diff(at) > 0))
    group = np.unique(key[left], return_inverse=True)[1]
    low, high = np.full(len(left), np.iinfo(np.int64).max), np.full(len(left), np.iinfo(np.int64).min)
    np.minimum.at(low, group, place[left]), np.maximum.at(high, group, place[left])
    left = left[low[group] < high[group]]
    left = left[np.argsort(key[left], kind="stable")]
    rows, begins, ends = [np.flatnonzero(done)], [start[done]], [start[done] + count[done] + LENGTH - 1]
    for part in _parts(key[left], count[left]):
        part = left[part]
        owner = np.repeat(part, count[part])
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        # A frequent key's strings are sorted in several turns; equal ones share theirs.
        turns = len(owner) // (2 * SORTED_STRINGS) + 1
        turn = np.zeros(len(owner), np.uint64)
        if turns > 1:
            eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
            turn = mix(eight[at[owner] + inside] ^ mix(eight[at[owner] + inside + LENGTH - 8])) % np.uint64(turns)
        for n in range(turns):
            who, where = owner[turn == n], inside[turn == n]
            if len(who):
                order, equal = sort_suffixes(data, at[who] + where)
                smallest = np.full(equal[-1] + 1, np.iinfo(np.int64).max)
                np.minimum.at(smallest, equal, place[who[order]])
                later = order[place[who[order]] > smallest[equal]]
                rows.append(who[later]), begins.append(start[who[later]] + where[later]), ends.append(begins[-1] + LENGTH)
    row, begin, end = map(np.concatenate, (rows, begins, ends))
    who = table.column("row").to_numpy()[row]
    order = np.lexsort([begin, who])
    return pa.table(dict(zip(("row", "begin", "end"), join_ranges(who[order], begin[order], end[order]))))


def _parts(key: np.ndarray, count: np.ndarray) -> Iterator[slice]:
    """Slices of whole keys with about ``SORTED_STRINGS`` strings each; ``key`` is sorted."""
    edges = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
    total, first = np.concatenate([[0], np.cumsum(count)]), 0
    for edge in edges:
        if edge > first and (total[edge] - total[first] >= SORTED_STRINGS or edge == len(key)):
            yield slice(first, edge)
            first = edge


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its ``ranges``, some texts at a time."""
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        for a, b in blocks(at, PACKED_STEPS * STEP_BYTES):
            out = []
            for i, ranges in enumerate(batch.column("ranges").slice(a, b - a).to_pylist(), a):
                own, removed, spans = data[at[i]:at[i + 1]], 0, 0
                if ranges:
                    change = np.zeros(len(own) + 1, np.int32)
                    for r in ranges:
                        change[r["begin"]] += 1
                        change[r["end"]] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    removed, spans = int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    own = own[~gone]
                out.append((at[i + 1] - at[i], removed, spans, own.tobytes()))
            size, removed, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(a, b - a), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def _loses(batch: pa.RecordBatch, losing) -> np.ndarray:
    return has_bit(losing.value, batch.column("row").to_numpy().view(np.uint64) % np.uint64(FILTER_BITS))


def _losing_texts(batches: Iterator[pa.RecordBatch], losing) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_loses(batch, losing)))


def _whole_texts(batches: Iterator[pa.RecordBatch], losing) -> Iterator[pa.RecordBatch]:
    """The rows that :func:`_remove` gives for all texts that lose nothing."""
    for batch in batches:
        whole = batch.filter(pa.array(~_loses(batch, losing)))
        yield from _remove(iter([whole.append_column("ranges", pa.nulls(len(whole)))]))


def remove_repeats(docs: DataFrame, carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """Every document without the bytes covered by ``LENGTH`` bytes that start in a document with a smaller id too.

    Gives one row per input row: ``doc`` (all columns or the ``carried`` ones), ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept`` (the remaining bytes, which may end inside a character) and
    ``kept_sha256``. Strings are judged on the input. A null text is empty. Null ids count as the
    greatest; rows with equal ids take nothing from one another. ``doc_id`` is a whole number.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*carried).alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("place")).withColumn("row", F.xxhash64("place", "text"))
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    bits = rows.select("text").mapInArrow(partial(_find_keys, parts=parts), "part long, packed binary") \
               .groupBy("part").applyInArrow(lambda table: _mark_keys(table), "bit long")
    shared = spark.sparkContext.broadcast(collect_bits(bits))
    found = rows.select("text", "place", "row").mapInArrow(partial(_shared_stretches, shared=shared),
                                                           "key long, row long, place long, start long, count long, bytes binary")
    group = F.pmod(F.xxhash64("key"), F.lit(parts))
    ranges = materialize(found.withColumn("group", group).groupBy("group").applyInArrow(lambda table: _repeats(table), "row long, begin long, end long")
                              .groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")), "repeated-bytes")
    shared.unpersist()
    # Only texts that lose something (and a few others, as the bitmap is coarse) are shuffled to meet their ranges.
    losing = spark.sparkContext.broadcast(collect_bits(ranges.select(F.pmod("row", F.lit(FILTER_BITS)).alias("bit"))))
    # Each side has one Python step in a stage, so that a task never holds two Python processes.
    doc = rows.schema["doc"].dataType.simpleString()
    result = f"doc {doc}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    texts = rows.select("doc", "text", "row")
    changed = texts.mapInArrow(partial(_losing_texts, losing=losing), f"doc {doc}, text string, row long").join(ranges, "row", "left")
    return changed.select("doc", "text", "ranges").mapInArrow(_remove, result).union(texts.mapInArrow(partial(_whole_texts, losing=losing), result))
