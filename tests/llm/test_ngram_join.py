"""The n-gram join against a brute-force comparison of all pairs, on small texts made up for the test."""

import random

import numpy as np
import pytest

from ledgerline.llm import components, ngram_join
from ledgerline.llm.ngram_join import _part_hashes, jaccard_groups, overlaps

SCHEMA = "doc_id long, text string, node string, root string"


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = [w for w in __import__("re").split("[\x20\x09-\x0d]+", found) if w]
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def near_copies(seed, families=40, copies=12):
    """Families of texts of 1 to 120 words; each copy changes, drops or adds a few words."""
    draw = random.Random(seed)
    rows = []
    for _ in range(families):
        base = [f"w{draw.randrange(2000)}" for _ in range(draw.choice([1, 3, 4, 7, 9, 10, 12, 15, 18, 25, 40, 120]))]
        for _ in range(draw.randrange(1, copies)):
            text = list(base)
            for _ in range(draw.randrange(0, 3)):
                i = draw.randrange(len(text) + 1)
                text[i:i + draw.randrange(2)] = [f"x{draw.randrange(50)}"] * draw.randrange(2)
            rows.append(" ".join(text).capitalize())
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("words,percent,seed", [(4, 85, 1), (5, 80, 2), (1, 85, 3), (2, 80, 4)])
def test_groups_match_brute_force(spark, words, percent, seed):
    rows = near_copies(seed) + [(900, None), (901, ""), (902, " \t\n"), (903, "Ab ab"), (904, "ab\x0bAB ")]
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in jaccard_groups(df, words, percent).collect())
    assert got == brute_force(rows, words, percent)


def test_clusters_beyond_one_block(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.ngram_join.BLOCK_DOCUMENTS", 5)
    rows = near_copies(5, families=6, copies=40)
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA)
    assert sorted(tuple(r) for r in jaccard_groups(df, 4, 85).collect()) == brute_force(rows, 4, 85)


def test_odd_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text), (None, text), (7, text), (7, text), (7, "other words"), (None, "alone")]
    df = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = [tuple(r) for r in jaccard_groups(df, 4, 85).collect()]
    assert sorted(got, key=str) == sorted([(None, 5, 7), (None, 5, 7), (7, 5, 7), (7, 5, 7), (7, 1, 7), (None, 1, None)], key=str)
    assert jaccard_groups(df.filter("false")).collect() == []


def test_blocked_product_counts_all_columns(monkeypatch):
    monkeypatch.setattr("ledgerline.llm.ngram_join.COLUMNS", 7)
    draw = np.random.default_rng(0)
    base = np.arange(60)
    sets = [np.unique(np.where(draw.random(60) < share, draw.integers(100, 200, 60), base)) for share in [0, .02, .05, .1, .2, .5] * 3]
    want = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
    assert overlaps(sets, 80).tolist() == want


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_long_sets_share_no_part(percent):
    draw = np.random.default_rng(3)
    for size in (100, 600, 2000, 20_000):
        sets = [np.unique(draw.integers(0, 1 << 52, size, np.uint64)) for _ in range(20)]
        at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        text, _, part = _part_hashes(np.concatenate(sets), at, percent)
        assert len(np.unique(part)) == len(np.unique(np.stack([text.view(np.uint64), part]), axis=1).T)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_of_documents_stay_off_the_driver(spark):
    links = spark.range(50).selectExpr("id + 1 as node", "id as root")
    for star in (components._large_star, components._small_star):
        assert "BroadcastExchange" not in plan_of(star(links))
    docs = spark.range(30).selectExpr("id as doc_id", "concat_ws(' ', 'one two three four five six', id div 2) as text")
    assert "BroadcastExchange" not in plan_of(ngram_join.jaccard_groups(docs))


def test_marked_keys_find_every_row_and_few_others(spark):
    docs, rows = spark.range(20_000), spark.range(0, 20_000, 4)
    among = {r.id for r in ngram_join.maybe_among(docs, rows, "id").collect()}
    assert {r.id for r in rows.collect()} <= among and len(among) < 5_200
    assert {r.id for r in ngram_join.maybe_among(docs, rows, "id", "left_anti").collect()} == set(range(20_000)) - among
