"""Source mixing: targets worked out by repeated resharing, budgets by brute force; texts are made up for the test."""

import itertools

import numpy as np

from ledgerline.llm.mixing import fill_budget, mix_sources, plan_lengths

SCHEMA = "doc_id long, text string, source string, size string, target string, slot string"


def reshared(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing, stopping sources at their cap and sharing the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    fixed, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in order if s not in fixed]
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] >= most * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def texts(spark):
    draw = np.random.default_rng(3)
    rows = [(i, "word " * int(draw.integers(1, 60)), ["b", "a", "c", "é", None][min(int(draw.exponential(1)), 4)]) for i in range(3000)]
    rows += [(9000 + i, "same length " * 20, "b") for i in range(500)]
    rows += [(None, "x y", "a"), (7777, None, "a"), (7778, "", None), (7779, " \t", "only blank"), (7, "again", "a"), (7, "again", "a")]
    return spark.createDataFrame([(i, t, s, "q", "r", "s") for i, t, s in rows], SCHEMA), rows


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.mixing.SLOT_DOCUMENTS", 50)
    df, rows = texts(spark)
    got = [r.asDict(recursive=True) for r in mix_sources(df.repartition(7)).collect()]
    assert sorted(str((r["doc"]["doc_id"], r["size"])) for r in got) == sorted(str((i, len((t or "").split()))) for i, t, _ in rows)
    sizes = {}
    for i, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = reshared(sizes)
    for source in sizes:
        own = [r for r in got if r["doc"]["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert all(abs(r["target"] - want[source]) < 1e-6 * (1 + want[source]) for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - want[source]) <= 1
        assert all(0 <= r["copies"] <= 3 for r in own)
    again = mix_sources(df.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mix_sources(df.repartition(7)).collect())


def test_empty_table(spark):
    df, _ = texts(spark)
    assert mix_sources(df.filter("false")).collect() == []


def test_budget_is_filled_as_well_as_any_choice_can():
    for seed in range(30):
        draw = np.random.default_rng(seed)
        size, room = np.unique(draw.integers(3, 40, 4)), None
        room = draw.integers(0, 4, len(size))
        budget = int(draw.integers(0, 150))
        taken = fill_budget(size, room, budget)
        sums = {sum(n * s for n, s in zip(pick, size)) for pick in itertools.product(*(range(r + 1) for r in room))}
        assert (taken <= room).all() and (taken * size).sum() == max(s for s in sums if s <= budget)


def test_large_budgets_leave_little():
    size = np.arange(1, 20000, 7)
    count = np.random.default_rng(1).integers(1, 9, len(size))
    total = int((size * count).sum())
    copies, extra = plan_lengths(size, count, total * 1.37)
    assert copies == 1 and (extra <= count).all() and abs((size * extra).sum() - total * 0.37) <= 1
