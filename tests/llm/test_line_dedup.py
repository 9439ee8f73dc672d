"""Line de-duplication: earlier text is never lost, long repeated runs always go; lines are made up for the test."""

import random

from ledgerline.llm.line_dedup import GUARANTEED, dedup_lines

SCHEMA = "doc_id long, text string, line string, row string, doc string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], SCHEMA).repartition(3)


def run(spark, rows):
    return sorted(((r.doc.doc_id, r.text, r.n_lines, r.n_removed) for r in dedup_lines(frame(spark, rows)).collect()), key=str)


def test_repeated_run_goes_and_first_place_stays(spark):
    shared = [f"shared {i}" for i in range(6)]
    rows = [(1, "\n".join(["a", *shared, "b"])), (2, "\n".join(["c", "d", *shared])), (3, "\n".join([*shared, "e", *shared, "f"]))]
    assert run(spark, rows) == [(1, rows[0][1], 8, 0), (2, "c\nd", 8, 6), (3, "e\nf", 14, 12)]


def test_blank_lines_between_paragraphs(spark):
    paragraphs = [f"paragraph {i}" for i in range(30)]
    rows = [(1, "\n\n\n".join(paragraphs)), (2, "\n\n\n".join(["new", *paragraphs, "end"])), (3, "\n\n\n".join(paragraphs) + "\n")]
    assert run(spark, rows) == [(1, rows[0][1], 88, 0), (2, "new\n\n\nend", 94, 90), (3, "", 89, 89)]


def test_longer_run_goes_though_its_middle_stands_alone_earlier(spark):
    rows = []
    for i in range(0, 400, 4):
        a, b, c, d = (f"run {i} {x}" for x in "abcd")
        rows += [(i, f"{b}\n{c}"), (i + 1, f"{a}\n{b}\n{c}\n{d}"), (i + 2, f"own {i}\n{a}\n{b}\n{c}\n{d}")]
    assert {text for i, text, _, _ in run(spark, rows) if i % 4 == 2} == {f"own {i}" for i in range(0, 400, 4)}


def test_passage_of_one_line_goes(spark):
    passage, short = (" ".join(f"word{i}" for i in range(n)) for n in (50, 49))
    unparted = "\u6587" * 500
    rows = [(1, f"a\n{passage}\nb\n{short}\n{unparted}"), (2, f"c\n{passage}\nd\n{short}\ne\n{unparted}"), (3, passage), (3, passage), (4, short)]
    assert run(spark, rows) == [(1, rows[0][1], 5, 0), (2, f"c\nd\n{short}\ne", 6, 2), (3, "", 1, 1), (3, "", 1, 1), (4, short, 1, 0)]


def test_random_corpora(spark):
    draw = random.Random(2)
    passages = [[f"p{n} line {i}" for i in range(draw.randrange(2, 9))] for n in range(12)]
    rows, own = [], 0
    for doc_id in range(60):
        lines = []
        for _ in range(draw.randrange(1, 5)):
            own += 1
            lines += draw.choice([[f"own {own}"], draw.choice(passages), ["common"]])
        rows.append((doc_id, "\n".join(lines)))
    got = {i: (text, removed) for i, text, _, removed in run(spark, rows)}
    seen, windows = set(), set()
    for doc_id, text in rows:
        lines, kept = text.split("\n"), got[doc_id][0].split("\n")
        assert len(lines) - got[doc_id][1] == len([x for x in kept if x])
        rest = iter(lines)
        assert all(line in rest for line in kept if line), "what is left keeps its order"
        # A line that is new to the corpus is never deleted.
        assert {x for x in lines if x not in seen} <= set(kept)
        runs = [tuple(lines[i:i + GUARANTEED]) for i in range(len(lines) - GUARANTEED + 1)]
        remaining = {tuple(kept[i:i + GUARANTEED]) for i in range(len(kept) - GUARANTEED + 1)}
        assert not [r for r in runs if r in windows and r in remaining], "a guaranteed run is broken up"
        seen |= set(lines)
        windows |= set(runs)


def test_odd_rows(spark):
    rows = [(5, None), (6, ""), (7, "one"), (8, "one"), (9, "\n\n\n\n\n"), (10, "\n\n\n\n\n"), (None, "x\ny"), (11, "x\ny"), (11, "x\ny")]
    got = run(spark, rows)
    assert [r for r in got if r[1] is None or "x" not in r[1]] == sorted(
        [(5, None, 0, 0), (6, "", 1, 0), (7, "one", 1, 0), (8, "one", 1, 0), (9, "\n" * 5, 6, 0), (10, "\n" * 5, 6, 0),
         (11, "", 2, 2), (None, "", 2, 2)], key=str)
    assert run(spark, []) == []
