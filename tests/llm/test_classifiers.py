"""Quality and toxicity models: gradients against differences, held-out accuracy on labelled documents, odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import quality, toxicity
from ledgerline.llm.queries import document_quality, document_toxicity
from ledgerline.llm.text_kernels import text_bytes
from ledgerline.tables import read_table
from tests.conftest import scale_dir

# Texts made up for the test, among them an insult as a toxic example.
TEXTS = pa.array(["you idiot of a clown " * 12, "bb, ff!", "", None, "calm words here " * 30])
LABEL = np.array([1, 0, 0, 1, 0], np.float32)


def largest_gradients(weights, gradients, loss):
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, ends = weights[name][at], []
        for step in (1e-3, -1e-3):
            weights[name][at] = before + step
            ends.append(loss())
        weights[name][at] = before
        yield name, (ends[0] - ends[1]) / 2e-3, gradient[at]


def log_loss(p):
    return -(LABEL * np.log(p) + (1 - LABEL) * np.log(1 - p)).mean()


def test_attention_gradients():
    model = quality.AttentionModel()
    model.w = {k: v.astype(float) for k, v in model.w.items()}
    x, first = quality.passages(*text_bytes(TEXTS))
    for name, want, got in largest_gradients(model.w, model.gradients(x, first, LABEL), lambda: log_loss(model.forward(x, first)[0])):
        assert got == pytest.approx(want, abs=1e-4), name


def test_windows_cover_all_words():
    at, bounds = toxicity.windows(np.array([0, 0, 5, 37, 200]))
    for i, (a, b) in enumerate([(0, 0), (0, 5), (5, 37), (37, 200)]):
        assert sorted(set(at[bounds[i]:bounds[i + 1]].ravel()) - {-1}) == list(range(a, b))


@pytest.mark.parametrize("query,labels,auc", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.85)])
def test_held_out_documents(spark, query, labels, auc):
    base = scale_dir("sf0.1")
    scored = query(spark, base)
    assert scored.count() == read_table(spark, base, "documents").count()
    rows = scored.filter("held_out").join(read_table(spark, base, "labels"), "doc_id").select("score", labels).toPandas()
    rank, good = rows["score"].rank(), rows[labels] == 1
    assert (rank[good].mean() - (good.sum() + 1) / 2) / (~good).sum() > auc


@pytest.mark.parametrize("train,score", [(quality.train_quality, quality.score_quality), (toxicity.train_toxicity, toxicity.score_toxicity)])
def test_odd_rows(spark, monkeypatch, train, score):
    monkeypatch.setattr(toxicity, "STEPS", 5)
    rows = [(None, "no id"), (1, None), (1, ""), (2, "x" * 5000), (2, "x" * 5000), (3, " \n"), (4, "ä 😀")]
    docs = spark.createDataFrame([(i, t, 1, "c") for i, t in rows], "doc_id long, text string, label int, score string")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (2, 0, None), (4, 0, 1), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.filter("false")):
        got = score(docs, train(docs, known)).collect()
        assert sorted(str(r.doc.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
        assert all(0 <= r.score <= 1 for r in got)
    assert score(docs.filter("false"), train(docs.filter("false"), labels)).collect() == []
