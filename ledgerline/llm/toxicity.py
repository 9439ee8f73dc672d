"""Toxicity of texts by a bidirectional gated recurrent network over overlapping windows of words.

Every word enters as an embedding of the word itself and as the mean embedding of its byte pairs.
A forward and a backward recurrent layer read each window, attention pools their states, and the
highest-scoring window gives the score of the text, so one bad passage marks a long text. The
network is trained in numpy on a bounded sample and scores all windows of whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.labelled import score_texts, training_sample
from ledgerline.llm.quality import Adam, sigmoid
from ledgerline.llm.text_kernels import LOWER, find_words, hash_ranges, text_bytes

WINDOW = 32
STRIDE = 24
STATE = 8
WORD_WIDTH = 8
PAIR_WIDTH = 4
PAIRS = 1024
VOCABULARY = 20_000
WORD_SHARE = 0.002
TRAINING_DOCUMENTS = 4000
TRAINING_BYTES = 2000
STEPS = 300
BATCH = 24


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows (-1 past the end of a text), and the first window of each text.

    Windows start every ``STRIDE`` words and cover the whole text; a text without words has one empty window.
    """
    words = np.diff(first)
    count = np.maximum(-(-(words - WINDOW) // STRIDE), 0) + 1
    bounds = np.concatenate([[0], np.cumsum(count)])
    begin = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], count)) * STRIDE
    at = begin[:, None] + np.arange(WINDOW)
    return np.where(at < np.repeat(words, count)[:, None], at + np.repeat(first[:-1], count)[:, None], -1), bounds


# Letters and digits in lower case; ASCII punctuation separates words.
SIGNS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 48) & (LOWER <= 57) | (LOWER >= 128), LOWER, np.uint8(32))


class Text:
    """Word hashes and byte pairs of a block of texts, without case and punctuation."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        data = SIGNS[data]
        start, end, self.first = find_words(data, at)
        self.hashes = hash_ranges(data, start, end)
        # Byte pairs of a word, the last with a zero; white space between words is left out.
        pair = data.astype(np.int64) * 37
        pair[:-1] += data[1:]
        pair[end - 1] = data[end - 1].astype(np.int64) * 37
        self.length = end - start
        inside = np.zeros(len(data) + 1, np.int8)
        inside[start] += 1
        inside[end] -= 1
        self.pairs = pair[np.cumsum(inside[:-1]).astype(bool)] % PAIRS
        self.start = np.concatenate([[0], np.cumsum(self.length)[:-1]]).astype(np.int64) if len(start) else start


class RecurrentModel:
    """Weights of the network; ``vocabulary`` has the sorted hashes of the words with an embedding of their own."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.vocabulary = vocabulary
        self.w = {"word": normal(len(vocabulary) + 1, WORD_WIDTH, scale=0.1), "pair": normal(PAIRS, PAIR_WIDTH, scale=0.1),
                  "attend": normal(2 * STATE), "out": normal(2 * STATE), "out_bias": np.full(1, -1, np.float32)}
        for side in "fb":
            self.w |= {f"{side}_in": normal(WORD_WIDTH + PAIR_WIDTH, 3 * STATE), f"{side}_bias": np.zeros(3 * STATE, np.float32),
                       f"{side}_gates": normal(STATE, 2 * STATE), f"{side}_new": normal(STATE, STATE)}

    def word_inputs(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """Input vector and vocabulary row of every word; the last row is a blank for places past the end."""
        known = len(self.vocabulary)
        row = np.searchsorted(self.vocabulary, text.hashes)
        if known:
            row[self.vocabulary[np.minimum(row, known - 1)] != text.hashes] = known
        x = np.zeros((len(row) + 1, WORD_WIDTH + PAIR_WIDTH), np.float32)
        x[:-1, :WORD_WIDTH] = self.w["word"][row]
        if len(row):
            x[:-1, WORD_WIDTH:] = np.add.reduceat(self.w["pair"][text.pairs], text.start) / text.length[:, None]
        return x, row

    def read(self, side: str, x: np.ndarray, at: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States of one layer at every place of every window."""
        w = self.w
        ready = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        h = np.zeros((len(at), STATE), np.float32)
        states, steps = np.empty((WINDOW, len(at), STATE), np.float32), []
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            now = ready.take(at[:, t], axis=0, mode="wrap")
            gates = now[:, :2 * STATE] + h @ w[f"{side}_gates"]
            # The logistic function by way of tanh, which numpy computes faster.
            gates *= np.float32(0.5)
            np.tanh(gates, out=gates)
            gates += 1
            gates *= np.float32(0.5)
            stay, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(now[:, 2 * STATE:] + (reset * h) @ w[f"{side}_new"])
            if keep:
                steps.append((t, h, stay, reset, new))
            h = new + stay * (h - new)
            states[t] = h
        return states, steps

    def pool(self, states: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit of every window, with its attention weights and pooled state."""
        raw = np.where(at.T >= 0, states @ self.w["attend"], np.float32(-1e4))
        share = np.exp(raw - raw.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", share, states)
        return pooled @ self.w["out"] + self.w["out_bias"], share, pooled

    def score(self, text: Text) -> np.ndarray:
        """Score of every text: that of its highest window."""
        at, bounds = windows(text.first)
        x, _ = self.word_inputs(text)
        logit = np.empty(len(at), np.float32)
        for low in range(0, len(at), 4096):
            part = at[low:low + 4096]
            both = np.concatenate([self.read("f", x, part)[0], self.read("b", x, part)[0]], axis=2)
            logit[low:low + 4096] = self.pool(both, part)[0]
        return sigmoid(np.maximum.reduceat(logit, bounds[:-1]).astype(float))

    def gradients(self, text: Text, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss of each text's windows, pooled by a soft maximum."""
        w = self.w
        at, bounds = windows(text.first)
        x, row = self.word_inputs(text)
        forward, ahead = self.read("f", x, at, keep=True)
        backward, behind = self.read("b", x, at, keep=True)
        states = np.concatenate([forward, backward], axis=2)
        logit, share, pooled = self.pool(states, at)
        count = np.diff(bounds)
        weight = np.exp(2 * (logit - np.repeat(np.maximum.reduceat(logit, bounds[:-1]), count)))
        weight /= np.repeat(np.add.reduceat(weight, bounds[:-1]), count)
        p = sigmoid(np.add.reduceat(weight * logit, bounds[:-1]))
        error = np.repeat((p - label) / len(label), count) * weight
        to_pooled = error[:, None] * w["out"]
        to_share = np.einsum("nk,tnk->tn", to_pooled, states)
        to_raw = share * (to_share - (share * to_share).sum(axis=0))
        to_states = share[:, :, None] * to_pooled + to_raw[:, :, None] * w["attend"]
        out = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True), "attend": np.einsum("tn,tnk->k", to_raw, states)}
        to_x = np.zeros_like(x)
        for side, steps, own in (("f", ahead, to_states[:, :, :STATE]), ("b", behind, to_states[:, :, STATE:])):
            to_ready = np.zeros((len(x), 3 * STATE), np.float32)
            gates_w, new_w = w[f"{side}_gates"], w[f"{side}_new"]
            to_gates_w, to_new_w = np.zeros_like(gates_w), np.zeros_like(new_w)
            to_h = np.zeros((len(at), STATE), np.float32)
            for t, h, stay, reset, new in reversed(steps):
                to_h = to_h + own[t]
                to_new = to_h * (1 - stay) * (1 - new ** 2)
                to_held = to_new @ new_w.T
                to_gates = np.concatenate([to_h * (h - new) * stay * (1 - stay), to_held * h * reset * (1 - reset)], axis=1)
                to_new_w += (reset * h).T @ to_new
                to_gates_w += h.T @ to_gates
                np.add.at(to_ready, at[:, t], np.concatenate([to_gates, to_new], axis=1))
                to_h = to_h * stay + to_held * reset + to_gates @ gates_w.T
            out |= {f"{side}_in": x.T @ to_ready, f"{side}_bias": to_ready.sum(axis=0), f"{side}_gates": to_gates_w, f"{side}_new": to_new_w}
            to_x += to_ready @ w[f"{side}_in"].T
        out["word"], out["pair"] = np.zeros_like(w["word"]), np.zeros_like(w["pair"])
        np.add.at(out["word"], row, to_x[:-1, :WORD_WIDTH])
        np.add.at(out["pair"], text.pairs, np.repeat(to_x[:-1, WORD_WIDTH:] / text.length[:, None], text.length, axis=0))
        return out


def fit(texts: pa.ChunkedArray, label: np.ndarray, seed: int = 0) -> RecurrentModel:
    """Train on the given texts.

    Words in one text of five hundred (three at least) get an embedding of their own, the commonest
    first. Each step reads at most ``TRAINING_BYTES`` of a text: an excerpt serves for label 0, as
    all of such a text is harmless; for label 1 longer texts are left out if there are others.
    """
    data, at = text_bytes(texts)
    first, hashes = Text(data, at).first, Text(data, at).hashes
    owner = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(first))
    pairs = np.unique(np.stack([hashes, owner], axis=1), axis=0)[:, 0] if len(hashes) else hashes
    words, spread = np.unique(pairs, return_counts=True)
    common = np.argsort(-spread, kind="stable")[:VOCABULARY]
    model = RecurrentModel(np.sort(words[common[spread[common] >= max(3, WORD_SHARE * len(label))]]), seed)
    draw, adam = np.random.default_rng(seed), Adam(model.w, rate=0.02)
    size = np.diff(at)
    bad, good = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if (size[bad] <= TRAINING_BYTES).any():
        bad = bad[size[bad] <= TRAINING_BYTES]
    for step in range(STEPS if len(label) else 0):
        adam.rate = 0.02 * (1 - step / STEPS)
        some = np.concatenate([draw.choice(x, n) for x, n in ((bad, BATCH // 4), (good, BATCH - BATCH // 4)) if len(x)])
        begin = at[some] + (draw.random(len(some)) * np.maximum(size[some] - TRAINING_BYTES + 1, 1)).astype(np.int64)
        length = np.minimum(size[some], TRAINING_BYTES)
        part = np.concatenate([data[a:a + n] for a, n in zip(begin, length)])
        adam.step(model.gradients(Text(part, np.concatenate([[0], np.cumsum(length)])), label[some]))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> RecurrentModel:
    """Fit on at most ``documents`` labelled texts; without any label the model is left untrained."""
    sample = training_sample(docs, labels, "toxic", documents)
    return fit(sample.column("text"), sample.column("label").to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, model: RecurrentModel, carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """``doc`` (all columns of the row, or the ``carried`` ones) and ``score`` for every row.

    The higher the score, the likelier toxic. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda data, at: shared.value.score(Text(data, at)), carried)
