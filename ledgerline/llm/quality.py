"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage is encoded from
its byte pairs; gated attention learns from the labels how much each passage counts; and the
weighted mean of the encodings gives the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.labelled import score_texts, training_sample
from ledgerline.llm.text_kernels import blocks, text_bytes

PASSAGE_BYTES = 1024
PAIRS = 1024
WIDTH = 16
TRAINING_DOCUMENTS = 4000
STEPS = 600
BATCH = 64

_byte_class = (np.arange(256, dtype=np.uint32) * np.uint32(2654435761) >> np.uint32(13)).astype(np.uint16)


def passages(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encoder input of every passage, and the first passage of each text; an empty text has one, all zero.

    A row holds the square roots of the passage's byte-pair frequencies, how concentrated they are
    (repetition raises this) and the logarithm of the length.
    """
    size = np.diff(at)
    count = np.maximum(-(-size // PASSAGE_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    if not len(data):
        return np.zeros((first[-1], PAIRS + 2), np.float32), first
    # Passages of a text are of equal length, but for rounding.
    step = -(-size // count)
    length = np.minimum(np.repeat(step, count), np.repeat(size, count) - (np.arange(first[-1]) - np.repeat(first[:-1], count)) * np.repeat(step, count))
    length = np.maximum(length, 0)
    code = _byte_class[data]
    pair = np.empty(len(data), np.int64)
    pair[:-1] = (code[:-1] * np.uint16(31) + code[1:]) % PAIRS
    pair[-1] = code[-1] % PAIRS
    owner = np.repeat(np.arange(first[-1]) * PAIRS, length)
    counts = np.bincount(pair + owner, minlength=first[-1] * PAIRS).reshape(-1, PAIRS)
    out = np.empty((first[-1], PAIRS + 2), np.float32)
    share = counts / np.maximum(length, 1)[:, None].astype(np.float32)
    np.sqrt(share, out=out[:, :PAIRS])
    out[:, PAIRS] = 3 * np.sqrt(np.einsum("ij,ij->i", share, share))
    out[:, PAIRS + 1] = np.log2(length + 1) / 10
    return out, first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and output weights; ``fit`` trains them with Adam."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.w = {"encode": normal(PAIRS + 2, WIDTH, scale=0.5), "encode_bias": np.zeros(WIDTH, np.float32),
                  "value": normal(WIDTH, WIDTH, scale=0.2), "gate": normal(WIDTH, WIDTH, scale=0.2),
                  "attend": normal(WIDTH, scale=0.2), "out": normal(WIDTH, scale=0.2), "out_bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each bag, and what the backward pass needs."""
        w, start = self.w, first[:-1]
        count = np.diff(first)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), sigmoid(h @ w["gate"])
        raw = (value * gate) @ w["attend"]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, start), count))
        share /= np.repeat(np.add.reduceat(share, start), count)
        bag = np.add.reduceat(share[:, None] * h, start)
        return sigmoid(bag @ w["out"] + w["out_bias"]), (h, value, gate, share, bag)

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, start, count = self.w, first[:-1], np.diff(first)
        p, (h, value, gate, share, bag) = self.forward(x, first)
        error = (p - label) / len(label)
        to_bag = np.repeat(error[:, None] * w["out"], count, axis=0)
        to_share = (to_bag * h).sum(axis=1)
        to_raw = share * (to_share - np.repeat(np.add.reduceat(share * to_share, start), count))
        to_value = to_raw[:, None] * w["attend"] * gate * (1 - value ** 2)
        to_gate = to_raw[:, None] * w["attend"] * value * gate * (1 - gate)
        to_h = share[:, None] * to_bag + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_h *= 1 - h ** 2
        return {"encode": x.T @ to_h, "encode_bias": to_h.sum(axis=0), "value": h.T @ to_value, "gate": h.T @ to_gate,
                "attend": (value * gate).T @ to_raw, "out": bag.T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, seed: int = 0) -> AttentionModel:
        draw, adam = np.random.default_rng(seed), Adam(self.w, rate=0.01)
        for _ in range(STEPS):
            bags = draw.integers(0, len(label), BATCH)
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in bags])
            bounds = np.concatenate([[0], np.cumsum(first[bags + 1] - first[bags])])
            adam.step(self.gradients(x[rows], bounds, label[bags]))
        return self


class Adam:
    """Adam steps on a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.spread = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.spread[k] += 0.001 * (g * g - self.spread[k])
            rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.spread[k]) + 1e-7)).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit on at most ``documents`` labelled texts; without any label the model gives about 0.5 throughout."""
    sample = training_sample(docs, labels, "quality", documents)
    model = AttentionModel()
    if not len(sample):
        return model
    data, at = text_bytes(sample.column("text"))
    encoded = [passages(data[at[a]:at[b]], at[a:b + 1] - at[a]) for a, b in blocks(at)]
    x = np.concatenate([rows for rows, _ in encoded])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(bounds) for _, bounds in encoded]))])
    return model.fit(x, first, sample.column("label").to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """``doc`` (all columns of the row, or the ``carried`` ones) and ``score`` for every row.

    The higher the score, the likelier label 1. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda data, at: shared.value.forward(*passages(data, at))[0], carried)
