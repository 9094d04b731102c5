"""Text quality by positive-unlabelled learning.

Good texts are labelled, bad ones need not be: the classifier learns from
trusted positives and from unlabelled web text alone. It minimises the
non-negative unbiased risk: what unlabelled text costs when called bad, less
the share of that cost owed to the good texts in it, never letting that
difference fall below zero. The share of good texts comes from an estimate.

The model is a small network over measures of the writing itself (letter case,
symbols, repetition, word shape), trained in numpy on a bounded sample whose
texts stay on the executors. Scoring reads each whole text once.

Defined results for odd input: null and empty texts get the score of a text
without words; rows with a null id are scored but never learned from.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.sampling import bounded_sample

FOLDS = 5
HELD_OUT_FOLD = 0
GOOD_FROM = 0.3
# At most about this many positives and as many unlabelled texts are learned from.
SAMPLE_ROWS = 20_000
HIDDEN = 16

_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b"|", b"#*$%&<>^~=_+@\\",
           b".,;:", b"\"'()[]{}/-", b" \t\r\n", bytes(range(128, 256))]
_GROUP_OF = np.full(256, len(_GROUPS), np.intp)
for _i, _group in enumerate(_GROUPS):
    _GROUP_OF[list(_group)] = _i
N_MEASURES = len(_GROUPS) + 1 + 8


def measures(text: bytes | None) -> np.ndarray:
    """Measures of one text: shares of character groups, repetition and word shape."""
    text = text or b""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    per_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    groups = np.bincount(_GROUP_OF, per_byte, len(_GROUPS) + 1)
    lines = [x for x in text.split(b"\n") if x]
    letters = groups[0] + groups[1] + 1
    return np.concatenate([np.sqrt(groups / size), [
        groups[0] / letters,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        np.log1p(len(words)) / 10,
        np.log1p(size / n) / 3,
        len(set(lines)) / max(len(lines), 1),
        np.log1p(len(lines)) / 10,
        np.log1p(max(map(len, words), default=0)) / 5]]).astype(np.float32)


def _measured(text: Column) -> Column:
    @F.arrow_udf("array<float>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float32()))

    return measure(text.cast("binary"))


class PositiveUnlabelledNet:
    """One hidden layer; ``fit`` minimises the non-negative positive-unlabelled risk under logistic loss."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, inputs ** -0.5, (inputs, hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.mean, self.scale = np.zeros(inputs), np.ones(inputs)

    def margins(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(((x - self.mean) / self.scale) @ a + b) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float,
            steps: int = 3000, batch: int = 512, rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            p = positive[rng.integers(len(positive), size=batch)]
            u = unlabelled[rng.integers(len(unlabelled), size=batch)]
            x = (np.concatenate([p, u]) - self.mean) / self.scale
            a, b, c, d = self.weights
            h = np.tanh(x @ a + b)
            m = np.clip(h @ c + d, -30, 30)
            s = 1 / (1 + np.exp(-m))
            called_bad = np.logaddexp(0, m)  # loss when the text is taken as bad; its slope is s
            negative = called_bad[batch:].mean() - prior * called_bad[:batch].mean()
            slope = np.concatenate([-prior * s[:batch], s[batch:]]) / batch
            if negative >= 0:
                slope[:batch] += prior * (s[:batch] - 1) / batch
            else:  # overfitted: step back until the risk of the bad class is not negative
                slope = -slope
            back = np.outer(slope, c) * (1 - h * h)
            grads = [x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)]
            for w, g, mo in zip(self.weights, grads, moments, strict=True):
                g = g + decay * w
                mo[0] += 0.1 * (g - mo[0])
                mo[1] += 0.001 * (g * g - mo[1])
                w -= rate * min(1, 2 - 2 * step / steps) * (mo[0] / (1 - 0.9 ** step)) / (
                    np.sqrt(mo[1] / (1 - 0.999 ** step)) + 1e-8)


def _matrix(texts: DataFrame) -> np.ndarray:
    found = texts.select(_measured(F.col("text")).alias("m")).toArrow().column("m").combine_chunks()
    return np.asarray(found.flatten(), np.float64).reshape(-1, N_MEASURES)


def fit_quality_model(learn: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> PositiveUnlabelledNet:
    """Learn from ``learn`` (``doc_id, text``) and those of its rows that ``labels`` (``doc_id, quality``) calls good."""
    judged = labels.where("quality is not null").join(learn.select("doc_id").distinct(), "doc_id", "left_semi")
    prior = judged.agg(F.avg("quality")).first()[0]
    model = PositiveUnlabelledNet(N_MEASURES)
    trusted = bounded_sample(judged.where("quality = 1").select("doc_id").distinct(), max_rows)
    positive = _matrix(learn.join(F.broadcast(trusted), "doc_id", "left_semi"))
    unlabelled = _matrix(bounded_sample(learn, max_rows))
    if len(positive) and len(unlabelled):
        model.fit(positive, unlabelled, prior)
    return model


def quality_scores(docs: DataFrame, model: PositiveUnlabelledNet) -> DataFrame:
    """``docs`` with ``score``: how likely the text is a good one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.stack([measures(t.as_py()) for t in texts]) if len(texts) else np.zeros((0, N_MEASURES))
        return pa.array(model.scores(rows))

    return docs.withColumn("score", score(F.col("text").cast("binary")))
