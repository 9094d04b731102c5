"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes, each filter keeps its strongest response per window, and a softmax turns
these into language probabilities. A text's prediction is the mean over all its
windows, so long and mixed texts are read to the end.

The network is trained in numpy on windows of a bounded sample of labelled
texts. A filter over bytes is a sum of one table row per byte; for prediction
the tables of neighbouring bytes are added up once, which halves the lookups.

Defined results for odd input: null texts and texts without letters are
``und`` with score 0; rows without a language are never learned from.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.sampling import bounded_sample

FOLDS = 3
HELD_OUT_FOLD = 1
UNDETERMINED = "und"
WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
# At most about this many texts are learned from, each with one excerpt of EXCERPT_CHARS characters.
SAMPLE_ROWS = 8_000
EXCERPT_CHARS = 400


def windows(text: bytes) -> np.ndarray:
    """Lower-cased bytes in rows of ``WINDOW_BYTES``, the last one filled up with spaces."""
    text = text.lower()
    rows = max(1, -(-len(text) // WINDOW_BYTES))
    return np.frombuffer(text.ljust(rows * WINDOW_BYTES), np.uint8).reshape(rows, WINDOW_BYTES)


class ByteConvNet:
    """Byte filters of several widths, max pooling over the window, softmax over languages."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.3, seed: int = 0) -> None:
        """``x``: windows, ``y``: numbers of their languages. Adagrad on the cross-entropy."""
        rng = np.random.default_rng(seed)
        params = {**self.filters, "out": self.out, "bias": self.bias}
        seen = {k: np.full_like(v, 0.1) for k, v in params.items()}
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, target = x[order[at:at + batch]], y[order[at:at + batch]]
                pooled, best = [], {}
                for w, f in self.filters.items():
                    span = WINDOW_BYTES - w + 1
                    response = sum(f[k][rows[:, k:k + span]] for k in range(w))
                    best[w] = response.argmax(1)
                    pooled.append(np.take_along_axis(response, best[w][:, None], 1)[:, 0])
                h = np.maximum(np.concatenate(pooled, 1), 0)
                z = h @ self.out + self.bias
                z = np.exp(z - z.max(1, keepdims=True))
                z /= z.sum(1, keepdims=True)
                z[np.arange(len(target)), target] -= 1
                z /= len(target)
                back = (z @ self.out.T) * (h > 0)
                grads = {"out": h.T @ z, "bias": z.sum(0)}
                for i, (w, f) in enumerate(self.filters.items()):
                    grads[w] = np.zeros_like(f)
                    part = back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(w):
                        byte = np.take_along_axis(rows, best[w] + k, 1)
                        np.add.at(grads[w][k], (byte, np.arange(FILTERS)), part)
                for k, g in grads.items():
                    seen[k] += g * g
                    params[k] -= rate * g / np.sqrt(seen[k])

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Filter tables for pairs of bytes, and for the odd last byte of odd widths."""
        def pair(f: np.ndarray, k: int) -> np.ndarray:
            return (f[k][:, None] + f[k + 1][None]).reshape(1 << 16, FILTERS)
        return {w: [pair(f, k) if k + 1 < w else f[k] for k in range(0, w, 2)] for w, f in self.filters.items()}

    def probabilities(self, rows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window."""
        pairs = rows[:, :-1].astype(np.intp) * 256 + rows[:, 1:]
        pooled = []
        for w, parts in tables.items():
            span = WINDOW_BYTES - w + 1
            response = None
            for k, table in zip(range(0, w, 2), parts, strict=True):
                values = np.take(table, (pairs if len(table) > 256 else rows)[:, k:k + span], axis=0)
                response = values if response is None else np.add(response, values, out=response)
            pooled.append(response.max(1))
        z = np.maximum(np.concatenate(pooled, 1), 0) @ self.out + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def fit_language_model(learn: DataFrame, max_rows: int = SAMPLE_ROWS) -> ByteConvNet:
    """Learn from the ``text`` and ``lang`` of ``learn`` (which has ``doc_id``); rows lacking either are left out."""
    usable = learn.where("lang is not null and text is not null")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))) + 1
    excerpt = F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARS))
    found = bounded_sample(usable, max_rows).select("lang", excerpt.cast("binary").alias("text")).toArrow().to_pydict()
    languages = sorted(set(found["lang"]))
    parts = [(windows(text), languages.index(lang)) for text, lang in zip(found["text"], found["lang"], strict=True)]
    model = ByteConvNet(languages)
    if len(languages) > 1:
        model.fit(np.concatenate([x for x, _ in parts]), np.repeat([y for _, y in parts], [len(x) for x, _ in parts]))
    return model


def predict_languages(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the text's windows."""
    tables: dict = {}

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.update(model.tables())
        names, scores = [], []
        for text in texts:
            text = text.as_py()
            if not text or not model.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            rows = windows(text)
            total = sum(model.probabilities(rows[i:i + 512], tables).sum(0) for i in range(0, len(rows), 512))
            names.append(model.languages[int(total.argmax())])
            scores.append(min(1.0, float(total.max()) / len(rows)))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    predicted = docs.withColumn("_language", predict(F.col("text").cast("binary")))
    return predicted.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
