"""Severity of toxic language by cumulative-link ordinal regression.

Texts get grades from 0 (clean) to 3. One weight per term is shared by all
grades; ordered thresholds cut the resulting scale, so
``P(grade > k) = sigmoid(weights of the terms present - threshold k)``, and the
expected severity is the sum of these probabilities.

Labels only say toxic or not. A toxic text's grade follows from how many
distinct telling terms it holds, terms that labelled toxic texts use far more
often than clean ones. Terms and weights come from a bounded sample of labelled
texts; each whole text is then scored by its distinct words.

Defined results for odd input: null and empty texts have the severity of a text
without any known term; rows with a null id are scored but never learned from.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.sampling import bounded_sample
from salescope.session import materialize

FOLDS = 5
HELD_OUT_FOLD = 0
GRADES = 4
# At most about this many labelled texts are learned from.
SAMPLE_ROWS = 10_000
MAX_TERMS = 1_024
MIN_TERM_TEXTS = 5
# Inflected words also count by their first letters (bytes).
STEM_BYTES = 4
# Terms whose frequency in toxic and clean texts differs by fewer standard errors are left out.
LEAST_LEAD = 4.0
# A term is telling when it is this many standard errors more frequent in toxic texts.
TELLING = 6.0
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: bytes | None) -> set[bytes]:
    """Distinct words of letters, A-Z lower-cased, and their stems (marked with a hyphen)."""
    words = set(TERM.findall((text or b"").lower()))
    return words | {word[:STEM_BYTES] + b"-" for word in words}


class SeverityModel:
    """Sparse term weights and ordered thresholds."""

    def __init__(self, weights: dict[bytes, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def exceedance(self, text: bytes | None) -> np.ndarray:
        """Probabilities that the grade is above 0, above 1 and above 2."""
        get = self.weights.get
        scale = sum(get(t, 0.0) for t in terms(text))
        return 1 / (1 + np.exp(np.clip(self.thresholds - scale, -30, 30)))


def severity_grades(found: list[set[int]], toxic: np.ndarray, telling: set[int]) -> np.ndarray:
    """0 for clean texts; 1 to 3 for toxic ones, in thirds by their number of telling terms."""
    counts = np.array([len(t & telling) for t in found])
    cuts = np.quantile(counts[toxic], [1 / 3, 2 / 3]) if toxic.any() else np.zeros(2)
    return np.where(toxic, 1 + (counts > cuts[0]) + (counts > cuts[1]), 0)


def fit_ordinal(rows: list[np.ndarray], n_terms: int, grades: np.ndarray, steps: int = 400, rate: float = 0.1,
                sparsity: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by proximal Adam on all rows.

    ``rows`` hold the term numbers of each text. Thresholds stay ordered
    because only the first and the logarithms of the steps between them are free.
    """
    flat = np.concatenate([*rows, np.zeros(0, np.intp)]).astype(np.intp)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    params = np.zeros(n_terms + GRADES - 1)
    params[n_terms] = 2.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    above = (grades[:, None] > np.arange(GRADES - 1)).astype(float)
    for step in range(1, steps + 1):
        w, gaps = params[:n_terms], np.exp(params[n_terms + 1:])
        thresholds = params[n_terms] + np.concatenate([[0], np.cumsum(gaps)])
        scale = np.bincount(owner, w[flat], len(rows))
        slope = 1 / (1 + np.exp(np.clip(thresholds - scale[:, None], -30, 30))) - above
        slope /= len(rows)
        by_threshold = -slope.sum(0)
        grad = np.concatenate([
            np.bincount(flat, slope.sum(1)[owner], n_terms), [by_threshold.sum()],
            gaps * np.cumsum(by_threshold[::-1])[::-1][1:]])
        first += 0.1 * (grad - first)
        second += 0.001 * (grad * grad - second)
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        params[:n_terms] = np.sign(params[:n_terms]) * np.maximum(np.abs(params[:n_terms]) - rate * sparsity * 10, 0)
    gaps = np.exp(params[n_terms + 1:])
    return params[:n_terms], params[n_terms] + np.concatenate([[0], np.cumsum(gaps)])


def telling_terms(rows: DataFrame) -> list[tuple[bytes, float]]:
    """Terms whose frequency differs most between toxic and clean texts, with that lead in standard errors.

    ``rows`` has ``bad`` (0 or 1) and the distinct ``terms`` of each text; terms are counted where the texts lie.
    """
    texts, bad_texts = rows.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0))).first()
    n_bad, n_good = max(bad_texts, 1), max(texts - bad_texts, 1)
    counts = (rows.select("bad", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("bad").alias("bad"), F.count("*").alias("texts")).where(F.col("texts") >= MIN_TERM_TEXTS))
    pooled = (F.col("texts") + 1) / F.lit(n_bad + n_good)
    lead = (F.col("bad") / n_bad - (F.col("texts") - F.col("bad")) / n_good) / F.sqrt(pooled * (1 / n_bad + 1 / n_good))
    chosen = (counts.select("term", lead.alias("lead")).where(F.abs("lead") >= LEAST_LEAD)
              .orderBy(F.abs("lead").desc(), "term").limit(MAX_TERMS))
    return [(bytes(row.term), row.lead) for row in chosen.collect()]


def fit_severity_model(learn: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn from the texts of ``learn`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) judges."""
    judged = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    judged = bounded_sample(judged.join(learn.select("doc_id").distinct(), "doc_id", "left_semi"), max_rows)

    @F.arrow_udf("array<binary>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms(t.as_py())) for t in texts], pa.list_(pa.binary()))

    rows = materialize(learn.join(F.broadcast(judged), "doc_id").select(
        (F.col("toxic") == 1).cast("int").alias("bad"), distinct_terms(F.col("text").cast("binary")).alias("terms")))
    telling = telling_terms(rows)
    number = {term: i for i, (term, _) in enumerate(telling)}

    @F.arrow_udf("array<int>")
    def known_terms(texts: pa.Array) -> pa.Array:
        return pa.array([[number[t] for t in found if t in number] for found in texts.to_pylist()], pa.list_(pa.int32()))

    known = rows.select("bad", known_terms("terms").alias("known")).toArrow()
    found = known.column("known").to_pylist()
    grades = severity_grades([set(x) for x in found], np.asarray(known.column("bad")) == 1,
                             {i for i, (_, lead) in enumerate(telling) if lead > TELLING})
    weights, thresholds = fit_ordinal([np.array(x, np.intp) for x in found], len(telling), grades)
    return SeverityModel({t: float(w) for (t, _), w in zip(telling, weights, strict=True) if w}, thresholds)


def severity_scores(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 3) and ``toxic_score`` (probability of any grade above 0)."""
    @F.arrow_udf("struct<severity: double, toxic_score: double>")
    def score(texts: pa.Array) -> pa.Array:
        above = np.array([model.exceedance(t.as_py()) for t in texts]).reshape(-1, GRADES - 1)
        return pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, 0].copy())], ["severity", "toxic_score"])

    scored = docs.withColumn("_severity", score(F.col("text").cast("binary")))
    return scored.withColumns({"severity": F.col("_severity.severity"),
                               "toxic_score": F.col("_severity.toxic_score")}).drop("_severity")
