"""Learned models on made-up texts, measured on rows they didn't learn from; odd rows get their defined result."""

import random

from pyspark.sql import functions as F

from salescope.llm.language_id import fit_language_model, predict_languages
from salescope.llm.quality_classifier import fit_quality_model, quality_scores
from salescope.llm.quality_rules import quality_verdicts
from salescope.llm.toxicity import fit_severity_model, severity_scores

ODD = [(None, "no id", None), (9001, None, None), (9002, "", None), (9003, "123 !?", None)]


def text(rnd, syllables, n):
    return " ".join("".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 3))) for _ in range(n))


def test_language(spark):
    rnd = random.Random(1)
    of = {"aa": ["the", "ing", "wh"], "bb": ["sch", "ung", "ö"]}
    rows = [(i, text(rnd, of[lang], 40), lang) for i in range(300) for lang in [rnd.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows + ODD + [(9100, "½ 3 ²", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 3 <> 0"))
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    held = [found[i].lang_pred == lang for i, _, lang in rows if i % 3 == 0]
    assert sum(held) > 0.95 * len(held)
    assert {(found[i].lang_pred, found[i].score) for i in (9001, 9002, 9003, 9100)} == {("und", 0.0)}


def test_quality_and_toxicity(spark):
    rnd = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        good, toxic = rnd.random() < 0.7, rnd.random() < 0.3
        body = text(rnd, ["the", "ing", "wh", "on"], 60)
        body = body if good else body.upper().replace(" ", "!! ")
        rows.append((i, body + (" grobix flumpo" if toxic else ""), None))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, other string")
    judged = spark.createDataFrame([*labels, (None, 1, 1), (5000, 0, None)], "doc_id long, quality int, toxic int")
    learn = docs.where("doc_id % 4 <> 0")
    quality = {r.doc_id: r.score for r in quality_scores(docs, fit_quality_model(learn, judged)).collect()}
    severity = {r.doc_id: r for r in severity_scores(docs, fit_severity_model(learn, judged)).collect()}
    held = [x for x in labels if x[0] % 4 == 0]
    assert sum((quality[i] >= 0.3) == bool(q) for i, q, _ in held) > 0.9 * len(held)
    assert sum((severity[i].toxic_score >= 0.5) == bool(t) for i, _, t in held) > 0.9 * len(held)
    assert all(0 <= s <= 1 for s in quality.values()) and all(0 <= r.severity <= 3 for r in severity.values())


def test_rule_counts(spark):
    words = " ".join(f"w{i}" for i in range(10))
    rows = [(1, f"{words}\n{words}\n#% é"), (2, None), (3, "a " * 30), (4, " ".join(f"v{i}" for i in range(40)))]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: tuple(r)[1:] for r in quality_verdicts(docs).collect()}
    assert found[1] == (22, 43, 2, 1, 20, True, False)
    assert found[2] == (0, 0, 0, 0, 0, True, False)
    assert found[3] == (30, 30, 0, 0, 30, True, False)
    assert found[4][4:] == (0, False, True)
    assert quality_verdicts(docs.where(F.lit(False))).collect() == []


def test_each_measure_can_reject(spark):
    def prose(i, n):
        return [f"w{i % 7}{j:03}" for j in range(n)]

    rows = [(i, " ".join(prose(i, 60 + i % 40))) for i in range(300)]
    odd = {
        "word length": " ".join(word * 3 for word in prose(1, 60)),
        "symbols": "# ".join(prose(2, 60)),
        "repeated lines": "\n".join(["\nagain\n".join(prose(3, 16)), *prose(5, 15)]),
        "repeated words": " ".join(prose(4, 100) + prose(4, 10)),
    }
    rows += [(1000 + i, body) for i, body in enumerate(odd.values())]
    docs = spark.createDataFrame([(i, body, "en", "s") for i, body in rows], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == {1000, 1001, 1002, 1003}
    assert (found[1002].n_dup_lines, found[1002].n_repeat_words, found[1003].n_repeat_words) == (14, 0, 20)
