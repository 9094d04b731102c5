import random
import re

import pytest

from salescope.llm.decontamination import contamination_report, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    rows = []
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(13, len(w))
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        rows.append((doc_id, len(have), len(hit), len(found), sorted(found), bool(hit) and 20 * len(hit) >= len(have)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: random words with benchmark passages of many lengths pasted in."""
    rnd = random.Random(5)
    vocab = ["a", "B", "c3", "Éa", "x-y", "d", "ß", "f"]
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(vocab) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 5, 12, 13, 14, 30, 40, 0])] + [(3, None), (None, text(20)), (7, "")]
    docs = [(None, None), (1, ""), (2, " .,; "), (2, "B"), (2, "B")]
    for i in range(60):
        parts = [text(rnd.randint(0, 300))]
        for _ in range(rnd.randint(0, 3)):
            w = rnd.choice(items)[1] or ""
            cut = rnd.randint(0, 4) if rnd.random() < 0.5 else 0
            parts += [w[cut:], text(rnd.randint(0, 240))]
        docs.append((100 + i, " ".join(parts)))
    return docs, items


def frames(spark, docs, items):
    return (spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string"),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("lengths", ["all", "long"])
def test_equals_brute_force(spark, tables, lengths):
    docs, items = tables
    if lengths == "long":
        items = [i for i in items if len(words(i[1])) > 13 and i[0] is not None]
    else:
        items = [i for i in items if len(words(i[1])) > 1 and i[0] is not None]
    found = contamination_report(*frames(spark, docs, items)).collect()
    order = lambda r: (str(r[0]), r[1:])
    assert sorted(map(tuple, found), key=order) == sorted(brute_force(docs, items), key=order)


def test_empty_tables(spark, tables):
    docs, items = tables
    some, none = frames(spark, docs, items), frames(spark, [], [])
    assert {r.n_hit for r in contamination_report(some[0], none[1]).collect()} == {0}
    assert contamination_report(none[0], some[1]).collect() == []


def test_removal_keeps_columns_and_other_text(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs, items = frames(spark, [(1, f"(Keep this, {passage.upper()}; and that."), (2, "clean text"), (None, None)], [(9, passage)])
    spans = {r.doc_id: r.text for r in decontaminate(docs, items, "spans").collect()}
    assert spans == {1: "(Keep this, and that.", 2: "clean text", None: None}
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, None}
