import random

from salescope.llm.substring_dedup import COVER, PERIOD, remove_repeated_bytes


def brute_force(texts, length):
    where = {}
    for i, t in enumerate(texts):
        for a in range(len(t) - length + 1):
            where.setdefault(t[a:a + length], []).append((i, a))
    gone = [set() for _ in texts]
    for places in where.values():
        if len(places) > 1:
            for i, a in places:
                gone[i].update(range(a, a + length))
    return [(bytes(b for k, b in enumerate(t) if k not in g), len(g), sum(k - 1 not in g for k in g)) for t, g in zip(texts, gone, strict=True)]


def test_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force(spark):
    """Made-up texts that share passages just below, at and above the limit, some within one text."""
    rnd = random.Random(2)
    fresh = lambda n: "".join(rnd.choice("abcdé \n") for _ in range(n))
    passages = [fresh(n) for n in (380, 399, 400, 401, 450, 900, 3000)]
    texts = ["", None, "short", "x" * 399, "y" * 400, "z" * 401, "yx" * 600]
    for _ in range(40):
        text = fresh(rnd.randint(0, 500))
        for _ in range(rnd.randint(0, 3)):
            p = rnd.choice(passages)
            a = rnd.randint(0, 30)
            text += p[a:len(p) - rnd.randint(0, 30)] + fresh(rnd.randint(0, 300))
        texts.append(text)
    texts += [texts[-1], passages[-1]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[10], 1), (3, texts[10], 1), (None, texts[12], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(5)
    found = sorted((str(r.doc_id), (r.text or "").encode(), bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_bytes(docs).collect())
    data = [(t or "").encode() for _, t, _ in rows]
    expected = sorted((str(r[0]), t, *e) for r, t, e in zip(rows, data, brute_force(data, 400), strict=True))
    assert found == expected
    assert remove_repeated_bytes(docs.limit(0)).collect() == []
