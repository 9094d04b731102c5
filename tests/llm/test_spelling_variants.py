"""Spelling variants against a comparison of every pair of words."""

import random

from salescope.llm import spelling_variants as spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=10):
    form = {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(word, w))
        best = around[0] if around and -around[0][0] >= ratio * n else None
        form[word] = (len(around), best and best[1], best and -best[0])
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root][1]:
            root = form[root][1]
        rows.add((word, form[word][1], root, n, form[word][0], form[word][2]))
    return rows


def test_equals_pairwise_comparison(spark):
    random.seed(3)
    counts = {"aabbcc": 500, "aabbc": 50, "aabb": 5, "abb": 1, "bb": 1, "": 3, "aaaa": 4, "aaa": 4, "aaaaa": 40, "é": 2, "è": 30, "x" * 3000: 9}
    for _ in range(300):
        counts.setdefault("".join(random.choices("abé", k=random.randint(1, 6))), random.choice([1, 2, 20, 300]))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found, wanted = {tuple(r) for r in spelling.spelling_variants(words).collect()}, expected(counts)
    assert (found - wanted, wanted - found) == (set(), set())


def test_counts_whole_texts(spark):
    docs = spark.createDataFrame(
        [("Straße, STRAßE straße\nÀgypten", 1), ("x " * 50_000 + "longest longest", 2), ("àgypten", 3), (None, 4), ("", 5), ("abc1defghij", 6)],
        "text string, word int")
    counts = {r.word: r.n for r in spelling.word_counts(docs, min_length=6).collect()}
    assert counts == {"straße": 3, "longest": 2}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
