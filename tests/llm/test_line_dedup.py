import random

from salescope.llm.line_dedup import drop_repeated_lines


def brute_force(docs, min_words):
    """Delete every line of a later copy of a run with enough words, by comparing all runs."""
    lines = {i: t.split("\n") for i, t in docs}
    first, removed = {}, {i: set() for i, _ in docs}
    for i in sorted(lines):
        for a in range(len(lines[i])):
            for b in range(a, len(lines[i])):
                run = tuple(lines[i][a:b + 1])
                if not run[0].split() or not run[-1].split() or sum(len(x.split()) for x in run) < min_words:
                    continue
                if run in first:
                    j, _, end = first[run]
                    removed[i].update(range(max(a, end + 1) if i == j else a, b + 1))
                else:
                    first[run] = (i, a, b)
    return {i: "\n".join(x for k, x in enumerate(lines[i]) if k not in removed[i]) for i in lines}


def test_equals_brute_force(spark):
    """Made-up texts of few distinct lines, so that runs repeat in many ways."""
    rnd = random.Random(3)
    pool = [" ".join(f"w{i}" for _ in range(rnd.randint(1, 4))) for i in range(60)] + ["", "  "]
    passages = [[rnd.choice(pool) for _ in range(rnd.randint(2, 12))] for _ in range(6)]
    docs = []
    for i in range(60):
        text = []
        for _ in range(rnd.randint(1, 4)):
            text += rnd.choice(passages) if rnd.random() < 0.5 else [rnd.choice(pool) for _ in range(rnd.randint(0, 5))]
        docs.append((i, "\n".join(text)))
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words=8)
    assert {r.doc_id: r.text for r in found.collect()} == brute_force(docs, 8)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(2, long + "\nend", 1), (1, "start\n" + long, 2), (None, long, 3), (4, None, 4), (5, "", 5),
                                  (6, "same", 6), (6, "same", 6)], "doc_id long, text string, removed int")
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {(r.removed, r.text) for r in found.collect()} == {(1, "end"), (2, "start\n" + long), (3, ""), (4, None), (5, ""), (6, "same")}
    assert drop_repeated_lines(docs.limit(0)).collect() == []
