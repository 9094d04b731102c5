import random

import xxhash

from salescope.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups, text_fingerprint
from salescope.llm.components import connected_components


def roots(points, near):
    parent = {p: p for p in points}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in points:
        for b in points:
            if near(a, b):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {p: top(p) for p in points}


def test_fingerprint_follows_its_definition():
    text = "The  cat\tSat on\nthe mat É and the cat sat on"
    w = text.replace("T", "t").replace("S", "s").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(len(w) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text.encode()) == expected
    assert text_fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert text_fingerprint(None) == text_fingerprint(b" \n") == 0


def test_links_connect_exactly_what_brute_force_connects(spark):
    rnd = random.Random(1)
    points = {0, -1, 1 << 62}
    for _ in range(40):
        p = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 12)):
            points.add(p - (1 << 64) if p >> 63 else p)
            for _ in range(rnd.randint(1, 4)):
                p ^= 1 << rnd.randrange(64)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in points], "fp long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    near = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 2
    assert {p: found.get(p, p) for p in points} == roots(sorted(points), near)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {i: 1000 for i in range(1001, 1400)}


def test_groups_and_removal_on_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long), (3, long.upper()), (None, long), (7, "other text here at all"), (7, "other text here at all"),
            (8, None), (9, ""), (None, "no id here in this one"), (None, "no id here in this one")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, fp string")
    groups = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicate_groups(docs).collect())
    assert groups == sorted([("5", "3"), ("3", "3"), ("None", "3"), ("7", "7"), ("7", "7"), ("8", "8"), ("9", "8"),
                             ("None", "None"), ("None", "None")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "8", "None"]
    assert near_duplicate_groups(docs.limit(0)).collect() == drop_near_duplicates(docs.limit(0)).collect() == []
