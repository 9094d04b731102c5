"""Merkle manifests against trees built by hand in plain Python."""

import hashlib

import pytest

from salescope.llm import merkle_manifest as merkle

FIELDS = ["id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Top digest and, for each node, the digests passed on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                paths[i].append(nodes[place ^ 1])
            at[i] = place // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([leaf(r) for r in groups[g]]) for g in order}
    root, above = tree([tops[g][0] for g in order])
    return {row: (leaf(row), tops[g][0], root, digest(*tops[g][1][i], *above[k]))
            for k, g in enumerate(order) for i, row in enumerate(groups[g])}


ROWS = ([(i, "en", f"text {i}") for i in range(37)] + [(i, "de", "größer") for i in range(100, 117)]
        + [(200, None, None), (None, "fr", ""), (201, "fr", "x" * 300_000), (202, "", "alone"), (203, "Z", "a"), (204, "é", None)])


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_proofs_equal_those_of_plain_trees(spark, levels):
    table = spark.createDataFrame(ROWS, "id long, lang string, text string")
    clashing = table.selectExpr("*", "'x' AS tree", "1 AS number", "0 AS digest", "2 AS size", "3 AS key")
    manifest = merkle.build_manifest(clashing, FIELDS, "lang", "id", levels)
    got = merkle.check_rows(clashing, manifest).withColumn("proof", merkle.path_digest("path")).collect()
    want = expected(ROWS)
    assert {r.key: (r.leaf, r.subroot, r.root, r.proof) for r in got} == {row[0]: v for row, v in want.items()}
    assert len(got) == len(ROWS) and all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_unknown_rows_fail(spark):
    table = spark.createDataFrame(ROWS, "id long, lang string, text string")
    manifest = merkle.build_manifest(table, FIELDS, "lang", "id", 2)
    received = spark.createDataFrame(
        [(0, "en", "text 0"), (1, "en", "text 01"), (2, "de", "text 2"), (999, "en", "new"), (200, None, None)], table.schema)
    got = {r.key: r for r in merkle.check_rows(received, manifest).collect()}
    assert {k: r.verified for k, r in got.items()} == {0: True, 1: False, 2: False, 999: False, 200: True}
    assert got[1].leaf == leaf((1, "en", "text 1")) and got[999].leaf is None


def test_repeated_rows_and_empty_tables(spark):
    schema = "id long, lang string, text string"
    twice = spark.createDataFrame([(1, "en", "a")] * 3 + [(2, "en", "b")], schema)
    assert [r.verified for r in merkle.check_rows(twice, merkle.build_manifest(twice, FIELDS, "lang", "id")).collect()] == [True] * 4
    none = spark.createDataFrame([], schema)
    manifest = merkle.build_manifest(none, FIELDS, "lang", "id")
    assert merkle.check_rows(none, manifest).count() == 0
    assert [r.verified for r in merkle.check_rows(twice, manifest).collect()] == [False] * 4
