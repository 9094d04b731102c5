"""Merkle manifest of a table: one digest that vouches for every row, and proofs for single rows.

Each row is a leaf of its group's tree, in key order; the groups' top digests
are the leaves of one more tree, whose top is the root. A parent is the digest
of two consecutive nodes joined, or of the last one alone.

Trees are stored as records from a digest to the nodes some levels below it
(``levels``, so at most ``2 ** levels`` nodes a record). A row is proved by
descending from the root: the digits of its rank choose the child at each
record, the nodes passed over on the way are collected, and the collected
segments are put in leaf-to-root order at the end. Rows below one record share
the way down to it, so the descent moves one row a record until the last step.

Rows count as they are: a null field differs from an empty one, an empty table
has no root and proves nothing. Equal rows are leaves of their own. A row to be
checked is looked up by group and key, which may be null; where several rows
share both, the one with the smallest digest stands for them. Columns that are
not named are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import materialize

LEVELS = 10
DIGEST_BITS = 256


def row_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of the fields: ``-`` for a null, else the length in bytes, ``:`` and the value."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), DIGEST_BITS)


def _sortable(name: str) -> Column:
    """A text that is never null and sorts as the column does, nulls first."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their rank from 0 in column ``number`` and the number of rows in ``size``, both within ``tree``.

    Ranges of rows are sorted apart; a row's rank is its place in its range
    plus the rows of its tree in the ranges before.
    """
    placed = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("_place", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_place", 33)))
    runs = placed.groupBy("tree", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(whole).alias("size"))
    return (placed.join(runs, ["tree", "_range"]).withColumn("number", F.col("_place") + F.col("_shift"))
            .drop("_range", "_place", "_shift"))


def _parents(nodes: Column) -> Column:
    """Digests of every two consecutive nodes of an array."""
    firsts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(firsts, lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), DIGEST_BITS))


def _floors(children: Column, height: Column) -> Column:
    """The children and each level of parents above them, up to ``height``."""
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(children), lambda floors, _: F.concat(floors, F.array(_parents(F.element_at(floors, -1)))))


def _beside(floors: Column, digit: Column, height: Column) -> Column:
    """What stands left and right of the way up from child ``digit``, level by level."""
    def step(level: Column) -> Column:
        place = F.call_function("shiftright", digit, level)
        other = F.coalesce(F.get(F.get(floors, level), place.bitwiseXOR(F.lit(1))), F.lit(""))
        odd = place % 2 == 1
        return F.struct(F.when(odd, other).otherwise("").alias("left"), F.when(odd, F.lit("")).otherwise(other).alias("right"))
    levels = F.when(height > 0, F.sequence(F.lit(0), height - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(levels, step)


@dataclass
class Trees:
    """Stored trees: one table of digest-to-children records per descent step, from the leaves up, and the top digests."""

    records: list[DataFrame]
    tops: DataFrame
    levels: int


def build_trees(leaves: DataFrame, levels: int = LEVELS) -> Trees:
    """Trees over ``leaves`` (``tree, number, size, digest``)."""
    width, records, nodes = 1 << levels, [], leaves.select("tree", "number", "size", "digest")
    while not records or records[-1].where("size > 1").limit(1).count():
        grouped = nodes.groupBy("tree", F.shiftright("number", levels).alias("number")).agg(
            F.max("size").alias("below"), F.sort_array(F.collect_list(F.struct("number", "digest"))).getField("digest").alias("children"))
        height = F.when(F.col("below") > width, levels).when(F.col("below") > 1, F.length(F.bin(F.col("below") - 1))).otherwise(0)
        nodes = materialize(grouped.withColumn("height", height).select(
            "tree", "number", F.ceil(F.col("below") / width).alias("size"), "children", "height",
            F.get(F.element_at(_floors(F.col("children"), F.col("height")), -1), F.lit(0)).alias("digest")))
        records.append(nodes)
    return Trees(records, nodes.select("tree", "digest"), levels)


def descend(trees: Trees, wanted: DataFrame, starts: DataFrame) -> DataFrame:
    """Leaves ``wanted`` (``tree, number, asked``) with their ``digest`` and the ``segments`` passed on the way from the top.

    ``starts`` gives each tree's top ``digest``, which they keep as ``top``, and the segments above it.
    """
    visits = []
    for _ in trees.records:
        digit = F.col("number").bitwiseAND(F.lit((1 << trees.levels) - 1)).cast("int")
        visit = wanted.groupBy("tree", F.shiftright("number", trees.levels).alias("number")).agg(
            F.collect_list(F.struct(digit.alias("digit"), "asked")).alias("asked"))
        visits.append(visit)
        wanted = visit.select("tree", "number", F.lit(True).alias("asked"))
    way = starts.select("tree", F.lit(0).cast("long").alias("number"), "digest", F.col("digest").alias("top"), "segments")
    for records, visit in zip(reversed(trees.records), reversed(visits), strict=True):
        record = records.select("digest", "children", "height").dropDuplicates(["digest"])
        met = way.select("tree", "number", "digest", "top", "segments").join(visit, ["tree", "number"]).join(record, "digest").withColumn(
            "floors", _floors(F.col("children"), F.col("height")))
        passed = F.transform("asked", lambda a: F.struct(
            a["digit"].alias("digit"), a["asked"].alias("asked"), F.get(F.col("children"), a["digit"]).alias("digest"),
            _beside(F.col("floors"), a["digit"], F.col("height")).alias("segment")))
        way = met.select("tree", "number", "top", "segments", F.explode(passed).alias("to")).select(
            "tree", F.shiftleft("number", trees.levels).bitwiseOR(F.col("to.digit").cast("long")).alias("number"), "to.digest", "top",
            F.concat("segments", F.array("to.segment")).alias("segments"), "to.asked")
    return way


@dataclass
class Manifest:
    """Leaves by group and key, the groups' trees and the tree over the groups."""

    fields: list[str]
    group: str
    key: str
    leaves: DataFrame
    trees: Trees
    groups: DataFrame
    top: Trees


def build_manifest(rows: DataFrame, fields: Sequence[str], group: str, key: str, levels: int = LEVELS) -> Manifest:
    """Manifest of ``rows``: ``fields`` enter the digests, ``group`` names the tree and ``key`` orders its leaves."""
    leaves = materialize(_numbered(rows.select(_sortable(group).alias("tree"), F.col(key).alias("key"), row_digest(fields).alias("digest")),
                                   ["key", "digest"]))
    trees = build_trees(leaves, levels)
    groups = materialize(_numbered(trees.tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]))
    return Manifest(list(fields), group, key, leaves, trees, groups, build_trees(groups, levels))


def check_rows(received: DataFrame, manifest: Manifest) -> DataFrame:
    """Check each row of a received copy against the manifest.

    Returns ``key, leaf`` (the manifest's digest of the row), ``subroot, root,
    path`` (what to join left and right on the way up), ``folded_root``
    (recomputed from the received row) and ``verified``. Rows that the manifest
    doesn't know have nulls and aren't verified.
    """
    no_segments = F.array().cast("array<array<struct<left:string,right:string>>>")
    top = manifest.top.tops.first()
    root = F.lit(top["digest"] if top else None).cast("string")
    subroots = materialize(descend(manifest.top, manifest.groups.select("tree", "number", F.col("group").alias("asked")),
                                   manifest.top.tops.withColumn("segments", no_segments))
                           .select(F.col("asked").alias("tree"), "digest", "segments"))

    firsts = manifest.leaves.groupBy("tree", "key").agg(F.min("number").alias("number")).withColumnRenamed("tree", "_tree")
    claims = received.select(_sortable(manifest.group).alias("tree"), F.col(manifest.key).alias("_key"),
                             row_digest(manifest.fields).alias("claim"))
    placed = materialize(claims.join(firsts, (F.col("tree") == F.col("_tree")) & F.col("_key").eqNullSafe(F.col("key")), "left")
                         .select("tree", "number", F.struct(F.col("_key").alias("key"), "claim").alias("asked")))
    proved = descend(manifest.trees, placed.where("number IS NOT NULL"), subroots)
    # Segments run from the root down, and each of them from its lowest level up.
    proved = proved.withColumn("path", F.flatten(F.reverse("segments"))).select(
        "asked.key", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), root.alias("root"), "path", fold("asked.claim", "path").alias("folded_root"))
    unknown = placed.where("number IS NULL").select("asked.key")
    return (proved.unionByName(unknown, allowMissingColumns=True)
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def fold(leaf: str, path: str) -> Column:
    """The top digest that a leaf and its path lead to."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), DIGEST_BITS))


def path_digest(path: str) -> Column:
    """SHA-256 of all digests of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), DIGEST_BITS)
