"""SimHash near-duplicate groups.

Each text gets a 64-bit fingerprint: bit i is set when more than half of the
hashes of its word shingles have it set. Fingerprints that differ in at most
``MAX_BITS`` bits are linked, and linked documents form one group.

Links are found in two steps. A fingerprint is embedded as 22 counts, the
number of set bits in each 3-bit segment. The Manhattan distance between two
such points never exceeds the number of differing bits, so fingerprints two
bits apart always meet in a grid cell at distance one from both; those that
meet nobody are out. The rest are verified exactly: two fingerprints differ in
at most two bits just when some bit pattern is within one bit of both. A
pattern has only 65 such neighbours, so no group grows with the data and a
large family of near copies gives a bounded number of links per member.

Defined results for odd input: null, empty and wordless texts have fingerprint
zero and are linked like any other; rows with a null id get a fingerprint and
the smallest id of their group (null if the group has none); repeated rows
stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.operators.lookup import bounded
from salescope.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64
SEGMENT_BITS = 3


def text_fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text: A-Z lower-cased, words between ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, fp`` (the fingerprint as a signed 64-bit number)."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       fingerprint(F.col("text").cast("binary")).alias("fp"))


def segment_counts(fp: Column) -> Column:
    """Set-bit counts of the 3-bit segments (the last one has one bit), packed into one number."""
    lowest = F.lit(sum(1 << i for i in range(0, BITS, SEGMENT_BITS)) - (1 << BITS))
    return sum((F.shiftrightunsigned(fp, i).bitwiseAND(lowest) for i in range(1, SEGMENT_BITS)), fp.bitwiseAND(lowest))


def cells_within_one(cell: Column) -> Column:
    """The cell itself and every cell at Manhattan distance one."""
    around = [cell]
    for shift in range(0, BITS, SEGMENT_BITS):
        count = F.shiftrightunsigned(cell, shift).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        step = F.shiftleft(F.lit(1).cast("long"), shift)
        around.append(F.when(count < min(SEGMENT_BITS, BITS - shift), cell + step))
        around.append(F.when(count > 0, cell - step))
    return F.array_compact(F.array(*around))


def fingerprint_links(points: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints ``fp`` at most two bits apart: ``a, b``.

    Every pair in reach is connected through links of its own group of at most
    65 patterns; pairs themselves are not listed.
    """
    reach = points.select("fp", F.explode(cells_within_one(segment_counts(F.col("fp")))).alias("cell"))
    shared = reach.groupBy("cell").count().where("count > 1").select("cell")
    candidates = reach.join(shared, "cell", "left_semi").select("fp").distinct()
    patterns = F.concat(F.array("fp"), F.transform(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        lambda bit: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))))
    groups = (candidates.select("fp", F.explode(patterns).alias("pattern"))
              .groupBy("pattern").agg(F.collect_set("fp").alias("members"))
              .where(F.size("members") > 1))
    return (groups.select(F.array_min("members").alias("b"), F.explode("members").alias("a"))
            .where("a <> b").distinct())


def _grouped(marked: DataFrame) -> DataFrame:
    """Each distinct fingerprint with the root of its group: ``fp, root``."""
    # Few bytes, but each one becomes over a hundred rows: all tasks take part.
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = materialize(marked.select("fp").distinct().repartition(tasks, "fp"))
    roots = connected_components(fingerprint_links(points)).withColumnRenamed("node", "fp")
    return points.join(roots, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, component_id``: each row's group, named by its smallest ``doc_id``."""
    marked = materialize(fingerprints(docs, shingle))
    rooted = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("smallest")).join(_grouped(marked), "fp"))
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document kept of each group: the one with the smallest ``doc_id``.

    Rows without an id stay only where no row of their group has one, and of
    rows that repeat the kept id and text, one stays.
    """
    marked = materialize(fingerprints(docs, shingle))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    keys = marked.groupBy("fp", key.alias("key")).agg(F.count("*").alias("copies"))
    grouped = materialize(keys.join(_grouped(marked), "fp"))
    kept = grouped.groupBy("root").agg(F.min_by(F.struct("key", "copies"), "key").alias("kept")).select(
        "root", "kept.key", "kept.copies")
    dropped = materialize(grouped.join(kept.select("root", F.col("key").alias("kept_key")), "root")
                          .where("key <> kept_key").select("key.doc_id", "key.text_hash"))
    repeated = materialize(kept.where("copies > 1").select("key.doc_id", "key.text_hash"))

    def same_row(keys: DataFrame):
        return docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_hash"])

    single = docs.join(bounded(dropped), same_row(dropped), "left_anti")
    if repeated.isEmpty():
        return single
    often = docs.join(bounded(repeated), same_row(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.join(bounded(repeated), same_row(repeated), "left_anti").unionByName(often)
