"""Removal of repeated runs of lines across a corpus.

Texts are sequences of lines. Where a run of lines with at least ``MIN_WORDS``
words occurs more than once, in one document or in several, the first copy (by
``doc_id``, then position) stays and the lines of the later ones are deleted.
Shorter repeats, such as a common heading, stay.

Names for runs of 1, 2, 4, ... lines are built by prefix doubling: the name of
a run of twice the length joins the names of its halves, and any run is named
by two overlapping ones. A long repeat is the union of the shortest long-enough
runs that begin or end at each of its lines, so those are all that is looked
up: suffixes that share such a prefix share its name. Names are 128-bit hashes,
which tasks derive alone; one shuffle of names then shows the repeats, however
long they are, and equal names are merged before it.

Defined results for odd input: null texts stay null; rows without an id count
as last; rows that repeat both id and text are one document; a document that
loses all its lines has an empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded
from salescope.session import materialize

MIN_WORDS = 50
_RUNS = "array<struct<name: binary, first: int, last: int>>"


def shortest_runs(text: str, min_words: int = MIN_WORDS) -> dict[tuple[int, int], bytes]:
    """Names of the shortest runs ``(first line, last line)`` with ``min_words`` words from or up to each line."""
    lines = text.split("\n")
    words = [len(line.split()) for line in lines]
    total = np.concatenate([[0], np.cumsum(words)])
    if total[-1] < min_words:
        return {}
    starts = np.arange(len(lines))
    lasts = np.searchsorted(total, total[:-1] + min_words) - 1
    firsts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    runs = {(a, b) for a, b in zip(starts.tolist(), lasts.tolist(), strict=True) if b < len(lines) and words[a]}
    runs |= {(a, b) for a, b in zip(firsts.tolist(), starts.tolist(), strict=True) if a >= 0 and words[b]}

    names = [[xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")) for line in lines]]
    longest = max((b - a + 1 for a, b in runs), default=1)
    while 2 << (len(names) - 1) <= longest:
        half, step = names[-1], 1 << (len(names) - 1)
        names.append([xxhash.xxh3_128_digest(x + y) for x, y in zip(half, half[step:], strict=False)])

    def name(first: int, last: int) -> bytes:
        size = last - first + 1
        level = size.bit_length() - 1
        if size == 1:
            return names[0][first]
        return xxhash.xxh3_128_digest(
            names[level][first] + names[level][last + 1 - (1 << level)] + size.to_bytes(4, "little"))

    return {run: name(*run) for run in runs}


def _row_order() -> Column:
    """Order of documents: by id, those without one last; rows with equal id and text are one."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                    F.xxhash64("text").alias("text_hash"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document with later copies: ``row_key`` and ``removed``, the numbers of the lines to delete."""
    @F.arrow_udf(_RUNS)
    def runs(texts: pa.Array) -> pa.Array:
        found = [shortest_runs(t.as_py() or "", min_words) for t in texts]
        return pa.array([[{"name": n, "first": a, "last": b} for (a, b), n in sorted(r.items())] for r in found],
                        pa.list_(pa.struct([("name", pa.binary()), ("first", pa.int32()), ("last", pa.int32())])))

    placed = materialize(docs.select(_row_order().alias("row_key"), F.explode(runs("text")).alias("run"))
                         .select("row_key", "run.*"))
    earliest = (placed.groupBy("name")
                .agg(F.min(F.struct("row_key", "first", "last")).alias("kept"),
                     F.max(F.struct("row_key", "first")).alias("latest"))
                .where(F.struct("kept.row_key", "kept.first") != F.col("latest"))
                .select("name", "kept"))
    # A copy that overlaps the kept one takes only its own lines.
    begin = F.when(F.col("row_key") == F.col("kept.row_key"), F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    return (placed.join(earliest, "name")
            .where(F.struct("row_key", "first") != F.struct("kept.row_key", "kept.first"))
            .select("row_key", begin.alias("first"), "last").where("first <= last")
            .groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
            .select("row_key", F.array_distinct(F.flatten(F.transform(
                "runs", lambda run: F.sequence(run["first"], run["last"])))).alias("removed")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, count: str | None = None) -> DataFrame:
    """``docs`` with later copies of long line runs deleted from ``text``; ``count`` names a column for how many lines went."""
    found = materialize(repeated_lines(docs, min_words).select(
        F.col("row_key").alias("_found_key"), F.col("removed").alias("_removed")))
    key = F.struct(docs["doc_id"].isNull().alias("no_id"), F.coalesce(docs["doc_id"].cast("string"), F.lit("")).alias("id"),
                   F.xxhash64(docs["text"]).alias("text_hash"))
    other = F.struct(F.col("_found_key.no_id"), F.coalesce(F.col("_found_key.id").cast("string"), F.lit("")).alias("id"),
                     F.col("_found_key.text_hash"))
    joined = docs.join(bounded(found), key == other, "left").select(
        *[docs[c] for c in docs.columns], "_removed",
        F.when(F.col("_removed").isNotNull(), F.split(docs["text"], "\n", -1)).alias("_lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_removed"))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    if count:
        columns.append(F.coalesce(F.size("_removed"), F.lit(0)).alias(count))
    return joined.select(*columns)
