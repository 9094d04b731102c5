"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in the same document or another.

Suffixes only have to be told apart by their first ``LENGTH`` bytes, which
takes two sorts instead of a whole suffix array. Positions are sampled by a
difference cover: a set of remainders modulo ``PERIOD`` such that any two
positions reach a sampled pair after the same number of steps, fewer than
``PERIOD``. So every repeated string holds a repeated sample of
``LENGTH - PERIOD + 1`` bytes. The samples are sorted first; only the remaining
suffixes within reach of a repeated sample are then sorted by their first
``LENGTH`` bytes, and equal neighbours are repeats.

Equal texts are settled first, and one of them takes part for all. Strings are
sorted by names, hashes built by joining the names of halves,
and dealt over tasks by name. A string that many documents share is sent once per
parcel of documents, so no task gathers all its copies.

Defined results for odd input: null texts are empty; rows that repeat id and
text count as occurrences of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded
from salescope.session import materialize

LENGTH = 400
# A perfect difference set: every remainder but 0 is a difference of two members in exactly one way.
PERIOD = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
# Text bytes whose names one group sorts, and the longest stretch of a text that is named at once.
GROUP_BYTES = 32_000_000
STRETCH_BYTES = 1 << 20
KEY_BYTES = 16
# Names that a task gathers before it deals them out.
PARCEL_NAMES = 1_000_000
_PARCEL = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in (
    "parcel", "keys", "owners", "counts", "steps", "names", "known"))])
_HITS = pa.schema([(name, pa.binary()) for name in ("parcel", "keys", "owners", "starts")])


def string_names(text: np.ndarray, length: int) -> np.ndarray:
    """64-bit names of the strings of ``length`` bytes at each position, by doubling."""
    if len(text) < length:
        return np.zeros(0, np.uint64)

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = a * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed += b
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        return mixed

    names = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    width = 1
    while 2 * width <= length:
        names = joined(names[:-width], names[width:])
        width *= 2
    rest = length - width
    return joined(names[:len(names) - rest], names[rest:]) if rest else names


def sampled_starts(size: int) -> np.ndarray:
    """Positions below ``size`` in the difference cover."""
    periods = np.arange(0, max(size, 0), PERIOD)[:, None]
    starts = (periods + np.array(COVER)).ravel()
    return starts[starts < size]


def starts_within(intervals: np.ndarray) -> np.ndarray:
    """All positions of half-open, disjoint intervals (rows of start and end)."""
    sizes = intervals[:, 1] - intervals[:, 0]
    return np.repeat(intervals[:, 0] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def merged_intervals(starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """Union of ``[start - before, start + after)`` over sorted ``starts``, as disjoint intervals."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    low, high = np.maximum(starts - before, 0), starts + after
    new = np.flatnonzero(np.concatenate([[True], low[1:] > high[:-1]]))
    return np.stack([low[new], high[np.concatenate([new[1:], [len(starts)]]) - 1]], axis=1)


def _names_at(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings at sorted ``starts``, a stretch of the text at a time."""
    data, found = np.frombuffer(text, np.uint8), []
    at = 0
    while at < len(starts):
        begin = starts[at]
        upto = np.searchsorted(starts, begin + STRETCH_BYTES)
        found.append(string_names(data[begin:starts[upto - 1] + length], length)[starts[at:upto] - begin])
        at = upto
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _packed(steps: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones; the upper bytes are nearly all zero."""
    return steps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _steps(starts: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted positions of several documents as differences, which compress well."""
    steps = np.diff(starts, prepend=0)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])[counts > 0]
    steps[firsts] = starts[firsts]
    return _packed(steps)


def _positions(steps: bytes, counts: np.ndarray) -> np.ndarray:
    total = np.cumsum(_unpacked(steps))
    ends = np.cumsum(counts)
    before = np.where(ends - counts > 0, total[np.maximum(ends - counts - 1, 0)], 0) if len(total) else counts * 0
    return total - np.repeat(before, counts)


def _parcels(keys: list[bytes], starts: list[np.ndarray], names: list[np.ndarray], parts: int, name_bytes: int) -> pa.RecordBatch:
    """Names and positions of a batch of documents, one row for each part of the name space that has any.

    Of names that occur more than once in the batch, the first position carries
    the name; all are marked as known repeats.
    """
    owner = np.repeat(np.arange(len(keys)), [len(s) for s in starts])
    name, start = np.concatenate(names), np.concatenate(starts)
    order = np.argsort(name, kind="stable")
    same = np.zeros(len(name) + 1, bool)
    same[1:-1] = name[order[1:]] == name[order[:-1]]
    known, later = np.zeros(len(name), bool), np.zeros(len(name), bool)
    known[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    part = (name % np.uint64(parts)).astype(np.uint32)
    parcel, rows = hashlib.md5(b"".join(keys)).digest(), []
    by_part = np.argsort(part, kind="stable")
    used_parts, firsts = np.unique(part[by_part], return_index=True)
    for number, chosen in zip(used_parts.tolist(), np.split(by_part, firsts[1:]), strict=True):
        counts = np.bincount(owner[chosen], minlength=len(keys))
        used = np.flatnonzero(counts)
        sent = chosen[~later[chosen]]
        flags = known[chosen].astype(np.uint8) + later[chosen]
        quotient = (name[sent] // np.uint64(parts)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :name_bytes]
        rows.append((number, parcel, b"" if rows else b"".join(keys), _packed(used), _packed(counts[used]),
                     _steps(start[chosen], counts[used]), quotient.tobytes(), flags.tobytes()))
    return pa.RecordBatch.from_pylist([dict(zip(_PARCEL.names, row, strict=True)) for row in rows], _PARCEL)


def _repeats(parcels: pa.Table, name_bytes: int) -> pa.Table:
    """Positions whose names occur more than once in one part of the name space, per document."""
    rows = parcels.to_pylist()
    names = []
    for row in rows:
        wide = np.zeros((len(row["names"]) // name_bytes, 8), np.uint8)
        wide[:, :name_bytes] = np.frombuffer(row["names"], np.uint8).reshape(-1, name_bytes)
        names.append(wide.view("<u8").ravel())
    every = np.concatenate([*names, np.zeros(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    same = np.zeros(len(every) + 1, bool)
    same[1:-1] = every[order[1:]] == every[order[:-1]]
    repeated = np.zeros(len(every), bool)
    repeated[order] = same[1:] | same[:-1]
    hits, at = [], 0
    for row, own in zip(rows, names, strict=True):
        flags = np.frombuffer(row["known"], np.uint8)
        hit = flags > 0
        hit[flags < 2] |= repeated[at:at + len(own)]
        at += len(own)
        counts = _unpacked(row["counts"])
        owners = np.repeat(_unpacked(row["owners"]), counts)
        hits.append((row["parcel"], row["keys"], _packed(owners[hit]), _packed(_positions(row["steps"], counts)[hit])))
    return pa.Table.from_pylist([dict(zip(_HITS.names, hit, strict=True)) for hit in hits], _HITS)


def _document_intervals(hits: pa.Table, before: int, after: int) -> pa.Table:
    """Intervals around the repeated starts of each document of one parcel."""
    rows = hits.to_pylist()
    keys = next((row["keys"] for row in rows if row["keys"]), b"")
    owners = np.concatenate([_unpacked(row["owners"]) for row in rows])
    starts = np.concatenate([_unpacked(row["starts"]) for row in rows])
    order = np.lexsort((starts, owners))
    owners, starts = owners[order], starts[order]
    firsts = np.flatnonzero(np.diff(owners, prepend=-1))
    bounds = [*firsts.tolist(), len(owners)]
    return pa.table({
        "key": pa.array([keys[KEY_BYTES * i:KEY_BYTES * (i + 1)] for i in owners[firsts].tolist()], pa.binary()),
        "intervals": pa.array([merged_intervals(starts[a:b], before, after).ravel() for a, b in zip(bounds, bounds[1:], strict=False)],
                              pa.list_(pa.int64()))})


def _repeated_starts(docs: DataFrame, length: int, parts: int, name_bytes: int, before: int, after: int) -> DataFrame:
    """Where strings of ``length`` bytes repeat: ``key, intervals`` around their starts, per document.

    ``docs`` has ``key``, ``data`` and ``intervals``, the starts to look at;
    null intervals mean those of the difference cover.
    """
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, starts, names, held = [], [], [], 0
        for batch in batches:
            for key, data, intervals in zip(*(batch.column(c) for c in ("key", "data", "intervals")), strict=True):
                text = data.as_py() or b""
                size = len(text) - length + 1
                if size <= 0:
                    continue
                if intervals.is_valid:
                    own = starts_within(np.asarray(intervals.values).reshape(-1, 2))
                    own = own[own < size]
                else:
                    own = sampled_starts(size)
                if len(own):
                    keys.append(key.as_py())
                    starts.append(own)
                    names.append(_names_at(text, own, length))
                    held += len(own)
                if held > PARCEL_NAMES:
                    yield _parcels(keys, starts, names, parts, name_bytes)
                    keys, starts, names, held = [], [], [], 0
        if keys:
            yield _parcels(keys, starts, names, parts, name_bytes)

    fields = ", ".join(f"{field.name} binary" for field in _HITS)
    found = (docs.select("key", "data", "intervals")
             .mapInArrow(named, "part int, parcel binary, keys binary, owners binary, counts binary, steps binary, "
                                "names binary, known binary")
             .groupBy("part").applyInArrow(lambda table: _repeats(table, name_bytes), fields)
             .groupBy("parcel").applyInArrow(lambda table: _document_intervals(table, before, after),
                                             "key binary, intervals array<long>"))
    return materialize(found.dropDuplicates(["key"]))


def _key(docs: DataFrame) -> Column:
    return F.unhex(F.md5(F.concat_ws("|", F.coalesce(docs["doc_id"].cast("string"), F.lit("")), docs["text"])))


def _equal_texts(docs: DataFrame) -> DataFrame:
    """Documents whose whole text occurs again: ``key, size``, and ``spare`` for all but one of each text.

    They repeat from end to end, and one of them stands for all when other texts are compared.
    """
    thin = docs.select(_key(docs).alias("key"), F.md5("text").alias("text_hash"), F.octet_length("text").cast("long").alias("size"))
    copies = (thin.where("size > 0").groupBy("text_hash").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
              .where("copies > 1"))
    return (thin.join(copies, "text_hash")
            .select("key", "size", (F.col("key") != F.col("first")).alias("spare")).distinct())


def repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document with repeats: ``key`` and ``intervals``, flat starts and ends of the byte runs to remove."""
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // GROUP_BYTES))
    whole = materialize(_equal_texts(docs))
    texts = (docs.select(_key(docs).alias("key"), F.col("text").cast("binary").alias("data"))
             .join(bounded(whole.where("spare").select("key")), "key", "left_anti"))
    # A wrong match of a sample only adds suffixes to look at, so short names do there.
    near = _repeated_starts(texts.withColumn("intervals", F.lit(None).cast("array<long>")),
                            length - PERIOD + 1, parts, 5, PERIOD - 1, 1)
    found = _repeated_starts(texts.join(bounded(near), "key"), length, 2 * parts, 7, 0, length)
    everything = whole.where(F.col("size") >= length).select("key", F.array(F.lit(0).cast("long"), "size").alias("intervals"))
    return found.join(bounded(whole.select("key")), "key", "left_anti").unionByName(everything)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_removed`` bytes and ``n_spans`` removed runs."""
    found = repeated_bytes(docs, length).select(F.col("key").alias("_key"), F.col("intervals").alias("_intervals"))

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, run in zip(texts, runs, strict=True):
            text, bounds = text.as_py() or b"", [0, *(run.as_py() or []), None]
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            removed.append(len(text) - len(kept[-1]))
            spans.append(len(bounds) // 2 - 1)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    joined = docs.join(bounded(found), _key(docs) == F.col("_key"), "left")
    return joined.select(*[docs[c] for c in docs.columns if c not in ("kept", "n_removed", "n_spans")],
                         cut(docs["text"].cast("binary"), F.col("_intervals")).alias("_cut")).select("*", "_cut.*").drop("_cut")

