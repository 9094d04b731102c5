"""Benchmark decontamination: find benchmark passages in a corpus and remove them.

Benchmark texts are cut into windows of ``size`` words (13 by default; a
shorter text is one window). A document word is *hit* when it lies inside any
occurrence of such a window. Everything runs as DataFrame expressions.

A window of L words always contains one whole block of (L + 1) // 2 words out
of a grid laid over the document at that spacing. So only one hash per block,
not one per word, is looked up in the benchmark's block hashes; each match is
then verified word by word and extended to both sides.

Defined results for odd input: null or wordless texts have no words and no
hits; rows with a null or repeated id keep their own row; an empty benchmark
hits nothing; other columns pass through untouched.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded
from salescope.session import materialize

# Letters a-z, digits and everything beyond ASCII, after A-Z became a-z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many is hit.
CONTAMINATED_ONE_IN = 20
# Documents are cut into pieces of this many words before blocks are looked up,
# so that a row that travels with a candidate stays small however long the text.
PIECE_WORDS = 224
# Benchmark block hashes beyond this many rows are joined by shuffle instead of broadcast.
MAX_BROADCAST_BLOCKS = 1_000_000


def normalised_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; null for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _block_words(window: int) -> int:
    return (window + 1) // 2


def benchmark_blocks(benchmark: DataFrame, window: int, size: int) -> DataFrame:
    """Every block of the benchmark windows of ``window`` words, with the words around it.

    ``around`` holds the block and up to ``window - block`` words on each side,
    null where the item has none.
    """
    block = _block_words(window)
    pad = window - block
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
    has_window = F.size("words") >= size if window == size else F.size("words") == window
    starts = F.sequence(F.lit(0), F.size("words") - block)
    return (items.where(has_window)
            .select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.lit(window).alias("window"),
                    F.xxhash64(F.slice("words", F.col("at") + 1, block)).alias("block_hash"),
                    F.transform(F.sequence(F.lit(0), F.lit(2 * pad + block - 1)),
                                lambda i: F.get("words", F.col("at") - pad + i)).alias("around"))
            .distinct())


def _piece_blocks(window: int) -> Column:
    """Hashes of the blocks that a piece of a document holds for one window length."""
    block = _block_words(window)
    count = F.least(F.size("piece") - F.col("offset"), F.lit(PIECE_WORDS))
    return F.transform(
        F.sequence(F.lit(0), count - 1, F.lit(block)),
        lambda at: F.struct(F.lit(window).alias("window"), at.alias("at"),
                            F.xxhash64(F.slice("piece", F.col("offset") + at + 1, block)).alias("block_hash")))


def ngram_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Verified runs of benchmark words in documents.

    ``docs`` has ``row_key`` and ``text``; the result has one row per candidate
    block that proved true: ``row_key, item_id, first, last`` (word positions).
    """
    sizes = (benchmark.select(F.least(F.size(normalised_words(F.col("text"))), F.lit(size)).alias("window"))
             .where("window > 0").distinct())
    windows = sorted(row.window for row in sizes.collect())  # at most ``size`` numbers
    if not windows:
        return docs.select("row_key", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"),
                           F.lit(0).alias("first"), F.lit(0).alias("last")).where(F.lit(False))
    blocks = benchmark_blocks(benchmark, windows[0], size)
    for window in windows[1:]:
        blocks = blocks.unionByName(benchmark_blocks(benchmark, window, size))

    pad = size
    words = F.col("words")
    begin = F.greatest(F.col("start") - pad, F.lit(0))
    pieces = (docs.select("row_key", normalised_words(F.col("text")).alias("words"))
              .where(F.size("words") > 0)
              .select("row_key", F.explode(F.transform(
                  F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE_WORDS)),
                  lambda start: F.struct(
                      start.alias("start"),
                      F.slice(words, F.greatest(start - pad, F.lit(0)) + 1,
                              PIECE_WORDS + 2 * pad + F.least(start - pad, F.lit(0))).alias("piece"))))
                  .alias("p"))
              .select("row_key", "p.start", "p.piece")
              .withColumn("offset", F.col("start") - begin))
    lookups = F.concat(*[_piece_blocks(window) for window in windows])
    found = (pieces.select("row_key", "start", "offset", "piece", F.inline(lookups))
             .join(bounded(blocks, max_rows=MAX_BROADCAST_BLOCKS), ["window", "block_hash"]))

    block = F.floor((F.col("window") + 1) / 2).cast("int")
    side = F.col("window") - block
    same = F.transform("around", lambda word, i: F.coalesce(
        word == F.get("piece", F.col("offset") + F.col("at") - side + i), F.lit(False)))
    checked = found.withColumns({"side": side, "block": block, "same": same})
    first_miss_left = F.array_position(F.reverse(F.slice("same", F.lit(1), F.col("side"))), F.lit(False))
    first_miss_right = F.array_position(F.slice("same", F.col("side") + F.col("block") + 1, F.col("side")), F.lit(False))

    def run_length(first_miss: Column) -> Column:
        return F.when(first_miss == 0, F.col("side")).otherwise(first_miss - 1).cast("int")

    at = F.col("start") + F.col("at")
    return (checked
            .where(~F.array_contains(F.slice("same", F.col("side") + 1, F.col("block")), False))
            .withColumns({"left": run_length(first_miss_left), "right": run_length(first_miss_right)})
            .where(F.col("left") + F.col("block") + F.col("right") >= F.col("window"))
            .select("row_key", "item_id", (at - F.col("left")).alias("first"),
                    (at + F.col("block") - 1 + F.col("right")).alias("last")))


def _row_key(docs: DataFrame) -> Column:
    """Rows with equal id and text share a key, and so share their (equal) hits."""
    return F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                    F.xxhash64("text").alias("text_hash"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` that has hits: ``row_key, hit_words, item_ids``.

    ``hit_words`` are the distinct hit word positions, ``item_ids`` the items
    with an occurring window, as strings in string order.
    """
    keyed = docs.select(_row_key(docs).alias("row_key"), "text")
    return (ngram_hits(keyed, benchmark, size)
            .groupBy("row_key")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .select("row_key", "item_ids", F.array_distinct(F.flatten(F.transform(
                "runs", lambda run: F.sequence(run["first"], run["last"])))).alias("hit_words")))


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``."""
    hits = contamination(docs, benchmark, size).select(
        "row_key", F.size("hit_words").cast("long").alias("n_hit"), "item_ids")
    counted = docs.select(
        "doc_id", _row_key(docs).alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (counted.join(hits, "row_key", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without contamination, with the same columns.

    ``remove="documents"`` drops contaminated documents; ``remove="spans"``
    keeps every document and cuts the hit words, with what follows each up to
    the next word, out of its text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    columns = [docs[c] for c in docs.columns]
    found = contamination(docs, benchmark, size)
    if remove == "documents":
        report = contamination_keys(found, docs)
        return docs.join(bounded(report), _row_key(docs) == F.col("_found_key"), "left_anti").select(*columns)
    found = materialize(found.select(F.col("row_key").alias("_found_key"), F.col("hit_words").alias("_hit_words")))
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    joined = docs.join(bounded(found), _row_key(docs) == F.col("_found_key"), "left").select(
        *columns, "_hit_words", F.when(F.col("_hit_words").isNotNull(), F.regexp_extract_all(
            docs["text"], F.lit(f"(?:{ANY_CASE_WORD}){gap}"), F.lit(0))).alias("_pieces"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), F.col("_hit_words"))
    cleaned = F.when(F.col("_hit_words").isNull(), F.col("text")).otherwise(F.concat(
        F.regexp_extract("text", f"^{gap}", 0), F.array_join(F.transform(kept, lambda i: F.get("_pieces", i)), "")))
    return joined.select(*[cleaned.alias("text") if c == "text" else F.col(c) for c in docs.columns])


def contamination_keys(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Keys of the documents that :func:`contamination` found and the threshold condemns, stored once."""
    hit = found.select("row_key", F.size("hit_words").alias("n_hit"))
    words = docs.select(_row_key(docs).alias("row_key"),
                        F.regexp_count("text", F.lit(ANY_CASE_WORD)).alias("n_words"))
    return materialize(hit.join(words, "row_key")
                       .where(CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))
                       .select(F.col("row_key").alias("_found_key")).distinct())
