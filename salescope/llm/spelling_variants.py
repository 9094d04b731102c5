"""Groups spelling variants: words one inserted, deleted or replaced character apart, and the common form each stems from.

Every rotation of a word marked at its end (``word$``, ``ord$w``, ``rd$wo``...)
puts another character last. Rotations sorted together that are equal but for
this last character belong to words that differ by a replacement; a rotation
that equals the others without it is a word that lacks the character. One
ordered scan of such a range gives each word its number of neighbours there and
the most frequent of them, so pairs are never listed. A pair that a deletion
anywhere in a row of equal letters would give is met once, at the row's first
letter.

Null and empty texts have no words. Words are compared as they are, so ties in
frequency go to the smaller word in code-point order; tables without words give
an empty result. Columns other than the text are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
# A word's form is at least this many times as frequent.
FORM_RATIO = 10
# Ends a word; sorts apart from all letters.
END = "$"


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Runs of letters of whole texts, A-Z in lower case, with their number ``n``."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations of each marked word, whole and without their last character.

    ``rest`` is what the sort compares. ``whole`` tells the two kinds apart, and
    ``first`` marks the last character as the first of a row of equal ones.
    """
    word, size = F.col("word"), F.char_length("word")

    def around(left: Column, right: Column) -> Column:
        return F.concat(F.substr(word, right + 1, size), F.lit(END), F.substr(word, F.lit(1), left))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        around(i, i).alias("rest"), F.lit(True).alias("whole"), F.lit(False).alias("first")))
    cut = F.transform(F.slice(F.sequence(F.lit(0), size), F.lit(2), size), lambda i: F.struct(
        around(i - 1, i).alias("rest"), F.lit(False).alias("whole"),
        ((i == 1) | (F.substr(word, i, F.lit(1)) != F.substr(word, i - 1, F.lit(1)))).alias("first")))
    return words.select("word", "n", F.explode(F.concat(whole, cut)).alias("r")).select("word", "n", "r.*")


def near_words(words: DataFrame) -> DataFrame:
    """Words with neighbours: their number ``n_near`` and the most frequent one, ``near`` (``n`` and ``word``)."""
    group = Window.partitionBy("rest")
    ordered = group.orderBy("whole", F.desc("n"), "word")
    this = F.struct((-F.col("n")).alias("rank"), "word")
    shorter = F.max(F.when(F.col("whole"), this)).over(group)
    longer = F.min(F.when(F.col("first"), this)).over(group)
    replaced = F.when(F.row_number().over(ordered) > 1, F.first(this).over(ordered)).otherwise(
        F.lead(F.when(~F.col("whole"), this)).over(ordered))
    scanned = _rotations(words).select(
        "word", "whole", "first", shorter.alias("shorter"), longer.alias("longer"), replaced.alias("replaced"),
        F.count_if(~F.col("whole")).over(group).alias("cut"), F.count_if("first").over(group).alias("firsts"))
    lacks = F.col("first") & F.col("shorter").isNotNull()
    met = scanned.select(
        "word", F.when(F.col("whole"), F.col("firsts")).otherwise(F.col("cut") - 1 + lacks.cast("int")).alias("met"),
        F.when(F.col("whole"), F.col("longer")).otherwise(
            F.least("replaced", F.when(lacks, F.col("shorter")))).alias("best")).where("met > 0")
    return met.groupBy("word").agg(F.sum("met").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.rank")).alias("n"), "best.word").alias("near"))


def follow(forms: DataFrame) -> DataFrame:
    """Where each word's chain of forms ends: ``word, root`` from ``word, form``.

    Each step doubles the stretch of the chain that is known.
    """
    known = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while known.where("moved").limit(1).count():
        on = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = materialize(known.join(on, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return known.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each of the ``words`` (distinct, with their number ``n``).

    A word's form is its most frequent neighbour if that is ``ratio`` times as
    frequent; its root is where following forms ends, the word itself without one.
    """
    words = materialize(words.select("word", "n"))
    common = F.col("near.n") >= ratio * F.col("n")
    judged = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near.word")).alias("form"),
        F.when(common, F.col("near.n")).alias("form_n")))
    roots = follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
