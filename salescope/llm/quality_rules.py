"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs reject whole languages or sources that merely look different.
Here only two base rules are fixed; every other limit is an outlier fence taken
from quantile sketches of the measure within the document's own language and
source. Most texts have no symbols or repeats at all, so that quartiles say
little of them; these measures may also not go far beyond the group's 99th
percentile. The sketches are partial aggregates that Spark merges, so one huge
source is summarised where its rows lie. Groups with too few documents use the
fence of their language, and if that is small too, of the whole corpus.

All steps are DataFrame expressions. Defined results for odd input: a null text
has no words and fails the base rules; null languages and sources form groups
of their own; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded
from salescope.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
RUN_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Fence: this many interquartile ranges beyond the quartile.
FENCE = 3.0
# Least range assumed for a measure, so that a group whose documents are all alike keeps some play.
LEAST_RANGE = {"word_length": 0.5, "symbol_share": 0.1, "dup_line_share": 0.2, "repeat_share": 0.1}
# How far a share may lie beyond the percentile TAIL of its group.
TAIL = 0.99
TAIL_PLAY = {"symbol_share": 0.1, "dup_line_share": 0.05, "repeat_share": 0.02}
MIN_GROUP_ROWS = 100
SKETCH_ACCURACY = 10_000


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` ids, language and source with the word, symbol, line and repetition counts of the whole text."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    counted = docs.select(
        "doc_id", "lang", "source",
        F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array().cast("array<string>")).alias("words"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOL)), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(lines, F.array().cast("array<string>")).alias("lines"))
    words = F.col("words")
    hashed = counted.select(
        "doc_id", "lang", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= RUN_WORDS, F.transform(
            F.sequence(F.lit(1), F.size("words") - RUN_WORDS + 1),
            lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS)))).alias("runs"))
    # Only texts that repeat a run need the runs in order of their hash.
    ordered = hashed.withColumn("runs", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    placed = ordered.withColumn("runs", F.array_sort(F.transform(F.filter("runs", lambda x, i: (
        F.coalesce(F.get("runs", i - 1)["run"] == x["run"], F.lit(False))
        | F.coalesce(F.get("runs", i + 1)["run"] == x["run"], F.lit(False)))), lambda x: x["at"])))
    covered = F.aggregate(F.transform("runs", lambda at, i: F.least(
        F.coalesce(F.get("runs", i + 1) - at, F.lit(RUN_WORDS)), F.lit(RUN_WORDS))), F.lit(0), lambda a, b: a + b)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("runs")


def _rates(measures: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return measures.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})



def adaptive_limits(rates: DataFrame) -> DataFrame:
    """Outlier fences per ``lang`` and ``source``, per ``lang`` and for all rows (``level`` 0, 1, 3)."""
    sketches = (rates.where(~F.col("base_failed"))
                .rollup("lang", "source")
                .agg(F.grouping_id().alias("level"), F.count("*").alias("rows"),
                     *[F.percentile_approx(name, [0.25, 0.75, TAIL], SKETCH_ACCURACY).alias(name) for name in LEAST_RANGE]))
    limits = []
    for name in LEAST_RANGE:
        low, high = F.get(name, F.lit(0)), F.get(name, F.lit(1))
        play = FENCE * F.greatest(high - low, F.lit(LEAST_RANGE[name]))
        top = high + play
        if name in TAIL_PLAY:
            top = F.least(top, F.get(name, F.lit(2)) + TAIL_PLAY[name])
        limits.append(F.struct((low - play).alias("low"), top.alias("high")).alias(f"{name}_limits"))
    return sketches.where((F.col("rows") >= MIN_GROUP_ROWS) | (F.col("level") == 3)).select(
        "lang", "source", "level", F.struct(*limits).alias("limits"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``."""
    rates = materialize(_rates(text_measures(docs)))
    limits = materialize(adaptive_limits(rates))

    def of_level(level: int, name: str) -> DataFrame:
        return bounded(limits.where(F.col("level") == level).select(
            F.col("lang").alias(f"{name}_lang"), F.col("source").alias(f"{name}_source"), F.col("limits").alias(name)))

    own, language, everywhere = of_level(0, "own"), of_level(1, "language"), of_level(3, "everywhere")
    joined = (rates
              .join(own, rates["lang"].eqNullSafe(own["own_lang"]) & rates["source"].eqNullSafe(own["own_source"]), "left")
              .join(language, rates["lang"].eqNullSafe(language["language_lang"]), "left")
              .join(everywhere.withColumn("always", F.lit(True)), F.lit(True) == F.col("always"), "left")
              .withColumn("limits", F.coalesce("own", "language", "everywhere")))
    inside = F.lit(True)
    for name in LEAST_RANGE:
        inside &= F.col(name).between(F.col(f"limits.{name}_limits.low"), F.col(f"limits.{name}_limits.high"))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
