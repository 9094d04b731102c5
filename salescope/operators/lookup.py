"""Dimension lookups with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.versions import clustered

# Largest dimension (in rows) that is shipped whole to every executor.
# Product, territory, category and reason tables are fixed-size catalogues of
# at most a few thousand rows; anything above this is joined by shuffle.
BROADCAST_MAX_ROWS = 200_000
# Rows may hold long texts or lists, so their bytes are checked too.
BROADCAST_MAX_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes the values of a row take."""
    def size(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.StringType | T.BinaryType):
            return F.octet_length(df[field.name])
        if isinstance(field.dataType, T.ArrayType | T.MapType | T.StructType):
            return F.octet_length(F.to_json(F.struct(df[field.name])))
        return F.lit(8)
    return sum((F.coalesce(size(field), F.lit(0)) for field in df.schema), F.lit(8))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of ``max_bytes`` together (reads at most max_rows + 1)."""
    rows, size = df.select(_row_bytes(df).alias("size")).limit(max_rows + 1).agg(F.count("*"), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded(df: DataFrame, small: bool | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows and bytes are proven small.

    ``small`` passes a check already made (e.g. cached per table); otherwise
    they are counted here. Beyond the bound the hint is left off and Spark
    plans a shuffle join, where adaptive execution splits hot keys.
    """
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df


def look_up(facts: DataFrame, dimension: DataFrame, key: str, how: str = "left", small: bool | None = None,
            tasks: int | None = None, back_to: str | None = None) -> DataFrame:
    """``facts`` joined with the row of their ``key`` in ``dimension``, a catalogue with one row per key.

    A small catalogue is broadcast and the facts stay where they are. Otherwise
    both are spread by the key over ``tasks``, each of which holds its share of
    the catalogue while the facts pass by unsorted, so that a task's memory
    grows neither with their number nor with a frequent key. The facts then go
    to the tasks of their column ``back_to``, for steps that group by it.
    """
    if fits_broadcast(dimension) if small is None else small:
        return facts.join(F.broadcast(dimension), key, how)
    share = clustered(dimension, key, tasks).hint("shuffle_hash")
    joined = clustered(facts, key, tasks).join(share, key, how)
    return clustered(joined, back_to, tasks) if back_to else joined
