"""Cuts Arrow batches of texts into pieces of bounded size, so that a task never holds the words of many long texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes(values: pa.Array) -> np.ndarray:
    """Bytes of each text, or entries of each list; 0 for nulls."""
    count = pc.list_value_length if pa.types.is_list(values.type) or pa.types.is_large_list(values.type) else pc.binary_length
    return pc.fill_null(count(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def spans(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and number of consecutive rows that hold ``limit`` at most; a longer row comes alone."""
    ends, start = np.cumsum(lengths), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, end - start
        start = end
