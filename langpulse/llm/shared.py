"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.sources.intermediate import saved

SLICE_ROWS = 500


def slices(batch: pa.RecordBatch | pa.Array, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch | pa.Array]:
    """An Arrow batch or array in short slices, so that Python only holds the texts of one at a time.

    Python workers live on from stage to stage, so memory that a batch frees goes back to the system.
    """
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df``, written out once with a number of its own for every row, and that column's name."""
    key = free_name(df, "row_key")
    return saved(df.withColumn(key, F.monotonically_increasing_id()), name), key
