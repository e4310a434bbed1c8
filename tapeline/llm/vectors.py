"""Vectors of Arrow list columns as numpy matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, tidy


def usual_length(df: DataFrame, vector: str) -> int:
    """How many entries most vectors have; the greater length on a tie, 0 without vectors."""
    lengths = df.select(F.size(df[vector]).alias("entries")).where("entries > 0").groupBy("entries").count()
    found = lengths.orderBy(F.desc("count"), F.desc("entries")).first()
    return found["entries"] if found else 0


def matrix(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of ``length`` numbers, all present and finite, and a matrix of those.

    Whole numbers stay whole; others come as double.
    """
    kind = np.int64 if pa.types.is_integer(column.type.value_type) else np.float64
    at = column.offsets.to_numpy()
    entries = column.values
    usable = np.ones(len(entries), bool)
    if entries.null_count:
        usable &= entries.is_valid().to_numpy(zero_copy_only=False)
        entries = entries.fill_null(0)
    numbers = entries.to_numpy(zero_copy_only=False).astype(kind)
    usable &= np.isfinite(numbers)
    bad = np.concatenate([[0], np.cumsum(~usable)])
    good = column.is_valid().to_numpy(zero_copy_only=False) & (np.diff(at) == length) & (bad[at[1:]] == bad[at[:-1]])
    good &= length > 0
    return good, numbers[at[:-1][good][:, None] + np.arange(length)]


def summed(df: DataFrame, vector: str, length: int, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """The sum of ``part`` over matrices that together hold all usable vectors of ``df``.

    Each task adds up its own; Spark adds those sums up, position by position.
    """
    size = len(part(np.zeros((0, length), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            total += part(matrix(batch.column(0), length)[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "value"])

    sums = df.select(df[vector]).mapInArrow(tidy(run), fields(f"at long, value {'long' if kind is np.int64 else 'double'}"))
    found = sums.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size, kind)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total
