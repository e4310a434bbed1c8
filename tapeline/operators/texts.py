"""Working once per distinct text and giving the result to every row that has it.

A text is known by a 96-bit fingerprint and its length, so joins never
compare or move whole texts, however many rows repeat one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_KEY = ["_h1", "_h2", "_len"]


def _key_sql(cols: Sequence[str]) -> list[str]:
    names = [f"`{c}`" for c in cols]
    length = " + ".join(f"coalesce(length({c}), 0)" for c in names)
    return [f"xxhash64({', '.join(names)}) AS _h1", f"hash({', '.join(names)}) AS _h2", f"{length} AS _len"]


def with_text_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with the key of the texts in ``cols`` taken together."""
    return df.selectExpr("*", *_key_sql(cols))


def distinct_texts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The texts in ``cols`` taken together, once per distinct combination, with their key."""
    return with_text_key(df.select(*cols), cols).dropDuplicates(TEXT_KEY)


def attach_by_text(df: DataFrame, cols: Sequence[str], results: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the ``value`` that ``results`` holds for the texts in ``cols``, null if none."""
    right = results.selectExpr("_h1 AS _r1", "_h2 AS _r2", "_len AS _rl", f"{value} AS _value")
    joined = with_text_key(df, cols).join(right, F.expr("_h1 = _r1 AND _h2 = _r2 AND _len = _rl"), "left")
    return joined.select(*[f"`{c}`" for c in df.columns if c != out], F.col("_value").alias(out))
