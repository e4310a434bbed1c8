"""Exact order statistics per group without gathering a group in one task.

``kth_smallest`` narrows each group's k-th smallest integer value by
histograms at decreasing bucket widths.  Each level is a grouped count
(map-side combined) over the rows still in play, and the choice of bucket
is made on a table with one row per (group, bucket) -- bounded by the
number of buckets, not by the data.  The last level has width 1, so the
answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: DataFrame,
    widths: Sequence[int] = (1_000_000, 1_000, 1),
    out: str = "kth",
) -> DataFrame:
    """Per group, the ``k``-th smallest (1-based) of integer column ``value``.

    ``k`` holds ``group`` columns and a column ``k``.  ``widths`` are the
    bucket widths tried in turn and must end with 1; with values in
    microseconds the default narrows by second, millisecond, microsecond.
    """
    g = list(group)
    state = k.select(*g, F.col("k").alias("_need"), F.lit(None).cast("long").alias("_lo"))
    rows = df.select(*g, F.col(value).cast("long").alias("_v"))
    for width in widths:
        # Rows inside the bucket chosen at the previous level (all at first).
        cand = rows.join(state, g).filter(
            F.col("_lo").isNull() | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") < F.col("_lo") + F.col("_prev_w")))
        ) if "_prev_w" in state.columns else rows.join(state, g)
        bucket = F.floor(F.col("_v") / F.lit(width)).cast("long")
        hist = cand.groupBy(*g, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"), F.first("_need").alias("_need"))
        w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        cum = hist.withColumn("_cum", F.sum("_n").over(w))
        chosen = (
            cum.filter((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_n") < F.col("_need")))
            .select(
                *g,
                (F.col("_need") - (F.col("_cum") - F.col("_n"))).alias("_need"),
                (F.col("_b") * F.lit(width)).alias("_lo"),
                F.lit(width).cast("long").alias("_prev_w"),
            )
        )
        state = chosen
    return state.select(*g, F.col("_lo").alias(out))
