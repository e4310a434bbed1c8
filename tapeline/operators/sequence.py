"""Order-dependent computations that stay parallel when one key is hot.

A window partitioned only by symbol (or ticker, or thread) sends all rows of
that key to one task; with one symbol holding a third of the trades that
task holds a third of the data.  The helpers here split each key's
sequence into time segments, compute the window inside each segment, and
repair only the first rows of each segment from a small side table built
from the last rows of earlier segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Default segment: the UTC hour of the ordering time.
def hour_segment(ts: str) -> Column:
    """The UTC hour of ``ts``, the default segment for order-dependent windows."""
    return F.date_trunc("hour", F.col(ts))


def over_preceding(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    n: int,
    exprs: dict[str, Callable[[WindowSpec], Column]],
    segment: Column,
) -> DataFrame:
    """Add columns computed over each row and the ``n - 1`` rows before it.

    ``exprs`` maps a new column name to a function of a window spec framed
    ``rowsBetween(-(n - 1), 0)`` and ordered by ``order`` within ``part``;
    ``order`` must be unique within ``part``.  ``segment`` splits each
    partition into consecutive pieces (for example the hour of the
    ordering time); it must not decrease along ``order``.

    Rows at position ``n`` or later in their segment get the answer from the
    segment-local window.  The first ``n - 1`` rows of each segment are
    recomputed over a side table holding the first and last ``n - 1`` rows
    of every segment, which is all they can see.  That table has at most
    ``2 (n - 1)`` rows per segment, independent of the data volume.
    """
    base = df.withColumn("_seg", segment)
    if n <= 1:
        w = Window.partitionBy(*part, "_seg").orderBy(*order).rowsBetween(0, 0)
        return base.select(*df.columns, *[fn(w).alias(name) for name, fn in exprs.items()])

    seg_w = Window.partitionBy(*part, "_seg").orderBy(*order)
    rev_w = Window.partitionBy(*part, "_seg").orderBy(*[F.col(c).desc() for c in order])
    local_w = seg_w.rowsBetween(-(n - 1), 0)
    positioned = base.withColumn("_pos", F.row_number().over(seg_w)).withColumn(
        "_rpos", F.row_number().over(rev_w)
    )
    # The frame is evaluated before rows are dropped, so it sees the whole segment.
    inner = positioned.select(
        *df.columns, "_pos", *[fn(local_w).alias(name) for name, fn in exprs.items()]
    ).filter(F.col("_pos") >= n).drop("_pos")
    # First and last n - 1 rows of every segment; the first ones get repaired.
    edge = positioned.filter((F.col("_pos") < n) | (F.col("_rpos") < n)).withColumn("_head", F.col("_pos") < n)
    edge_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(-(n - 1), 0)
    repaired = edge.select(
        *df.columns, "_head", *[fn(edge_w).alias(name) for name, fn in exprs.items()]
    ).filter(F.col("_head")).drop("_head")
    return inner.unionByName(repaired)


def over_neighbours(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    n: int,
    exprs: dict[str, Callable[[WindowSpec, WindowSpec], Column]],
    segment: Column,
) -> DataFrame:
    """Add columns computed over the ``n`` rows before each row and the ``n`` after it.

    ``exprs`` maps a new column name to a function of the two windows; the
    other arguments are those of ``over_preceding``.  The first and last ``n``
    rows of each segment are computed over a side table with ``2 n`` rows from
    either end of every segment, which is all they can see.
    """

    def around(keys: Sequence[str]) -> list[Column]:
        w = Window.partitionBy(*keys).orderBy(*order)
        return [fn(w.rowsBetween(-n, -1), w.rowsBetween(1, n)).alias(name) for name, fn in exprs.items()]

    within = Window.partitionBy(*part, "_seg").orderBy(*order)
    back = Window.partitionBy(*part, "_seg").orderBy(*[F.col(c).desc() for c in order])
    from_end = F.least(F.row_number().over(within), F.row_number().over(back))
    placed = df.withColumn("_seg", segment).withColumn("_depth", from_end)
    inner = placed.select(*df.columns, "_depth", *around([*part, "_seg"])).filter(F.col("_depth") > n)
    outer = placed.filter(F.col("_depth") <= 2 * n).select(*df.columns, "_depth", *around(part)).filter(F.col("_depth") <= n)
    return inner.unionByName(outer).drop("_depth")


def previous_row(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    segment: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value on the row before.

    Null on the first row of each partition.  Skew-safe as in
    ``over_preceding`` with ``n = 2``.
    """
    exprs: dict[str, Callable[[WindowSpec], Column]] = {}
    for c in cols:
        exprs[prefix + c] = lambda w, c=c: F.first(F.col(c)).over(w)
    exprs["_count2"] = lambda w: F.count(F.lit(1)).over(w)
    out = over_preceding(df, part, order, 2, exprs, segment)
    # With a frame of one row (no predecessor) "first" is the row itself.
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_count2") == 2, F.col(prefix + c)))
    return out.drop("_count2")


def carry_forward(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    segment: Column,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row.

    Within a segment this is ``last(value, ignorenulls)`` over a running
    frame.  Rows before the segment's first non-null value take the last
    non-null value of earlier segments, found on a table with one row per
    segment.
    """
    base = df.withColumn("_seg", segment)
    run_w = Window.partitionBy(*part, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(run_w))

    # Per segment: its last non-null value (by order).
    ordering = F.struct(*[F.col(c) for c in order])
    seg_last = (
        base.filter(F.col(value).isNotNull())
        .groupBy(*part, "_seg")
        .agg(F.max_by(F.col(value), ordering).alias("_seg_last"))
    )
    # Carry-in of a segment: the last non-null value of any earlier segment.
    carry_w = Window.partitionBy(*part).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segs = base.select(*part, "_seg").distinct()
    carry = (
        segs.join(seg_last, [*part, "_seg"], "left")
        .withColumn("_carry", F.last(F.col("_seg_last"), ignorenulls=True).over(carry_w))
        .select(*part, "_seg", "_carry")
    )
    joined = local.join(carry, [*part, "_seg"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_seg", "_local", "_carry")
