"""What the dashboard showed at many moments, from one pass over all writes.

A write is its key's current row from its own time until the next write of the
key, or until it expires.  Whatever a panel shows at a mark thus comes from
writes whose span of marks covers it.  Sums and counts add what enters and
leaves at each mark.  The newest rows can't be subtracted again, so spans are cut
into blocks of 1, 2, 4 ... marks, each block keeps its newest rows, and a mark
looks them up in the one block of each size that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.comments import TRAILING_MINUTES
from tapeline.session import RETENTION_SECONDS, timestamp_lit

#: Seconds from one mark to the next.
STEP = 300


def _first_mark(time: Column) -> Column:
    """Number of the first mark at or after ``time``; marks count from 1970."""
    return F.ceil(F.unix_micros(time) / F.lit(STEP * 1_000_000)).cast("long")


def _after(time: Column, minutes: int) -> Column:
    return time + F.make_dt_interval(mins=F.lit(minutes))


def current_spans(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The writes of ``log`` that are a key's current row at some time: ``since`` and, exclusive, ``until``.

    The last write is the one with the greatest offset, then partition, among
    those that exist at the time.  Repeats of a message change nothing.
    """
    in_time = Window.partitionBy(*key).orderBy("written_at", "offset", "partition")
    place = F.struct("offset", "partition")
    before = F.max(place).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    winners = log.withColumn("_before", before).where(F.col("_before").isNull() | (place > F.col("_before"))).drop("_before")
    expiry = F.col("written_at") + F.make_dt_interval(secs=F.lit(RETENTION_SECONDS))
    return winners.withColumn("since", F.col("written_at")).withColumn("until", F.least(F.lead("written_at").over(in_time), expiry))


def _marks(since: Column, until: Column, first: int, last: int) -> list[Column]:
    """A span as the marks from ``low`` to ``high`` (exclusive) that it covers between ``first`` and ``last``."""
    low, high = F.greatest(_first_mark(since), F.lit(first)), F.least(_first_mark(until), F.lit(last + 1))
    return [(low - first).alias("low"), (high - first).alias("high")]


def _blocks(marks: int) -> Column:
    """The blocks that together cover marks ``low`` to ``high`` (exclusive): at most two of each size."""
    found = []
    for level in range(max(1, marks.bit_length())):
        low = F.expr(f"(low + {(1 << level) - 1}) div {1 << level}")
        high = F.expr(f"high div {1 << level}")
        found.append(F.when((low < high) & (low % 2 == 1), F.struct(F.lit(level).alias("level"), low.alias("block"))))
        found.append(F.when((low < high) & (high % 2 == 1), F.struct(F.lit(level).alias("level"), (high - 1).alias("block"))))
    return F.filter(F.array(*found), lambda b: b.isNotNull())


def _newest_at_marks(rows: DataFrame, marks: int, order: Sequence[str], n: int) -> DataFrame:
    """The ``n`` greatest rows by ``order`` of each ticker at each mark, by ``rank``.

    Rows that come and go at the same marks are reduced first, so few are cut
    into blocks, however many there are.
    """

    def best(df: DataFrame, *group: str) -> DataFrame:
        place = Window.partitionBy("ticker", *group).orderBy(*[F.desc(c) for c in order])
        return df.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= n)

    spans = best(rows.where("low < high"), "low", "high").drop("rank")
    in_blocks = best(spans.withColumn("at", F.explode(_blocks(marks))).selectExpr("*", "at.level", "at.block").drop("at", "low", "high"), "level", "block")
    # Each block goes to its own marks, all of which it covers.
    start, size = F.col("block") * F.expr("shiftleft(1L, level)"), F.expr("shiftleft(1L, level)")
    return best(in_blocks.drop("rank").withColumn("mark", F.explode(F.sequence(start, start + size - 1))), "mark")


def panel_history(trades: DataFrame, comments: DataFrame, tickers: DataFrame, start: datetime | str, stop: datetime | str) -> DataFrame:
    """Every panel's value per dictionary ticker at each whole five minutes from ``start`` to ``stop``.

    ``trades`` and ``comments`` are the stream's tables with all writes and
    their places in the message log.  A message counts from its own time on, so
    late ones leave earlier marks as they were.
    """
    first, end = trades.sparkSession.range(1).select(_first_mark(timestamp_lit(start)), F.floor(F.unix_micros(timestamp_lit(stop)) / F.lit(STEP * 1_000_000)).cast("long")).first()
    marks = max(0, end - first + 1)
    spans = current_spans(trades.select("symbol", "timestamp", "price", "written_at", "partition", "offset"), ["symbol", "timestamp"])
    prices = spans.select(F.col("symbol").alias("ticker"), "timestamp", "price", *_marks(F.col("since"), F.col("until"), first, end))
    price = _newest_at_marks(prices, marks, ["timestamp"], 2).groupBy("ticker", "mark").agg(
        F.max(F.when(F.col("rank") == 1, F.struct("price", "timestamp"))).alias("newest"), F.max(F.when(F.col("rank") == 2, F.col("price"))).alias("previous")
    )
    said = current_spans(comments.select("ticker", "created_utc", "id", "body_sentiment_score", "written_at", "partition", "offset"), ["ticker", "created_utc", "id"])
    latest = _newest_at_marks(said.select("ticker", "created_utc", "id", "body_sentiment_score", *_marks(F.col("since"), F.col("until"), first, end)), marks, ["created_utc", "id"], 1)

    created, score = F.col("created_utc"), F.col("body_sentiment_score").cast("decimal(28,12)")
    windows = [F.struct(F.lit(0).alias("minutes"), *_marks(F.col("since"), F.col("until"), first, end))]
    for minutes in TRAILING_MINUTES:
        windows.append(F.struct(F.lit(minutes).alias("minutes"), *_marks(F.greatest("since", created), F.least("until", _after(created, minutes)), first, end)))
    counted = said.select("ticker", score.alias("score"), F.inline(F.array(*windows))).where("low < high")
    moves = counted.select("ticker", "minutes", "score", F.inline(F.array(F.struct(F.col("low").alias("mark"), F.lit(1).alias("sign")), F.struct(F.col("high").alias("mark"), F.lit(-1).alias("sign")))))
    sums = [F.sum(F.when(F.col("minutes") == 0, F.col("sign"))).alias("rows")]
    for m in TRAILING_MINUTES:
        inside = (F.col("minutes") == m) & F.col("score").isNotNull()
        sums += [F.sum(F.when(inside, F.col("sign"))).alias(f"n_{m}"), F.sum(F.when(inside, F.col("score") * F.col("sign"))).alias(f"sum_{m}")]
    changes = moves.groupBy("ticker", "mark").agg(*sums)

    every = F.array_remove(F.sequence(F.lit(-1).cast("long"), F.lit(marks - 1).cast("long")), -1)
    grid = tickers.select("ticker").distinct().select("ticker", F.explode(every).alias("mark"))
    so_far = Window.partitionBy("ticker").orderBy("mark").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.join(changes, ["ticker", "mark"], "left").select(
        "ticker", "mark", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in changes.columns[2:]]
    )
    shown = totals.join(price, ["ticker", "mark"], "left").join(latest.select("ticker", "mark", "body_sentiment_score"), ["ticker", "mark"], "left")
    return shown.select(
        F.timestamp_seconds((F.col("mark") + first) * STEP).alias("mark"),
        "ticker",
        F.col("newest.price").alias("price"),
        F.col("newest.timestamp").alias("price_time"),
        (F.col("newest.price") - F.col("previous")).alias("price_change"),
        F.col("body_sentiment_score").alias("latest_score"),
        *[F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}").cast("double") / F.col(f"n_{m}")).alias(f"avg_{m}m") for m in TRAILING_MINUTES],
        F.col("rows").cast("long").alias("comment_rows"),
    )
