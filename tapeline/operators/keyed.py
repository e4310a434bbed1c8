"""Keyed tables on files: last write per key wins, rows expire after a week.

The stored tables are append-only logs of writes.  What a reader sees is
derived here: every job that needs the current table goes through
``latest_per_key`` (one row per primary key) and ``live_rows`` (writes up
to ``as_of``, minus keys whose last write is older than the retention).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.session import RETENTION_SECONDS, timestamp_lit
from tapeline.sources.tables import dealt

TRADE_KEY = ("symbol", "timestamp")
COMMENT_KEY = ("ticker", "created_utc", "id")
SUBMISSION_KEY = ("ticker", "created_utc", "id")
TRADE_COLUMNS = ("symbol", "timestamp", "price", "volume", "conditions", "written_at")

def trade_order(with_conditions: bool = True) -> list[Column]:
    """Which write of a trade key wins: the newest ``written_at``.

    Ties between different rows go to the greatest price, then the greatest
    volume (null lowest); when the conditions are part of the result they
    break the last tie, so the choice is deterministic.  Leaving them out
    lets a job that does not need them skip reading that column.
    """
    order = [F.desc_nulls_last("written_at"), F.desc_nulls_last("price"), F.desc_nulls_last("volume")]
    if with_conditions:
        order.append(F.desc_nulls_last("conditions"))
    return order


def comment_order() -> list[Column]:
    """Which write of a comment key wins: the newest ``written_at``."""
    return [F.desc_nulls_last("written_at")]


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``key``, the first row by ``order`` (newest write first).

    Planned as a row-number filter, which Spark turns into a partial
    group limit before the shuffle, so only one row per key and map task
    crosses the network.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_wide(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``latest_per_key`` for rows read from files.

    Rows are dealt out as they are read.  Sorting or shuffling them by key before
    that would hold a file's whole row group at once, which can be all of a table,
    and texts take many times their size on disk where rows repeat a post's text.
    """
    return latest_per_key(dealt(df), key, order)


def live_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    as_of: datetime | str | None = None,
    ttl_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """The table as a reader sees it at ``as_of``.

    Writes after ``as_of`` are ignored; the last write per key wins; the key
    is live when that write is younger than ``ttl_seconds``.  Older writes are
    left out before the last one is chosen: a key whose last write is too old
    has no younger one, so it can't resurface, and the scan skips all history
    beyond the retention.
    """
    t = timestamp_lit(as_of)
    oldest = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    return latest_wide(df.filter((F.col("written_at") <= t) & (F.col("written_at") > oldest)), key, order)


def live_trades(stored_trades: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Live trades; pass a projection without ``conditions`` if they are not needed."""
    return live_rows(stored_trades, TRADE_KEY, trade_order("conditions" in stored_trades.columns), as_of)


def live_comments(stored_comments: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Live comment rows at ``as_of``."""
    return live_rows(stored_comments, COMMENT_KEY, comment_order(), as_of)


def dedup_trades(stored_trades: DataFrame) -> DataFrame:
    """Trades reduced to one row per (symbol, timestamp), no time limits."""
    return latest_wide(stored_trades, TRADE_KEY, trade_order("conditions" in stored_trades.columns))


def dedup_comments(stored_comments: DataFrame) -> DataFrame:
    """Comment rows reduced to one per (ticker, created_utc, id), no time limits."""
    return latest_wide(stored_comments, COMMENT_KEY, comment_order())


def upsert(existing: DataFrame, incoming: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Merge ``incoming`` writes into ``existing``: greatest ``written_at`` wins.

    On a tie the incoming row wins, then ``order`` decides.  Merging the
    same incoming rows again gives the same table, since a repeated row
    ties with itself.
    """
    cols = existing.columns
    both = dealt(existing).select(*cols, F.lit(0).alias("_new")).unionByName(
        incoming.select(*cols, F.lit(1).alias("_new"))
    )
    first, *rest = order
    merged = latest_per_key(both, key, [first, F.desc("_new"), *rest])
    return merged.drop("_new")
