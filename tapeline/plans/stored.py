"""Jobs over the stored keyed tables: the dashboard reads and analytics.

Each job takes a session and the folder holding the tables, reads what it
needs, and returns a lazy DataFrame.  ``as_of`` defaults to
``session.DEFAULT_AS_OF``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import comments as C
from tapeline.operators import keyed as K
from tapeline.operators import trades as T
from tapeline.sources.tables import read_table

# -- the stored tables as readers see them ---------------------------------


_NO_CONDITIONS = ("symbol", "timestamp", "price", "volume", "written_at")


def _trade_rows(spark: SparkSession, folder: str, with_conditions: bool) -> DataFrame:
    stored = read_table(spark, folder, "stored_trades")
    return stored if with_conditions else stored.select(*_NO_CONDITIONS)


def live_trades(spark: SparkSession, folder: str, as_of=None, with_conditions: bool = True) -> DataFrame:
    """The trades table at ``as_of``: last write per key, a week's retention."""
    return K.live_trades(_trade_rows(spark, folder, with_conditions), as_of)


def live_comments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The comments table at ``as_of``: last write per key, a week's retention."""
    return K.live_comments(read_table(spark, folder, "stored_comments"), as_of)


def all_trades(spark: SparkSession, folder: str, with_conditions: bool = False) -> DataFrame:
    """Every trade key once (last write wins), without retention."""
    return K.dedup_trades(_trade_rows(spark, folder, with_conditions))


def all_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment key once (last write wins), without retention."""
    return K.dedup_comments(read_table(spark, folder, "stored_comments"))


# -- dashboard panels -------------------------------------------------------


def latest_price(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Newest live trade price and time per symbol at ``as_of``."""
    return T.latest_price(live_trades(spark, folder, as_of, False))


def last_trades(spark: SparkSession, folder: str, as_of=None, n: int = 2) -> DataFrame:
    """The ``n`` newest live trades per symbol, rank 1 the newest."""
    return T.last_trades(live_trades(spark, folder, as_of, False), n)


def price_change(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Newest live price minus the previous one per symbol (null for one trade)."""
    return T.price_change(live_trades(spark, folder, as_of, False))


def price_series(spark: SparkSession, folder: str, as_of=None, minutes: int = 120, symbol=None) -> DataFrame:
    """Live trade prices of the last ``minutes`` before ``as_of``, by symbol and time."""
    return T.price_series(live_trades(spark, folder, as_of, False), as_of, minutes, symbol)


def volume_series(spark: SparkSession, folder: str, as_of=None, minutes: int = 120, symbol=None) -> DataFrame:
    """Per-trade live volumes of the last ``minutes`` before ``as_of``, not summed."""
    return T.volume_series(live_trades(spark, folder, as_of, False), as_of, minutes, symbol)


def latest_sentiment(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Body score of each ticker's newest live comment."""
    return C.latest_sentiment(live_comments(spark, folder, as_of))


def trailing_sentiment(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Mean live body sentiment per ticker over the 30, 60, 120 and 480 minutes before ``as_of``."""
    return C.trailing_sentiment(live_comments(spark, folder, as_of), as_of)


def comment_counts(spark: SparkSession, folder: str, as_of=None, tickers: Sequence[str] | None = None) -> DataFrame:
    """Live comment rows per ticker over the retention period."""
    return C.comment_counts(live_comments(spark, folder, as_of), tickers)


def sentiment_series(spark: SparkSession, folder: str, as_of=None, minutes: int = 180, ticker=None) -> DataFrame:
    """Live comments of the last ``minutes`` with their body scores, by ticker and time."""
    return C.sentiment_series(live_comments(spark, folder, as_of), as_of, minutes, ticker)


def stale_symbols(spark: SparkSession, folder: str, as_of=None, quiet: int = 60) -> DataFrame:
    """Dictionary tickers with no live trade in the ``quiet`` minutes before ``as_of``."""
    return T.stale_symbols(read_table(spark, folder, "ticker_names"), live_trades(spark, folder, as_of, False), as_of, quiet)


def dashboard_snapshot(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One row per dictionary ticker with every dashboard panel's value."""
    trades, comments = live_trades(spark, folder, as_of, False), live_comments(spark, folder, as_of)
    return dashboard_panels(read_table(spark, folder, "ticker_names"), trades, comments, as_of)


def dashboard_panels(tickers: DataFrame, trades: DataFrame, comments: DataFrame, as_of=None) -> DataFrame:
    """Every panel's value per dictionary ticker, from live trades and comments.

    The trade panels come from each symbol's two newest trades and the
    comment panels from one grouped pass; both have at most one row per
    ticker, so the joins are between small tables.
    """
    names = tickers.select("ticker").distinct()
    change = T.price_change(trades).select(
        F.col("symbol").alias("ticker"),
        "price",
        F.col("timestamp").alias("price_time"),
        "price_change",
    )
    panels = C.comment_panels(comments, as_of)
    snap = names.join(change, "ticker", "left").join(panels, "ticker", "left")
    return snap.select(
        "ticker",
        "price",
        "price_time",
        "price_change",
        "latest_score",
        "avg_30m",
        "avg_60m",
        "avg_120m",
        "avg_480m",
        F.coalesce(F.col("comment_rows"), F.lit(0)).alias("comment_rows"),
    )


# -- trade analytics ---------------------------------------------------------


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute OHLC, volume, VWAP and count bars per symbol."""
    return T.minute_bars(all_trades(spark, folder))


def sliding_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """VWAP per symbol over five-minute windows starting every minute."""
    return T.sliding_vwap(all_trades(spark, folder))


def moving_average_price(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Each trade's price beside the mean of its symbol's last ``n`` trades."""
    return T.moving_average_price(all_trades(spark, folder), n)


def hourly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count, mean and sample deviation of log returns per symbol."""
    return T.hourly_volatility(all_trades(spark, folder))


def trade_gaps(spark: SparkSession, folder: str, gap_minutes: float = 15) -> DataFrame:
    """Consecutive trades of a symbol more than ``gap_minutes`` apart."""
    return T.trade_gaps(all_trades(spark, folder), gap_minutes)


def condition_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trades per symbol and condition code, with ``(none)`` for no conditions."""
    return T.condition_code_counts(all_trades(spark, folder, with_conditions=True))


def daily_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC day: count, first/last/low/high price, volume, percent change."""
    return T.daily_symbol_summary(all_trades(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per symbol."""
    return T.approx_price_quantiles(all_trades(spark, folder))


# -- comment analytics ---------------------------------------------------------


def mention_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and mean sentiment over ticker, day and subreddit with subtotals."""
    return C.mention_rollup(all_comments(spark, folder))


def top_tickers_per_hour(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most-mentioned tickers of each UTC hour."""
    return C.top_tickers_per_hour(all_comments(spark, folder), k)


def co_mentioned_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker pairs tagged on the same post, with post and comment counts."""
    return C.co_mentioned_tickers(all_comments(spark, folder))


def thread_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per post: comments, first and last comment time, mean sentiment, tickers."""
    return C.thread_activity(all_comments(spark, folder))


def mention_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-hours whose mentions jump to three times the previous day's hourly mean."""
    return C.mention_spikes(all_comments(spark, folder))


def subreddit_ticker_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's share of a community's mentions (names compared ignoring case)."""
    return C.subreddit_ticker_share(all_comments(spark, folder))


def comment_score_leaders(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-voted comments per ticker and UTC day."""
    return C.comment_score_leaders(all_comments(spark, folder), k)


def sentiment_ewma(spark: SparkSession, folder: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of body sentiment per ticker."""
    return C.sentiment_ewma(all_comments(spark, folder), alpha)


def approx_distinct_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mentions and approximate distinct posts per ticker."""
    return C.approx_distinct_threads(all_comments(spark, folder))
