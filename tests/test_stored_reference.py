"""Jobs over the stored tables against their reference SQL."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tapeline.plans import stored, streams
from tapeline.plans import stored_sql as Q
from tapeline.sources.tables import read_table

from .support import assert_same_rows, duck

EXACT = {
    "live_trades": (stored.live_trades, Q.LIVE_TRADES_SQL, False),
    "live_comments": (stored.live_comments, Q.LIVE_COMMENTS_SQL, False),
    "latest_price": (stored.latest_price, Q.LATEST_PRICE_SQL, False),
    "last_trades": (stored.last_trades, Q.LAST_TRADES_SQL, False),
    "price_change": (stored.price_change, Q.PRICE_CHANGE_SQL, False),
    "price_series": (stored.price_series, Q.PRICE_SERIES_SQL, True),
    "volume_series": (stored.volume_series, Q.VOLUME_SERIES_SQL, True),
    "latest_sentiment": (stored.latest_sentiment, Q.LATEST_SENTIMENT_SQL, False),
    "trailing_sentiment": (stored.trailing_sentiment, Q.TRAILING_SENTIMENT_SQL, False),
    "comment_counts": (stored.comment_counts, Q.COMMENT_COUNTS_SQL, False),
    "sentiment_series": (stored.sentiment_series, Q.SENTIMENT_SERIES_SQL, True),
    "stale_symbols": (stored.stale_symbols, Q.STALE_SYMBOLS_SQL, False),
    "dashboard_snapshot": (stored.dashboard_snapshot, Q.DASHBOARD_SNAPSHOT_SQL, False),
    "minute_bars": (stored.minute_bars, Q.MINUTE_BARS_SQL, False),
    "clean_trades": (streams.clean_trades, Q.CLEAN_TRADES_SQL, False),
    "sliding_vwap": (stored.sliding_vwap, Q.SLIDING_VWAP_SQL, False),
    "moving_average_price": (stored.moving_average_price, Q.MOVING_AVERAGE_PRICE_SQL, False),
    "hourly_volatility": (stored.hourly_volatility, Q.HOURLY_VOLATILITY_SQL, False),
    "trade_gaps": (stored.trade_gaps, Q.TRADE_GAPS_SQL, False),
    "condition_code_counts": (stored.condition_code_counts, Q.CONDITION_CODE_COUNTS_SQL, False),
    "daily_symbol_summary": (stored.daily_symbol_summary, Q.DAILY_SYMBOL_SUMMARY_SQL, False),
    "mention_rollup": (stored.mention_rollup, Q.MENTION_ROLLUP_SQL, False),
    "top_tickers_per_hour": (stored.top_tickers_per_hour, Q.TOP_TICKERS_PER_HOUR_SQL, False),
    "co_mentioned_tickers": (stored.co_mentioned_tickers, Q.CO_MENTIONED_TICKERS_SQL, False),
    "thread_activity": (stored.thread_activity, Q.THREAD_ACTIVITY_SQL, False),
    "mention_spikes": (stored.mention_spikes, Q.MENTION_SPIKES_SQL, False),
    "subreddit_ticker_share": (stored.subreddit_ticker_share, Q.SUBREDDIT_TICKER_SHARE_SQL, False),
    "comment_score_leaders": (stored.comment_score_leaders, Q.COMMENT_SCORE_LEADERS_SQL, False),
    "sentiment_ewma": (stored.sentiment_ewma, Q.SENTIMENT_EWMA_SQL, False),
}


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql, ordered = EXACT[name]
    assert_same_rows(job(spark, folder), duck(folder), sql, ordered=ordered)


def test_suspect_trades_are_set_aside(spark):
    start = dt.datetime(2026, 3, 9, 11, 30, tzinfo=dt.timezone.utc)
    prices = [10 + i % 3 / 10 for i in range(200)]  # made up, over several hours
    prices[0], prices[70], prices[199] = 100.0, 0.0, 1.0
    rows = [("A", start + dt.timedelta(minutes=i), price, 1.0, None, start) for i, price in enumerate(prices)]
    rows += [("ALONE", start, 5.0, 1.0, None, start), ("NONE", start, None, 1.0, None, start), rows[3]]
    trades = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double, volume double, conditions array<string>, written_at timestamp")
    out = tempfile.mkdtemp(prefix="tapeline-clean-")
    assert streams.set_aside_suspects(trades, out).count() == 202
    bad = read_table(spark, out, "suspect_trades").select("symbol", "price").collect()
    assert sorted(map(str, map(tuple, bad))) == ["('A', 0.0)", "('A', 1.0)", "('A', 100.0)", "('NONE', None)"]
    good = read_table(spark, out, "stored_trades")
    assert good.count() == 198 and good.schema == trades.schema
