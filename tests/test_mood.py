"""Hourly sentiment followed as a trading rule, and its runs, on rows worked out by hand."""

from __future__ import annotations

import pytest

from tapeline.operators import markets as MK
from tapeline.plans import text
from tapeline.sources.tables import read_table


def _tables(spark):
    """Comments and trades made up for the test."""
    talk = [("K", 0, 0.5), ("K", 0, 0.1), ("K", 1, -0.4), ("K", 2, -0.2), ("K", 3, None), ("K", 4, 0.3), ("K", 5, 0.2), ("K", 5, -0.2), ("Z", 1, 0.9)]
    comments = spark.createDataFrame([(t, f"2026-03-02 0{h}:30:00", s) for t, h, s in talk], "ticker string, at string, body_sentiment_score double")
    prices = [("K", "00:10", 100.0), ("K", "01:00", 110.0), ("K", "01:59", 121.0), ("K", "03:00", 133.1)]
    trades = spark.createDataFrame([(s, f"2026-03-02 {t}:00", p) for s, t, p in prices], "symbol string, at string, price double")
    return comments.selectExpr("ticker", "timestamp(at) created_utc", "body_sentiment_score"), trades.selectExpr("symbol", "timestamp(at) timestamp", "price")


def test_backtest(spark):
    (row,) = MK.sentiment_backtest(*_tables(spark)).collect()
    # 01:00 to 02:00 up 10 % (long), 02:00 to 03:00 up 10 % (short), 03:00 to 04:00 flat (short), 05:00 to 06:00 flat (long)
    assert (row["ticker"], row["positions"], row["wins"]) == ("K", 4, 1)
    assert row["total_return"] == pytest.approx(1.1 * 0.9 - 1) and row["max_drawdown"] == pytest.approx(0.1)


def test_runs(spark):
    rows = MK.ticker_sentiment_regime(*_tables(spark)).orderBy("ticker", "run_start").collect()
    got = [(r["ticker"], r["run_start"].hour, r["run_end"].hour, r["side"], r["hours"], r["start_price"], r["end_price"]) for r in rows]
    assert got == [("K", 0, 1, "positive", 1, None, 110.0), ("K", 1, 3, "negative", 2, 110.0, 133.1), ("K", 4, 5, "positive", 1, 133.1, 133.1), ("Z", 1, 2, "positive", 1, None, None)]


def test_refreshed_comments_ignore_stored_tags_and_scores(spark, odd):
    rows = text.refresh_live_comments(spark, odd)
    assert rows.columns == read_table(spark, odd, "stored_comments").columns
    found = rows.collect()
    assert found and len({(r["ticker"], r["created_utc"], r["id"]) for r in found}) == len(found)
    assert all(r["ticker"] in r["submission_tickers"] for r in found)
