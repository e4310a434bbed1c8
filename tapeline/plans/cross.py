"""Jobs relating discussion to prices, and the co-mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import comments as C
from tapeline.operators import markets as MK
from tapeline.operators.graph import weighted_pagerank
from tapeline.operators.model import ols
from tapeline.plans.stored import all_comments, all_trades


def sentiment_at_trade_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment row beside its ticker's price at comment time and 30 minutes later."""
    return MK.sentiment_at_trade_price(all_comments(spark, folder), all_trades(spark, folder))


def sentiment_vs_next_return(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and half hour: mean sentiment beside the next half-hour return."""
    return MK.sentiment_vs_next_return(all_comments(spark, folder), all_trades(spark, folder))


def price_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: correlation of half-hour sentiment with the next return."""
    return MK.price_sentiment_correlation(sentiment_vs_next_return(spark, folder))


def hourly_activity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and hour: trading beside discussion, either side optional."""
    return MK.hourly_activity_join(all_comments(spark, folder), all_trades(spark, folder))


def mention_return_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and lag: correlation of hourly mentions with later hourly returns."""
    return MK.mention_return_lead_lag(all_comments(spark, folder), all_trades(spark, folder))


def sentiment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: what following each hour's mean sentiment for the next hour would have returned."""
    return MK.sentiment_backtest(all_comments(spark, folder), all_trades(spark, folder))


def ticker_sentiment_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: runs of hours whose mean sentiment stays on one side of zero, with prices."""
    return MK.ticker_sentiment_regime(all_comments(spark, folder), all_trades(spark, folder))


def sentiment_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of next half-hour return on mean sentiment and log comment count."""
    rows = MK.training_rows(sentiment_vs_next_return(spark, folder)).select(
        "avg_sentiment", F.log1p("comments").alias("log_comments"), "next_return"
    )
    coef, r2, n = ols(rows, ["avg_sentiment", "log_comments"], "next_return")
    values = coef if coef is not None else [None, None, None]
    data = [
        ("intercept", values[0], n),
        ("avg_sentiment", values[1], n),
        ("log_comments", values[2], n),
        ("r2", r2 if coef is not None else None, n),
    ]
    return spark.createDataFrame(data, "term string, coefficient double, rows bigint")


def ticker_comention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers ranked by weighted PageRank of the co-mention graph."""
    comments = all_comments(spark, folder)
    nodes = comments.select(F.col("ticker").alias("node")).unionByName(
        comments.select(F.explode_outer("submission_tickers").alias("node"))
    ).filter(F.col("node").isNotNull())
    edges = C.co_mentioned_tickers(comments).select(
        F.col("ticker_a").alias("a"), F.col("ticker_b").alias("b"), F.col("posts").cast("double").alias("w")
    )
    ranked = weighted_pagerank(nodes, edges)
    return ranked.select(F.col("node").alias("ticker"), "rank", F.col("degree").cast("long").alias("degree"))
