"""Larger tables are worked on by more tasks, not by tasks that hold more."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tapeline.operators import keyed as K
from tapeline.operators.keyed import latest_wide
from tapeline.plans import text
from tapeline.sources import feeds
from tapeline.sources.messages import spread
from tapeline.sources.tables import read_table


def test_reads_and_shuffles_are_cut_into_small_tasks(spark, tmp_path):
    spark.range(0, 5_000_000, 1, 1).select(F.rand(0).alias("x")).write.parquet(f"{tmp_path}/numbers.parquet")
    # Without these, a few cores would be reason enough for several tasks.
    few = {"spark.sql.files.minPartitionNum": "1", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for name, value in few.items():
        spark.conf.set(name, value)
    try:
        numbers = read_table(spark, str(tmp_path), "numbers")  # about 40 MB
        assert numbers.rdd.getNumPartitions() > 1
        assert numbers.repartition("x").select(F.spark_partition_id()).distinct().count() > 3
    finally:
        for name in few:
            spark.conf.unset(name)


def test_rows_of_one_large_row_group_go_to_many_tasks(spark, tmp_path):
    spark.range(0, 500_000, 1, 1).select("id", F.rand(0).alias("x")).write.parquet(f"{tmp_path}/numbers.parquet")
    numbers = read_table(spark, str(tmp_path), "numbers")
    few = {"spark.sql.files.maxPartitionBytes": spark.conf.get("spark.sql.files.maxPartitionBytes"), "spark.sql.files.openCostInBytes": "4m"}
    for name in few:
        spark.conf.set(name, "200k")
    try:
        # Cut for more tasks than there are cores, but one of them gets all rows.
        assert numbers.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert numbers.groupBy(F.spark_partition_id()).count().count() == 1
        shares = [r["count"] for r in spread(numbers).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == 500_000 and max(shares) < 250_000
        # Wide rows are dealt out before any sort or shuffle by key.
        plan = latest_wide(numbers, ["id"], [F.desc("x")])._jdf.queryExecution().executedPlan().toString()
        assert "RoundRobinPartitioning" in plan
    finally:
        for name, value in few.items():
            spark.conf.set(name, value)


@pytest.fixture
def small_splits(spark):
    """Files are cut for many tasks, though all rows of one row group still go to one of them."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "20k")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def dealt_out(df) -> bool:
    return "RoundRobinPartitioning" in df._jdf.queryExecution().executedPlan().toString()


def stored_trades(spark, folder):
    """Trades in one row group, each key written twice."""
    at = F.timestamp_seconds(F.lit(1_773_000_000) + F.col("id") % 50_000)
    rows = spark.range(0, 100_000, 1, 1).select(
        F.lit("NOVA").alias("symbol"), at.alias("timestamp"), F.rand(0).alias("price"), F.lit(1.0).alias("volume"),
        F.array(F.lit("1")).alias("conditions"), F.timestamp_seconds(F.lit(1_773_050_000) + F.col("id")).alias("written_at"),
    )
    rows.write.parquet(f"{folder}/stored_trades.parquet")
    return read_table(spark, str(folder), "stored_trades")


def test_stored_trades_are_dealt_out_before_the_last_write_is_chosen(spark, tmp_path, small_splits):
    trades = stored_trades(spark, tmp_path)
    for current in (K.live_trades(trades, "2026-03-11 00:00:00"), K.dedup_trades(trades)):
        assert dealt_out(current)
        assert current.count() == 50_000


def test_merged_trades_are_dealt_out_first(spark, tmp_path, small_splits):
    trades = stored_trades(spark, tmp_path)
    new = trades.limit(1).withColumn("symbol", F.lit("HRON"))
    merged = K.upsert(trades, new, K.TRADE_KEY, K.trade_order())
    assert dealt_out(merged)
    assert merged.count() == 50_001


def test_polled_comments_are_dealt_out_before_they_are_sorted(spark, tmp_path, small_splits):
    # Comments made up for this test.
    body = F.concat(F.lit("good "), F.sha1(F.col("id").cast("string")))
    polls = spark.range(0, 20_000, 1, 1).select((F.col("id") % 10_000).cast("string").alias("id"), body.alias("body"), F.timestamp_seconds("id").alias("polled_at"))
    polls.write.parquet(f"{tmp_path}/comment_feed.parquet")
    spark.createDataFrame([("good", 1.9, "word")], "token string, valence double, kind string").write.parquet(f"{tmp_path}/lexicon.parquet")
    newest = feeds.newest_snapshot(read_table(spark, str(tmp_path), "comment_feed"))
    assert dealt_out(newest) and newest.count() == 10_000
    scores = text.score_sentiment(spark, str(tmp_path))
    assert dealt_out(scores) and scores.where("compound > 0").count() == 20_000


def test_a_refresh_finds_the_live_comments_once(spark, tmp_path, monkeypatch):
    columns = (
        "id string, ticker string, body string, body_sentiment_score double, created_utc timestamp, subreddit string, submissionid string, "
        "submissiontitle string, submissiontitle_sentiment_score double, submissionselftext string, submissionselftext_sentiment_score double, "
        "score int, submission_tickers array<string>, written_at timestamp"
    )
    at = datetime(2026, 3, 9, tzinfo=timezone.utc)
    # A comment made up for this test.
    row = ("c1", "OLD", "good", 0.0, at, "stocks", "p1", "NOVA rises", 0.0, "", 0.0, 1, ["OLD"], at)
    stored = spark.createDataFrame([row], columns)
    tickers = spark.createDataFrame([("Nova", "NOVA")], "name string, ticker string")
    lexicon = spark.createDataFrame([("good", 1.9, "word")], "token string, valence double, kind string")
    published = []
    monkeypatch.setattr(text.W, "publish", lambda df, root: published.append(df))
    text.refresh_comments_into(f"{tmp_path}/comments", stored, tickers, lexicon)
    assert [(r["id"], r["ticker"]) for r in published[0].collect()] == [("c1", "NOVA")]
    # The choice of the last write isn't repeated for each text that is tagged or scored.
    assert "row_number" not in published[0]._jdf.queryExecution().optimizedPlan().toString()
