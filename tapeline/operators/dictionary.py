"""Versions of the company dictionary: which name stood for which ticker, and when."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANGE_SCHEMA = "name string, ticker string, since timestamp"

#: When an entry holds: from ``since`` on (null: always) and before ``until`` (null: still).
PERIOD = ("since", "until")


def period_of(tickers: DataFrame) -> list[str]:
    """The period columns of a dictionary; none if all of its entries always hold."""
    return [c for c in PERIOD if c in tickers.columns]


def with_changes(tickers: DataFrame, changes: DataFrame) -> DataFrame:
    """All entries that ever held, with their periods.

    A change (``name, ticker, since``) replaces whatever the name stood for
    before; without a ticker it removes the name.
    """
    every = tickers.select("name", "ticker", F.lit(None).cast("timestamp").alias("since")).unionByName(changes.select("name", "ticker", "since"))
    times = F.collect_set("since").over(Window.partitionBy("name"))
    later = F.filter("_times", lambda time: F.col("since").isNull() | (time > F.col("since")))
    return every.withColumn("_times", times).select("name", "ticker", "since", F.array_min(later).alias("until")).where("ticker IS NOT NULL")


def holds(entry: Column, at: Column) -> Column:
    """Whether an entry with a period holds at a time."""
    begun = entry["since"].isNull() | F.coalesce(at >= entry["since"], F.lit(False))
    return begun & (entry["until"].isNull() | F.coalesce(at < entry["until"], F.lit(False)))


def followed(spark: SparkSession, tickers: DataFrame, changes: str) -> Callable[[], DataFrame]:
    """Gives the dictionary with the changes that the Parquet folder ``changes`` holds at each call."""
    return lambda: with_changes(tickers, spark.read.schema(CHANGE_SCHEMA).parquet(changes))
