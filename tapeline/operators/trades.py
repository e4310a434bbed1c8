"""Price and volume analytics over the trades table.

Inputs are trades with ``symbol, timestamp, price, volume, conditions``,
normally one row per (symbol, timestamp) from ``keyed.dedup_trades`` or
``keyed.live_trades``.  Aggregates group by a time bucket next to the
symbol so a hot symbol spreads over many tasks; order-dependent columns
use the segmented windows of ``operators.sequence``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.operators.sequence import hour_segment, over_neighbours, over_preceding, previous_row
from tapeline.session import timestamp_lit


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is 0 or null."""
    return F.when(den != 0, num / den)


def _volume_aggs() -> list[Column]:
    weighted = F.sum(F.when(F.col("volume").isNotNull(), F.col("price") * F.col("volume")))
    total = F.sum("volume")
    return [total.alias("volume"), safe_ratio(weighted, total).alias("vwap")]


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLC, volume, VWAP and trade count per symbol."""
    return (
        trades.withColumn("minute", F.date_trunc("minute", "timestamp"))
        .groupBy("symbol", "minute")
        .agg(
            F.min_by("price", "timestamp").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "timestamp").alias("close"),
            *_volume_aggs(),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("symbol", "minute", "open", "high", "low", "close", "volume", "vwap", "trades")
    )


def checked_prices(trades: DataFrame, limit: float = 5.0, n: int = 25) -> DataFrame:
    """Each trade beside the trades around it: ``median_price``, ``deviation`` and ``suspect``.

    Those are the median price of its symbol's ``n`` trades before it and ``n``
    after it, and their mean distance from that.  A trade further off than
    ``limit`` deviations is suspect, and so is one without a positive price.
    Suspect trades still count for others, so no order of work matters.
    """

    def near(before: WindowSpec, after: WindowSpec) -> Column:
        return F.sort_array(F.concat(F.collect_list("price").over(before), F.collect_list("price").over(after)))

    found = over_neighbours(trades, ["symbol"], ["timestamp"], n, {"_near": near}, hour_segment("timestamp"))
    size = F.size("_near")
    middle = (F.get("_near", F.floor((size - 1) / 2).cast("int")) + F.get("_near", F.floor(size / 2).cast("int"))) / 2
    distance = F.aggregate("_near", F.lit(0.0), lambda total, price: total + F.abs(price - F.col("median_price"))) / F.nullif(size, F.lit(0))
    off = F.abs(F.col("price") - F.col("median_price")) > limit * F.col("deviation") + 1e-6
    suspect = ~F.coalesce(F.col("price") > 0, F.lit(False)) | F.coalesce(off, F.lit(False))
    return found.withColumn("median_price", middle).withColumn("deviation", distance).withColumn("suspect", suspect).drop("_near")


def sliding_vwap(trades: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """VWAP per symbol over windows of ``size`` starting every ``slide``."""
    return (
        trades.groupBy("symbol", F.window("timestamp", size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("trades"), *_volume_aggs())
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trades",
            "volume",
            "vwap",
        )
    )


def moving_average_price(trades: DataFrame, n: int = 20) -> DataFrame:
    """Each trade's price beside the mean of its symbol's last ``n`` trades."""
    out = over_preceding(
        trades.select("symbol", "timestamp", "price"),
        ["symbol"],
        ["timestamp"],
        n,
        {
            "ma20": lambda w: F.avg("price").over(w),
            "window_trades": lambda w: F.count(F.lit(1)).over(w).cast("int"),
        },
        hour_segment("timestamp"),
    )
    return out.select(
        "symbol", "timestamp", "price", "ma20", "window_trades", (F.col("price") - F.col("ma20")).alias("deviation")
    )


def hourly_volatility(trades: DataFrame) -> DataFrame:
    """Per symbol and hour: count, mean and sample stddev of log returns."""
    with_prev = previous_row(
        trades.select("symbol", "timestamp", "price"), ["symbol"], ["timestamp"], ["price"], hour_segment("timestamp")
    )
    returns = with_prev.filter((F.col("price") > 0) & (F.col("prev_price") > 0)).withColumn(
        "r", F.log(F.col("price") / F.col("prev_price"))
    )
    return (
        returns.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.avg("r").alias("mean_return"),
            F.stddev_samp("r").alias("volatility"),
        )
        .withColumn("volatility", F.when(F.col("returns") > 1, F.col("volatility")))
    )


def trade_gaps(trades: DataFrame, gap_minutes: float = 15) -> DataFrame:
    """Consecutive trades of a symbol more than ``gap_minutes`` apart."""
    with_prev = previous_row(
        trades.select("symbol", "timestamp", "price"),
        ["symbol"],
        ["timestamp"],
        ["timestamp", "price"],
        hour_segment("timestamp"),
    )
    seconds = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1_000_000.0)
    return with_prev.filter(seconds > gap_minutes * 60).select(
        "symbol",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        seconds.alias("gap_seconds"),
        F.col("prev_price").alias("price_before"),
        F.col("price").alias("price_after"),
    )


def condition_code_counts(trades: DataFrame) -> DataFrame:
    """Per symbol and condition code: trades carrying it; '(none)' for none."""
    codes = trades.select(
        "symbol",
        F.when(F.size(F.coalesce("conditions", F.array())) == 0, F.array(F.lit("(none)")))
        .otherwise(F.array_distinct("conditions"))
        .alias("codes"),
    )
    return (
        codes.select("symbol", F.explode("codes").alias("condition"))
        .groupBy("symbol", "condition")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: count, first/last/low/high, volume, % change."""
    daily = (
        trades.groupBy("symbol", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.min_by("price", "timestamp").alias("first_price"),
            F.max_by("price", "timestamp").alias("last_price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("volume").alias("volume"),
        )
    )
    return daily.withColumn(
        "pct_change", safe_ratio(F.col("last_price") - F.col("first_price"), F.col("first_price")) * 100
    )


def last_trades(live: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` newest trades per symbol, rank 1 the newest.

    Planned as a group limit: each map task keeps only its ``n`` newest
    trades per symbol before the shuffle, so a hot symbol costs nothing.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    return (
        live.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("symbol", F.col("rank").cast("int").alias("rank"), "timestamp", "price", "volume")
    )


def latest_price(live: DataFrame) -> DataFrame:
    """Newest trade's price and time per symbol (map-side reduced)."""
    return live.groupBy("symbol").agg(
        F.max_by("price", "timestamp").alias("price"), F.max("timestamp").alias("timestamp")
    )


def price_change(live: DataFrame) -> DataFrame:
    """Newest price minus the previous one per symbol; null for one trade."""
    top = last_trades(live, 2)
    return top.groupBy("symbol").agg(
        F.max(F.when(F.col("rank") == 1, F.col("timestamp"))).alias("timestamp"),
        F.max(F.when(F.col("rank") == 1, F.col("price"))).alias("price"),
        F.max(F.when(F.col("rank") == 2, F.col("price"))).alias("previous_price"),
    ).withColumn("price_change", F.col("price") - F.col("previous_price"))


def trailing_range(df: DataFrame, time_col: str, as_of: datetime | str | None, minutes: int) -> DataFrame:
    """Rows with ``as_of - minutes <= time_col <= as_of`` (inclusive)."""
    t = timestamp_lit(as_of)
    start = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return df.filter((F.col(time_col) >= start) & (F.col(time_col) <= t))


def price_series(live: DataFrame, as_of=None, minutes: int = 120, symbol: str | None = None) -> DataFrame:
    """Prices inside the trailing range, by symbol and time."""
    rows = trailing_range(live, "timestamp", as_of, minutes)
    if symbol is not None:
        rows = rows.filter(F.col("symbol") == F.lit(symbol))
    return rows.select("symbol", "timestamp", "price").orderBy("symbol", "timestamp")


def volume_series(live: DataFrame, as_of=None, minutes: int = 120, symbol: str | None = None) -> DataFrame:
    """Volumes inside the trailing range, by symbol and time."""
    rows = trailing_range(live, "timestamp", as_of, minutes)
    if symbol is not None:
        rows = rows.filter(F.col("symbol") == F.lit(symbol))
    return rows.select("symbol", "timestamp", "volume").orderBy("symbol", "timestamp")


def stale_symbols(tickers: DataFrame, live: DataFrame, as_of=None, quiet_minutes: int = 60) -> DataFrame:
    """Dictionary tickers with no live trade in the ``quiet_minutes`` before ``as_of``."""
    t = timestamp_lit(as_of)
    newest = live.groupBy("symbol").agg(F.max("timestamp").alias("last_trade"))
    names = tickers.select("ticker").distinct()
    joined = names.join(newest, names["ticker"] == newest["symbol"], "left")
    cutoff = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(quiet_minutes))
    minutes = (F.unix_micros(t) - F.unix_micros("last_trade")) / F.lit(60_000_000.0)
    return joined.filter(F.col("last_trade").isNull() | (F.col("last_trade") < cutoff)).select(
        "ticker", "last_trade", minutes.alias("minutes_since")
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 price per symbol (actual prices).

    ``percentile_approx`` keeps a bounded sketch per symbol and merges the
    sketches of all tasks, so no symbol's prices are gathered in one place.
    Its rank error is at most ``1 / accuracy`` of the count.
    """
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "symbol", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
