"""Relating discussion to prices: as-of lookups, bucket returns, activity.

Comments are matched to trades of the symbol equal to their ticker.  The
as-of lookup (last trade at or before a time) is a merge of trades and
lookup probes in time order, carried forward in hour segments so a hot
symbol never lands in one task (``operators.sequence.carry_forward``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.sequence import carry_forward
from tapeline.operators.trades import safe_ratio

BUCKET = "30 minutes"


def asof_prices(probes: DataFrame, trades: DataFrame, probe_time: str = "probe_time") -> DataFrame:
    """Add ``asof_price, asof_time``: the last trade of ``symbol`` at or before.

    ``probes`` has ``symbol`` and ``probe_time`` plus any columns; a trade
    exactly at the probe time counts.  Probes of a symbol with no earlier
    trade get nulls.
    """
    extra = [c for c in probes.columns if c not in ("symbol", probe_time)]
    p = probes.select(
        "symbol", F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("struct<price:double,timestamp:timestamp>").alias("_trade"),
        F.struct(*extra).alias("_probe") if extra else F.lit(None).alias("_probe"),
    )
    t = trades.select(
        "symbol",
        F.col("timestamp").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("price", "timestamp").alias("_trade"),
        F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
    )
    merged = t.unionByName(p)
    carried = carry_forward(merged, ["symbol"], ["_t", "_kind"], "_trade", "_last", F.date_trunc("hour", "_t"))
    out = carried.filter(F.col("_kind") == 1).select(
        "symbol",
        F.col("_t").alias(probe_time),
        *[F.col(f"_probe.{c}").alias(c) for c in extra],
        F.col("_last.price").alias("asof_price"),
        F.col("_last.timestamp").alias("asof_time"),
    )
    return out


def sentiment_at_trade_price(comments: DataFrame, trades: DataFrame, horizon_minutes: int = 30) -> DataFrame:
    """Each comment row beside its ticker's price at comment time and later."""
    key = ["ticker", "created_utc", "id"]
    base = comments.select(*key, "body_sentiment_score")
    later = F.col("created_utc") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(horizon_minutes))
    probes = base.select(
        F.col("ticker").alias("symbol"), F.col("created_utc").alias("probe_time"), *key, F.lit(0).alias("_which")
    ).unionByName(
        base.select(F.col("ticker").alias("symbol"), later.alias("probe_time"), *key, F.lit(1).alias("_which"))
    )
    found = asof_prices(probes, trades.select("symbol", "timestamp", "price"))
    now = F.col("_which") == 0
    joined = found.groupBy(*key).agg(
        F.max(F.when(now, F.col("asof_price"))).alias("price_at"),
        F.max(F.when(now, F.col("asof_time"))).alias("trade_time"),
        F.max(F.when(~now, F.col("asof_price"))).alias("price_30m"),
    )
    out = base.join(joined, key, "left")
    return out.select(
        *key,
        "body_sentiment_score",
        "price_at",
        "trade_time",
        "price_30m",
        (safe_ratio(F.col("price_30m"), F.col("price_at")) - 1).alias("return_30m"),
    )


def bucket_start(col: str, width: str = BUCKET) -> F.Column:
    """Start of the fixed-width UTC bucket holding ``col``."""
    return F.window(col, width).start


def sentiment_vs_next_return(comments: DataFrame, trades: DataFrame, width_minutes: int = 30) -> DataFrame:
    """Per ticker and bucket: comments, mean sentiment, close and next return."""
    width = f"{width_minutes} minutes"
    talk = comments.groupBy("ticker", bucket_start("created_utc", width).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("comments"), F.avg("body_sentiment_score").alias("avg_sentiment")
    )
    closes = trades.groupBy(F.col("symbol").alias("ticker"), bucket_start("timestamp", width).alias("bucket_start")).agg(
        F.max_by("price", "timestamp").alias("close")
    )
    nxt = closes.select(
        "ticker",
        (F.col("bucket_start") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(width_minutes))).alias("bucket_start"),
        F.col("close").alias("next_close"),
    )
    out = talk.join(closes, ["ticker", "bucket_start"], "left").join(nxt, ["ticker", "bucket_start"], "left")
    return out.select(
        "ticker",
        "bucket_start",
        "comments",
        "avg_sentiment",
        "close",
        "next_close",
        (safe_ratio(F.col("next_close"), F.col("close")) - 1).alias("next_return"),
    )


def pearson(x: str | F.Column, y: str | F.Column, min_pairs: int = 3) -> F.Column:
    """Pearson correlation as an aggregate; null when undefined.

    Built from the sample covariance and variances so that a group whose
    values are constant yields null instead of a division by zero, and a
    group with fewer than ``min_pairs`` pairs yields null.
    """
    vx, vy = F.var_samp(x), F.var_samp(y)
    return F.when(
        (F.count(F.lit(1)) >= min_pairs) & (vx > 0) & (vy > 0), F.covar_samp(x, y) / F.sqrt(vx * vy)
    )


def training_rows(buckets: DataFrame) -> DataFrame:
    """Buckets with both a mean sentiment and a next return."""
    return buckets.filter(F.col("avg_sentiment").isNotNull() & F.col("next_return").isNotNull())


def price_sentiment_correlation(buckets: DataFrame) -> DataFrame:
    """Pearson correlation of bucket sentiment and next return, per ticker."""
    rows = training_rows(buckets)
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("pairs"), pearson("avg_sentiment", "next_return").alias("correlation")
    )


def hourly_activity_join(comments: DataFrame, trades: DataFrame) -> DataFrame:
    """Per ticker and hour: trading beside discussion, either side optional."""
    tr = trades.groupBy(F.col("symbol").alias("ticker"), F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"), F.max_by("price", "timestamp").alias("close")
    )
    talk = comments.groupBy("ticker", F.date_trunc("hour", "created_utc").alias("hour")).agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("body_sentiment_score").alias("avg_sentiment")
    )
    both = tr.join(talk, ["ticker", "hour"], "full_outer")
    return both.select(
        "ticker",
        "hour",
        F.coalesce("trades", F.lit(0)).alias("trades"),
        "volume",
        "close",
        F.coalesce("mentions", F.lit(0)).alias("mentions"),
        "avg_sentiment",
    )


def mention_return_lead_lag(comments: DataFrame, trades: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlation of hourly mentions with hourly returns at leads and lags.

    Per ticker and lag ``L`` in ``-max_lag..max_lag`` hours: the Pearson
    correlation between the mentions of hour ``h`` and the return of hour
    ``h + L`` (close of ``h + L`` over close of ``h + L - 1``, minus one),
    over the hours where both exist; ``pairs`` counts them.  A positive lag
    asks whether discussion runs ahead of the price.  Everything is on
    per-ticker hourly tables, so the fan-out over lags is small.
    """
    hourly = hourly_activity_join(comments, trades)
    closes = hourly.filter(F.col("close").isNotNull()).select("ticker", "hour", "close")
    prev = closes.select(
        "ticker", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("close").alias("prev_close")
    )
    returns = closes.join(prev, ["ticker", "hour"]).select(
        "ticker", "hour", (safe_ratio(F.col("close"), F.col("prev_close")) - 1).alias("ret")
    ).filter(F.col("ret").isNotNull())
    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    talk = hourly.select("ticker", "hour", "mentions").select(
        "ticker", "mentions", F.explode(lags).alias("lag"), "hour"
    ).withColumn("target", F.col("hour") + F.make_dt_interval(F.lit(0), F.col("lag")))
    paired = talk.join(
        returns.withColumnRenamed("hour", "target"), ["ticker", "target"]
    )
    return paired.groupBy("ticker", F.col("lag").cast("int").alias("lag")).agg(
        F.count(F.lit(1)).alias("pairs"),
        pearson(F.col("mentions").cast("double"), F.col("ret")).alias("correlation"),
    )


#: Mean scores this close to zero take no side.
NEUTRAL = 1e-9


def hourly_mood(comments: DataFrame) -> DataFrame:
    """``ticker, hour, side`` (1 or -1) of each hour whose mean score is clearly above or below zero."""
    mean = comments.groupBy("ticker", F.date_trunc("hour", "created_utc").alias("hour")).agg(F.avg("body_sentiment_score").alias("mean"))
    return mean.filter(F.abs("mean") > NEUTRAL).select("ticker", "hour", F.signum("mean").cast("int").alias("side"))


def _prices_at(rows: DataFrame, trades: DataFrame, first: str, second: str) -> DataFrame:
    """``rows`` (with a ``ticker``) and the last prices at two of their times, ``p1`` and ``p2``."""
    times = F.explode(F.array(F.struct(F.lit(1).alias("which"), F.col(first).alias("at")), F.struct(F.lit(2).alias("which"), F.col(second).alias("at"))))
    probes = rows.select(F.col("ticker").alias("symbol"), F.struct(*rows.columns).alias("row"), times.alias("t"))
    found = asof_prices(probes.select("symbol", "row", "t.which", F.col("t.at").alias("probe_time")), trades.select("symbol", "timestamp", "price"))
    price = lambda n: F.max(F.when(F.col("which") == n, F.col("asof_price"))).alias(f"p{n}")
    return found.groupBy("row").agg(price(1), price(2)).select("row.*", "p1", "p2")


def sentiment_backtest(comments: DataFrame, trades: DataFrame) -> DataFrame:
    """Per ticker: the result of following each hour's mean sentiment for the next hour.

    A positive hour buys and a negative one sells short.  ``max_drawdown`` is
    the deepest fall of the running value below its peak so far.  A ticker's
    returns are gathered in one array, at most one for each hour.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    held = hourly_mood(comments).select("ticker", "side", (F.col("hour") + hour).alias("start"), (F.col("hour") + hour + hour).alias("end"))
    gain = F.col("side") * (F.col("p2") / F.col("p1") - 1)
    results = _prices_at(held, trades, "start", "end").filter("p1 > 0 AND p2 > 0").select("ticker", "start", gain.alias("r"))
    begin = F.struct(F.lit(1.0).alias("value"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("fall"))

    def step(at: F.Column, x: F.Column) -> F.Column:
        value = at["value"] * (1 + x["r"])
        peak = F.greatest(at["peak"], value)
        return F.struct(value.alias("value"), peak.alias("peak"), F.greatest(at["fall"], (peak - value) / peak).alias("fall"))

    by_ticker = results.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("positions"), F.count_if(F.col("r") > 0).alias("wins"), F.array_sort(F.collect_list(F.struct("start", "r"))).alias("all")
    )
    run = by_ticker.select("ticker", "positions", "wins", F.aggregate("all", begin, step).alias("end"))
    return run.select("ticker", "positions", "wins", (F.col("end.value") - 1).alias("total_return"), F.col("end.fall").alias("max_drawdown"))


def ticker_sentiment_regime(comments: DataFrame, trades: DataFrame) -> DataFrame:
    """Runs of consecutive hours whose mean sentiment stays on one side of zero, with prices.

    Windows run over hourly rows, of which a ticker has at most one an hour.
    """
    number = F.row_number().over(Window.partitionBy("ticker", "side").orderBy("hour"))
    hour = F.expr("INTERVAL 1 HOUR")
    # Within a run, the hour and its number among hours of that side rise together.
    runs = hourly_mood(comments).withColumn("run", F.unix_seconds("hour") / 3600 - number).groupBy("ticker", "side", "run").agg(
        F.min("hour").alias("run_start"), (F.max("hour") + hour).alias("run_end"), F.count(F.lit(1)).alias("hours")
    )
    side = F.when(F.col("side") > 0, "positive").otherwise("negative")
    return _prices_at(runs.drop("run"), trades, "run_start", "run_end").select(
        "ticker", "run_start", "run_end", side.alias("side"), "hours", F.col("p1").alias("start_price"), F.col("p2").alias("end_price"), (F.col("p2") - F.col("p1")).alias("price_change")
    )
