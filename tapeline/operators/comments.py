"""Mention and sentiment analytics over the comments table.

Inputs are comment rows ``id, ticker, created_utc, body_sentiment_score,
subreddit, submissionid, submissiontitle, submission_tickers, score,
written_at`` -- one row per ticker a comment is about, normally reduced to
one row per key by ``keyed.dedup_comments`` or ``keyed.live_comments``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.sequence import carry_forward, hour_segment, over_preceding, previous_row
from tapeline.operators.trades import safe_ratio, trailing_range
from tapeline.session import timestamp_lit

#: Trailing horizons of the sentiment panels, in minutes.
TRAILING_MINUTES = (30, 60, 120, 480)


def trailing_sentiment(live: DataFrame, as_of=None, minutes: Sequence[int] = TRAILING_MINUTES) -> DataFrame:
    """Mean body sentiment per ticker over each trailing horizon.

    All horizons come from one grouped pass.  The lower bound is strict and
    the upper bound ``as_of`` inclusive; an empty horizon averages to null
    (never 0, which would read as neutral) with a count of 0.
    """
    t = timestamp_lit(as_of)
    aggs = []
    for m in minutes:
        inside = (F.col("created_utc") > t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(m))) & (
            F.col("created_utc") <= t
        )
        score = F.when(inside, F.col("body_sentiment_score"))
        aggs += [F.avg(score).alias(f"avg_{m}m"), F.count(score).alias(f"n_{m}m")]
    return live.groupBy("ticker").agg(*aggs)


def comment_panels(live: DataFrame, as_of=None, minutes: Sequence[int] = TRAILING_MINUTES) -> DataFrame:
    """The comment side of the dashboard in one grouped pass per ticker.

    Latest score (newest comment, ties by greatest id), the trailing
    averages and the live row count -- one shuffle of partial aggregates
    instead of one per panel.
    """
    t = timestamp_lit(as_of)
    aggs = [
        F.max_by("body_sentiment_score", F.struct("created_utc", "id")).alias("latest_score"),
        F.count(F.lit(1)).alias("comment_rows"),
    ]
    for m in minutes:
        inside = (F.col("created_utc") > t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(m))) & (
            F.col("created_utc") <= t
        )
        aggs.append(F.avg(F.when(inside, F.col("body_sentiment_score"))).alias(f"avg_{m}m"))
    return live.groupBy("ticker").agg(*aggs)


def comment_counts(live: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Live comment rows per ticker (a comment about two tickers counts twice)."""
    rows = live if tickers is None else live.filter(F.col("ticker").isin(list(tickers)))
    return rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("cnt"))


def latest_sentiment(live: DataFrame, legacy: bool = False) -> DataFrame:
    """Body score of each ticker's newest comment (ties: greatest id).

    ``legacy=True`` returns the oldest comment instead, which is what an
    unordered first-row read of a time-ascending table shows.
    """
    pick = F.min_by if legacy else F.max_by
    newest = pick(
        F.struct("created_utc", "id", "body_sentiment_score"), F.struct("created_utc", "id")
    ).alias("m")
    return live.groupBy("ticker").agg(newest).select(
        "ticker", "m.created_utc", "m.id", "m.body_sentiment_score"
    )


def sentiment_series(live: DataFrame, as_of=None, minutes: int = 180, ticker: str | None = None) -> DataFrame:
    """Rows of the last ``minutes`` before ``as_of`` in ticker, time, id order."""
    rows = trailing_range(live, "created_utc", as_of, minutes)
    if ticker is not None:
        rows = rows.filter(F.col("ticker") == F.lit(ticker))
    return rows.select("ticker", "created_utc", "id", "body", "body_sentiment_score", "subreddit").orderBy(
        "ticker", "created_utc", "id"
    )


_LEVELS = {0: "ticker_day_subreddit", 1: "ticker_day", 3: "ticker", 7: "all"}


def mention_rollup(comments: DataFrame) -> DataFrame:
    """Mentions and mean sentiment rolled up over ticker, UTC day, subreddit."""
    level = F.create_map(*[x for k, v in _LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return (
        comments.withColumn("day", F.to_date("created_utc"))
        .rollup("ticker", "day", "subreddit")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.avg("body_sentiment_score").alias("avg_sentiment"),
            F.grouping_id().alias("_gid"),
        )
        .select(level[F.col("_gid")].alias("level"), "ticker", "day", "subreddit", "mentions", "avg_sentiment")
    )


def top_tickers_per_hour(comments: DataFrame, k: int = 5) -> DataFrame:
    """Tickers ranked by mentions within each UTC hour, top ``k``."""
    counts = comments.groupBy(F.date_trunc("hour", "created_utc").alias("hour"), "ticker").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    w = Window.partitionBy("hour").orderBy(F.desc("mentions"), F.asc("ticker"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("hour", F.col("rank").cast("int").alias("rank"), "ticker", "mentions")
    )


def post_tickers(comments: DataFrame) -> DataFrame:
    """Per post (non-null submissionid): the sorted union of its tags."""
    tagged = comments.filter(F.col("submissionid").isNotNull()).select(
        "submissionid",
        F.array_union(F.coalesce("submission_tickers", F.array().cast("array<string>")), F.array("ticker")).alias("t"),
    )
    return tagged.groupBy("submissionid").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("t")))).alias("tickers")
    ).select("submissionid", F.filter("tickers", lambda x: x.isNotNull()).alias("tickers"))


def ticker_pairs(tickers_col: str) -> F.Column:
    """All pairs (a, b) with a < b of a sorted, distinct ticker array.

    The array is bounded by the dictionary, so this stays small per post.
    """
    arr = F.col(tickers_col)
    return F.flatten(
        F.transform(
            arr,
            lambda a, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("ticker_a"), b.alias("ticker_b")),
            ),
        )
    )


def co_mentioned_tickers(comments: DataFrame) -> DataFrame:
    """Ticker pairs tagged on the same post, with post and comment counts.

    Pairs are formed per post from its ticker set, never per comment.  A
    comment id is counted through its post; the rare id seen under two
    posts sharing a pair is counted once by a small exact correction.
    """
    posts = post_tickers(comments)
    ids = comments.filter(F.col("submissionid").isNotNull()).select("submissionid", "id").distinct()
    per_post = ids.groupBy("submissionid").agg(F.count(F.lit(1)).alias("n_ids"))
    pairs = posts.select("submissionid", F.explode(ticker_pairs("tickers")).alias("p")).select(
        "submissionid", "p.ticker_a", "p.ticker_b"
    )
    counted = (
        pairs.join(per_post, "submissionid")
        .groupBy("ticker_a", "ticker_b")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("n_ids").alias("comments"))
    )
    # Ids under more than one post: subtract their repeated counts per pair.
    multi = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("id")
    extra = (
        ids.join(multi, "id")
        .join(pairs, "submissionid")
        .groupBy("ticker_a", "ticker_b", "id")
        .agg((F.count(F.lit(1)) - 1).alias("dup"))
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("dup").alias("dup"))
    )
    return (
        counted.join(extra, ["ticker_a", "ticker_b"], "left")
        .select(
            "ticker_a",
            "ticker_b",
            "posts",
            (F.col("comments") - F.coalesce(F.col("dup"), F.lit(0))).alias("comments"),
        )
    )


def thread_activity(comments: DataFrame) -> DataFrame:
    """Per post: comments, first/last comment time, mean sentiment, tickers."""
    w = Window.partitionBy("id").orderBy(F.desc("written_at"), F.asc("ticker"))
    flagged = comments.withColumn("_rep", F.row_number().over(w) == 1).filter(F.col("submissionid").isNotNull())
    rep = F.col("_rep")
    return flagged.groupBy("submissionid").agg(
        F.max_by(F.when(rep, F.col("submissiontitle")), F.when(rep, F.col("id"))).alias("title"),
        F.count_distinct(F.when(rep, F.col("id"))).alias("comments"),
        F.min(F.when(rep, F.col("created_utc"))).alias("first_comment"),
        F.max(F.when(rep, F.col("created_utc"))).alias("last_comment"),
        F.avg(F.when(rep, F.col("body_sentiment_score"))).alias("avg_sentiment"),
        F.array_sort(F.collect_set("ticker")).alias("tickers"),
    ).filter(F.col("comments") > 0)


def feed_time(col: str) -> F.Column:
    """Fractional epoch seconds to a timestamp, truncated to microseconds."""
    return F.timestamp_micros(F.floor(F.col(col) * F.lit(1_000_000)).cast("long"))


def comment_bursts(comments: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Sessions of a thread's comments split by quiet spells over ``gap``.

    ``comments`` has one row per comment with ``link_id, id`` and
    ``created_utc`` as a timestamp.  Both the predecessor lookup and the
    session id carry work in hour segments, so a mega-thread is spread over
    many tasks.
    """
    seg = hour_segment("created_utc")
    with_prev = previous_row(
        comments.select("link_id", "id", "created_utc"), ["link_id"], ["created_utc", "id"], ["created_utc"], seg
    )
    gap = (F.unix_micros("created_utc") - F.unix_micros("prev_created_utc")) > F.lit(int(gap_minutes * 60_000_000))
    starts = with_prev.withColumn(
        "_start", F.when(F.col("prev_created_utc").isNull() | gap, F.col("created_utc"))
    )
    sessions = carry_forward(starts, ["link_id"], ["created_utc", "id"], "_start", "session_start", seg)
    return sessions.groupBy("link_id", "session_start").agg(
        F.max("created_utc").alias("session_end"), F.count(F.lit(1)).alias("comments")
    )


def mention_spikes(comments: DataFrame, factor: float = 3.0, floor: int = 5, hours: int = 24) -> DataFrame:
    """Ticker-hours with mentions >= ``floor`` and >= ``factor`` x baseline.

    The baseline of an hour is the mean of the previous ``hours`` hours.
    Each hourly count is fanned out to the hours it is a baseline for and
    summed there, so no window spans a ticker's whole history.
    """
    counts = comments.groupBy("ticker", F.date_trunc("hour", "created_utc").alias("hour")).agg(
        F.count(F.lit(1)).alias("mentions")
    )
    fanned = counts.select(
        "ticker",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda i: F.col("hour") + F.make_dt_interval(F.lit(0), i))
        ).alias("hour"),
        F.col("mentions").alias("_m"),
    )
    base = fanned.groupBy("ticker", "hour").agg((F.sum("_m") / F.lit(float(hours))).alias("baseline"))
    joined = counts.join(base, ["ticker", "hour"], "left").withColumn(
        "baseline", F.coalesce(F.col("baseline"), F.lit(0.0))
    )
    return joined.filter((F.col("mentions") >= floor) & (F.col("mentions") >= factor * F.col("baseline"))).select(
        "ticker", "hour", "mentions", "baseline", safe_ratio(F.col("mentions"), F.col("baseline")).alias("ratio")
    )


def subreddit_ticker_share(comments: DataFrame) -> DataFrame:
    """Each ticker's share of its community's mentions."""
    counts = (
        comments.filter(F.col("subreddit").isNotNull())
        .groupBy(F.lower("subreddit").alias("community"), "ticker")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    total = F.sum("mentions").over(Window.partitionBy("community"))
    return counts.withColumn("share", F.col("mentions") / total)


def comment_score_leaders(comments: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` comments by score per ticker and UTC day (ties by id)."""
    w = Window.partitionBy("ticker", "day").orderBy(F.desc_nulls_last("score"), F.asc("id"))
    return (
        comments.withColumn("day", F.to_date("created_utc"))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("ticker", "day", F.col("rank").cast("int").alias("rank"), "id", "score", "body_sentiment_score")
    )


def ewma_depth(alpha: float, tolerance: float = 1e-20) -> int:
    """Steps after which an older value weighs less than ``tolerance``."""
    if alpha >= 1:
        return 1
    return max(2, math.ceil(math.log(tolerance) / math.log(1 - alpha)) + 1)


def ewma_chunk_rows(alpha: float) -> int:
    """Rows per chunk so that ``(1 - alpha) ** -rows`` stays far below overflow."""
    if alpha >= 1:
        return 1
    return max(1, int(250 / -math.log10(1 - alpha)))


def sentiment_ewma(comments: DataFrame, alpha: float = 0.1) -> DataFrame:
    """EWMA of body sentiment per ticker in (created_utc, id) order.

    The first score starts the average; each later score ``s`` gives
    ``alpha * s + (1 - alpha) * previous``; a null score repeats it.

    The recurrence is an affine map per row, evaluated as a scan in
    chunks: each ticker's rows are cut into hour segments and those into
    chunks of at most ``ewma_chunk_rows(alpha)`` rows.  Inside a chunk,
    running window sums give every row's value as ``q^k * entry + local``
    (``q = 1 - alpha``, ``k`` scores so far in the chunk), so the work per
    row is constant.  The entry value of each chunk comes from a table with
    one row per chunk: the chunk's exit value is the same affine map
    applied to its entry, chained over the preceding chunks until their
    weight is below 1e-20 (``ewma_depth``), and carried to the next chunk.
    """
    q = 1.0 - alpha
    order = F.struct("created_utc", "id")
    base = comments.select("ticker", "created_utc", "id", "body_sentiment_score").withColumn(
        "_hour", F.date_trunc("hour", "created_utc")
    )
    seg_w = Window.partitionBy("ticker", "_hour").orderBy("created_utc", "id")
    rows = base.withColumn(
        "_chunk", F.floor((F.row_number().over(seg_w) - 1) / F.lit(ewma_chunk_rows(alpha))).cast("long")
    )
    run_w = Window.partitionBy("ticker", "_hour", "_chunk").orderBy("created_utc", "id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    s = F.col("body_sentiment_score")
    rows = rows.withColumn("_k", F.count(s).over(run_w)).withColumn(
        "_first", F.first(s, ignorenulls=True).over(run_w)
    )
    rows = rows.withColumn(
        "_wsum", F.sum(F.when(s.isNotNull(), s * F.pow(F.lit(q), -F.col("_k")))).over(run_w)
    ).withColumn("_local", F.lit(alpha) * F.pow(F.lit(q), F.col("_k")) * F.coalesce("_wsum", F.lit(0.0)))

    # One row per chunk: scores in it, its local value at its end, its first score.
    chunks = rows.groupBy("ticker", "_hour", "_chunk").agg(
        F.max("_k").alias("K"),
        F.max_by("_local", order).alias("LOCAL"),
        F.min_by(s, F.when(s.isNotNull(), order)).alias("FIRST"),
    )
    scored = chunks.filter(F.col("K") > 0)
    hist = over_preceding(
        scored,
        ["ticker"],
        ["_hour", "_chunk"],
        ewma_depth(alpha),
        {"_hist": lambda w: F.collect_list(F.struct("K", "LOCAL", "FIRST")).over(w)},
        F.date_trunc("day", "_hour"),
    )
    qq = F.lit(q)
    exit_value = F.aggregate(
        "_hist",
        F.lit(None).cast("double"),
        lambda acc, c: F.when(
            F.coalesce(acc, c["FIRST"]).isNull(), F.lit(None).cast("double")
        ).otherwise(F.pow(qq, c["K"]) * F.coalesce(acc, c["FIRST"]) + c["LOCAL"]),
    )
    exits = hist.select("ticker", "_hour", "_chunk", exit_value.alias("_exit"))
    # Entry value of every chunk: the exit of the latest scored chunk before it.
    probes = chunks.select("ticker", "_hour", "_chunk", F.lit(0).alias("_kind"), F.lit(None).cast("double").alias("_v"))
    marks = exits.select("ticker", "_hour", "_chunk", F.lit(1).alias("_kind"), F.col("_exit").alias("_v"))
    entries = (
        carry_forward(
            probes.unionByName(marks), ["ticker"], ["_hour", "_chunk", "_kind"], "_v", "_entry",
            F.date_trunc("day", "_hour"),
        )
        .filter(F.col("_kind") == 0)
        .select("ticker", "_hour", "_chunk", "_entry")
    )
    joined = rows.join(entries, ["ticker", "_hour", "_chunk"], "left")
    start = F.coalesce(F.col("_entry"), F.col("_first"))
    ewma = F.when(start.isNotNull(), F.pow(qq, F.col("_k")) * start + F.col("_local"))
    return joined.select("ticker", "created_utc", "id", "body_sentiment_score", ewma.alias("ewma"))


def approx_distinct_threads(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact mentions and HyperLogLog distinct posts per ticker."""
    return comments.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.approx_count_distinct("submissionid", rsd).alias("approx_posts"),
    )
