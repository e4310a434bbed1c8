"""Turning trades, posts and comments into keyed messages for the log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.sources import messages as M


def listed(feed: DataFrame, names: Sequence[str], started_at: datetime) -> Column:
    """Whether a row of ``feed`` is in a listed subreddit, in any case, and not older than the start."""
    return F.lower(feed["subreddit"]).isin([n.lower() for n in names]) & (feed["created_utc"] >= F.lit(started_at.timestamp()))


def trade_messages(trades: DataFrame) -> DataFrame:
    """Parsed trades (``frame_seq, pos, received_at, c, p, s, t, v``) as messages keyed by symbol."""
    encoded = M.encode_records(trades.withColumn("_sym", F.col("s")), "trade", ["frame_seq", "pos", "_sym", "received_at"])
    return encoded.select(
        "frame_seq", "pos", F.lit(M.TRADES_TOPIC).alias("topic"), F.encode("_sym", "UTF-8").alias("key"), "value",
        F.col("received_at").alias("timestamp"),
    )


def submission_messages(posts: DataFrame) -> DataFrame:
    """One snapshot of each post as a message keyed by its id, with the time of the poll."""
    wire = posts.select(
        "id", "subreddit", "name", "title", "selftext",
        F.col("upvote_ratio").cast("float").alias("upvote_ratio"),
        F.col("num_comments").cast("int").alias("num_comments"),
        F.col("score").cast("int").alias("score"),
        F.col("created_utc").cast("long").cast("int").alias("created_utc"),
        F.col("polled_at").alias("timestamp"),
    )
    return _keyed_by_id(wire, "submission", M.SUBMISSIONS_TOPIC)


def comment_messages(comments: DataFrame) -> DataFrame:
    """Comments with their post's id and texts (``submissionID, submissionTitle, submissionSelfText``) as messages.

    The message's time is ``timestamp``.
    """
    wire = comments.select(
        "id", "body", F.col("created_utc").cast("long").cast("int").alias("created_utc"), "subreddit",
        "submissionID", "submissionTitle", "submissionSelfText", F.col("score").cast("int").alias("score"), "timestamp",
    )
    return _keyed_by_id(wire, "comment", M.COMMENTS_TOPIC)


def _keyed_by_id(wire: DataFrame, kind: str, topic: str) -> DataFrame:
    encoded = M.encode_records(wire.withColumn("_id", F.col("id")), kind, ["_id", "timestamp"])
    return encoded.select(F.col("_id").alias("id"), F.lit(topic).alias("topic"), F.encode("_id", "UTF-8").alias("key"), "value", "timestamp")
