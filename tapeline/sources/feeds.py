"""Polled discussion feeds: snapshots of posts and comments.

A post or comment is polled repeatedly; each poll is one row with its
``polled_at``.  Jobs usually want the newest snapshot per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.keyed import latest_wide


def newest_snapshot(feed: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``: the snapshot with the greatest ``polled_at``."""
    return latest_wide(feed, [key], [F.desc("polled_at")])


def oldest_snapshot(feed: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``: the snapshot with the smallest ``polled_at``."""
    return latest_wide(feed, [key], [F.asc("polled_at")])


def post_time(seconds: str) -> F.Column:
    """Fractional epoch seconds to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(F.col(seconds).cast("long"))


def submission_records(posts: DataFrame) -> DataFrame:
    """Feed posts as submission records with table types.

    ``created_utc`` is truncated to whole seconds, counts are cast to int and
    ``written_at`` is the poll time.
    """
    return posts.select(
        "id",
        "name",
        "subreddit",
        "title",
        "selftext",
        F.col("upvote_ratio").cast("double").alias("upvote_ratio"),
        F.col("num_comments").cast("int").alias("num_comments"),
        F.col("score").cast("int").alias("score"),
        post_time("created_utc").alias("created_utc"),
        F.col("polled_at").alias("written_at"),
    )


def attach_parent(comments: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copy each comment's parent id, title and text onto it.

    ``comments`` are comment rows (one snapshot each) with ``link_id``;
    ``posts`` is the raw post feed, whose newest snapshot per id is the
    parent.  Returns ``(joined, orphans)``: comments with ``submissionID,
    submissionTitle, submissionSelfText``, and comments whose ``link_id``
    names no polled post.  The parent side has one row per key, so a
    mega-thread's skew is split by adaptive execution or the side is
    broadcast when small.
    """
    parents = newest_snapshot(posts).select(
        F.concat(F.lit("t3_"), F.col("id")).alias("_link"),
        F.col("id").alias("submissionID"),
        F.col("title").alias("submissionTitle"),
        F.col("selftext").alias("submissionSelfText"),
    )
    joined = comments.join(parents, comments["link_id"] == parents["_link"], "inner").drop("_link")
    orphans = comments.join(parents, comments["link_id"] == parents["_link"], "left_anti")
    return joined, orphans
