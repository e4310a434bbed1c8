"""Jobs over the polled feeds: tagging, scoring and table backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import comments as C
from tapeline.operators import enrich as E
from tapeline.operators import keyed as K
from tapeline.operators import sentiment as S
from tapeline.operators import tickers as TK
from tapeline.session import new_work_dir, timestamp_lit
from tapeline.sources import feeds
from tapeline.sources import writers as W
from tapeline.sources.tables import dealt, load_lexicon, load_tickers, read_table, table_path


def _tickers(spark: SparkSession, folder: str) -> DataFrame:
    return load_tickers(spark, table_path(folder, "ticker_names"))


def _lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return load_lexicon(spark, table_path(folder, "lexicon"))


def _latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.newest_snapshot(read_table(spark, folder, "submission_feed"))


def load_ticker_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The company dictionary as name-to-ticker pairs, unchanged."""
    return _tickers(spark, folder)


def match_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary symbols written in capitals in each post."""
    return TK.match_symbols(_latest_posts(spark, folder), "id", ["title", "selftext"], _tickers(spark, folder))


def match_names(spark: SparkSession, folder: str) -> DataFrame:
    """Company names found as whole words in each post, with their tickers."""
    return TK.match_names(_latest_posts(spark, folder), "id", ["title", "selftext"], _tickers(spark, folder))


def match_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    """Company names contained in each subreddit name, with their tickers."""
    subs = (
        read_table(spark, folder, "submission_feed")
        .select("subreddit")
        .unionByName(read_table(spark, folder, "comment_feed").select("subreddit"))
        .filter(F.col("subreddit").isNotNull())
        .distinct()
    )
    return TK.match_subreddit(subs, "subreddit", _tickers(spark, folder))


def extract_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's sorted ticker set (symbols, names, subreddit names)."""
    posts = _latest_posts(spark, folder)
    return TK.extract_tickers(posts, "title", "selftext", "subreddit", _tickers(spark, folder)).select(
        "id", "tickers"
    )


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compound score of every distinct comment body."""
    return S.score_texts(dealt(read_table(spark, folder, "comment_feed").select("body")), "body", _lexicon(spark, folder))


def latest_submission_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's newest snapshot with its poll count and first poll time."""
    feed = read_table(spark, folder, "submission_feed")
    cols = [c for c in feed.columns if c != "id"]
    return (
        feed.groupBy("id")
        .agg(
            F.max_by(F.struct(*cols), F.col("polled_at")).alias("s"),
            F.count(F.lit(1)).alias("snapshots"),
            F.min("polled_at").alias("first_polled_at"),
        )
        .select("id", *[F.col(f"s.{c}").alias(c) for c in cols], "snapshots", "first_polled_at")
    )


def backfill_submissions_table(spark: SparkSession, folder: str) -> DataFrame:
    """The submissions table rebuilt from each post's newest snapshot."""
    records = feeds.submission_records(_latest_posts(spark, folder))
    return E.enrich_submissions(records, _tickers(spark, folder), _lexicon(spark, folder))


def backfill_comments_table(spark: SparkSession, folder: str) -> DataFrame:
    """The comments table rebuilt from polled comments and their parents' newest snapshots.

    Each post is tagged and scored once for each spelling of its subreddit, and
    comments find it by its id.
    """
    comment_feed = read_table(spark, folder, "comment_feed")
    posts = _latest_posts(spark, folder).select(
        F.concat(F.lit("t3_"), "id").alias("link_id"),
        F.col("id").alias("submissionid"),
        F.col("title").alias("submissiontitle"),
        F.col("selftext").alias("submissionselftext"),
    )
    discussed = posts.join(comment_feed.select("link_id", "subreddit").distinct(), "link_id")
    comments = feeds.newest_snapshot(comment_feed).select(
        "id",
        "link_id",
        "body",
        feeds.post_time("created_utc").alias("created_utc"),
        "subreddit",
        F.col("score").cast("int").alias("score"),
        F.col("polled_at").alias("written_at"),
    )
    about = E.about_posts(discussed, _tickers(spark, folder), _lexicon(spark, folder))
    return E.comment_rows(comments.join(about, ["link_id", "subreddit"]), _lexicon(spark, folder), seen=dealt(comment_feed.select("body")))


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments whose parent post was never polled, one row per comment id."""
    comments = read_table(spark, folder, "comment_feed")
    posts = read_table(spark, folder, "submission_feed").select(F.concat(F.lit("t3_"), "id").alias("_link")).distinct()
    orphans = comments.join(posts, comments["link_id"] == posts["_link"], "left_anti")
    return orphans.groupBy("id").agg(
        F.max_by(F.struct("link_id", "subreddit", "created_utc"), F.col("polled_at")).alias("s"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select("id", "s.link_id", "s.subreddit", "s.created_utc", "snapshots")


def feed_engagement_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Score and comment growth between a post's first and last snapshot."""
    feed = read_table(spark, folder, "submission_feed")
    g = feed.groupBy("id").agg(
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.min_by(F.struct("score", "num_comments"), F.col("polled_at")).alias("f"),
        F.max_by(F.struct("score", "num_comments"), F.col("polled_at")).alias("l"),
        F.count_distinct("polled_at").alias("_polls"),
    )
    hours = (F.unix_micros("last_polled_at") - F.unix_micros("first_polled_at")) / F.lit(3_600_000_000.0)
    return g.filter(F.col("_polls") >= 2).select(
        "id",
        "first_polled_at",
        "last_polled_at",
        F.col("f.score").alias("score_first"),
        F.col("l.score").alias("score_last"),
        F.col("f.num_comments").alias("comments_first"),
        F.col("l.num_comments").alias("comments_last"),
        ((F.col("l.score") - F.col("f.score")) / hours).alias("score_per_hour"),
    )


def comment_bursts(spark: SparkSession, folder: str, gap_minutes: float = 30) -> DataFrame:
    """Sessions of a thread's comments separated by quiet spells over ``gap_minutes``."""
    latest = feeds.newest_snapshot(read_table(spark, folder, "comment_feed")).select(
        "link_id", "id", C.feed_time("created_utc").alias("created_utc")
    )
    return C.comment_bursts(latest, gap_minutes)


def submission_sentiment_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: mean title and text sentiment and mean upvote ratio of its posts."""
    rows = backfill_submissions_table(spark, folder)
    has_text = F.length(F.coalesce("selftext", F.lit(""))) > 0
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(has_text, F.lit(1))).alias("self_posts"),
        F.avg("title_sentiment_score").alias("avg_title_score"),
        F.avg(F.when(has_text, F.col("selftext_sentiment_score"))).alias("avg_selftext_score"),
        F.avg("upvote_ratio").alias("avg_upvote_ratio"),
    )


def rescore_comments_into(
    table_root: str, stored: DataFrame, lexicon: DataFrame, as_of: datetime | str | None = None, written_at: datetime | str | None = None
) -> DataFrame:
    """Score every live comment's body anew and publish the table at ``table_root`` with the new scores.

    Rows whose score changed keep their key and are written at ``written_at``
    (default: ``as_of``), which starts their retention again.  Rows written
    after ``as_of`` stay as they are.  Returns each row's old and new score.
    """
    spark, columns = stored.sparkSession, stored.columns
    scores = f"{new_work_dir(spark, 'scores')}/comments"
    live = K.live_comments(stored, as_of)
    S.attach_scores(live, [("body", "new_score")], lexicon).write.parquet(scores)
    old = F.col("body_sentiment_score")
    scored = spark.read.parquet(scores).withColumn("changed", old.isNull() | (F.abs(old - F.col("new_score")) > F.lit(0.0001)))
    new = {
        "body_sentiment_score": F.when(F.col("changed"), F.col("new_score")).otherwise(old),
        "written_at": F.when(F.col("changed"), timestamp_lit(as_of if written_at is None else written_at)).otherwise(F.col("written_at")),
    }
    later = stored.where(F.col("written_at") > timestamp_lit(as_of))
    W.publish(scored.withColumns(new).select(*columns).unionByName(later), table_root)
    return scored.select("ticker", "created_utc", "id", old.alias("old_score"), "new_score", "changed")


def rescore_live_comments(spark: SparkSession, folder: str, as_of: datetime | str | None = None) -> DataFrame:
    """Old and new body score of every live comment row; the rewritten table is published for readers."""
    out = new_work_dir(spark, "rescored")
    return rescore_comments_into(f"{out}/stored_comments", read_table(spark, folder, "stored_comments"), _lexicon(spark, folder), as_of)


def refresh_comments_into(
    table_root: str, stored: DataFrame, tickers: DataFrame, lexicon: DataFrame, as_of: datetime | str | None = None
) -> None:
    """Publish the table at ``table_root`` with every live comment tagged and scored anew.

    For use after the dictionary or the lexicon changed: rows of tickers that
    a comment is no longer about are gone, those of new ones are there.  Rows
    written after ``as_of`` stay as they are.
    """
    live = K.live_comments(stored, as_of)
    comments = K.latest_per_key(live, ["created_utc", "id"], [F.desc("written_at"), F.asc("ticker")])
    comments = comments.drop("ticker", "body_sentiment_score", "submissiontitle_sentiment_score", "submissionselftext_sentiment_score", "submission_tickers")
    # Tagging and scoring read the texts several times; the comments are found once.
    found = f"{new_work_dir(stored.sparkSession, 'comments')}/comments"
    comments.write.parquet(found)
    comments = stored.sparkSession.read.parquet(found)
    later = stored.where(F.col("written_at") > timestamp_lit(as_of))
    W.publish(E.enrich_comments(comments, tickers, lexicon).select(*stored.columns).unionByName(later), table_root)


def refresh_live_comments(spark: SparkSession, folder: str, as_of: datetime | str | None = None) -> DataFrame:
    """The live comments table after a refresh, as readers see it."""
    out = new_work_dir(spark, "refreshed")
    refresh_comments_into(f"{out}/stored_comments", read_table(spark, folder, "stored_comments"), _tickers(spark, folder), _lexicon(spark, folder), as_of)
    return read_table(spark, out, "stored_comments").where(F.col("written_at") <= timestamp_lit(as_of)).select(*E.COMMENT_COLUMNS)


def audit_stored_tickers(spark: SparkSession, folder: str, as_of: datetime | str | None = None) -> DataFrame:
    """Live comment rows whose ticker tags disagree with the tagging rule."""
    live = K.live_comments(read_table(spark, folder, "stored_comments"), as_of).select(
        "ticker", "created_utc", "id", "submission_tickers", "submissiontitle", "submissionselftext", "subreddit"
    )
    tagged = TK.extract_tickers(
        live, "submissiontitle", "submissionselftext", "subreddit", _tickers(spark, folder), out="expected_tickers"
    )
    ok = F.array_contains("expected_tickers", F.col("ticker"))
    same = F.array_sort("submission_tickers").eqNullSafe(F.col("expected_tickers"))
    return tagged.filter(~ok | ~same).select(
        "ticker",
        "created_utc",
        "id",
        F.col("submission_tickers").alias("stored_tickers"),
        "expected_tickers",
        ok.alias("ticker_ok"),
    )
