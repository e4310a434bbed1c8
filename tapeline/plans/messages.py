"""Jobs over the message log and the raw feed frames, and the producers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import post_time, trade_time
from tapeline.operators import produce as P
from tapeline.operators.quantiles import kth_smallest
from tapeline.session import new_work_dir
from tapeline.sources import feeds, frames
from tapeline.sources import messages as M
from tapeline.sources.tables import read_table
from tapeline.sources.writers import append_avro, read_avro

#: Subreddits the discussion producer follows (compared ignoring case).
SUBREDDITS = (
    "equitypit",
    "stockbanter",
    "daytraderz",
    "dividendgarden",
    "optionsfloor",
    "orvaneowners",
    "patternhunters",
    "novaksfans",
    "marketchatter",
    "valueledger",
    "heronwatch",
    "tickertape_talk",
)

#: Posts created before this instant predate the producer and are skipped.
STARTED_AT = datetime(2026, 3, 3, tzinfo=timezone.utc)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


# -- decoding ----------------------------------------------------------------------


def decode_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Good trade messages decoded into named columns with exact times."""
    recs = M.trade_records(M.decode(_messages(spark, folder), [M.TRADES_TOPIC]))
    return recs.select(
        "partition",
        "offset",
        F.col("timestamp").alias("message_time"),
        F.col("key").cast("string").alias("key"),
        F.col("s").alias("symbol"),
        F.timestamp_millis("t").alias("timestamp"),
        F.col("p").alias("price"),
        F.col("v").alias("volume"),
        F.col("c").alias("conditions"),
    )


def decode_submission_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Good submission messages decoded into submission columns."""
    recs = M.submission_records(M.decode(_messages(spark, folder), [M.SUBMISSIONS_TOPIC]))
    return recs.select(
        "partition",
        "offset",
        "subreddit",
        "name",
        "id",
        "title",
        "selftext",
        "upvote_ratio",
        "num_comments",
        "score",
        F.timestamp_seconds("created_utc").alias("created_utc"),
    )


def decode_comment_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Good comment messages decoded into comment columns."""
    recs = M.comment_records(M.decode(_messages(spark, folder), [M.COMMENTS_TOPIC]))
    return recs.select(
        "partition",
        "offset",
        "id",
        "body",
        F.timestamp_seconds("created_utc").alias("created_utc"),
        "subreddit",
        F.col("submissionID").alias("submissionid"),
        F.col("submissionTitle").alias("submissiontitle"),
        F.col("submissionSelfText").alias("submissionselftext"),
        "score",
    )


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects: subscribed-topic messages with a missing or undecodable value."""
    return M.rejects(M.decode(_messages(spark, folder)))


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages per topic and reason, for alerting on producer faults.

    ``rejected`` messages, ``keys`` distinct message keys among them (a null
    key counts as one), and the first and last message time.
    """
    bad = M.rejects(M.decode(_messages(spark, folder)))
    return bad.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        (F.count_distinct("key") + F.max(F.when(F.col("key").isNull(), 1).otherwise(0))).alias("keys"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


# -- log health ----------------------------------------------------------------------


def distinct_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics present in the log with their message counts."""
    return _messages(spark, folder).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def offset_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated offsets per topic partition."""
    g = _messages(spark, folder).groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("distinct_offsets"),
    )
    return g.select(
        "*",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("messages") - F.col("distinct_offsets")).alias("repeated"),
    )


def drop_producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """One message per (topic, key, value): the earliest, with its copy count."""
    first = F.struct("timestamp", "partition", "offset")
    return (
        _messages(spark, folder)
        .groupBy("topic", "key", "value")
        .agg(F.min(first).alias("f"), F.count(F.lit(1)).alias("copies"))
        .select("key", "value", "topic", "f.partition", "f.offset", "f.timestamp", "copies")
    )


def heavy_message_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (topic, key) pairs with their message counts.

    Counts are exact: a grouped count combines map-side, so only distinct
    keys cross the network, and the top ``k`` is taken without a full sort.
    """
    counts = _messages(spark, folder).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("est_messages"))
    return counts.orderBy(F.desc("est_messages"), "topic", "key").limit(k)


def _event_times(decoded: DataFrame) -> DataFrame:
    """Decoded messages with ``epoch`` and ``event_us`` (event time in µs)."""
    good = decoded.filter(F.col("status") == "ok")
    epoch = (
        F.when(F.col("topic") == M.TRADES_TOPIC, F.col("trade.t"))
        .when(F.col("topic") == M.SUBMISSIONS_TOPIC, F.col("submission.created_utc").cast("long"))
        .otherwise(F.col("comment.created_utc").cast("long"))
    )
    per_unit = F.when(F.col("topic") == M.TRADES_TOPIC, F.lit(1_000)).otherwise(F.lit(1_000_000))
    # An absurd epoch in a well-formed record yields a null time, not a failed job.
    event_us = F.try_multiply(epoch, per_unit.cast("long"))
    return good.select("topic", "partition", "offset", "timestamp", epoch.alias("epoch"), event_us.alias("event_us"))


def epoch_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Exact event times and the original writer's float-rounded times."""
    ev = _event_times(M.decode(_messages(spark, folder)))
    is_trade = F.col("topic") == M.TRADES_TOPIC
    return ev.select(
        "topic",
        "partition",
        "offset",
        "epoch",
        F.timestamp_micros("event_us").alias("event_time"),
        F.when(is_trade, trade_time("epoch", legacy=True)).otherwise(post_time("epoch", legacy=True)).alias("legacy_time"),
    )


def legacy_key_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Trade keys merged by the float time conversion, per symbol."""
    recs = M.trade_records(M.decode(_messages(spark, folder), [M.TRADES_TOPIC]))
    legacy = trade_time("t", legacy=True)
    g = recs.groupBy(F.col("s").alias("symbol")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("t").alias("exact_keys"),
        F.count_distinct(legacy).alias("legacy_keys"),
    )
    return g.withColumn("lost", F.col("exact_keys") - F.col("legacy_keys"))


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: how late messages arrive after their event time.

    The median is exact: the ceil(n/2)-th smallest lag found by histogram
    narrowing (``operators.quantiles``) rather than by sorting a topic's
    lags in one task.
    """
    ev = _event_times(M.decode(_messages(spark, folder)))
    lag_us = F.unix_micros("timestamp") - F.col("event_us")
    # Four passes read the lags (counts and three narrowing levels); keep
    # them once computed so the messages are decoded once.
    lags = ev.select("topic", lag_us.alias("lag_us")).persist(StorageLevel.MEMORY_AND_DISK)
    stats = lags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag_us") > 600_000_000, F.lit(1))).alias("late"),
        F.count(F.when(F.col("lag_us") < 0, F.lit(1))).alias("early"),
        F.max("lag_us").alias("_max"),
    )
    need = stats.select("topic", F.ceil(F.col("messages") / 2).cast("long").alias("k"))
    median = kth_smallest(lags, ["topic"], "lag_us", need, out="_median")
    return stats.join(median, "topic").select(
        "topic",
        "messages",
        "late",
        "early",
        (F.col("_median") / F.lit(1_000_000.0)).alias("median_lag"),
        (F.col("_max") / F.lit(1_000_000.0)).alias("max_lag"),
    )


# -- feed frames -----------------------------------------------------------------------


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_frames")


def parse_trade_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One trade row per element of each trade frame."""
    return frames.parse_trades(_frames(spark, folder))


def filter_dictionary_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed trades of dictionary symbols only."""
    return frames.dictionary_trades(frames.parse_trades(_frames(spark, folder)), read_table(spark, folder, "ticker_names"))


def classify_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame classified as trade, ping, error, other or invalid."""
    return frames.classify(_frames(spark, folder)).select("frame_seq", "received_at", "kind", "elements")


def invalid_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames that are not JSON objects, for the rejects folder."""
    return frames.classify(_frames(spark, folder)).filter(F.col("kind") == "invalid").select(
        "frame_seq", "received_at", "frame"
    )


def drop_resent_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-identical trade frames collapsed to the first received."""
    return frames.drop_resent(_frames(spark, folder))


# -- producers ---------------------------------------------------------------------------


def frames_to_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary trades of the feed as keyed, encoded ``stockprices`` messages."""
    return _trade_messages(spark, folder).drop("timestamp")


def _trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    trades = frames.dictionary_trades(frames.parse_trades(_frames(spark, folder)), read_table(spark, folder, "ticker_names"))
    return P.trade_messages(trades)


def archive_raw_trades(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Append every dictionary trade to an Avro archive and read it back.

    ``archive`` defaults to a fresh folder below the session's shared
    folder; giving an existing archive appends a new set of files to it.
    """
    target = archive or new_work_dir(spark, "trade-archive")
    trades = frames.dictionary_trades(frames.parse_trades(_frames(spark, folder)), read_table(spark, folder, "ticker_names"))
    append_avro(trades.select("c", "p", "s", "t", "v", "frame_seq", "pos"), target)
    return read_avro(spark, target).select("frame_seq", "pos", "c", "p", "s", "t", "v")


def posts_to_submission_messages(
    spark: SparkSession, folder: str, names=SUBREDDITS, started_at: datetime = STARTED_AT
) -> DataFrame:
    """New posts of listed subreddits as keyed ``redditsubmissions`` messages."""
    return _submission_messages(spark, folder, names, started_at).drop("timestamp")


def _submission_messages(spark: SparkSession, folder: str, names=SUBREDDITS, started_at: datetime = STARTED_AT) -> DataFrame:
    feed = read_table(spark, folder, "submission_feed")
    return P.submission_messages(feeds.oldest_snapshot(feed.filter(P.listed(feed, names, started_at))))


def comments_to_messages(
    spark: SparkSession, folder: str, names=SUBREDDITS, started_at: datetime = STARTED_AT
) -> DataFrame:
    """New comments of listed subreddits with their parent as ``redditcomments`` messages."""
    return _comment_messages(spark, folder, names, started_at).drop("timestamp")


def _comment_messages(spark: SparkSession, folder: str, names=SUBREDDITS, started_at: datetime = STARTED_AT) -> DataFrame:
    comments = read_table(spark, folder, "comment_feed")
    first = feeds.oldest_snapshot(comments.filter(P.listed(comments, names, started_at)))
    with_parent, _ = feeds.attach_parent(first, read_table(spark, folder, "submission_feed"))
    return P.comment_messages(with_parent.withColumn("timestamp", F.col("polled_at")))


def produce(spark: SparkSession, folder: str, log: str) -> None:
    """Append the messages of all three producers to the message log at ``log``."""
    no_frame = [F.lit(None).cast("long").alias("frame_seq"), F.lit(None).cast("int").alias("pos")]
    posts = _submission_messages(spark, folder).unionByName(_comment_messages(spark, folder)).drop("id").select("*", *no_frame)
    M.write_topics(_trade_messages(spark, folder).unionByName(posts), log, order=["frame_seq", "pos"])


def comment_orphans_for_producer(spark: SparkSession, folder: str, names=SUBREDDITS, started_at: datetime = STARTED_AT) -> DataFrame:
    """Listed new comments whose parent was never polled (rejects for retry)."""
    comments = read_table(spark, folder, "comment_feed")
    first = feeds.oldest_snapshot(comments.filter(P.listed(comments, names, started_at)))
    return feeds.attach_parent(first, read_table(spark, folder, "submission_feed"))[1]
