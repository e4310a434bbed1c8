"""All producers as one stream: feeds in, keyed messages out.

Market frames and the polled posts and comments are read as one stream.  Each
micro-batch adds a folder of messages to the log.  A comment needs its post's
texts, and posts may be polled later than their comments: such comments wait,
and become orphans once their post can't come in time any more.

What a batch writes depends only on its rows and on the state that earlier
batches left, and every folder appears once and whole.  So a retried batch adds
nothing, and a restart goes on where the last one stopped.

Layout below ``root``::

    log/            messages, which the ingest stream can read
    trade_archive/  raw trades as Avro container files
    orphans/        comments whose post didn't come in time
    state/          polled posts, comments seen, comments waiting, next offsets
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators import produce as P
from tapeline.operators.keyed import latest_per_key
from tapeline.sources import feeds, frames
from tapeline.sources import messages as M
from tapeline.sources import writers as W

#: The three feeds and their columns.
FEEDS = {
    "frames": "frame_seq bigint, received_at timestamp, frame string",
    "posts": (
        "id string, name string, subreddit string, title string, selftext string, upvote_ratio double, "
        "num_comments bigint, score bigint, created_utc double, polled_at timestamp"
    ),
    "comments": (
        "id string, link_id string, subreddit string, body string, score bigint, created_utc double, polled_at timestamp"
    ),
}

OFFSETS = "topic string, partition int, next bigint"

#: How long a comment waits for its post.
WAIT_SECONDS = 3600


def one_stream(sources: dict[str, DataFrame]) -> DataFrame:
    """The feeds as one DataFrame, with a struct column for each of which one is filled."""
    parts = []
    for name, feed in sources.items():
        columns = [c.split()[0] for c in FEEDS[name].split(", ")]
        parts.append(feed.select(*[
            F.struct(*columns).alias(n) if n == name else F.lit(None).cast(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>").alias(n)
            for n, schema in FEEDS.items()
        ]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _state(spark: SparkSession, root: str, kind: str, name: str, schema: str, last_only: bool = False) -> DataFrame:
    """What batches before ``name`` left of ``kind``."""
    folders = W.folders_before(spark, f"{root}/state/{kind}", name)
    folders = folders[-1:] if last_only else folders
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def placed(comments: DataFrame, posts: DataFrame, complete: bool, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Comments with their post's texts and ``fate``: ready, orphan or waiting.

    A comment is ready at ``timestamp``, when both it and its post have been
    polled, and gets the texts polled last until then.  It is decided on only
    when all polls up to that time are known: posts come in the order of their
    polls, so those before the newest are.  ``complete`` says that none follow.
    """
    known = F.lit(True) if complete else F.coalesce(F.col("at") < F.col("newest"), F.lit(False))
    first = posts.groupBy(F.concat(F.lit("t3_"), "id").alias("link_id")).agg(F.min("polled_at").alias("post_at"))
    deadline = F.col("polled_at") + F.make_dt_interval(secs=F.lit(wait_seconds))
    in_time = F.coalesce(F.col("post_at") <= deadline, F.lit(False))
    timed = comments.join(first, "link_id", "left").join(F.broadcast(posts.agg(F.max("polled_at").alias("newest"))))  # one row
    timed = timed.withColumn("at", F.when(in_time, F.greatest("polled_at", "post_at")).otherwise(deadline))
    fate = F.when(~known, "waiting").when(in_time, "ready").otherwise("orphan")
    fated = timed.withColumn("fate", fate).drop("newest", "post_at")
    texts = posts.select(
        F.concat(F.lit("t3_"), "id").alias("_link"), F.col("id").alias("submissionID"), F.col("title").alias("submissionTitle"),
        F.col("selftext").alias("submissionSelfText"), F.col("polled_at").alias("_seen"),
    )
    matches = (F.col("link_id") == F.col("_link")) & (F.col("fate") == "ready") & (F.col("_seen") <= F.col("at"))
    return latest_per_key(fated.join(texts, matches, "left"), ["id"], [F.desc("_seen")]).drop("_link", "_seen").withColumnRenamed("at", "timestamp")


def produce_batch(
    batch: DataFrame, name: str, root: str, tickers: DataFrame, names: Sequence[str], started_at: datetime,
    complete: bool = False, wait_seconds: int = WAIT_SECONDS,
) -> None:
    """Turn one batch of feed rows (see ``one_stream``) into messages, archive, orphans and state."""
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    kept = [batch]
    try:
        raw, new_posts, polled = (batch.where(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in FEEDS)
        trades = frames.dictionary_trades(frames.parse_trades(raw), tickers)
        W.append_once(trades.select("c", "p", "s", "t", "v", "frame_seq", "pos"), f"{root}/trade_archive", name, W.AVRO_FORMAT, avroSchema=W.TRADE_ARCHIVE_SCHEMA)

        old_posts = _state(spark, root, "posts", name, FEEDS["posts"])
        first_posts = feeds.oldest_snapshot(new_posts.where(P.listed(new_posts, names, started_at))).join(old_posts.select("id").distinct(), "id", "left_anti")

        seen = _state(spark, root, "seen", name, "id string")
        first_comments = feeds.oldest_snapshot(polled.where(P.listed(polled, names, started_at))).join(seen.distinct(), "id", "left_anti")
        waiting = _state(spark, root, "waiting", name, FEEDS["comments"], last_only=True)
        comments = placed(waiting.unionByName(first_comments), old_posts.unionByName(new_posts), complete, wait_seconds).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(comments)

        columns = [c.split()[0] for c in FEEDS["comments"].split(", ")]
        W.append_once(comments.where("fate = 'orphan'").select(*columns), f"{root}/orphans", name)
        no_frame = [F.lit(None).cast("long").alias("frame_seq"), F.lit(None).cast("int").alias("pos")]
        posts = P.submission_messages(first_posts).unionByName(P.comment_messages(comments.where("fate = 'ready'"))).drop("id").select("*", *no_frame)
        _append_messages(P.trade_messages(trades).unionByName(posts), root, name)

        W.append_once(first_comments.select("id"), f"{root}/state/seen", name)
        W.append_once(comments.where("fate = 'waiting'").select(*columns), f"{root}/state/waiting", name)
        W.append_once(new_posts, f"{root}/state/posts", name)
    finally:
        for df in kept:
            df.unpersist()


def _append_messages(messages: DataFrame, root: str, name: str) -> None:
    """Add messages to the log, with offsets that go on from the last batch's.

    Equal keys share a partition.  The next offsets are kept beside the log,
    a row for each topic and partition, so the log is never read for them.
    """
    spark = messages.sparkSession
    start = _state(spark, root, "offsets", name, OFFSETS, last_only=True)
    in_order = Window.partitionBy("topic", "partition").orderBy("timestamp", "frame_seq", "pos", "key")
    numbered = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(M.TOPIC_PARTITIONS)).cast("int")).withColumn("_n", F.row_number().over(in_order) - 1)
    offset = (F.coalesce("next", F.lit(0)) + F.col("_n")).cast("long").alias("offset")
    log = numbered.join(F.broadcast(start), ["topic", "partition"], "left").select("key", "value", "topic", "partition", offset, "timestamp")
    written = spark.read.schema(M.MESSAGE_SCHEMA).parquet(W.append_once(log, f"{root}/log", name))
    after = written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
    W.append_once(start.unionByName(after).groupBy("topic", "partition").agg(F.max("next").alias("next")).coalesce(1), f"{root}/state/offsets", name)


def start_producers(
    spark: SparkSession, sources: dict[str, str], root: str, tickers: DataFrame, checkpoint: str,
    names: Sequence[str], started_at: datetime, trigger: str = "5 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start all producers over the folders of ``sources`` (``frames``, ``posts``, ``comments``).

    ``trigger`` is an interval, or ``"available-now"`` to take what is there
    and stop.  Frames must arrive in their order, and polls in theirs.
    """
    streams = {}
    for name, schema in FEEDS.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams[name] = reader.parquet(sources[name])

    def run(batch: DataFrame, batch_id: int) -> None:
        produce_batch(batch, f"batch={batch_id:012d}", root, tickers, names, started_at)

    writer = one_stream(streams).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger == "available-now" else writer.trigger(processingTime=trigger)).start()


def finish(spark: SparkSession, root: str, tickers: DataFrame, names: Sequence[str], started_at: datetime) -> None:
    """Decide on all comments that still wait, when the feeds have ended for good."""
    last = W.folders_before(spark, f"{root}/log")
    if last:
        nothing = one_stream({name: spark.createDataFrame([], schema) for name, schema in FEEDS.items()})
        produce_batch(nothing, f"{last[-1].rsplit('/', 1)[1]}-end", root, tickers, names, started_at, complete=True)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All messages in the log."""
    folders = W.folders_before(spark, f"{root}/log")
    return spark.read.schema(M.MESSAGE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], M.MESSAGE_SCHEMA)
