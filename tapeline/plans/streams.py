"""Jobs that run the streaming pipeline, and table maintenance.

Streaming jobs here read ``topic_messages`` in the given folder as a file
stream, run to completion (``availableNow``) with a checkpoint and tables
in a fresh folder under the session's shared folder, and return the
resulting table.  In production the same ``start_*`` functions run with a
processing-time trigger of five seconds against a folder (or a Kafka
subscription) that keeps receiving messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import dictionary as D
from tapeline.operators import keyed as K
from tapeline.operators import trades as T
from tapeline.operators.history import STEP, panel_history
from tapeline.plans import messages, stored
from tapeline.session import DEFAULT_AS_OF, new_work_dir, prepare, timestamp_lit
from tapeline.sources import writers as W
from tapeline.sources.tables import dealt, read_table, table_path
from tapeline.streaming import aggregates as A
from tapeline.streaming import ingest as I
from tapeline.streaming.compaction import Upkeep
from tapeline.streaming.producers import finish, read_log, start_producers

HISTORY_SCHEMA = (
    "mark timestamp, ticker string, price double, price_time timestamp, price_change double, latest_score double, "
    "avg_30m double, avg_60m double, avg_120m double, avg_480m double, comment_rows bigint"
)

#: Changes of the company dictionary while the stream runs: name, new ticker (none: removed), and when.
DICTIONARY_CHANGES = [
    ("Nova", None, datetime(2026, 3, 5, tzinfo=timezone.utc)),
    ("Heron", "BHRN", datetime(2026, 3, 8, tzinfo=timezone.utc)),
]

#: Folders of finished runs, by job and by the files that it read.
_RUNS: dict[tuple, str] = {}


def _source(folder: str, name: str = "topic_messages") -> str:
    """A table as a stream's source, whether one file or a folder of files.

    A pattern that only its own name matches: a stream takes a plain path for
    a folder, but a single file as a match.
    """
    return f"{table_path(folder, name)[:-1]}[t]"


def _files(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of change of every file of a table."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)
    return tuple((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in found)


def _run_once(spark: SparkSession, folder: str, kind: str, start) -> str:
    """Run a streaming job over ``folder``, unless it has read these very files; return its folder."""
    prepare(spark)
    read = [_files(spark, table_path(folder, name)) for name in ("topic_messages", "ticker_names", "lexicon")]
    key = (spark.sparkContext.applicationId, kind, *read)
    if key not in _RUNS:
        work = new_work_dir(spark, kind)
        query = start(work)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"{kind} stream failed: {query.exception()}")
        _RUNS[key] = work
    return _RUNS[key]


def ingest(spark: SparkSession, folder: str) -> str:
    """Tables folder of one complete ingest run over ``folder``."""
    tickers = read_table(spark, folder, "ticker_names")
    lexicon = read_table(spark, folder, "lexicon")
    work = _run_once(
        spark,
        folder,
        "ingest",
        lambda w: I.start_ingest(
            spark, _source(folder), f"{w}/tables", tickers, lexicon, f"{w}/checkpoint",
            trigger="available-now",
        ),
    )
    return f"{work}/tables"


def ingest_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of a full ingest run: per topic messages, decoded, rejected, rows."""
    return I.summary(spark, ingest(spark, folder))


def follow_dictionary_changes(
    spark: SparkSession, folder: str, changes: Sequence[tuple[str, str | None, datetime]] = DICTIONARY_CHANGES
) -> DataFrame:
    """Tags of posts and comments by the dictionary in force when each message arrived.

    Changes go to a folder that the stream reads anew in each batch, so one
    added later takes effect without a restart.
    """
    prepare(spark)
    work = new_work_dir(spark, "dictionary")
    spark.createDataFrame(changes, D.CHANGE_SCHEMA).write.parquet(f"{work}/changes")
    tickers = D.followed(spark, read_table(spark, folder, "ticker_names"), f"{work}/changes")
    query = I.start_ingest(
        spark, _source(folder), f"{work}/tables", tickers, read_table(spark, folder, "lexicon"), f"{work}/checkpoint", trigger="available-now"
    )
    query.awaitTermination()
    columns = ["ticker", "created_utc", "id", "submission_tickers", "written_at"]
    posts, comments = I.read_submissions(spark, f"{work}/tables"), I.read_comments(spark, f"{work}/tables")
    return posts.select(F.lit("submissions").alias("table_name"), *columns).unionByName(comments.select(F.lit("comments").alias("table_name"), *columns))


def stream_trades_table(spark: SparkSession, folder: str) -> DataFrame:
    """The trades table the ingest stream writes, last write per key."""
    return I.read_trades(spark, ingest(spark, folder))


def stream_submissions_table(spark: SparkSession, folder: str) -> DataFrame:
    """The submissions table the ingest stream writes, one row per ticker per post."""
    return I.read_submissions(spark, ingest(spark, folder))


def stream_comments_table(spark: SparkSession, folder: str) -> DataFrame:
    """The comments table the ingest stream writes, one row per ticker per comment."""
    return I.read_comments(spark, ingest(spark, folder))


def live_submissions(spark: SparkSession, folder: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The stream's submissions table as readers see it at ``as_of``: last write per key, a week's retention."""
    return I.read_submissions(spark, ingest(spark, folder), as_of)


def dashboard_of(spark: SparkSession, tables_root: str, tickers: DataFrame, as_of: datetime | str) -> DataFrame:
    """Dashboard panels per ticker from the tables that an ingest stream writes."""
    trades, comments = I.read_trades(spark, tables_root, as_of), I.read_comments(spark, tables_root, as_of)
    return stored.dashboard_panels(tickers, trades, comments, as_of)


def stream_dashboard(spark: SparkSession, folder: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard panels per ticker over a full ingest run's tables."""
    return dashboard_of(spark, ingest(spark, folder), read_table(spark, folder, "ticker_names"), as_of)


def history_of(spark: SparkSession, tables_root: str, tickers: DataFrame, start: datetime | str, stop: datetime | str) -> DataFrame:
    """Dashboard panels at every whole five minutes of a period, from the tables that an ingest stream writes."""
    trades = W.read_batches(spark, I.Tables(tables_root).trades, I.TRADE_LOG_SCHEMA)
    comments = W.read_batches(spark, I.Tables(tables_root).comments, I.COMMENT_LOG_SCHEMA)
    return panel_history(trades, comments, tickers, start, stop)


def dashboard_history(
    spark: SparkSession, folder: str, start: datetime | str = "2026-03-02 00:00:00", stop: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """What the dashboard showed every five minutes over a full ingest run, as a table."""
    out = new_work_dir(spark, "history")
    W.write_batch(history_of(spark, ingest(spark, folder), read_table(spark, folder, "ticker_names"), start, stop), out, 0)
    return W.read_batches(spark, out, HISTORY_SCHEMA)


def record_history(spark: SparkSession, tables_root: str, tickers: DataFrame, out: str, now: datetime) -> None:
    """Add the marks that have passed since the last recorded one to the history at ``out``.

    A first run begins with the newest mark.  What is recorded is found in the
    history itself, so a repeated run adds nothing twice.
    """
    last = W.read_batches(spark, out, HISTORY_SCHEMA).agg(F.max("mark")).first()[0]
    step = timedelta(seconds=STEP)
    newest = datetime.fromtimestamp(now.timestamp() // STEP * STEP, timezone.utc)
    start = newest if last is None else last.replace(tzinfo=timezone.utc) + step
    if start <= newest:
        W.write_batch(history_of(spark, tables_root, tickers, start, newest), out, int(newest.timestamp()))


def produce_and_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """From feeds through messages to the stream's tables, summed up per table and ticker.

    Raw trades also go to an archive and comments without a parent to a
    rejects table, all in a fresh folder.
    """
    work = new_work_dir(spark, "produced")
    messages.produce(spark, folder, f"{work}/topics")
    messages.archive_raw_trades(spark, folder, f"{work}/trade_archive")
    W.write_rejects(messages.comment_orphans_for_producer(spark, folder), f"{work}/rejects/orphan_comments")
    tickers, lexicon = read_table(spark, folder, "ticker_names"), read_table(spark, folder, "lexicon")
    query = I.start_ingest(spark, f"{work}/topics", f"{work}/tables", tickers, lexicon, f"{work}/checkpoint", trigger="available-now")
    query.awaitTermination()
    return table_summary(spark, f"{work}/tables")


def run_producers(spark: SparkSession, folder: str) -> DataFrame:
    """The message log after all producers have run as one stream over the three feeds."""
    prepare(spark)
    root = f"{new_work_dir(spark, 'producers')}/produced"
    tickers = read_table(spark, folder, "ticker_names")
    sources = {"frames": "trade_frames", "posts": "submission_feed", "comments": "comment_feed"}
    known = (messages.SUBREDDITS, messages.STARTED_AT)
    query = start_producers(
        spark, {k: _source(folder, name) for k, name in sources.items()}, root, tickers, f"{root}-checkpoint", *known, trigger="available-now"
    )
    query.awaitTermination()
    finish(spark, root, tickers, *known)
    return read_log(spark, root)


def table_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows, first and last event and mean value per table of the stream and ticker."""
    parts = [
        I.read_trades(spark, tables_root).select(F.lit("trades").alias("table_name"), F.col("symbol").alias("ticker"), F.col("timestamp").alias("event"), F.col("price").alias("value")),
        I.read_submissions(spark, tables_root).select(F.lit("submissions"), "ticker", "created_utc", "title_sentiment_score"),
        I.read_comments(spark, tables_root).select(F.lit("comments"), "ticker", "created_utc", "body_sentiment_score"),
    ]
    return parts[0].union(parts[1]).union(parts[2]).groupBy("table_name", "ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event").alias("first_event"), F.max("event").alias("last_event"), F.avg("value").alias("avg_value")
    )


def merge_trades_into(table_root: str, existing: DataFrame, incoming: DataFrame) -> str:
    """Publish ``existing`` trades merged with ``incoming`` ones as the table at ``table_root``.

    Readers switch to the merged table whole.  ``existing`` may be the table's
    current version; merging the same rows again yields the same rows.
    """
    columns = K.TRADE_COLUMNS
    return W.publish(K.upsert(existing.select(*columns), incoming.select(*columns), K.TRADE_KEY, K.trade_order()), table_root)


def set_aside_suspects(trades: DataFrame, out: str, limit: float = 5.0) -> DataFrame:
    """Publish trades with credible prices as ``stored_trades`` below ``out`` and the others as ``suspect_trades``.

    Returns all of them with what speaks for or against their price.
    """
    work = f"{new_work_dir(trades.sparkSession, 'checked-trades')}/trades"
    T.checked_prices(K.dedup_trades(trades), limit).write.parquet(work)
    checked = trades.sparkSession.read.parquet(work)
    W.publish(checked.where("NOT suspect").select(*trades.columns), f"{out}/stored_trades")
    W.publish(checked.where("suspect"), f"{out}/suspect_trades")
    return checked


def clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trade beside the median of its neighbours, with suspect prices set aside."""
    checked = set_aside_suspects(read_table(spark, folder, "stored_trades"), new_work_dir(spark, "clean"))
    return checked.select("symbol", "timestamp", "price", "median_price", "deviation", "suspect")


def upsert_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trades merged with the stream's trades, last write per key, as published for readers."""
    out = new_work_dir(spark, "merged")
    merge_trades_into(f"{out}/stored_trades", read_table(spark, folder, "stored_trades"), I.read_trades(spark, ingest(spark, folder)))
    return read_table(spark, out, "stored_trades")


# -- compaction --------------------------------------------------------------------------


def _compact_one(stored: DataFrame, live: DataFrame, key, as_of, target: str, name: str) -> DataFrame:
    t = timestamp_lit(as_of)
    future = stored.filter(F.col("written_at") > t)
    W.publish(live.unionByName(future), target)
    after = W.read_published(stored.sparkSession, target)
    # Counted by key where they are read, so that no task holds the rows of a whole row group.
    past = dealt(stored.filter(F.col("written_at") <= t)).groupBy(*key).count()
    expired = past.join(live.select(*key), list(key), "left_anti")
    rows_before = stored.count()
    rows_after = after.count()
    n_expired = expired.agg(F.sum("count")).first()[0] or 0
    return stored.sparkSession.createDataFrame(
        [(name, rows_before, rows_after, n_expired, rows_before - rows_after - n_expired)],
        "table_name string, rows_before bigint, rows_after bigint, expired bigint, superseded bigint",
    )


def compact_tables(spark: SparkSession, trades: DataFrame, comments: DataFrame, out_root: str, as_of=None) -> DataFrame:
    """Rewrite both tables without overwritten, repeated or expired rows.

    Each table is published as a new version under ``out_root`` (readers
    switch when it is complete); the report counts what was removed.
    """
    t = _compact_one(trades, K.live_trades(trades, as_of), K.TRADE_KEY, as_of, f"{out_root}/stored_trades", "stored_trades")
    c = _compact_one(comments, K.live_comments(comments, as_of), K.COMMENT_KEY, as_of, f"{out_root}/stored_comments", "stored_comments")
    return t.unionByName(c)


def compact_stored_tables(spark: SparkSession, folder: str, as_of: datetime | str | None = None) -> DataFrame:
    """Compact both stored tables into a fresh folder and report the counts removed."""
    out = new_work_dir(spark, "compacted")
    return compact_tables(
        spark, read_table(spark, folder, "stored_trades"), read_table(spark, folder, "stored_comments"), out, as_of
    )


def compact_stream_tables(spark: SparkSession, folder: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the ingest stream over ``folder``, compact the tables it wrote, and report what is left of each.

    The stream's own folders are removed once replaced, as nobody else reads them.
    """
    prepare(spark)
    work = new_work_dir(spark, "compacted-stream")
    upkeep = Upkeep(spark, f"{work}/tables", grace_seconds=0)
    query = I.start_ingest(
        spark, _source(folder), f"{work}/tables", read_table(spark, folder, "ticker_names"), read_table(spark, folder, "lexicon"),
        f"{work}/checkpoint", trigger="available-now", after_batch=upkeep.after_batch,
    )
    query.awaitTermination()
    report = upkeep.compact(as_of)
    upkeep.clean()
    return report


# -- streaming aggregates ------------------------------------------------------------------


def streaming_trailing_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing sentiment kept current by a comment stream over the message log."""
    tickers = read_table(spark, folder, "ticker_names")
    lexicon = read_table(spark, folder, "lexicon")
    work = _run_once(
        spark,
        folder,
        "trailing",
        lambda w: A.start_trailing_sentiment(
            spark, _source(folder), f"{w}/tables", tickers, lexicon, f"{w}/checkpoint",
            trigger="available-now",
        ),
    )
    return W.read_published(spark, f"{work}/tables/trailing")


def streaming_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute mention windows upserted by a comment stream over the message log."""
    tickers = read_table(spark, folder, "ticker_names")
    lexicon = read_table(spark, folder, "lexicon")
    work = _run_once(
        spark,
        folder,
        "mentions",
        lambda w: A.start_mention_counts(
            spark, _source(folder), f"{w}/tables", tickers, lexicon, f"{w}/checkpoint",
            trigger="available-now",
        ),
    )
    return A.read_windows(spark, f"{work}/tables")


def streaming_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars written by a watermarked trade stream over the message log."""
    work = _run_once(
        spark,
        folder,
        "bars",
        lambda w: A.start_minute_bars(
            spark, _source(folder), f"{w}/bars", f"{w}/checkpoint", trigger="available-now",
        ),
    )
    return spark.read.parquet(f"{work}/bars")


def streaming_comment_parent_join(spark: SparkSession, folder: str) -> DataFrame:
    """Comments joined to their post within a time bound by a stream-stream join."""
    work = _run_once(
        spark,
        folder,
        "parent-join",
        lambda w: A.start_comment_parent_join(
            spark, _source(folder), f"{w}/joined", f"{w}/checkpoint", trigger="available-now",
        ),
    )
    return spark.read.parquet(f"{work}/joined")
