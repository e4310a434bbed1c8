"""Command-line runner for the jobs that write tables, topics and rejects.

``python -m tapeline <command> --tables <folder> --out <folder>``

Commands:

* ``produce``  -- feed frames and polled posts become keyed messages in a
  folder partitioned by topic; raw trades are appended to the Avro
  archive; comments without a polled parent go to a rejects table.
* ``produce-stream`` -- the same as one continuous job over folders that keep
  receiving feed files (``--source``, with ``trade_frames``,
  ``submission_feed`` and ``comment_feed`` below it).
* ``validate-frames`` -- frames that are not JSON objects go to a rejects
  folder.
* ``backfill`` -- rebuild the submissions and comments tables from the
  polled feeds (each published whole), orphan comments to rejects.
* ``ingest``   -- run the streaming job over a folder of message files
  (``--once`` to process what is there and stop).
* ``compact``  -- rewrite both stored tables without overwritten, repeated
  or expired rows and print the report.
* ``compact-stream`` -- the same for the tables that ``ingest`` writes
  (``--source``); readers follow at once.  ``ingest`` does so by itself.
* ``upsert``   -- merge the stream's trades (``--source``) into the stored ones.
* ``rescore``  -- score stored comments anew with the current lexicon.
* ``refresh``  -- tag and score stored comments anew.
* With ``--out`` equal to ``--tables``, later commands read the new tables.
* ``dashboard`` -- publish the per-ticker dashboard summary; with
  ``--every`` keep refreshing it on that interval.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.dictionary import followed
from tapeline.plans import messages, stored, streams, text
from tapeline.session import build_session
from tapeline.sources import writers as W
from tapeline.sources.tables import read_table
from tapeline.streaming import compaction, producers
from tapeline.streaming.ingest import read_trades, start_ingest


def produce(spark: SparkSession, tables: str, out: str) -> None:
    """Messages by topic, the trade archive and orphan-comment rejects from the feeds."""
    messages.produce(spark, tables, f"{out}/topics")
    messages.archive_raw_trades(spark, tables, archive=f"{out}/trade_archive")
    W.write_rejects(messages.comment_orphans_for_producer(spark, tables), f"{out}/rejects/orphan_comments")


def produce_stream(spark: SparkSession, tables: str, source: str, out: str, checkpoint: str, once: bool) -> None:
    """Run all producers over the feed folders below ``source`` (once, or every five seconds)."""
    feeds = {"frames": f"{source}/trade_frames", "posts": f"{source}/submission_feed", "comments": f"{source}/comment_feed"}
    producers.start_producers(
        spark, feeds, out, read_table(spark, tables, "ticker_names"), checkpoint, messages.SUBREDDITS, messages.STARTED_AT,
        trigger="available-now" if once else "5 seconds",
    ).awaitTermination()


def validate_frames(spark: SparkSession, tables: str, out: str) -> None:
    """Frames that are not JSON objects, to a rejects folder."""
    W.write_rejects(messages.invalid_frames(spark, tables), f"{out}/rejects/invalid_frames")


def backfill(spark: SparkSession, tables: str, out: str) -> None:
    """Publish the submissions and comments tables rebuilt from the feeds."""
    W.publish(text.backfill_submissions_table(spark, tables), f"{out}/submissions")
    W.publish(text.backfill_comments_table(spark, tables), f"{out}/comments")
    W.write_rejects(text.orphan_comments(spark, tables), f"{out}/rejects/orphan_comments")


def ingest(spark: SparkSession, tables: str, source: str, out: str, checkpoint: str, once: bool, changes: str | None = None) -> None:
    """Run the ingest stream (once, or every five seconds), compacting its tables from time to time.

    ``changes`` is a folder of dictionary changes that later batches follow.
    """
    tickers = read_table(spark, tables, "ticker_names")
    upkeep = compaction.Upkeep(spark, f"{out}/tables")
    query = start_ingest(
        spark, source, f"{out}/tables", followed(spark, tickers, changes) if changes else tickers, read_table(spark, tables, "lexicon"),
        checkpoint, trigger="available-now" if once else "5 seconds", after_batch=upkeep.after_batch,
    )
    query.awaitTermination()


def compact(spark: SparkSession, tables: str, out: str) -> None:
    """Compact both stored tables and print the report."""
    report = streams.compact_tables(
        spark, read_table(spark, tables, "stored_trades"), read_table(spark, tables, "stored_comments"), out,
        datetime.now(timezone.utc),
    )
    report.show(truncate=False)


def compact_stream(spark: SparkSession, tables_root: str) -> None:
    """Compact the ingest stream's tables; print the report and the folders that readers no longer open."""
    done = compaction.compact(spark, tables_root, datetime.now(timezone.utc))
    spark.createDataFrame(done.report, compaction.REPORT).show(truncate=False)
    print("replaced:", *done.replaced, sep="\n  ")


def upsert(spark: SparkSession, tables: str, source: str, out: str) -> None:
    """Merge the trades of an ingest stream's tables into the stored trades."""
    streams.merge_trades_into(f"{out}/stored_trades", read_table(spark, tables, "stored_trades"), read_trades(spark, source))


def rescore(spark: SparkSession, tables: str, out: str) -> None:
    """Score stored comments anew and say how many changed."""
    stored_comments, lexicon = read_table(spark, tables, "stored_comments"), read_table(spark, tables, "lexicon")
    text.rescore_comments_into(f"{out}/stored_comments", stored_comments, lexicon, datetime.now(timezone.utc)).groupBy("changed").count().show()


def refresh(spark: SparkSession, tables: str, out: str) -> None:
    """Tag and score stored comments anew."""
    known = (read_table(spark, tables, name) for name in ("stored_comments", "ticker_names", "lexicon"))
    text.refresh_comments_into(f"{out}/stored_comments", *known, datetime.now(timezone.utc))


def dashboard(spark: SparkSession, tables: str, out: str, every: str | None, checkpoint: str | None, source: str | None = None) -> None:
    """Publish the dashboard summary as of now, once or on an interval.

    ``source`` is the folder of the ingest stream's tables; what the panels
    show every five minutes is then recorded too.  Without it, the stored
    tables in ``tables`` are read.
    """

    def snapshot(s: SparkSession) -> DataFrame:
        now = datetime.now(timezone.utc)
        if source:
            streams.record_history(s, source, read_table(s, tables, "ticker_names"), f"{out}/dashboard_history", now)
            return streams.dashboard_of(s, source, read_table(s, tables, "ticker_names"), now)
        return stored.dashboard_snapshot(s, tables, now)

    if not every:
        W.publish(snapshot(spark), f"{out}/dashboard")
        return
    from tapeline.streaming.aggregates import start_dashboard_refresh

    query = start_dashboard_refresh(
        spark, snapshot, f"{out}/dashboard", checkpoint or f"{out}/_dashboard_ck",
        every,
    )
    query.awaitTermination()


COMMANDS = ["produce", "produce-stream", "validate-frames", "backfill", "ingest", "compact", "compact-stream", "upsert", "rescore", "refresh", "dashboard"]


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one command."""
    parser = argparse.ArgumentParser(prog="tapeline")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for outputs")
    parser.add_argument("--source", help="folder of message files (ingest), of feeds (produce-stream), or of the stream's tables (compact-stream, upsert, dashboard)")
    parser.add_argument("--checkpoint", help="checkpoint folder (ingest, produce-stream, dashboard refresh)")
    parser.add_argument("--once", action="store_true", help="process available input and stop (ingest, produce-stream)")
    parser.add_argument("--changes", help="folder of Parquet files with changes of the dictionary: name, ticker (null: removed), since (ingest)")
    parser.add_argument("--every", help="refresh interval, e.g. '5 seconds' (dashboard)")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("tapeline-" + args.command, master=args.master)
    if args.command == "produce":
        produce(spark, args.tables, args.out)
    elif args.command == "validate-frames":
        validate_frames(spark, args.tables, args.out)
    elif args.command == "backfill":
        backfill(spark, args.tables, args.out)
    elif args.command in ("ingest", "produce-stream"):
        if not args.source or not args.checkpoint:
            parser.error(f"{args.command} needs --source and --checkpoint")
        run = partial(ingest, changes=args.changes) if args.command == "ingest" else produce_stream
        run(spark, args.tables, args.source, args.out, args.checkpoint, args.once)
    elif args.command == "compact":
        compact(spark, args.tables, args.out)
    elif args.command in ("compact-stream", "upsert"):
        if not args.source:
            parser.error(f"{args.command} needs --source")
        compact_stream(spark, args.source) if args.command == "compact-stream" else upsert(spark, args.tables, args.source, args.out)
    elif args.command == "rescore":
        rescore(spark, args.tables, args.out)
    elif args.command == "refresh":
        refresh(spark, args.tables, args.out)
    else:
        dashboard(spark, args.tables, args.out, args.every, args.checkpoint, args.source)
    return 0


if __name__ == "__main__":
    sys.exit(main())
