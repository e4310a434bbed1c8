"""The command-line jobs write their tables, topics and rejects."""

from __future__ import annotations

import os

from tapeline import cli
from tapeline.sources.writers import read_avro, read_published


def test_produce_writes_topics_archive_and_rejects(spark, tiny, tmp_path):
    out = str(tmp_path)
    cli.produce(spark, tiny, out)
    topics = spark.read.parquet(os.path.join(out, "topics"))
    assert {r["topic"] for r in topics.select("topic").distinct().collect()} == {
        "stockprices", "redditsubmissions", "redditcomments"
    }
    assert read_avro(spark, os.path.join(out, "trade_archive")).count() > 0
    assert os.path.isdir(os.path.join(out, "rejects", "orphan_comments"))


def test_backfill_publishes_tables(spark, tiny, tmp_path):
    out = str(tmp_path)
    cli.backfill(spark, tiny, out)
    subs = read_published(spark, os.path.join(out, "submissions"))
    comments = read_published(spark, os.path.join(out, "comments"))
    assert subs.count() > 0 and comments.count() > 0
    # A second run publishes a new complete version with the same rows.
    cli.backfill(spark, tiny, out)
    again = read_published(spark, os.path.join(out, "comments"))
    assert sorted(map(tuple, again.select("ticker", "id").collect())) == sorted(
        map(tuple, comments.select("ticker", "id").collect())
    )


def test_validate_frames_writes_invalid_ones(spark, tiny, tmp_path):
    out = str(tmp_path)
    cli.validate_frames(spark, tiny, out)
    rejects = spark.read.parquet(os.path.join(out, "rejects", "invalid_frames"))
    assert set(rejects.columns) == {"frame_seq", "received_at", "frame"}
