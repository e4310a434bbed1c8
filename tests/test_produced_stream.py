"""From feeds through messages to the stream's tables and the dashboard."""

from __future__ import annotations

from datetime import datetime, timedelta

from tapeline import cli
from tapeline.plans import streams
from tapeline.sources.writers import read_published


def test_commands_follow_each_other(spark, tiny, tmp_path):
    out = str(tmp_path)

    def run():
        cli.produce(spark, tiny, out)
        cli.ingest(spark, tiny, f"{out}/topics", out, f"{out}/checkpoint", once=True)
        return sorted(map(tuple, streams.table_summary(spark, f"{out}/tables").collect()))

    first = run()
    assert {r[0] for r in first} == {"trades", "submissions", "comments"}
    log = spark.read.parquet(f"{out}/topics")
    assert log.count() == log.select("topic", "partition", "offset").distinct().count()
    assert log.groupBy("topic", "key").agg({"partition": "min"}).count() == log.select("topic", "key", "partition").distinct().count()
    messages, last = log.count(), log.agg({"offset": "max"}).first()[0]

    assert run() == first  # everything a second time: later offsets, the same rows
    assert spark.read.parquet(f"{out}/topics").where(f"offset > {last}").count() == messages

    cli.dashboard(spark, tiny, out, None, None, f"{out}/tables")
    assert read_published(spark, f"{out}/dashboard").count() > 0


def test_an_expired_last_write_hides_older_ones(spark, tiny):
    """Live submissions are those of the whole table whose last write is young enough."""
    every = {(r["ticker"], r["created_utc"], r["id"]): r["written_at"] for r in streams.stream_submissions_table(spark, tiny).collect()}
    live = {(r["ticker"], r["created_utc"], r["id"]) for r in streams.live_submissions(spark, tiny).collect()}
    end = datetime(2026, 3, 10)
    assert {k for k, t in every.items() if end - timedelta(days=7) < t <= end} <= live
    assert live <= set(every)
