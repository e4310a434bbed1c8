"""Stream jobs read the whole message table, as one file or many."""

from __future__ import annotations

import os
import shutil
import tempfile

from tapeline.plans import messages, stored, streams
from tapeline.sources.tables import read_table

from .support import rows_of_spark


def _copy(spark, folder: str, files: int) -> str:
    """The tables with the messages dealt out over several files."""
    out = tempfile.mkdtemp(prefix="tapeline-files-")
    for name in ("ticker_names", "lexicon"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), out)
    read_table(spark, folder, "topic_messages").repartition(files).write.parquet(f"{out}/topic_messages.parquet")
    return out


def test_many_files_give_the_same_tables(spark, tiny):
    many = _copy(spark, tiny, 3)
    for job in (streams.ingest_topic_stream, streams.stream_trades_table, streams.streaming_mention_counts):
        one = sorted(map(str, rows_of_spark(job(spark, tiny))))
        assert one and one == sorted(map(str, rows_of_spark(job(spark, many))))


def test_a_later_file_is_read(spark, tiny):
    folder = _copy(spark, tiny, 1)
    count = lambda: sum(r["messages"] for r in streams.ingest_topic_stream(spark, folder).collect())
    before = count()
    more = read_table(spark, tiny, "topic_messages").where("topic = 'stockprices'").limit(5)
    more.selectExpr("key", "value", "topic", "partition + 1000 as partition", "offset", "timestamp").write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    assert count() == before + 5


def test_live_reads_skip_history_in_the_scan(spark, tiny):
    plan = stored.latest_price(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(written_at" in plan and "LessThanOrEqual(written_at" in plan


def test_frames_must_be_one_whole_object(spark, tmp_path):
    """The frames are made up for the test."""
    trade = '{"type":"trade","data":[{"s":"K","p":1,"t":1,"v":1}]}'
    frames = [trade, trade + "{", trade + "]", trade + "}", trade + "," + trade, trade[:-3], '{"type":"trade","data":"[1,2]"}', '{"type":"trade","data":{"a":1}}', '{"type":"ping"} x', '{"type":"ping"}', "[1]", None]
    kinds = ["trade", "invalid", "invalid", "invalid", "invalid", "invalid", "other", "other", "invalid", "ping", "invalid", "invalid"]
    rows = spark.createDataFrame([(i, f) for i, f in enumerate(frames)], "frame_seq long, frame string")
    rows.selectExpr("frame_seq", "timestamp '2026-03-02 00:00:00' as received_at", "frame").write.parquet(f"{tmp_path}/trade_frames.parquet")
    got = {r["frame_seq"]: (r["kind"], r["elements"]) for r in messages.classify_frames(spark, str(tmp_path)).collect()}
    assert got == {i: (k, int(k == "trade")) for i, k in enumerate(kinds)}
    assert [r["frame_seq"] for r in messages.parse_trade_frames(spark, str(tmp_path)).collect()] == [0]
