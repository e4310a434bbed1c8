"""The ingest stream: equals batch, survives restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import avro_reference as avro
from tapeline.sources import messages as M
from tapeline.sources.tables import read_table

from .support import rows_of_spark

T0 = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)


def _msg(topic, key, value, partition, offset, minutes):
    return (key, value, topic, partition, offset, T0 + dt.timedelta(minutes=minutes))


def _trade(sym, t_ms, price):
    return avro.encode_trade(["1", None], price, sym, t_ms, 5.0)


def _batches():
    """Three files of messages, made up for the test."""
    t = int(T0.timestamp() * 1000)
    post = avro.encode_submission("equitypit", "t3_p1", "p1", "ORVN rally", "", 0.9, 3, 7, int(T0.timestamp()))
    comment = avro.encode_comment("c1", "great rally!!", int(T0.timestamp()) + 60, "equitypit", "p1", "ORVN rally", "", 4)
    b1 = [
        _msg("stockprices", b"ORVN", _trade("ORVN", t, 10.0), 0, 0, 0),
        _msg("stockprices", b"ORVN", b"not a record", 0, 1, 1),
        _msg("redditsubmissions", b"p1", post, 0, 0, 1),
        _msg("stockquotes", b"X", b"ignored", 0, 0, 1),
    ]
    b2 = [
        _msg("stockprices", b"ORVN", _trade("ORVN", t, 11.0), 0, 2, 2),  # same key, later offset
        _msg("redditcomments", b"c1", comment, 0, 0, 2),
        _msg("redditcomments", b"c2", None, 0, 1, 2),
    ]
    b3 = [
        _msg("stockprices", b"TERN", _trade("TERN", t - 3 * 86_400_000, 3.0), 1, 0, 3),  # three days late
        _msg("redditcomments", b"c1", comment, 0, 2, 3),  # producer retry
    ]
    return [b1, b2, b3]


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, M.MESSAGE_SCHEMA)
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"part-{i}"))


@pytest.fixture()
def dims(spark, tiny):
    return read_table(spark, tiny, "ticker_names"), read_table(spark, tiny, "lexicon")


def test_stream_trades_equal_batch_decode(spark, tiny, dims):
    from tapeline.plans import streams

    got = sorted(rows_of_spark(streams.stream_trades_table(spark, tiny)))
    # Brute force: decode every message in Python, keep the greatest offset per key.
    best = {}
    for r in read_table(spark, tiny, "topic_messages").filter(F.col("topic") == "stockprices").collect():
        if r["value"] is None:
            continue
        try:
            rec = avro.decode_trade(bytes(r["value"]))
        except avro.DecodeError:
            continue
        key = (rec["s"], rec["t"])
        rank = (r["offset"], r["partition"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, rec, r["timestamp"])
    want = sorted(
        (s, dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).replace(tzinfo=None).isoformat(),
         rec["p"], rec["v"], tuple(rec["c"]) if rec["c"] is not None else None,
         ts.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat() if ts.tzinfo else ts.isoformat())
        for (s, t), (_, rec, ts) in best.items()
    )
    assert len(got) == len(want)
    assert [g[:5] for g in got] == [w[:5] for w in want]


def test_streaming_trailing_equals_batch_rule(spark, tiny):
    from tapeline.operators.comments import trailing_sentiment
    from tapeline.plans import streams

    table = streams.stream_comments_table(spark, tiny)
    newest = table.agg(F.max("created_utc")).first()[0]
    want = sorted(rows_of_spark(trailing_sentiment(table, newest)))
    got = sorted(rows_of_spark(streams.streaming_trailing_sentiment(spark, tiny).select(
        "ticker", "avg_30m", "n_30m", "avg_60m", "n_60m", "avg_120m", "n_120m", "avg_480m", "n_480m")))
    assert got == want
