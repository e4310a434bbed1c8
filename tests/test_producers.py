"""All producers as one stream, against plain Python, over restarts and retries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import avro_reference as avro
from tapeline.plans import messages, streams
from tapeline.sources import writers as W
from tapeline.sources.tables import read_table
from tapeline.streaming import producers as P

T0 = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
KNOWN = (messages.SUBREDDITS, messages.STARTED_AT)


def _texts(log):
    """Time, id, title and text of the comment messages."""
    found = set()
    for r in log.where("topic = 'redditcomments'").collect():
        record = avro.decode_comment(bytes(r["value"]))
        found.add((r["timestamp"], record["id"], record["submissionID"], record["submissionTitle"], record["submissionSelfText"]))
    return found


def _check_offsets(log):
    spans = log.groupBy("topic", "partition").agg(F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.min("offset").alias("a"), F.max("offset").alias("z"))
    assert spans.where("n != d or a != 0 or z != n - 1").count() == 0
    assert log.groupBy("topic", "key").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0


def test_whole_feeds(spark, tiny):
    log = streams.run_producers(spark, tiny).persist()
    _check_offsets(log)
    keyed = lambda df: sorted((r["topic"], bytes(r["key"]), bytes(r["value"])) for r in df.select("topic", "key", "value").collect())
    assert keyed(log.where("topic = 'stockprices'")) == keyed(messages.frames_to_trade_messages(spark, tiny))
    assert keyed(log.where("topic = 'redditsubmissions'")) == keyed(messages.posts_to_submission_messages(spark, tiny))

    posts: dict[str, list] = {}
    for r in read_table(spark, tiny, "submission_feed").collect():
        posts.setdefault(f"t3_{r['id']}", []).append(r)
    first: dict[str, object] = {}
    for r in read_table(spark, tiny, "comment_feed").collect():
        if r["subreddit"].lower() in messages.SUBREDDITS and r["created_utc"] >= messages.STARTED_AT.timestamp():
            if r["id"] not in first or r["polled_at"] < first[r["id"]]["polled_at"]:
                first[r["id"]] = r
    want = set()
    for c in first.values():
        polls = posts.get(c["link_id"], [])
        came = min((p["polled_at"] for p in polls), default=None)
        if came is not None and came <= c["polled_at"] + dt.timedelta(hours=1):
            at = max(came, c["polled_at"])
            parent = max((p for p in polls if p["polled_at"] <= at), key=lambda p: p["polled_at"])
            want.add((at, c["id"], parent["id"], parent["title"], parent["selftext"]))
    assert want and _texts(log) == want
    log.unpersist()


def _post(i, minutes, title):
    return (i, f"t3_{i}", "EquityPit", title, "", 0.5, 1, 1, T0.timestamp(), T0 + dt.timedelta(minutes=minutes))


def _comment(i, post, minutes):
    return (i, f"t3_{post}", "equitypit", "hello", 1, T0.timestamp(), T0 + dt.timedelta(minutes=minutes))


#: Polls made up for the test, in three parts that arrive one after the other.
PARTS = [
    {"posts": [_post("a", 0, "a0")], "comments": [_comment("1", "a", 1), _comment("2", "late", 2), _comment("3", "never", 3), _comment("4", "far", 4)]},
    {"posts": [_post("a", 10, "a10"), _post("late", 50, "late50")], "comments": [_comment("1", "a", 9), _comment("5", "a", 49), _comment("6", "a", 51)]},
    {"posts": [_post("far", 65, "far65"), _post("a", 70, "a70")], "comments": [_comment("7", "far", 66)]},
]
WANT = {("1", "a0", 1), ("2", "late50", 50), ("5", "a10", 49), ("6", "a10", 51), ("7", "far65", 66)}


def test_comments_wait_for_their_post_over_restarts_and_retries(spark, tiny, tmp_path):
    tickers = read_table(spark, tiny, "ticker_names")
    frame = '{"type":"trade","data":[{"s":"ORVN","p":1.5,"t":1,"v":2},{"s":"NONE","p":1,"t":1,"v":2}]}'
    root, sources = f"{tmp_path}/out", {name: f"{tmp_path}/{name}" for name in P.FEEDS}
    for i, part in enumerate(PARTS):
        part = {"frames": [(i, T0 + dt.timedelta(minutes=i), frame)], **part}
        for name, rows in part.items():
            spark.createDataFrame(rows, P.FEEDS[name]).coalesce(1).write.mode("append").parquet(sources[name])
        P.start_producers(spark, sources, root, tickers, f"{tmp_path}/checkpoint", *KNOWN, trigger="available-now").awaitTermination()
    before = P.read_log(spark, root).count()
    batches = P.one_stream({n: spark.createDataFrame(r, P.FEEDS[n]) for n, r in {"frames": [(2, T0, frame)], **PARTS[2]}.items()})
    P.produce_batch(batches, "batch=000000000002", root, tickers, *KNOWN)  # a retry
    assert P.read_log(spark, root).count() == before
    P.finish(spark, root, tickers, *KNOWN)
    log = P.read_log(spark, root)
    _check_offsets(log)
    start = T0.replace(tzinfo=None)
    assert {(i, title, (at - start).seconds // 60) for at, i, _, title, _ in _texts(log)} == WANT
    assert sorted(r["id"] for r in spark.read.parquet(*W.folders_before(spark, f"{root}/orphans")).collect()) == ["3", "4"]
    assert log.where("topic = 'stockprices'").count() == 3 == W.read_avro(spark, f"{root}/trade_archive").count()
    assert len([n for n in os.listdir(f"{root}/log") if n.startswith("batch=")]) == 4
