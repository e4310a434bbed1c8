"""The keyed message log: routing, strict decoding, rejects and encoding.

Messages have ``key, value, topic, partition, offset, timestamp``.  Three
topics are subscribed -- ``stockprices``, ``redditsubmissions`` and
``redditcomments`` -- each carrying one bare binary record per value.

Decoding runs in the tasks over Arrow batches (``mapInArrow``): one pass
decodes every subscribed topic and marks each message ``ok``, ``missing``
(null value) or ``undecodable``.  Routing by topic is a filter placed
before the decode, so it reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tapeline.functions import avro
from tapeline.sources.tables import dealt

TRADES_TOPIC = "stockprices"
SUBMISSIONS_TOPIC = "redditsubmissions"
COMMENTS_TOPIC = "redditcomments"
SUBSCRIBED = (TRADES_TOPIC, SUBMISSIONS_TOPIC, COMMENTS_TOPIC)

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

TRADE_TYPE = "struct<c:array<string>,p:double,s:string,t:bigint,v:double>"
SUBMISSION_TYPE = (
    "struct<subreddit:string,name:string,id:string,title:string,selftext:string,"
    "upvote_ratio:double,num_comments:int,score:int,created_utc:int>"
)
COMMENT_TYPE = (
    "struct<id:string,body:string,created_utc:int,subreddit:string,submissionID:string,"
    "submissionTitle:string,submissionSelfText:string,score:int>"
)

DECODED_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
    f"status string, trade {TRADE_TYPE}, submission {SUBMISSION_TYPE}, comment {COMMENT_TYPE}"
)

#: The record that each subscribed topic carries.
RECORD_OF = {TRADES_TOPIC: "trade", SUBMISSIONS_TOPIC: "submission", COMMENTS_TOPIC: "comment"}


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode the messages of each topic together."""
    for batch in batches:
        value, missing = batch.column("value"), batch.column("value").is_null().to_numpy(zero_copy_only=False)
        status = np.full(batch.num_rows, "unsubscribed", object)
        records = {}
        for topic, record in RECORD_OF.items():
            ours = pc.equal(batch.column("topic"), topic).fill_null(False).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(ours & ~missing)
            found, good = avro.decode(record, value.take(pa.array(rows)))
            status[ours & missing] = "missing"
            status[rows] = np.where(good, "ok", "undecodable")
            place = np.full(batch.num_rows, -1)
            place[rows[good]] = np.flatnonzero(good)
            records[record] = found.take(pa.array(place, mask=place < 0))
        bad = pa.array(np.isin(status, ["unsubscribed", "undecodable"]))
        columns = {name: batch.column(name) for name in ("topic", "partition", "offset", "timestamp", "key")}
        columns |= {"value": pc.if_else(bad, value, pa.scalar(None, value.type)), "status": pa.array(status, pa.string())}
        yield pa.RecordBatch.from_pydict(columns | records)


def route(messages: DataFrame, topics: Sequence[str] = SUBSCRIBED) -> DataFrame:
    """Messages of the given topics only; other topics are ignored."""
    return messages.filter(F.col("topic").isin(list(topics)))


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` out to all cores, or to more tasks if it is large.

    Decoding runs in Python; a small log read as one or two
    partitions would leave it to one or two tasks, and so would large row
    groups.  Streaming inputs are spread per micro-batch inside
    ``foreachBatch`` (where they are batches).
    """
    if df.isStreaming:
        return df
    return dealt(df, df.sparkSession.sparkContext.defaultParallelism)


def decode(messages: DataFrame, topics: Sequence[str] = SUBSCRIBED) -> DataFrame:
    """Route and decode in one pass; ``value`` is kept only for bad messages."""
    routed = route(messages, topics).select("topic", "partition", "offset", "timestamp", "key", "value")
    return spread(routed).mapInArrow(_decode_batches, DECODED_SCHEMA)


def rejects(decoded: DataFrame) -> DataFrame:
    """Messages whose value is missing or not an exact datum of its record."""
    return decoded.filter(F.col("status") != "ok").select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        F.when(F.col("status") == "missing", F.lit("missing")).otherwise(F.lit("undecodable")).alias("reason"),
    )


def trade_records(decoded: DataFrame) -> DataFrame:
    """Good trade messages: partition, offset, message time, key and c, p, s, t, v."""
    return decoded.filter((F.col("topic") == TRADES_TOPIC) & (F.col("status") == "ok")).select(
        "partition", "offset", "timestamp", "key", "trade.*"
    )


def submission_records(decoded: DataFrame) -> DataFrame:
    """Good submission messages with their position, time, key and record fields."""
    return decoded.filter((F.col("topic") == SUBMISSIONS_TOPIC) & (F.col("status") == "ok")).select(
        "partition", "offset", "timestamp", "key", "submission.*"
    )


def comment_records(decoded: DataFrame) -> DataFrame:
    """Good comment messages with their position, time, key and record fields."""
    return decoded.filter((F.col("topic") == COMMENTS_TOPIC) & (F.col("status") == "ok")).select(
        "partition", "offset", "timestamp", "key", "comment.*"
    )


#: Partitions of each topic in a log of files.
TOPIC_PARTITIONS = 16


def write_topics(
    messages: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None, order: Sequence[str] = ()
) -> None:
    """Publish keyed messages with their ``timestamp`` to their topics.

    ``fmt="parquet"`` appends them to a folder partitioned by topic, which
    the ingest stream reads as its source.  Equal keys share a partition, and
    offsets rise with the timestamp, then ``order``, from the last one in the
    folder on; there are gaps between them.  ``fmt="kafka"`` writes
    ``topic, key, value`` to the brokers named in ``options`` (needs the
    Kafka connector on the classpath).
    """
    if fmt == "kafka":
        writer = messages.select("topic", "key", "value").write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = messages.sparkSession
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    start = 0
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
        last = spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(path).agg(F.max("offset")).first()[0]
        start = 0 if last is None else last + 1
    placed = messages.orderBy("timestamp", *order).select(
        "key",
        "value",
        "topic",
        F.pmod(F.xxhash64("key"), F.lit(TOPIC_PARTITIONS)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + start).alias("offset"),
        "timestamp",
    )
    placed.write.mode("append").partitionBy("topic").format(fmt).save(path)


# -- encoding (producer side) ------------------------------------------------------


def encode_records(df: DataFrame, kind: str, passthrough: Sequence[str]) -> DataFrame:
    """Encode record columns into ``value``; ``passthrough`` columns are kept.

    ``df`` must hold the record's fields (see ``functions.avro``) with
    their wire types; the output has ``passthrough`` columns and ``value``.
    """
    kept = df.select(*passthrough)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, fields = batch.columns[: len(passthrough)], batch.columns[len(passthrough) :]
            yield pa.RecordBatch.from_arrays([*before, avro.encode(kind, fields)], [*passthrough, "value"])

    out_schema = StructType([*kept.schema.fields, StructField("value", BinaryType())])
    return df.select(*passthrough, *avro.RECORDS[kind]).mapInArrow(run, out_schema)
