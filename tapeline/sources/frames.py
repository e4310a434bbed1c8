"""Raw market-feed frames: JSON text, one row per frame received.

A trade frame is ``{"type": "trade", "data": [{"c": [...], "p": .., "s": ..,
"t": .., "v": ..}, ...]}``.  Pings, errors, truncated text and other
objects arrive on the same feed.  Parsing uses Spark's JSON functions, so
it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TRADE_ELEMENT = "struct<c:array<string>,p:double,s:string,t:bigint,v:double>"
FRAME_SCHEMA = f"struct<type:string,data:array<{TRADE_ELEMENT}>>"


def _complete(frame: F.Column) -> F.Column:
    """Whether the frame is one JSON value with nothing after it.

    The JSON reader stops after the first value.  Text that follows it breaks
    the array or the object that the frame is put into, or adds an element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), frame, F.lit("]"))) == 1
    inside = F.from_json(F.concat(F.lit('{"frame":'), frame, F.lit("}")), "map<string,string>")
    return F.coalesce(alone & inside.isNotNull(), F.lit(False))


def _object(frame: F.Column) -> F.Column:
    """The frame's top-level fields as raw JSON text, null unless one whole object."""
    return F.when(_complete(frame), F.from_json(frame, "map<string,string>"))


def classify(frames: DataFrame) -> DataFrame:
    """``frame_seq, received_at, kind, elements`` for every frame.

    kind is ``invalid`` (not a JSON object), ``trade`` (type is the string
    "trade" and data an array), ``ping``, ``error`` or ``other``.
    """
    obj = _object(F.col("frame"))
    # A map value is the raw JSON text of the field, unquoted only for JSON
    # strings, so equality with "trade" holds only for the string "trade".
    typ = obj["type"]
    data = F.from_json("frame", "struct<data:array<string>>")["data"]  # null if a string that looks like an array
    data_len = F.when(data.isNotNull(), F.size(data))
    kind = (
        F.when(obj.isNull(), F.lit("invalid"))
        .when((typ == "trade") & data_len.isNotNull(), F.lit("trade"))
        .when(typ == "ping", F.lit("ping"))
        .when(typ == "error", F.lit("error"))
        .otherwise(F.lit("other"))
    )
    typed = frames
    return typed.select(
        "frame_seq",
        "received_at",
        kind.alias("kind"),
        F.when(kind == "trade", data_len).otherwise(F.lit(0)).cast("int").alias("elements"),
        "frame",
    )


def parse_trades(frames: DataFrame) -> DataFrame:
    """One row per element of ``data`` in frames of type "trade".

    ``frame_seq, pos, received_at, c, p, s, t, v``; integer prices and
    volumes become doubles; a missing ``c`` is null.
    """
    whole = frames.filter(_complete(F.col("frame")))
    parsed = whole.select("frame_seq", "received_at", F.from_json("frame", FRAME_SCHEMA).alias("j"))
    trades = parsed.filter(F.col("j.type") == "trade").select(
        "frame_seq", "received_at", F.posexplode("j.data").alias("pos", "e")
    )
    return trades.select(
        "frame_seq",
        F.col("pos").cast("int").alias("pos"),
        "received_at",
        "e.c",
        "e.p",
        "e.s",
        "e.t",
        "e.v",
    )


def dictionary_trades(trades: DataFrame, tickers: DataFrame) -> DataFrame:
    """Trades whose symbol is exactly a dictionary ticker (a semi-join).

    No trade row is duplicated or changed.
    """
    symbols = tickers.select(F.col("ticker").alias("_sym")).distinct()
    return trades.join(symbols, trades["s"] == symbols["_sym"], "left_semi")


def drop_resent(frames: DataFrame) -> DataFrame:
    """Byte-identical trade frames collapsed to the first received copy."""
    trade_frames = classify(frames).filter(F.col("kind") == "trade")
    return trade_frames.groupBy("frame").agg(
        F.min_by(F.struct("frame_seq", "received_at"), F.col("frame_seq")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).select("first.frame_seq", "first.received_at", "frame", "copies")
