"""Compaction of the stream's tables, and rewritten tables that readers follow."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tapeline.operators import keyed as K
from tapeline.plans import stored, streams, text
from tapeline.sources import writers as W
from tapeline.sources.tables import read_table

from .support import rows_of_spark

END = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def _trade(seconds, offset, written, price, partition=0):
    return ("K", END + dt.timedelta(seconds=seconds), price, 1.0, None, END + dt.timedelta(days=written), partition, offset)


# -- stored tables that jobs rewrite ------------------------------------------------------


def test_compacted_tables_are_what_readers_open(spark, tiny, tmp_path):
    out = str(tmp_path)
    trades, comments = read_table(spark, tiny, "stored_trades"), read_table(spark, tiny, "stored_comments")
    first = {r["table_name"]: r for r in streams.compact_tables(spark, trades, comments, out, END).collect()}
    assert read_table(spark, out, "stored_trades").count() == first["stored_trades"]["rows_after"] < trades.count()
    assert sorted(map(str, rows_of_spark(stored.live_trades(spark, out, END)))) == sorted(map(str, rows_of_spark(stored.live_trades(spark, tiny, END))))
    again = streams.compact_tables(spark, read_table(spark, out, "stored_trades"), read_table(spark, out, "stored_comments"), out, END).collect()
    assert [(r["expired"], r["superseded"]) for r in again] == [(0, 0), (0, 0)]


@pytest.fixture()
def dictionary(spark):
    tickers = spark.createDataFrame([("Orvane", "ORVN"), ("Tern", "TERN")], "name string, ticker string")
    return tickers, spark.createDataFrame([("great", 3.0, "word"), ("terrible", -3.0, "word")], "token string, valence double, kind string")
