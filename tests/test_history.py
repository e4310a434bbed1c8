"""The recorded dashboard equals the dashboard read at each moment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapeline.plans import streams
from tapeline.sources import writers as W
from tapeline.sources.tables import read_table

from .support import _same, rows_of_spark

END = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def _equal(got, want):
    got, want = sorted(got, key=lambda r: r[0]), sorted(want, key=lambda r: r[0])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), f"\nrecorded: {g}\nread:     {w}"


def test_each_mark_shows_what_the_dashboard_showed(spark, tiny):
    history = streams.dashboard_history(spark, tiny).persist()
    assert history.count() == (8 * 288 + 1) * read_table(spark, tiny, "ticker_names").select("ticker").distinct().count()
    for mark in (dt.datetime(2026, 3, 4, 13, 35, tzinfo=dt.timezone.utc), END):
        _equal(rows_of_spark(history.where(F.col("mark") == F.lit(mark)).drop("mark")), rows_of_spark(streams.stream_dashboard(spark, tiny, mark)))
    history.unpersist()
