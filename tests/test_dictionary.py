"""A company dictionary that changes while the stream runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tapeline.operators import dictionary as D
from tapeline.plans import streams
from tapeline.sources.tables import read_table
from tests import avro_reference as avro
from tests.tagging_reference import tickers as tags_of

T0 = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)


def entries_at(pairs, changes, time):
    """The dictionary at a time, by applying one change after another."""
    for name, ticker, since in sorted(changes, key=lambda c: c[2]):
        if since <= time:
            pairs = [p for p in pairs if p[0] != name] + ([(name, ticker)] if ticker else [])
    return pairs


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_each_message_is_tagged_by_the_dictionary_of_its_time(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs = [tuple(r) for r in read_table(spark, folder, "ticker_names").select("name", "ticker").dropna().collect()]
    want, known = {}, {}
    log = read_table(spark, folder, "topic_messages").where("topic IN ('redditsubmissions', 'redditcomments') AND value IS NOT NULL")
    for m in log.orderBy("offset", "partition").collect():
        post = m["topic"] == "redditsubmissions"
        try:
            record = (avro.decode_submission if post else avro.decode_comment)(bytes(m["value"]))
        except avro.DecodeError:
            continue
        time = m["timestamp"].astimezone(dt.timezone.utc)
        version = sum(since <= time for *_, since in streams.DICTIONARY_CHANGES)
        text = (record["title"], record["selftext"]) if post else (record["submissionTitle"], record["submissionSelfText"])
        about = (version, *text, record["subreddit"])
        if about not in known:
            known[about] = tags_of(*text, record["subreddit"], entries_at(pairs, streams.DICTIONARY_CHANGES, time))
        for ticker in known[about]:
            want["submissions" if post else "comments", ticker, record["created_utc"], record["id"]] = known[about], time
    rows = streams.follow_dictionary_changes(spark, folder).collect()
    got = {(r["table_name"], r["ticker"], int(r["created_utc"].timestamp()), r["id"]): (r["submission_tickers"], r["written_at"].astimezone(dt.timezone.utc)) for r in rows}
    assert got == want and len(rows) == len(want)


def test_periods_of_entries(spark):
    a, b = T0, T0 + dt.timedelta(days=1)
    tickers = spark.createDataFrame([("Ayle", "AY"), ("Ayle", "AYL"), ("Brock", "BR"), (None, "N")], "name string, ticker string")
    changes = spark.createDataFrame([("Ayle", "AZ", b), ("Ayle", None, a), ("Corm", "CO", a), ("Dusk", None, a)], D.CHANGE_SCHEMA)
    spark_times = {None: None, a: "a", b: "b"}
    got = {(r["name"], r["ticker"], *(spark_times[t and t.astimezone(dt.timezone.utc)] for t in (r["since"], r["until"]))) for r in D.with_changes(tickers, changes).collect()}
    assert got == {("Ayle", "AY", None, "a"), ("Ayle", "AYL", None, "a"), ("Ayle", "AZ", "b", None), ("Brock", "BR", None, None), (None, "N", None, None), ("Corm", "CO", "a", None)}
