"""Decode jobs and table backfills against plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import avro_reference as avro
from tapeline.plans import messages, streams, text
from tapeline.sources.tables import read_table

from .sentiment_reference import score
from .tagging_reference import tickers

UTC = dt.timezone.utc


def _dims(spark, folder):
    pairs = sorted((r["name"], r["ticker"]) for r in read_table(spark, folder, "ticker_names").collect())
    lex = {r["token"].lower(): (r["valence"], r["kind"]) for r in read_table(spark, folder, "lexicon").collect()}
    return pairs, lex


def _decoded(spark, folder):
    decoders = {
        "stockprices": avro.decode_trade,
        "redditsubmissions": avro.decode_submission,
        "redditcomments": avro.decode_comment,
    }
    good, bad = [], []
    for r in read_table(spark, folder, "topic_messages").collect():
        dec = decoders.get(r["topic"])
        if dec is None:
            continue
        if r["value"] is None:
            bad.append((r["topic"], r["partition"], r["offset"], "missing"))
            continue
        try:
            good.append((r, dec(bytes(r["value"]))))
        except avro.DecodeError:
            bad.append((r["topic"], r["partition"], r["offset"], "undecodable"))
    return good, bad


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    return _decoded(spark, folder)


def test_decode_trade_messages(spark, folder, decoded):
    good, _ = decoded
    want = sorted(
        (r["partition"], r["offset"], bytes(r["key"]).decode() if r["key"] is not None else None, rec["s"],
         dt.datetime.fromtimestamp(rec["t"] / 1000, UTC).replace(tzinfo=None), rec["p"], rec["v"], rec["c"])
        for r, rec in good if r["topic"] == "stockprices"
    )
    got = sorted(
        (r["partition"], r["offset"], r["key"], r["symbol"], r["timestamp"], r["price"], r["volume"], r["conditions"])
        for r in messages.decode_trade_messages(spark, folder).collect()
    )
    assert got == want


def test_decode_post_messages(spark, folder, decoded):
    good, _ = decoded
    subs = sorted((r["partition"], r["offset"], rec["id"], rec["upvote_ratio"], rec["created_utc"])
                  for r, rec in good if r["topic"] == "redditsubmissions")
    got = sorted((r["partition"], r["offset"], r["id"], r["upvote_ratio"], int(r["created_utc"].replace(tzinfo=UTC).timestamp()))
                 for r in messages.decode_submission_messages(spark, folder).collect())
    assert got == subs
    coms = sorted((r["partition"], r["offset"], rec["id"], rec["submissionID"], rec["score"])
                  for r, rec in good if r["topic"] == "redditcomments")
    got = sorted((r["partition"], r["offset"], r["id"], r["submissionid"], r["score"])
                 for r in messages.decode_comment_messages(spark, folder).collect())
    assert got == coms


def test_quarantine(spark, folder, decoded):
    _, bad = decoded
    got = sorted((r["topic"], r["partition"], r["offset"], r["reason"])
                 for r in messages.quarantine_bad_messages(spark, folder).collect())
    assert got == sorted(bad)


def test_epoch_conversions(spark, folder, decoded):
    import math

    import numpy as np

    good, _ = decoded
    want = {}
    for r, rec in good:
        if r["topic"] == "stockprices":
            epoch, exact = rec["t"], dt.datetime.fromtimestamp(rec["t"] / 1000, UTC)
            legacy = math.floor(float(np.float32(rec["t"])) / 1000.0)
        else:
            epoch, exact = rec["created_utc"], dt.datetime.fromtimestamp(rec["created_utc"], UTC)
            legacy = math.floor(float(np.float32(rec["created_utc"])))
        want[(r["topic"], r["partition"], r["offset"])] = (epoch, exact.replace(tzinfo=None),
                                                           dt.datetime.fromtimestamp(legacy, UTC).replace(tzinfo=None))
    got = {(r["topic"], r["partition"], r["offset"]): (r["epoch"], r["event_time"], r["legacy_time"])
           for r in messages.epoch_conversions(spark, folder).collect()}
    assert got == want


def _submission_rows(pairs, lex, latest):
    out = []
    for p in latest:
        tags = tickers(p["title"], p["selftext"], p["subreddit"], pairs)
        for t in tags:
            out.append((p["id"], t, score(p["title"], lex), score(p["selftext"], lex), int(p["created_utc"]), tuple(tags)))
    return sorted(out)


def test_backfill_submissions_table(spark, folder):
    pairs, lex = _dims(spark, folder)
    latest = {}
    for r in read_table(spark, folder, "submission_feed").collect():
        if r["id"] not in latest or r["polled_at"] > latest[r["id"]]["polled_at"]:
            latest[r["id"]] = r
    want = _submission_rows(pairs, lex, latest.values())
    got = sorted(
        (r["id"], r["ticker"], r["title_sentiment_score"], r["selftext_sentiment_score"],
         int(r["created_utc"].replace(tzinfo=UTC).timestamp()), tuple(r["submission_tickers"]))
        for r in text.backfill_submissions_table(spark, folder).collect()
    )
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[4:] == w[4:]
        assert g[2] == pytest.approx(w[2], abs=1.5e-4) and g[3] == pytest.approx(w[3], abs=1.5e-4)


def test_backfill_comments_table(spark, folder):
    pairs, lex = _dims(spark, folder)
    posts, comments = {}, {}
    for r in read_table(spark, folder, "submission_feed").collect():
        if r["id"] not in posts or r["polled_at"] > posts[r["id"]]["polled_at"]:
            posts[r["id"]] = r
    for r in read_table(spark, folder, "comment_feed").collect():
        if r["id"] not in comments or r["polled_at"] > comments[r["id"]]["polled_at"]:
            comments[r["id"]] = r
    by_link = {"t3_" + k: v for k, v in posts.items()}
    want = []
    for c in comments.values():
        parent = by_link.get(c["link_id"])
        if parent is None:
            continue
        tags = tickers(parent["title"], parent["selftext"], c["subreddit"], pairs)
        for t in tags:
            want.append((c["id"], t, parent["id"], score(c["body"], lex), tuple(tags)))
    got = sorted(
        (r["id"], r["ticker"], r["submissionid"], r["body_sentiment_score"], tuple(r["submission_tickers"]))
        for r in text.backfill_comments_table(spark, folder).collect()
    )
    want.sort()
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in want]
    for g, w in zip(got, want):
        assert g[3] == pytest.approx(w[3], abs=1.5e-4)


def test_stream_comments_table(spark, folder, decoded):
    pairs, lex = _dims(spark, folder)
    good, _ = decoded
    best = {}
    for r, rec in good:
        if r["topic"] != "redditcomments":
            continue
        tags = tickers(rec["submissionTitle"], rec["submissionSelfText"], rec["subreddit"], pairs)
        for t in tags:
            key = (t, rec["created_utc"], rec["id"])
            rank = (r["offset"], r["partition"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, rec, tuple(tags))
    want = sorted((k[0], k[2], rec["body"], v[2]) for k, v in best.items() for rec in [v[1]])
    got = sorted((r["ticker"], r["id"], r["body"], tuple(r["submission_tickers"]))
                 for r in streams.stream_comments_table(spark, folder).collect())
    assert got == want


def test_rejects_by_reason(spark, folder, decoded):
    _, bad = decoded
    want = {}
    for topic, _, _, reason in bad:
        want[(topic, reason)] = want.get((topic, reason), 0) + 1
    got = {(r["topic"], r["reason"]): r["rejected"] for r in messages.rejects_by_reason(spark, folder).collect()}
    assert got == want
