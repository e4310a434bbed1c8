"""Jobs without exact SQL, checked against brute force or their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import avro_reference as avro
from tapeline.plans import cross, messages, stored, streams
from tapeline.sources.tables import read_table

from .support import duck


def test_sentiment_return_model_matches_least_squares(spark, small):
    rows = [
        r
        for r in cross.sentiment_vs_next_return(spark, small).collect()
        if r["avg_sentiment"] is not None and r["next_return"] is not None
    ]
    x = np.array([[1.0, r["avg_sentiment"], math.log1p(r["comments"])] for r in rows])
    y = np.array([r["next_return"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["term"]: r for r in cross.sentiment_return_model(spark, small).collect()}
    assert got["intercept"]["rows"] == len(rows)
    for term, want in zip(["intercept", "avg_sentiment", "log_comments"], beta):
        assert got[term]["coefficient"] == pytest.approx(want, rel=1e-6, abs=1e-9)
    assert got["r2"]["coefficient"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_comention_rank_matches_power_iteration(spark, tiny):
    ranked = {r["ticker"]: (r["rank"], r["degree"]) for r in cross.ticker_comention_rank(spark, tiny).collect()}
    edges = stored.co_mentioned_tickers(spark, tiny).collect()
    nodes = sorted(ranked)
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        a, b = idx[e["ticker_a"]], idx[e["ticker_b"]]
        w[a, b] = w[b, a] = e["posts"]
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (w.T @ share + dangling / n)
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    assert sum(v[0] for v in ranked.values()) == pytest.approx(1.0, abs=1e-9)
    for t, i in idx.items():
        assert ranked[t][0] == pytest.approx(r[i], abs=1e-9)
        assert ranked[t][1] == int((w[i] > 0).sum())


def test_approx_quantiles_within_rank_error(spark, small):
    con = duck(small)
    prices = {}
    for sym, p in con.execute(
        """SELECT symbol, price FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp"
           ORDER BY written_at DESC, price DESC, volume DESC NULLS LAST) rn FROM stored_trades) WHERE rn = 1"""
    ).fetchall():
        prices.setdefault(sym, []).append(p)
    for r in stored.approx_price_quantiles(spark, small).collect():
        ps = sorted(prices[r["symbol"]])
        assert r["trades"] == len(ps)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(ps))
            ranks = [i + 1 for i, p in enumerate(ps) if p == r[col]]
            assert ranks, "value must be an actual price"
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(ps) + 1e-9


def test_approx_distinct_threads_within_five_percent(spark, small):
    con = duck(small)
    exact = dict(
        con.execute(
            """SELECT ticker, count(DISTINCT submissionid) FROM (SELECT *, row_number() OVER
               (PARTITION BY ticker, created_utc, id ORDER BY written_at DESC) rn FROM stored_comments)
               WHERE rn = 1 GROUP BY ticker"""
        ).fetchall()
    )
    for r in stored.approx_distinct_threads(spark, small).collect():
        assert abs(r["approx_posts"] - exact[r["ticker"]]) <= 0.05 * exact[r["ticker"]]


def test_arrival_lag_report_matches_python(spark, tiny):
    lags: dict[str, list[float]] = {}
    for r in read_table(spark, tiny, "topic_messages").collect():
        if r["value"] is None or r["topic"] not in ("stockprices", "redditsubmissions", "redditcomments"):
            continue
        try:
            if r["topic"] == "stockprices":
                ev = avro.decode_trade(bytes(r["value"]))["t"] * 1000
            elif r["topic"] == "redditsubmissions":
                ev = avro.decode_submission(bytes(r["value"]))["created_utc"] * 1_000_000
            else:
                ev = avro.decode_comment(bytes(r["value"]))["created_utc"] * 1_000_000
        except avro.DecodeError:
            continue
        ts = r["timestamp"]
        micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
        lags.setdefault(r["topic"], []).append((micros - ev) / 1e6)
    got = {r["topic"]: r for r in messages.arrival_lag_report(spark, tiny).collect()}
    assert set(got) == set(lags)
    for topic, xs in lags.items():
        xs.sort()
        row = got[topic]
        assert row["messages"] == len(xs)
        assert row["late"] == sum(x > 600 for x in xs)
        assert row["early"] == sum(x < 0 for x in xs)
        assert row["median_lag"] == pytest.approx(xs[math.ceil(len(xs) / 2) - 1], abs=1e-6)
        assert row["max_lag"] == pytest.approx(xs[-1], abs=1e-6)


def test_producer_messages_decode_back(spark, tiny):
    encoded = messages.frames_to_trade_messages(spark, tiny).collect()
    parsed = {(r["frame_seq"], r["pos"]): r for r in messages.filter_dictionary_trades(spark, tiny).collect()}
    assert len(encoded) == len(parsed)
    for m in encoded:
        rec = avro.decode_trade(bytes(m["value"]))
        src = parsed[(m["frame_seq"], m["pos"])]
        assert rec == {"c": src["c"], "p": src["p"], "s": src["s"], "t": src["t"], "v": src["v"]}
        assert bytes(m["key"]).decode() == src["s"]
    for r in messages.comments_to_messages(spark, tiny).collect():
        assert avro.decode_comment(bytes(r["value"]))["id"] == r["id"]
    for r in messages.posts_to_submission_messages(spark, tiny).collect():
        assert avro.decode_submission(bytes(r["value"]))["id"] == r["id"]


def test_archive_round_trip(spark, tiny):
    back = sorted((r["frame_seq"], r["pos"], r["s"], r["t"]) for r in messages.archive_raw_trades(spark, tiny).collect())
    want = sorted(
        (r["frame_seq"], r["pos"], r["s"], r["t"]) for r in messages.filter_dictionary_trades(spark, tiny).collect()
    )
    assert back == want


def test_compaction_twice_removes_nothing_more(spark, tiny, tmp_path):
    trades = read_table(spark, tiny, "stored_trades")
    comments = read_table(spark, tiny, "stored_comments")
    first = {r["table_name"]: r for r in streams.compact_tables(spark, trades, comments, str(tmp_path / "a")).collect()}
    live = stored.live_trades(spark, tiny).count()
    future = trades.filter(F.col("written_at") > F.lit("2026-03-10 00:00:00").cast("timestamp")).count()
    assert first["stored_trades"]["rows_after"] == live + future
    from tapeline.sources.writers import read_published

    again = {
        r["table_name"]: r
        for r in streams.compact_tables(
            spark,
            read_published(spark, str(tmp_path / "a" / "stored_trades")),
            read_published(spark, str(tmp_path / "a" / "stored_comments")),
            str(tmp_path / "b"),
        ).collect()
    }
    for name in ("stored_trades", "stored_comments"):
        assert again[name]["expired"] == 0 and again[name]["superseded"] == 0


def test_upsert_is_idempotent(spark, tiny):
    from tapeline.operators import keyed as K

    existing = read_table(spark, tiny, "stored_trades").select(*K.TRADE_COLUMNS)
    incoming = streams.stream_trades_table(spark, tiny).select(*K.TRADE_COLUMNS)
    once = K.upsert(existing, incoming, K.TRADE_KEY, K.trade_order())
    twice = K.upsert(once, incoming, K.TRADE_KEY, K.trade_order())
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_legacy_key_collapse_matches_float32(spark, tiny):
    per_symbol: dict[str, list[int]] = {}
    for r in read_table(spark, tiny, "topic_messages").filter(F.col("topic") == "stockprices").collect():
        if r["value"] is None:
            continue
        try:
            rec = avro.decode_trade(bytes(r["value"]))
        except avro.DecodeError:
            continue
        per_symbol.setdefault(rec["s"], []).append(rec["t"])
    got = {r["symbol"]: r for r in messages.legacy_key_collapse(spark, tiny).collect()}
    assert set(got) == set(per_symbol)
    for sym, ts in per_symbol.items():
        legacy = {math.floor(float(np.float32(t)) / 1000.0) for t in ts}
        row = got[sym]
        assert (row["messages"], row["exact_keys"], row["legacy_keys"]) == (len(ts), len(set(ts)), len(legacy))
        assert row["lost"] == len(set(ts)) - len(legacy)


@pytest.mark.parametrize("alpha", [0.1, 0.5, 0.9, 0.99])
def test_ewma_across_many_chunks(spark, alpha):
    import datetime as dt
    import random

    from tapeline.operators.comments import sentiment_ewma

    rng = random.Random(3)
    t0 = dt.datetime(2026, 3, 9, 10)
    rows = []
    for ticker in ("ORVN", "TERN"):
        n = 2000 if ticker == "ORVN" else 30
        for i in range(n):
            score = None if (i < 3 or rng.random() < 0.1) else round(rng.uniform(-1, 1), 4)
            rows.append((ticker, t0 + dt.timedelta(seconds=i // 2), f"c{i:05d}", score))
    df = spark.createDataFrame(rows, "ticker string, created_utc timestamp, id string, body_sentiment_score double")
    got = {(r["ticker"], r["id"]): r["ewma"] for r in sentiment_ewma(df, alpha).collect()}
    for ticker in ("ORVN", "TERN"):
        x = None
        for t, ts, cid, s in sorted((r for r in rows if r[0] == ticker), key=lambda r: (r[1], r[2])):
            if s is not None:
                x = s if x is None else alpha * s + (1 - alpha) * x
            if x is None:
                assert got[(t, cid)] is None
            else:
                assert got[(t, cid)] == pytest.approx(x, abs=1e-9)
