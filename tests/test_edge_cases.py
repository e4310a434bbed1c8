"""Worked cases: event-time conversions and the tagging rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapeline.functions.times import post_time, trade_time
from tapeline.operators import tickers as TK


def _utc(h, m, s, micro=0):
    return dt.datetime(2023, 11, 14, h, m, s, micro)


@pytest.mark.parametrize(
    "ms, exact, legacy",
    [
        (1700000000123, _utc(22, 13, 20, 123000), _utc(22, 13, 58)),
        (1700000060000, _utc(22, 14, 20), _utc(22, 13, 58)),
        (1700000130000, _utc(22, 15, 30), _utc(22, 16, 9)),
    ],
)
def test_trade_times(spark, ms, exact, legacy):
    df = spark.createDataFrame([(ms,)], "t long")
    row = df.select(trade_time("t").alias("a"), trade_time("t", legacy=True).alias("b")).first()
    assert (row["a"], row["b"]) == (exact, legacy)


@pytest.mark.parametrize(
    "secs, exact, legacy",
    [(1700000063, _utc(22, 14, 23), _utc(22, 13, 20)), (1700000065, _utc(22, 14, 25), _utc(22, 15, 28))],
)
def test_post_times(spark, secs, exact, legacy):
    df = spark.createDataFrame([(secs,)], "s long")
    row = df.select(post_time("s").alias("a"), post_time("s", legacy=True).alias("b")).first()
    assert (row["a"], row["b"]) == (exact, legacy)


# Company names and posts made up for the test.
DICTIONARY = [
    ("Orvane", "ORVN"),
    ("Orvane Systems", "ORVN"),
    ("Tern", "TERN"),
    ("Kestrel.ai", "KSTL"),
    ("Pike & Vale", "PKVL"),
    ("Mürren", "MURN"),
    ("Kettering Mills", "K"),
    ("Veltaro", "VELTA"),
]

CASES = [
    ("$ORVN up", "", "stocks", ["ORVN"]),
    ("ORVN's run", "orvane again", "stocks", ["ORVN"]),
    ("orvn", "", "stocks", []),
    ("ORVN2 ORVN_x éORVN ORVN²", "", "stocks", []),
    ("(ORVN) and #TERN", "", "stocks", ["ORVN", "TERN"]),
    ("VELTA is five letters", "", "stocks", []),
    ("K is one", "", "stocks", ["K"]),
    ("a pattern here", "pre-Tern rally", "stocks", ["TERN"]),
    ("Orvanes", "", "stocks", []),
    ("KESTREL.AI and pike & vale", "", "stocks", ["KSTL", "PKVL"]),
    ("MÜRREN", "", "stocks", ["MURN"]),
    ("Orvane", "Systems", "stocks", ["ORVN"]),
    ("hello", "", "patternhunters", ["TERN"]),
    ("hello", "", "ORVN", []),
    ("hello", None, None, []),
]


def test_ticker_cases(spark):
    tickers = spark.createDataFrame(DICTIONARY, "name string, ticker string")
    posts = spark.createDataFrame(
        [(i, t, x, s) for i, (t, x, s, _) in enumerate(CASES)], "id int, title string, selftext string, subreddit string"
    )
    got = {r["id"]: r["tickers"] for r in TK.extract_tickers(posts, "title", "selftext", "subreddit", tickers).collect()}
    for i, (_, _, _, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_name_matches_are_separate_per_field(spark):
    tickers = spark.createDataFrame(DICTIONARY, "name string, ticker string")
    posts = spark.createDataFrame([(1, "Orvane", "Systems")], "id int, title string, selftext string")
    names = sorted(r["name"] for r in TK.match_names(posts, "id", ["title", "selftext"], tickers).collect())
    assert names == ["Orvane"]


def test_tags_do_not_depend_on_the_size_of_the_dictionary(spark):
    few = spark.createDataFrame(DICTIONARY, "name string, ticker string")
    # Companies made up for the test; none is named in a post.
    others = spark.range(50_000).selectExpr("concat('Orvane Qx', id) AS name", "concat('Q', id) AS ticker")
    posts = spark.createDataFrame(
        [(i, t, x, s) for i, (t, x, s, _) in enumerate(CASES)], "id int, title string, selftext string, subreddit string"
    )
    for tickers in (few, few.unionByName(others)):
        rows = TK.extract_tickers(posts, "title", "selftext", "subreddit", tickers).collect()
        assert [r["tickers"] for r in sorted(rows, key=lambda r: r["id"])] == [want for *_, want in CASES]


def test_names_in_other_cases_and_without_letters(spark):
    # Odd names made up for the test.
    names = ["ΟΔΟΣ", "Weiß & Co", "C++", "&&", r"A\\E.B"]
    tickers = spark.createDataFrame([(n, f"T{i}") for i, n in enumerate(names)], "name string, ticker string")
    texts = ["an οδος here", "WEIẞ & CO", "c++!", "x && y", r"see a\\e.b", "weiß  & co", "a&&b", None, ""]
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, title string")
    found = {tuple(r) for r in TK.match_names(posts, "id", ["title"], tickers).collect()}
    assert found == {(i, n, f"T{i}") for i, n in enumerate(names)}


def test_dictionary_csv_with_byte_order_mark_and_crlf(spark, tmp_path):
    from tapeline.sources.tables import load_tickers

    path = tmp_path / "tickers.csv"
    # A small dictionary file made up for the test.
    path.write_bytes("\ufeffname,ticker\r\nOrvane,ORVN\r\nTern,TERN\r\n".encode("utf-8"))
    rows = sorted(map(tuple, load_tickers(spark, str(path)).collect()))
    assert rows == [("Orvane", "ORVN"), ("Tern", "TERN")]


def test_latest_sentiment_newest_or_legacy_oldest(spark):
    from tapeline.operators.comments import latest_sentiment

    rows = spark.createDataFrame(
        [
            ("ORVN", dt.datetime(2026, 3, 9, 10), "a", 0.1),
            ("ORVN", dt.datetime(2026, 3, 9, 12), "b", 0.2),
            ("ORVN", dt.datetime(2026, 3, 9, 12), "c", None),
        ],
        "ticker string, created_utc timestamp, id string, body_sentiment_score double",
    )
    newest = latest_sentiment(rows).first()
    assert (newest["id"], newest["body_sentiment_score"]) == ("c", None)
    assert latest_sentiment(rows, legacy=True).first()["id"] == "a"
