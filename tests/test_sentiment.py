"""Sentiment scoring: hand-worked cases and a brute-force cross-check."""

from __future__ import annotations

import os
import random

import pytest

from tapeline.operators.sentiment import attach_scores, score_texts
from tapeline.sources.tables import read_table

from .sentiment_reference import score as reference_score

# A tiny lexicon made up for the tests.
TEST_LEXICON = [
    ("good", 2.0, "word"),
    ("bad", -2.5, "word"),
    (":)", 2.0, "word"),
    ("very", 0.293, "booster"),
    ("slightly", -0.293, "dampener"),
    ("not", -0.74, "negator"),
]

CASES = [
    ("good", 0.4588),
    ("bad", -0.5423),
    ("very good", 0.5095),
    ("slightly good", 0.4033),
    ("not good", -0.357),
    ("GOOD day", 0.5766),
    ("good!!", 0.555),
    ("good??", 0.5204),
    ("good but bad", -0.5789),
    ("market opens today", 0.0),
    ("", 0.0),
    ("GOOD", 0.4588),
    ("good :)", 0.7184),
    ("a good", 0.4588),
    ("not very good", -0.4013),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(TEST_LEXICON, "token string, valence double, kind string")


def test_hand_worked_cases(spark, lexicon):
    texts = spark.createDataFrame([(t,) for t, _ in CASES], "body string")
    got = {r["body"]: r["compound"] for r in score_texts(texts, "body", lexicon).collect()}
    for text, want in CASES:
        if text:
            assert got[text] == pytest.approx(want, abs=1e-4), text
        assert reference_score(text, {t: (v, k) for t, v, k in TEST_LEXICON}) == pytest.approx(want, abs=1e-4)


def test_null_and_empty_score_zero(spark, lexicon):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "good")], "k int, body string")
    got = {r["k"]: r["s"] for r in attach_scores(df, [("body", "s")], lexicon).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 0.4588}


def test_matches_brute_force_on_generated_text(spark, lexicon):
    rng = random.Random(7)
    words = ["good", "GOOD", "bad", "BAD", "very", "VERY", "slightly", "not", "but", "But", ":)", "a", "market",
             "good!", "(bad)", "x", "?", "!!", "--", "day", "Not"]
    texts = []
    for _ in range(400):
        n = rng.randint(0, 12)
        texts.append(" ".join(rng.choice(words) for _ in range(n)) + rng.choice(["", "!", "??", "????", "!!!!!"]))
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = {r["body"]: r["compound"] for r in score_texts(df, "body", lexicon).collect()}
    lex = {t: (v, k) for t, v, k in TEST_LEXICON}
    for t in set(texts):
        if t:
            assert got[t] == pytest.approx(reference_score(t, lex), abs=1.5e-4), t


def test_matches_brute_force_on_feed_bodies(spark, tiny):
    lex_df = read_table(spark, tiny, "lexicon")
    lex = {r["token"].lower(): (r["valence"], r["kind"]) for r in lex_df.collect()}
    feed = read_table(spark, tiny, "comment_feed")
    got = score_texts(feed, "body", lex_df).collect()
    assert got
    for r in got:
        assert -1.0 <= r["compound"] <= 1.0
        assert r["compound"] == pytest.approx(reference_score(r["body"], lex), abs=1.5e-4), r["body"][:200]
