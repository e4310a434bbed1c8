"""Tagging and feed jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tapeline.plans import text
from tapeline.plans import text_sql as Q

from .support import assert_same_rows, duck

EXACT = {
    "load_ticker_dictionary": (text.load_ticker_dictionary, Q.LOAD_TICKER_DICTIONARY_SQL),
    "match_symbols": (text.match_symbols, Q.MATCH_SYMBOLS_SQL),
    "match_names": (text.match_names, Q.MATCH_NAMES_SQL),
    "match_subreddit": (text.match_subreddit, Q.MATCH_SUBREDDIT_SQL),
    "extract_tickers": (text.extract_tickers, Q.EXTRACT_TICKERS_SQL),
    "latest_submission_snapshots": (text.latest_submission_snapshots, Q.LATEST_SUBMISSION_SNAPSHOTS_SQL),
    "orphan_comments": (text.orphan_comments, Q.ORPHAN_COMMENTS_SQL),
    "feed_engagement_growth": (text.feed_engagement_growth, Q.FEED_ENGAGEMENT_GROWTH_SQL),
    "comment_bursts": (text.comment_bursts, Q.COMMENT_BURSTS_SQL),
}


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = EXACT[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)
