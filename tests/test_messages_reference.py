"""Message-log, frame and price-discussion jobs against reference SQL."""

from __future__ import annotations

import pytest

from tapeline.plans import cross, messages
from tapeline.plans import cross_sql as X
from tapeline.plans import messages_sql as Q

from .support import assert_same_rows, duck

EXACT = {
    "distinct_topics": (messages.distinct_topics, Q.DISTINCT_TOPICS_SQL),
    "offset_gap_check": (messages.offset_gap_check, Q.OFFSET_GAP_CHECK_SQL),
    "drop_producer_retries": (messages.drop_producer_retries, Q.DROP_PRODUCER_RETRIES_SQL),
    "heavy_message_keys": (messages.heavy_message_keys, Q.HEAVY_MESSAGE_KEYS_SQL),
    "parse_trade_frames": (messages.parse_trade_frames, Q.PARSE_TRADE_FRAMES_SQL),
    "filter_dictionary_trades": (messages.filter_dictionary_trades, Q.FILTER_DICTIONARY_TRADES_SQL),
    "classify_frames": (messages.classify_frames, Q.CLASSIFY_FRAMES_SQL),
    "drop_resent_frames": (messages.drop_resent_frames, Q.DROP_RESENT_FRAMES_SQL),
    "sentiment_at_trade_price": (cross.sentiment_at_trade_price, X.SENTIMENT_AT_TRADE_PRICE_SQL),
    "sentiment_vs_next_return": (cross.sentiment_vs_next_return, X.SENTIMENT_VS_NEXT_RETURN_SQL),
    "price_sentiment_correlation": (cross.price_sentiment_correlation, X.PRICE_SENTIMENT_CORRELATION_SQL),
    "hourly_activity_join": (cross.hourly_activity_join, X.HOURLY_ACTIVITY_JOIN_SQL),
    "mention_return_lead_lag": (cross.mention_return_lead_lag, X.MENTION_RETURN_LEAD_LAG_SQL),
}


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = EXACT[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)
