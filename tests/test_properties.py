"""Properties of last-write-wins reads, checked on generated writes."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapeline.operators import keyed as K
from tapeline.session import RETENTION_SECONDS

T0 = dt.datetime(2026, 3, 9, 12, 0)
AS_OF = dt.datetime(2026, 3, 10, 0, 0)

writes = st.lists(
    st.tuples(
        st.sampled_from(["ORVN", "TERN", "K"]),
        st.integers(min_value=0, max_value=3),  # trade second
        st.floats(min_value=1, max_value=100, allow_nan=False).map(lambda x: round(x, 2)),
        st.one_of(st.none(), st.floats(min_value=0, max_value=10, allow_nan=False).map(lambda x: round(x, 1))),
        st.integers(min_value=-10 * 86400, max_value=2 * 86400),  # written_at offset from as_of
    ),
    max_size=25,
)

SCHEMA = "symbol string, timestamp timestamp, price double, volume double, conditions array<string>, written_at timestamp"


def _rows(ws):
    return [
        (sym, T0 + dt.timedelta(seconds=sec), p, v, None, AS_OF + dt.timedelta(seconds=off))
        for sym, sec, p, v, off in ws
    ]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ws=writes)
def test_live_rows_ignore_replays_and_reapplication(spark, ws):
    df = spark.createDataFrame(_rows(ws), SCHEMA)
    once = sorted(map(tuple, K.live_trades(df, AS_OF).collect()))
    replayed = sorted(map(tuple, K.live_trades(df.unionByName(df), AS_OF).collect()))
    twice = sorted(map(tuple, K.live_trades(K.live_trades(df, AS_OF), AS_OF).collect()))
    assert once == replayed == twice
    # Every live key's row is its newest write at or before as_of, within a week of as_of.
    cutoff = AS_OF - dt.timedelta(seconds=RETENTION_SECONDS)
    for sym, ts, price, volume, _, written in once:
        same = [r for r in _rows(ws) if r[0] == sym and r[1] == ts and r[5] <= AS_OF]
        assert written == max(r[5] for r in same)
        assert written > cutoff
