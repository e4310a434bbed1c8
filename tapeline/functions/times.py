"""Event-time conversions for trades (epoch ms) and posts (epoch seconds).

``legacy=True`` reproduces a writer that cast the epoch to a 32-bit float
before converting and kept whole seconds: present-day trade times then
snap to a grid of about 131 s and post times to 128 s, which merges keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_float32(c: Column) -> Column:
    """The value rounded to the nearest 32-bit float, as a double.

    The optimizer folds ``cast(cast(x as float) as double)`` into one cast
    to double, which skips the rounding; ``nanvl`` between the casts keeps
    the float step (the value is never NaN, so it returns it unchanged).
    """
    f = c.cast("float")
    return F.nanvl(f, f).cast("double")


def trade_time(t: str | Column, legacy: bool = False) -> Column:
    """Epoch milliseconds to a UTC timestamp (exact, or the legacy grid)."""
    if not legacy:
        return F.timestamp_millis(_col(t))
    seconds = as_float32(_col(t)) / F.lit(1000.0)
    return F.timestamp_seconds(F.floor(seconds).cast("long"))


def post_time(s: str | Column, legacy: bool = False) -> Column:
    """Epoch seconds to a UTC timestamp (exact, or the legacy grid)."""
    if not legacy:
        return F.timestamp_seconds(_col(s).cast("long"))
    return F.timestamp_seconds(F.floor(as_float32(_col(s))).cast("long"))
