"""Date and time expressions that always render in UTC, whatever the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where each pattern part stands in 'yyyy-MM-dd HH:mm:ss'.
_PLACES = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}


def _utc_wall(ts: Column) -> Column:
    """The UTC wall clock as a time without zone, which no session setting shifts."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Unix seconds to a timestamp (the instant itself does not depend on a zone)."""
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Render a timestamp in UTC; ``pattern`` is made of yyyy, MM, dd, HH, mm, ss and other text."""
    text = _utc_wall(F.col(ts) if isinstance(ts, str) else ts).cast("string")
    parts = re.split(f"({'|'.join(_PLACES)})", pattern)
    return F.concat(*(F.substring(text, *_PLACES[p]) if p in _PLACES else F.lit(p) for p in parts if p))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _utc_wall(ts).cast("date")


def truncate_seconds(ts: Column | str, unit_seconds: int = 1) -> Column:
    """Truncate an instant to a whole number of seconds (1 = second, 3600 = UTC hour)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if unit_seconds == 1:
        return F.date_trunc("second", ts)
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(unit_seconds)))

