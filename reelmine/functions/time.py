"""Rating periods: multi-year buckets of the calendar year a rating was made.

Epoch seconds become ``TIMESTAMP_NTZ`` wall-clock values in UTC, so the year
never depends on the session or JVM time zone. A named zone shifts the wall
clock with ``convert_timezone`` (daylight-saving rules included) before the
year is taken. Buckets align to year 0: with 3-year periods 1995, 1998, 2001...
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH0 = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a
# timestamp can hold. Values outside it have no calendar year.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ts(epoch: str | Column) -> Column:
    """Epoch seconds as a UTC ``TIMESTAMP_NTZ``; null outside years 1..9999."""
    e = _col(epoch)
    return F.when(
        e.between(MIN_EPOCH, MAX_EPOCH), F.timestamp_add("SECOND", e, F.expr(_EPOCH0))
    )


def period_of_ts(ts: str | Column, years: int = 3, tz: str = "UTC") -> Column:
    """Start year of the ``years``-long period holding a UTC NTZ timestamp."""
    t = _col(ts)
    if tz != "UTC":
        t = F.convert_timezone(F.lit("UTC"), F.lit(tz), t)
    y = F.year(t)
    return (F.floor(y / years) * years).cast("int")


def period_of_epoch(epoch: str | Column, years: int = 3, tz: str = "UTC") -> Column:
    """Start year of the period holding an epoch-seconds instant."""
    return period_of_ts(epoch_to_ts(epoch), years, tz)
