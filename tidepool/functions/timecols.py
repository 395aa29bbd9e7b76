"""Event-time arithmetic on timestamp columns, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def floor_micros(ts: Column | str, step_s: float) -> Column:
    """Start of the ``step_s``-second slot holding ``ts``, in epoch microseconds.

    Slots are aligned to the Unix epoch; ``pmod`` keeps the floor right before 1970 too.
    """
    us = to_micros(ts)
    step = int(step_s * SECOND_US)
    return us - F.pmod(us, F.lit(step))


def slot_start(ts: Column | str, step_s: float) -> Column:
    return F.timestamp_micros(floor_micros(ts, step_s))


def slot_end(ts: Column | str, step_s: float) -> Column:
    return F.timestamp_micros(floor_micros(ts, step_s) + F.lit(int(step_s * SECOND_US)))


def plus_seconds(ts: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(to_micros(ts) + F.lit(int(seconds * SECOND_US)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(to_micros(ts) / F.lit(86_400 * SECOND_US)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = to_micros(later) - to_micros(earlier)
    return (diff / F.lit(SECOND_US)).cast("long")
