"""Event time: taking it from the data, declaring disorder policies, and lateness.

On tables a watermark is a column (the largest time among earlier arrivals minus the
delay, see ``tidepool.operators.lateness``); on streams it is ``withWatermark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.timecols import SECOND_US
from tidepool.operators.windows import with_tumbling_window


def from_epoch_seconds(c: Column) -> Column:
    return F.timestamp_seconds(c)


def from_epoch_millis(c: Column) -> Column:
    return F.timestamp_millis(c)


def assign_event_time(df: DataFrame, name: str = "ts", seconds: str | None = None,
                      millis: str | None = None, arrival: str | None = None) -> DataFrame:
    """Add the event-time column from epoch seconds, epoch milliseconds, an arrival column,
    or, with none given, the ingestion clock."""
    if seconds:
        return df.withColumn(name, from_epoch_seconds(F.col(seconds)))
    if millis:
        return df.withColumn(name, from_epoch_millis(F.col(millis)))
    if arrival:
        return df.withColumn(name, F.col(arrival))
    return df.withColumn(name, F.current_timestamp())


# Spark treats a time equal to the watermark as late and keeps delays in whole milliseconds, so the
# ascending policy has one of slack: rows carrying the newest time seen so far are still on time.
ASCENDING_SLACK_US = 1000


def with_policy(stream: DataFrame, ts: str = "ts", policy: str = "bounded",
                delay_s: float = 0.0, allowed_lateness_s: float = 0.0) -> DataFrame:
    """Declare an event-time policy on a stream.

    ``ascending``: times never decrease.  ``bounded``: disorder of at most ``delay_s``.
    ``punctuated``: every row moves the watermark to its own time (Spark moves it between
    micro-batches).  ``allowed_lateness_s`` keeps windows open that much longer; with update
    output a window then emits again for each accepted late row.  Periodic refresh is the
    trigger interval of the query.
    """
    base_us = {"ascending": ASCENDING_SLACK_US, "punctuated": 0}.get(
        policy, int(delay_s * SECOND_US))
    total_us = base_us + int(allowed_lateness_s * SECOND_US)
    return stream.withWatermark(ts, f"{total_us} microseconds")


def processing_time_windows(df: DataFrame, size_s: float, arrival: str | None = None) -> DataFrame:
    """Tumbling windows on the clock: on ``arrival`` when given (reproducible), else on the
    time the row is processed."""
    clock = F.col(arrival) if arrival else F.current_timestamp()
    return with_tumbling_window(df.withColumn("_clock", clock), "_clock", size_s).drop("_clock")
