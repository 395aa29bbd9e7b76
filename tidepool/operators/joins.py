"""Joins over event time: the interval join, and pairing the n-th rows of two inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.timecols import SECOND_US


def interval_join(left: DataFrame, right: DataFrame, on: Column, left_ts: str, right_ts: str,
                  lower_s: float, upper_s: float) -> DataFrame:
    """Inner join with ``left_ts + lower <= right_ts <= left_ts + upper`` (both inclusive),
    many-to-many.

    Rows meet on the equality in ``on`` and on a time slot as long as the range, so a key that
    repeats very often is spread over its slots and only rows close in time are compared.  A left
    row looks into the two slots that its range touches; a right row lies in one, so no pair
    comes twice.  On streams with watermarks on both sides, the range lets Spark drop join state
    once a row can no longer match.
    """
    lo = F.lit(int(lower_s * SECOND_US))
    hi = F.lit(int(upper_s * SECOND_US))
    gap = F.unix_micros(F.col(right_ts)) - F.unix_micros(F.col(left_ts))
    if left.isStreaming or right.isStreaming:
        cond = on & (F.col(right_ts) >= F.col(left_ts) + F.expr(f"INTERVAL {lower_s} SECONDS")) \
                  & (F.col(right_ts) <= F.col(left_ts) + F.expr(f"INTERVAL {upper_s} SECONDS"))
        return left.join(right, cond, "inner")
    width = max(int((upper_s - lower_s) * SECOND_US), SECOND_US)
    first = F.floor((F.unix_micros(F.col(left_ts)) + lo) / width)
    slots = left.withColumn("_slot", F.explode(F.array(first, first + 1)))
    placed = right.withColumn("_right_slot", F.floor(F.unix_micros(F.col(right_ts)) / width))
    near = (F.col("_slot") == F.col("_right_slot")) & (gap >= lo) & (gap <= hi)
    return slots.join(placed, on & near, "inner").drop("_slot", "_right_slot")
