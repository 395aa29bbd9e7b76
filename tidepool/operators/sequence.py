"""Order-dependent operators over a key: running aggregates and neighbouring rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts each key in one task, so one hot key
(a third of all rows) would sit in one task.  Every operator here works in two levels
instead: rows are cut into ordered buckets per key (a time slot, a sequence range), the
order-dependent work runs inside each (key, bucket), and the value carried in from earlier
buckets comes from one small summary row per (key, bucket).  The summary window per key is
bounded by the number of buckets (the time span divided by the bucket width), not by rows.
The join of rows to their bucket summary is an equi-join on (key, bucket) that adaptive
execution splits when a bucket is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timecols import to_micros

_BUCKET = "_bkt"
_KEY = "_key"
_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def time_bucket(ts: str | Column, width_s: int = 60) -> Column:
    """Bucket by event-time slot: a key spread over a week has 10,080 one-minute buckets."""
    return F.floor(to_micros(ts) / F.lit(width_s * 1_000_000)).cast("long")


def range_bucket(df: DataFrame, col: str, buckets: int = 1 << 14) -> Column:
    """Bucket a long column (such as ``seq``) into at most ``buckets`` equal ranges.

    The bounds come from one small aggregate (two numbers reach the driver).
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo = bounds["lo"] if bounds and bounds["lo"] is not None else 0
    hi = bounds["hi"] if bounds and bounds["hi"] is not None else 0
    width = max(1, (hi - lo) // buckets + 1)
    return F.expr(f"({col} - ({lo})) div {width}")


def _keyed(df: DataFrame, partition_by: Sequence[str], bucket: Column) -> DataFrame:
    """Add the key as one struct, which equals another with a null in the same place, and the bucket."""
    key = F.struct(*partition_by) if partition_by else F.lit(0)
    return df.withColumns({_KEY: key, _BUCKET: bucket})


def _combine(how: str, local: Column, carry: Column) -> Column:
    if how == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if how == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def running_aggs(df: DataFrame, specs: Sequence[tuple[str, str, Column]],
                 partition_by: Sequence[str], order_by: Sequence[Column], bucket: Column,
                 exclusive: bool = False) -> DataFrame:
    """Add one column per ``(out, how, value)``: the ``sum``/``max``/``min`` of ``value`` over
    the rows of the same key up to this one (``exclusive`` leaves the row itself out).

    ``bucket`` must not decrease along ``order_by`` within a key.  A null is a key like others.
    """
    d = _keyed(df, partition_by, bucket)
    for i, (_, _, value) in enumerate(specs):
        d = d.withColumn(f"_val{i}", value)
    end = -1 if exclusive else Window.currentRow
    local_w = Window.partitionBy(_KEY, _BUCKET).orderBy(*order_by) \
                    .rowsBetween(Window.unboundedPreceding, end)
    carry_w = Window.partitionBy(_KEY).orderBy(_BUCKET) \
                    .rowsBetween(Window.unboundedPreceding, -1)
    local = d
    for i, (_, how, _) in enumerate(specs):
        local = local.withColumn(f"_local{i}", _AGGS[how](f"_val{i}").over(local_w))
    totals = d.groupBy(_KEY, _BUCKET).agg(
        *[_AGGS[how](f"_val{i}").alias(f"_tot{i}") for i, (_, how, _) in enumerate(specs)])
    carry = totals.select(_KEY, _BUCKET, *[
        _AGGS[how](f"_tot{i}").over(carry_w).alias(f"_carry{i}")
        for i, (_, how, _) in enumerate(specs)])
    joined = local.join(carry, on=[_KEY, _BUCKET], how="inner")
    for i, (out, how, _) in enumerate(specs):
        joined = joined.withColumn(out, _combine(how, F.col(f"_local{i}"), F.col(f"_carry{i}")))
    drop = [_KEY, _BUCKET] + [f"_{k}{i}" for i in range(len(specs))
                        for k in ("val", "local", "carry")]
    return joined.drop(*drop)


def running_agg(df: DataFrame, value: Column, how: str, partition_by: Sequence[str],
                order_by: Sequence[Column], bucket: Column, out: str,
                exclusive: bool = False) -> DataFrame:
    """One running aggregate; see ``running_aggs``."""
    return running_aggs(df, [(out, how, value)], partition_by, order_by, bucket, exclusive)


def neighbor(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
             bucket: Column, fields: Sequence[str], direction: str = "previous",
             prefix: str | None = None) -> DataFrame:
    """Add the ``fields`` of the previous (or next) row of the same key in ``order_by``
    order, as ``prev_<field>`` (or ``next_<field>``); null where there is none.

    ``order_by`` names ascending columns that break all ties; ``bucket`` must not decrease
    along them.
    """
    previous = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if previous else "next_")
    d = _keyed(df, partition_by, bucket)
    w = Window.partitionBy(_KEY, _BUCKET).orderBy(*[F.col(c) for c in order_by])
    payload = F.struct(*[F.col(c).alias(f"_p_{c}") for c in fields])
    step = F.lag(payload, 1) if previous else F.lead(payload, 1)
    local = d.withColumn("_near", step.over(w))
    edge = F.struct(*[F.col(c).alias(f"_o_{i}") for i, c in enumerate(order_by)], payload.alias("p"))
    edge_agg = F.max(edge) if previous else F.min(edge)
    carry_w = Window.partitionBy(_KEY).orderBy(_BUCKET)
    carry_step = F.lag("_edge", 1) if previous else F.lead("_edge", 1)
    carry = d.groupBy(_KEY, _BUCKET).agg(edge_agg.alias("_edge")) \
             .select(_KEY, _BUCKET, carry_step.over(carry_w)["p"].alias("_carry"))
    joined = local.join(carry, on=[_KEY, _BUCKET], how="inner")
    near = F.coalesce(F.col("_near"), F.col("_carry"))
    for c in fields:
        joined = joined.withColumn(f"{prefix}{c}", near[f"_p_{c}"])
    return joined.drop(_KEY, _BUCKET, "_near", "_carry")


def position(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
             bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of the row within its key in ``order_by`` order."""
    return running_agg(df, F.lit(1).cast("long"), "sum", partition_by, order_by, bucket, out)
