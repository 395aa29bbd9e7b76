"""Event-time windows: tumbling, sliding (through panes) and per-window collection.

Windows are aligned to the Unix epoch and half-open, ``start <= ts < end``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timecols import SECOND_US, floor_micros
from tidepool.operators.ranking import top_n


def with_tumbling_window(df: DataFrame, ts: str | Column, size_s: float,
                         start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window of ``size_s`` seconds that holds ``ts``."""
    us = floor_micros(ts, size_s)
    size_us = int(size_s * SECOND_US)
    return df.withColumn(start, F.timestamp_micros(us)) \
             .withColumn(end, F.timestamp_micros(us + F.lit(size_us)))


def sliding_counts(df: DataFrame, ts: str | Column, size_s: float, slide_s: float,
                   keys: Sequence[str], out: str = "cnt") -> DataFrame:
    """Row counts per key in every sliding window ``[start, start + size)``, start a multiple
    of ``slide``, that holds at least one row.

    Rows are first counted per slide-sized pane (one shuffle with map-side partial counts), so
    what follows grows with the number of non-empty panes, not with the rows.  Each pane becomes
    two change points (+c where its first window ends, -c after its last) and a running sum per
    key gives the count on every stretch of window ends; only stretches with a positive count are
    exploded, so the work is the size of the output.  The running sum is per key, over at most two change points per pane:
    bounded by the time span, however many rows a key holds.
    """
    panes = pane_counts(df, ts, slide_s, keys)
    return windows_from_panes(panes, size_s, slide_s, keys, out)


def pane_counts(df: DataFrame, ts: str | Column, slide_s: float,
                keys: Sequence[str]) -> DataFrame:
    """Rows per key and slide-sized pane: ``(keys..., _pane, _c)``, ``_pane`` the pane start
    in epoch microseconds."""
    return df.groupBy(*keys, floor_micros(ts, slide_s).alias("_pane")) \
        .agg(F.count(F.lit(1)).alias("_c"))


def windows_from_panes(panes: DataFrame, size_s: float, slide_s: float, keys: Sequence[str],
                       out: str = "cnt") -> DataFrame:
    """Sliding-window counts from pane counts ``(keys..., _pane, _c)``; see ``sliding_counts``."""
    return _every_window(_stretches(panes, size_s, slide_s, keys), size_s, slide_s, keys, out)


def _stretches(panes: DataFrame, size_s: float, slide_s: float, keys: Sequence[str]) -> DataFrame:
    """Positive counts ``_v`` of each key, which hold for all windows that end from ``_t`` up to,
    but not at, ``_t_next``."""
    size_us = int(size_s * SECOND_US)
    slide_us = int(slide_s * SECOND_US)
    if size_us % slide_us:
        raise ValueError("the slide must divide the window size")
    keys = list(keys)
    deltas = panes.select(*keys, F.explode(F.array(
        F.struct((F.col("_pane") + F.lit(slide_us)).alias("t"), F.col("_c").alias("d")),
        F.struct((F.col("_pane") + F.lit(size_us + slide_us)).alias("t"),
                 (-F.col("_c")).alias("d")))).alias("_e")) \
        .select(*keys, F.col("_e.t").alias("_t"), F.col("_e.d").alias("_d"))
    change = deltas.groupBy(*keys, "_t").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy("_t")
    return change.select(
        *keys, "_t",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_v"),
        F.lead("_t").over(w).alias("_t_next")).filter(F.col("_v") > 0)


def _every_window(stretches: DataFrame, size_s: float, slide_s: float, keys: Sequence[str],
                  out: str) -> DataFrame:
    size_us = int(size_s * SECOND_US)
    slide_us = int(slide_s * SECOND_US)
    counts = stretches.select(
        *keys, F.col("_v").alias(out),
        F.explode(F.sequence(F.col("_t"), F.col("_t_next") - F.lit(slide_us),
                             F.lit(slide_us))).alias("_end"))
    return counts.select(
        *keys,
        F.timestamp_micros(F.col("_end") - F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(F.col("_end")).alias("window_end"),
        F.col(out).cast("long").alias(out))


def top_sliding_counts(df: DataFrame, ts: str | Column, size_s: float, slide_s: float, key: str,
                       n: int, out: str = "cnt", block: int = 60) -> DataFrame:
    """The ``n`` most frequent values of ``key`` in every sliding window, numbered from 1 as
    ``rnk``; equal counts rank by key.  Same rows as ``top_n`` of ``sliding_counts``.

    Most values never come near the top, so they are dropped before their counts are written out
    for each window.  For every ``block`` of successive windows, the ``n`` values with the highest
    minimum over all of them set a floor: whatever ranks below it has ``n`` better ones in each
    window.
    """
    slide_us = int(slide_s * SECOND_US)
    width = F.lit(block * slide_us)
    stretches = _stretches(pane_counts(df, ts, slide_s, [key]), size_s, slide_s, [key])
    last = F.col("_t_next") - F.lit(slide_us)
    start = F.explode(F.sequence(F.col("_t") - F.pmod("_t", width), last - F.pmod(last, width), width))
    pieces = stretches.select(key, "_v", "_t", "_t_next", start.alias("_block")).select(
        key, "_v", "_block", F.greatest("_t", "_block").alias("_t"),
        F.least("_t_next", F.col("_block") + width).alias("_t_next"))
    throughout = pieces.groupBy(key, "_block").agg(
        F.min("_v").alias("_v"), F.sum(F.col("_t_next") - F.col("_t")).alias("_long")).filter(F.col("_long") == width)
    floor = top_n(throughout, ["_block"], [F.col("_v").desc(), F.col(key).asc()], n, "_rank") \
        .filter(F.col("_rank") == n).select("_block", F.col("_v").alias("_least"), F.col(key).alias("_last"))
    # One row per block of windows: bounded by the time span.
    near = pieces.join(F.broadcast(floor), "_block", "left").filter(
        F.col("_least").isNull() | (F.col("_v") > F.col("_least"))
        | ((F.col("_v") == F.col("_least")) & (F.col(key).isNull() | (F.col(key) <= F.col("_last")))))
    counts = _every_window(near, size_s, slide_s, [key], out)
    return top_n(counts, ["window_end"], [F.col(out).desc(), F.col(key).asc()], n)


def window_collect(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
                   fields: Sequence[str], order: Sequence[str], out: str = "rows") -> DataFrame:
    """All rows of each key and tumbling window as one sorted array, with the bounds.

    The array is the window's content by definition, so it grows with the window; callers
    choose windows whose row count is bounded (a sensor reads at most once a second).
    """
    keyed = with_tumbling_window(df, ts, size_s)
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_f_{c}") for c in fields])
    grouped = keyed.groupBy(*keys, "window_start", "window_end") \
                   .agg(F.sort_array(F.collect_list(payload)).alias("_rows"))
    return grouped.select(
        *keys, "window_start", "window_end",
        F.transform("_rows", lambda r: F.struct(*[r[f"_f_{c}"].alias(c) for c in fields]))
         .alias(out))
