"""Late data on tables: the watermark each row meets and its lateness label.

A row's watermark is the largest event time among rows that arrived before it (smaller
``seq``) minus the allowed disorder.  With window end ``E`` and allowed lateness ``L`` a row
is ``on_time`` when the watermark is null or below ``E``, ``late_accepted`` below ``E + L``,
and ``too_late`` otherwise; too-late rows form the side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.timecols import SECOND_US
from tidepool.operators.routing import split_outputs
from tidepool.operators.sequence import range_bucket, running_agg
from tidepool.operators.windows import with_tumbling_window


def with_row_watermark(df: DataFrame, delay_s: float, ts: str = "ts",
                       seq: str = "seq") -> DataFrame:
    """Add ``watermark``: the running maximum of ``ts`` over earlier arrivals, minus the delay.

    The maximum is taken per ``seq`` range and carried across ranges, so the whole table is
    never sorted in one task.
    """
    prior = running_agg(df, F.unix_micros(ts), "max", [], [F.col(seq)],
                        range_bucket(df, seq), "_prior", exclusive=True)
    return prior.withColumn(
        "watermark", F.timestamp_micros(F.col("_prior") - F.lit(int(delay_s * SECOND_US)))) \
        .drop("_prior")


def label_lateness(df: DataFrame, size_s: float, delay_s: float, lateness_s: float,
                   ts: str = "ts") -> DataFrame:
    """Add the row's tumbling window, its watermark and ``label``."""
    d = with_tumbling_window(with_row_watermark(df, delay_s, ts), ts, size_s)
    wm = F.unix_micros("watermark")
    end = F.unix_micros("window_end")
    label = (F.when(F.col("watermark").isNull() | (wm < end), "on_time")
             .when(wm < end + F.lit(int(lateness_s * SECOND_US)), "late_accepted")
             .otherwise("too_late"))
    return d.withColumn("label", label)


def lateness_outputs(df: DataFrame, **kw) -> dict[str, DataFrame]:
    """Rows a window still accepts as the main output; too-late rows as the side output."""
    labelled = label_lateness(df, **kw)
    route = F.when(F.col("label") == "too_late", "too_late").otherwise("main")
    return split_outputs(labelled, route, ("main", "too_late"))
