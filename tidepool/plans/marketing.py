"""App-marketing events per install channel and behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timecols import utc_day
from tidepool.operators.windows import sliding_counts
from tidepool.sources.tables import read_table


def marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_log")


def marketing_channel_counts(spark: SparkSession, data_dir: str, size_s: int = 3600,
                             slide_s: int = 5) -> DataFrame:
    """Rows per (channel, behaviour) in 1 h windows sliding by 5 s; every behaviour counts
    and a null channel is its own group.  Each row lies in 720 windows, so counts go through
    slide-sized panes and change points rather than 720 copies of every row."""
    return sliding_counts(marketing(spark, data_dir), "ts", size_s, slide_s,
                          ["channel", "behavior"]) \
        .select("window_start", "window_end", "channel", "behavior", "cnt")


def marketing_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per UTC day, channel and behaviour."""
    return marketing(spark, data_dir).groupBy(
        utc_day("ts").alias("day"), "channel", "behavior").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


MARKETING_CHANNEL_COUNTS_SQL = """
SELECT make_timestamp((epoch_us(ts) // 5000000 + j) * 5000000 - 3600000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000 + j) * 5000000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM marketing_log, range(1, 721) r(j) GROUP BY ALL
"""

MARKETING_DAILY_TOTALS_SQL = """
SELECT CAST(ts AS DATE) AS day, channel, behavior, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM marketing_log GROUP BY ALL
"""
