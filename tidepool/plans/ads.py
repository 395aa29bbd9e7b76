"""Ad clicks: the per-day click blacklist and unblocked click counts in sliding windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timecols import utc_day
from tidepool.operators.ranking import top_n
from tidepool.operators.routing import split_outputs
from tidepool.operators.sequence import position, range_bucket, running_agg, time_bucket
from tidepool.operators.windows import sliding_counts
from tidepool.sources.tables import read_table

BLOCK_LIMIT = 100
CITY_AD = ("city", "ad_id")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log")


def number_clicks(df: DataFrame, keys: Sequence[str] = CITY_AD, limit: int = BLOCK_LIMIT,
                  block_first: bool = False) -> DataFrame:
    """Number each click within (keys, UTC day) in (ts, seq) order and flag blocked ones.

    ``blocked`` holds from the ``limit``-th click of the day; with ``block_first`` the first
    click of each key and day is diverted as well.  Counting restarts at UTC midnight, so
    replays agree.  Positions are computed per one-minute slot with carried offsets, so a
    key holding most clicks of a day is still spread over many tasks.
    """
    d = df.withColumn("_day", utc_day("ts"))
    numbered = position(d, [*keys, "_day"], [F.col("ts"), F.col("seq")],
                        time_bucket("ts", 60), "click_no")
    blocked = F.col("click_no") >= limit
    if block_first:
        blocked = blocked | (F.col("click_no") == 1)
    return numbered.withColumn("blocked", blocked).drop("_day")


def blacklist_outputs(df: DataFrame, **kw) -> dict[str, DataFrame]:
    """Passing clicks as the main output and blocked clicks as the side output."""
    numbered = number_clicks(df, **kw)
    return split_outputs(numbered, F.when(F.col("blocked"), "blocked").otherwise("main"),
                         ("main", "blocked"))


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with its number within (city, ad, UTC day); the 100th and later blocked."""
    return number_clicks(clicks(spark, data_dir)).select(
        "seq", "user_id", "ad_id", "province", "city", "ts", "click_no", "blocked")


def ad_click_blacklist_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blacklist as originally coded: the first click of each key and day is diverted too."""
    return number_clicks(clicks(spark, data_dir), block_first=True).select(
        "seq", "city", "ad_id", "ts", "click_no", "blocked")


def ad_click_blacklist_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks a user's 100th and later clicks on one ad within a UTC day."""
    return number_clicks(clicks(spark, data_dir), keys=("user_id", "ad_id")).select(
        "seq", "user_id", "ad_id", "ts", "click_no", "blocked")


def blacklist_alerts(numbered: DataFrame, keys: Sequence[str] = CITY_AD,
                     limit: int = BLOCK_LIMIT) -> DataFrame:
    """Side output of the blacklist: one alert per key and day that reached the limit."""
    d = numbered.withColumn("day", utc_day("ts"))
    totals = d.groupBy("day", *keys).agg(F.count(F.lit(1)).alias("clicks"))
    alerts = d.filter(F.col("click_no") == limit).select(
        "day", *keys, F.col("seq").alias("alert_seq"), F.col("ts").alias("alert_ts"))
    return alerts.join(totals, ["day", *keys]).withColumn(
        "blocked", F.col("clicks") - F.lit(limit - 1))


def ad_blacklist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return blacklist_alerts(number_clicks(clicks(spark, data_dir))).select(
        "day", "city", "ad_id", "alert_seq", "alert_ts", "clicks", "blocked")


def unblocked_counts(df: DataFrame, region: str, size_s: int = 3600,
                     slide_s: int = 5) -> DataFrame:
    """Unblocked clicks per (region, ad) in sliding windows; the blacklist runs first.

    Only the clicks before the limit are needed, so those beyond it go before the shuffle.
    """
    passing = top_n(df.withColumn("_day", utc_day("ts")), [*CITY_AD, "_day"], [F.col("ts"), F.col("seq")],
                    BLOCK_LIMIT - 1).filter(F.col(region).isNotNull())
    return sliding_counts(passing, "ts", size_s, slide_s, [region, "ad_id"])


def ad_clicks_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblocked clicks per city (reported as region) and ad, 1 h windows sliding by 5 s."""
    return unblocked_counts(clicks(spark, data_dir), "city").select(
        "window_end", F.col("city").alias("region"), "ad_id", "cnt")


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblocked clicks per province and ad, 1 h windows sliding by 5 s."""
    return unblocked_counts(clicks(spark, data_dir), "province").select(
        "window_end", "province", "ad_id", "cnt")


def row_watermarks_from(df: DataFrame, delay_s: float = 5.0) -> DataFrame:
    """The watermark each row meets on arrival under a bounded-disorder policy.

    It is the largest ``ts`` among rows that arrived earlier (smaller ``seq``) minus the
    delay: a running maximum over the whole table in arrival order, computed per ``seq``
    range with carried maxima.  A delay of 0 is the per-row (punctuated) policy.
    """
    prior = running_agg(df, F.unix_micros("ts"), "max", [], [F.col("seq")],
                        range_bucket(df, "seq"), "_prior", exclusive=True)
    wm = F.timestamp_micros(F.col("_prior") - F.lit(int(delay_s * 1_000_000)))
    return prior.withColumn("watermark", wm).drop("_prior") \
        .withColumn("behind", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)))


def row_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_watermarks_from(clicks(spark, data_dir)).select("seq", "ts", "watermark", "behind")


AD_CLICK_BLACKLIST_SQL = """
SELECT seq, user_id, ad_id, province, city, ts, click_no, click_no >= 100 AS blocked
FROM (SELECT *, row_number() OVER (PARTITION BY city, ad_id, CAST(ts AS DATE)
                                   ORDER BY ts, seq) AS click_no FROM ad_click_log)
"""

AD_CLICK_BLACKLIST_FIRST_SQL = """
SELECT seq, city, ad_id, ts, click_no, click_no = 1 OR click_no >= 100 AS blocked
FROM (SELECT *, row_number() OVER (PARTITION BY city, ad_id, CAST(ts AS DATE)
                                   ORDER BY ts, seq) AS click_no FROM ad_click_log)
"""

AD_CLICK_BLACKLIST_BY_USER_SQL = """
SELECT seq, user_id, ad_id, ts, click_no, click_no >= 100 AS blocked
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE)
                                   ORDER BY ts, seq) AS click_no FROM ad_click_log)
"""

AD_BLACKLIST_ALERTS_SQL = """
WITH n AS (
  SELECT *, CAST(ts AS DATE) AS day,
         row_number() OVER (PARTITION BY city, ad_id, CAST(ts AS DATE) ORDER BY ts, seq) AS k,
         count(*) OVER (PARTITION BY city, ad_id, CAST(ts AS DATE)) AS clicks
  FROM ad_click_log)
SELECT day, city, ad_id, seq AS alert_seq, ts AS alert_ts, clicks, clicks - 99 AS blocked
FROM n WHERE k = 100
"""

_UNBLOCKED = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY city, ad_id, CAST(ts AS DATE) ORDER BY ts, seq) AS k
  FROM ad_click_log)
"""

AD_CLICKS_BY_REGION_SQL = _UNBLOCKED + """
SELECT make_timestamp((epoch_us(ts) // 5000000 + j) * 5000000) AS window_end, city AS region,
       ad_id, count(*) AS cnt
FROM n, range(1, 721) r(j) WHERE k < 100 GROUP BY ALL
"""

AD_CLICKS_BY_PROVINCE_SQL = _UNBLOCKED + """
SELECT make_timestamp((epoch_us(ts) // 5000000 + j) * 5000000) AS window_end, province, ad_id,
       count(*) AS cnt
FROM n, range(1, 721) r(j) WHERE k < 100 AND province IS NOT NULL GROUP BY ALL
"""

ROW_WATERMARKS_SQL = """
SELECT seq, ts, wm AS watermark, coalesce(ts < wm, false) AS behind
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - INTERVAL 5 SECOND AS wm FROM ad_click_log)
"""
