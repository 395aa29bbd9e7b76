"""What shoppers did across the logs: credited ads, item conversion and the daily report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timecols import SECOND_US, floor_micros, utc_day
from tidepool.operators.sequence import running_agg, time_bucket
from tidepool.plans.ads import BLOCK_LIMIT, CITY_AD, clicks
from tidepool.plans.logins import consecutive_fails, logins
from tidepool.plans.orders import (RECEIPT_WINDOW_S, order_events, payment_status_from, payments,
                                   receipts)
from tidepool.plans.traffic import PAGE_VIEW, behavior
from tidepool.session import new_run_dir
from tidepool.sinks.tables import write_table


def credited_clicks(purchases: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """Add to each purchase the last ad click of the same user that is not after it.

    An as-of join without a join of the two sides: both go into one sequence per user, in
    which the newest click is carried forward.  The carry runs per ten-minute slot, so a busy
    user is spread over many tasks.
    """
    click = F.struct(F.col("ts").alias("click_ts"), F.col("seq").alias("click_seq"), "ad_id")
    rows = purchases.select("user_id", "ts", "seq", "item_id", F.lit(1).alias("side"),
                            F.lit(None).cast(ad_clicks.select(click.alias("c")).schema["c"].dataType)
                            .alias("click")) \
        .unionByName(ad_clicks.select("user_id", "ts", "seq", F.lit(None).cast("long").alias("item_id"),
                                      F.lit(0).alias("side"), click.alias("click")))
    carried = running_agg(rows, F.col("click"), "max", ["user_id"], [F.col("ts"), F.col("side"), F.col("seq")],
                          time_bucket("ts", 600), "last")
    return carried.filter("side = 1").select("seq", "user_id", "item_id", "ts", "last.click_seq",
                                             "last.ad_id", "last.click_ts")


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the last ad its buyer clicked before it (or at the same time)."""
    return credited_clicks(behavior(spark, data_dir).filter("behavior = 'buy'"), clicks(spark, data_dir))


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item its viewers, and how many of them put it in the cart or bought it afterwards.

    The first view and the last cart and purchase of a user decide, so rows shrink to one per
    user and item before they are shuffled.
    """
    def when(word: str) -> F.Column:
        return F.when(F.col("behavior") == word, F.col("ts"))

    per_user = behavior(spark, data_dir).filter(F.col("behavior").isin(PAGE_VIEW, "cart", "buy")) \
        .groupBy("item_id", "user_id").agg(F.min(when(PAGE_VIEW)).alias("view"), F.max(when("cart")).alias("cart"),
                                           F.max(when("buy")).alias("buy"))
    return per_user.filter("view is not null").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.expr("cart >= view")).alias("carted"),
        F.count_if(F.expr("buy >= view")).alias("bought"))


def unconfirmed_payments(orders: DataFrame, rcpts: DataFrame, within_s: int = RECEIPT_WINDOW_S) -> DataFrame:
    """Payments without a receipt of their transaction at most ``within_s`` seconds away.

    Receipts are looked up in the payment's time slot and its two neighbours, so a transaction
    id that repeats very often does not have all its rows compared.
    """
    width = F.lit(within_s * SECOND_US)
    slot = floor_micros("ts", within_s)
    found = rcpts.select(F.col("tx_id").alias("_tx"), F.unix_micros("ts").alias("_at"),
                         F.explode(F.array(slot - width, slot, slot + width)).alias("_slot"))
    pays = payments(orders).withColumn("slot", slot)
    return pays.join(found, (F.col("tx_id") == F.col("_tx")) & (F.col("slot") == F.col("_slot"))
                     & (F.abs(F.unix_micros("ts") - F.col("_at")) <= width), "left_anti").drop("slot")


FIGURES = ("page_views", "visitors", "ad_clicks", "blocked_clicks", "login_alerts", "orders", "orders_paid",
           "unconfirmed_payments")


def daily_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per UTC day on which any of the logs has a row; figures without rows are 0."""
    order_rows, receipt_rows = order_events(spark, data_dir), receipts(spark, data_dir)
    login_rows = logins(spark, data_dir)
    per_ad = clicks(spark, data_dir).groupBy(utc_day("ts").alias("day"), *CITY_AD).agg(F.count(F.lit(1)).alias("n"))

    created = payment_status_from(order_rows).filter("create_ts is not null")
    one = F.count(F.lit(1))
    parts = [
        behavior(spark, data_dir).groupBy(utc_day("ts").alias("day")).agg(
            F.count_if(F.col("behavior") == PAGE_VIEW).alias("page_views"),
            F.count_distinct("user_id").alias("visitors")),
        per_ad.groupBy("day").agg(F.sum("n").alias("ad_clicks"),
                                  F.sum(F.greatest(F.col("n") - (BLOCK_LIMIT - 1), F.lit(0))).alias("blocked_clicks")),
        consecutive_fails(login_rows).groupBy(utc_day("second_ts").alias("day")).agg(one.alias("login_alerts")),
        created.groupBy(utc_day("create_ts").alias("day")).agg(
            one.alias("orders"), F.count_if(F.col("status") == "paid").alias("orders_paid")),
        unconfirmed_payments(order_rows, receipt_rows).groupBy(utc_day("ts").alias("day")).agg(
            one.alias("unconfirmed_payments")),
        *[rows.select(utc_day("ts").alias("day")).distinct() for rows in (login_rows, order_rows, receipt_rows)],
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FIGURES])


def daily_shop_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the daily report over all logs as a table and return it.

    Without ``output`` the table goes to a new folder under the shared one.
    """
    output = output or f"{new_run_dir(spark, 'daily_shop_summary')}/report"
    write_table(daily_figures(spark, data_dir), output)
    return spark.read.parquet(output)


AD_PURCHASE_ATTRIBUTION_SQL = """
SELECT b.seq, b.user_id, b.item_id, b.ts, max(c).s AS click_seq, max(c).a AS ad_id, max(c).t AS click_ts
FROM (SELECT * FROM user_behavior WHERE behavior = 'buy') b
LEFT JOIN (SELECT user_id, ts, {'t': ts, 's': seq, 'a': ad_id} AS c FROM ad_click_log) k
  ON k.user_id = b.user_id AND k.ts <= b.ts
GROUP BY ALL
"""

ITEM_CONVERSION_SQL = """
WITH v AS (SELECT user_id, item_id, min(ts) AS seen FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL)
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.user_id) FILTER (b.behavior = 'cart') AS carted,
       count(DISTINCT v.user_id) FILTER (b.behavior = 'buy') AS bought
FROM v LEFT JOIN user_behavior b ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.ts >= v.seen
GROUP BY v.item_id
"""

DAILY_SHOP_SUMMARY_SQL = """
WITH days AS (
  SELECT CAST(ts AS DATE) AS day FROM user_behavior UNION SELECT CAST(ts AS DATE) FROM ad_click_log
  UNION SELECT CAST(ts AS DATE) FROM login_log UNION SELECT CAST(ts AS DATE) FROM order_log
  UNION SELECT CAST(ts AS DATE) FROM receipt_log),
b AS (SELECT CAST(ts AS DATE) AS day, count(*) FILTER (behavior = 'pv') AS page_views,
             count(DISTINCT user_id) AS visitors FROM user_behavior GROUP BY 1),
a AS (SELECT CAST(ts AS DATE) AS day, count(*) AS ad_clicks, count(*) FILTER (k > 99) AS blocked_clicks
      FROM (SELECT ts, row_number() OVER (PARTITION BY city, ad_id, CAST(ts AS DATE)) AS k FROM ad_click_log)
      GROUP BY 1),
l AS (SELECT CAST(n_ts AS DATE) AS day, count(*) AS login_alerts
      FROM (SELECT ts, event_type, lead(ts) OVER w AS n_ts, lead(event_type) OVER w AS n_type FROM login_log
            WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
      WHERE event_type = 'fail' AND n_type = 'fail' AND n_ts - ts < INTERVAL 2 SECOND GROUP BY 1),
o AS (SELECT CAST(c AS DATE) AS day, count(*) AS orders,
             count(*) FILTER (abs(epoch_us(p) - epoch_us(c)) <= 900000000) AS orders_paid
      FROM (SELECT min(ts) FILTER (event_type = 'create') AS c, min(ts) FILTER (event_type <> 'create') AS p
            FROM order_log GROUP BY order_id) WHERE c IS NOT NULL GROUP BY 1),
u AS (SELECT CAST(ts AS DATE) AS day, count(*) AS unconfirmed_payments FROM order_log o
      WHERE tx_id <> '' AND NOT EXISTS (
        FROM receipt_log r WHERE r.tx_id = o.tx_id AND r.ts BETWEEN o.ts - INTERVAL 5 MINUTE
                                                             AND o.ts + INTERVAL 5 MINUTE) GROUP BY 1)
SELECT day, coalesce(page_views, 0) AS page_views, coalesce(visitors, 0) AS visitors,
       coalesce(ad_clicks, 0) AS ad_clicks, coalesce(blocked_clicks, 0) AS blocked_clicks,
       coalesce(login_alerts, 0) AS login_alerts, coalesce(orders, 0) AS orders,
       coalesce(orders_paid, 0) AS orders_paid, coalesce(unconfirmed_payments, 0) AS unconfirmed_payments
FROM days LEFT JOIN b USING (day) LEFT JOIN a USING (day) LEFT JOIN l USING (day) LEFT JOIN o USING (day)
LEFT JOIN u USING (day)
"""
