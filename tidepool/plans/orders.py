"""Orders and payments: payment status, timeouts, and reconciliation with provider receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timecols import seconds_between
from tidepool.operators.joins import interval_join
from tidepool.operators.patterns import pattern_followed_by
from tidepool.operators.routing import split_outputs
from tidepool.operators.sequence import position, time_bucket
from tidepool.sources.tables import read_table

CREATE = "create"
PAY_TIMEOUT_S = 900
RECEIPT_WINDOW_S = 300


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_log")


def order_times(df: DataFrame) -> DataFrame:
    """Per order, its earliest create and earliest pay (any other type)."""
    is_create = F.col("event_type") == CREATE
    return df.groupBy("order_id").agg(
        F.min(F.when(is_create, F.col("ts"))).alias("create_ts"),
        F.min(F.when(~is_create, F.col("ts"))).alias("pay_ts"))


def with_payment_status(times: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """``paid`` when create and pay are at most ``timeout_s`` apart either way, ``paid_late`` when
    further apart, ``unpaid`` with only a create, ``missing_create`` with only a pay."""
    both = F.col("create_ts").isNotNull() & F.col("pay_ts").isNotNull()
    gap = F.abs(F.unix_micros("pay_ts") - F.unix_micros("create_ts"))
    status = (F.when(both & (gap <= F.lit(timeout_s * 1_000_000)), "paid")
              .when(both, "paid_late")
              .when(F.col("create_ts").isNotNull(), "unpaid")
              .otherwise("missing_create"))
    return times.select(
        "order_id", status.alias("status"), "create_ts", "pay_ts",
        F.when(both, (gap / F.lit(1_000_000)).cast("long")).alias("elapsed_s"))


def payment_status_from(df: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """One status per order: one aggregation by order, with map-side partial minima."""
    return with_payment_status(order_times(df), timeout_s)


def payment_status_outputs(df: DataFrame) -> dict[str, DataFrame]:
    """Paid orders (on time or late) as the main output; timeouts as the side output."""
    status = payment_status_from(df)
    route = F.when(F.col("status").isin("paid", "paid_late"), "main").otherwise("timeouts")
    return split_outputs(status, route, ("main", "timeouts"))


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_status_from(order_events(spark, data_dir))


def order_timeout_pattern(spark: SparkSession, data_dir: str,
                          timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """A create followed by a pay within ``timeout_s`` (strict); other orders time out.

    The start is an order's first create in (ts, seq) order and the partner the first later
    pay; orders without a create are absent.
    """
    df = order_events(spark, data_dir)
    m = pattern_followed_by(df, ["order_id"], F.col("event_type") == CREATE,
                            F.col("event_type") == "pay")
    gap_us = F.unix_micros("partner_ts") - F.unix_micros("start_ts")
    matched = F.col("partner_ts").isNotNull() & (gap_us < F.lit(timeout_s * 1_000_000))
    return m.select("order_id", (~matched).alias("timed_out"),
                    F.when(matched, seconds_between("partner_ts", "start_ts")).alias("elapsed_s"))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment status per order with the provider's confirmation of its transaction."""
    df = order_events(spark, data_dir)
    status = payment_status_from(df)
    pay_tx = df.filter(F.col("event_type") != CREATE).groupBy("order_id").agg(
        F.min_by("tx_id", F.struct("ts", "seq")).alias("tx_id"))
    per_tx = receipts(spark, data_dir).groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.min_by("pay_channel", F.struct("ts", "seq")).alias("pay_channel"))
    joined = status.join(pay_tx, "order_id", "left") \
        .join(per_tx.filter(F.col("tx_id") != ""), "tx_id", "left")
    return joined.select("order_id", "status", "tx_id",
                         F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
                         "pay_channel")


def payments(df: DataFrame) -> DataFrame:
    """Order rows that carry a transaction id; creates carry an empty one."""
    return df.filter(F.col("tx_id") != "")


def reconcile_interval_from(orders: DataFrame, rcpts: DataFrame,
                            lower_s: int = -RECEIPT_WINDOW_S,
                            upper_s: int = RECEIPT_WINDOW_S) -> DataFrame:
    """Pays and receipts of one transaction with ``lower <= receipt ts - pay ts <= upper``."""
    left = payments(orders).select("tx_id", "order_id", F.col("seq").alias("order_seq"),
                                   F.col("ts").alias("order_ts"))
    right = rcpts.select(F.col("tx_id").alias("r_tx_id"), F.col("seq").alias("receipt_seq"),
                         F.col("ts").alias("receipt_ts"), "pay_channel")
    pairs = interval_join(left, right, F.col("tx_id") == F.col("r_tx_id"),
                          "order_ts", "receipt_ts", lower_s, upper_s)
    return pairs.select("tx_id", "order_id", "order_seq", "order_ts", "receipt_seq",
                        "receipt_ts", "pay_channel")


def reconcile_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_interval_from(order_events(spark, data_dir), receipts(spark, data_dir))


def numbered_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Pays and receipts, each numbered 1, 2, ... within its tx_id by (ts, seq)."""
    pays = payments(order_events(spark, data_dir))
    rcpts = receipts(spark, data_dir)
    order = [F.col("ts"), F.col("seq")]
    pays = position(pays, ["tx_id"], order, time_bucket("ts", 3600), "n")
    rcpts = position(rcpts, ["tx_id"], order, time_bucket("ts", 3600), "n")
    return (pays.select("tx_id", "n", "seq", "ts"), rcpts.select("tx_id", "n", "seq", "ts"))


def reconcile_unbounded_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The n-th pay of a transaction matches its n-th receipt, with no time limit; rows beyond
    the shorter side are the unmatched side output.  The pairing does not depend on how the
    two inputs interleave."""
    pays, rcpts = numbered_sides(spark, data_dir)
    both = pays.alias("p").join(rcpts.alias("r"), ["tx_id", "n"], "full")
    matched = both.filter(F.col("p.seq").isNotNull() & F.col("r.seq").isNotNull()).select(
        "tx_id", F.col("p.seq").alias("pay_seq"), F.col("r.seq").alias("receipt_seq"))
    lone = both.filter(F.col("p.seq").isNull() | F.col("r.seq").isNull()).select(
        F.when(F.col("r.seq").isNull(), "pay").otherwise("receipt").alias("side"),
        F.coalesce("p.seq", "r.seq").alias("seq"), "tx_id", F.coalesce("p.ts", "r.ts").alias("ts"))
    return {"main": matched, "unmatched": lone}


def reconcile_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_unbounded_outputs(spark, data_dir)["main"]


def reconcile_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_unbounded_outputs(spark, data_dir)["unmatched"]


def payment_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and receipts mapped to one shape, each side with its own projection."""
    order_side = order_events(spark, data_dir).select(
        F.lit("order").alias("source"), "seq", "tx_id", "ts", F.col("event_type").alias("detail"))
    receipt_side = receipts(spark, data_dir).select(
        F.lit("receipt").alias("source"), "seq", "tx_id", "ts",
        F.col("pay_channel").alias("detail"))
    return order_side.unionByName(receipt_side)


ORDER_PAYMENT_STATUS_SQL = """
WITH o AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
         min(ts) FILTER (WHERE event_type <> 'create') AS pay_ts
  FROM order_log GROUP BY order_id),
g AS (SELECT *, abs(epoch_us(pay_ts) - epoch_us(create_ts)) AS gap FROM o)
SELECT order_id,
       CASE WHEN gap IS NOT NULL AND gap <= 900000000 THEN 'paid'
            WHEN gap IS NOT NULL THEN 'paid_late'
            WHEN create_ts IS NOT NULL THEN 'unpaid' ELSE 'missing_create' END AS status,
       create_ts, pay_ts, CAST(gap // 1000000 AS BIGINT) AS elapsed_s
FROM g
"""

ORDER_TIMEOUT_PATTERN_SQL = """
WITH s AS (
  SELECT order_id, arg_min(ts, (ts, seq)) AS st, min((ts, seq)) AS sk
  FROM order_log WHERE event_type = 'create' GROUP BY order_id),
p AS (
  SELECT s.order_id, min(o.ts) AS pt
  FROM s JOIN order_log o ON o.order_id = s.order_id AND o.event_type = 'pay'
       AND (o.ts, o.seq) > s.sk
  GROUP BY s.order_id)
SELECT s.order_id,
       NOT coalesce(epoch_us(p.pt) - epoch_us(s.st) < 900000000, false) AS timed_out,
       CASE WHEN epoch_us(p.pt) - epoch_us(s.st) < 900000000
            THEN CAST((epoch_us(p.pt) - epoch_us(s.st)) // 1000000 AS BIGINT) END AS elapsed_s
FROM s LEFT JOIN p USING (order_id)
"""

ORDER_SETTLEMENT_SQL = """
WITH o AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
         min(ts) FILTER (WHERE event_type <> 'create') AS pay_ts,
         arg_min(tx_id, (ts, seq)) FILTER (WHERE event_type <> 'create') AS tx_id
  FROM order_log GROUP BY order_id),
g AS (SELECT *, abs(epoch_us(pay_ts) - epoch_us(create_ts)) AS gap FROM o),
r AS (SELECT tx_id, count(*) AS receipts, arg_min(pay_channel, (ts, seq)) AS pay_channel
      FROM receipt_log WHERE tx_id <> '' GROUP BY tx_id)
SELECT order_id,
       CASE WHEN gap IS NOT NULL AND gap <= 900000000 THEN 'paid'
            WHEN gap IS NOT NULL THEN 'paid_late'
            WHEN create_ts IS NOT NULL THEN 'unpaid' ELSE 'missing_create' END AS status,
       g.tx_id, coalesce(r.receipts, 0) AS receipts, r.pay_channel
FROM g LEFT JOIN r ON r.tx_id = g.tx_id
"""

RECONCILE_INTERVAL_SQL = """
SELECT o.tx_id, o.order_id, o.seq AS order_seq, o.ts AS order_ts, r.seq AS receipt_seq,
       r.ts AS receipt_ts, r.pay_channel
FROM order_log o JOIN receipt_log r ON r.tx_id = o.tx_id
WHERE o.tx_id <> '' AND r.ts BETWEEN o.ts - INTERVAL 300 SECOND AND o.ts + INTERVAL 300 SECOND
"""

_NUMBERED = """
WITH p AS (SELECT tx_id, seq, ts, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS n
           FROM order_log WHERE tx_id <> ''),
r AS (SELECT tx_id, seq, ts, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS n
      FROM receipt_log)
"""

RECONCILE_UNBOUNDED_SQL = _NUMBERED + """
SELECT p.tx_id, p.seq AS pay_seq, r.seq AS receipt_seq FROM p JOIN r USING (tx_id, n)
"""

RECONCILE_UNMATCHED_SQL = _NUMBERED + """
SELECT 'pay' AS side, p.seq, p.tx_id, p.ts FROM p ANTI JOIN r USING (tx_id, n)
UNION ALL
SELECT 'receipt' AS side, r.seq, r.tx_id, r.ts FROM r ANTI JOIN p USING (tx_id, n)
"""

PAYMENT_EVENT_FEED_SQL = """
SELECT 'order' AS source, seq, tx_id, ts, event_type AS detail FROM order_log
UNION ALL
SELECT 'receipt' AS source, seq, tx_id, ts, pay_channel AS detail FROM receipt_log
"""
