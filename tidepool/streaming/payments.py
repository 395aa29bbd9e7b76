"""Streaming payment jobs: interval join of pays and receipts, and an order-status table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidepool.plans.orders import RECEIPT_WINDOW_S, order_times, with_payment_status
from tidepool.sources.tables import read_if_written
from tidepool.streaming.buckets import events, process_buckets, table
from tidepool.streaming.sinks import append_table, batch_folder, per_batch, write_batch

COMPACT_EVERY = 100


def reconcile_interval_stream(orders: DataFrame, receipts: DataFrame,
                              delay: str = "1 millisecond",
                              window_s: int = RECEIPT_WINDOW_S) -> DataFrame:
    """Pays and receipts of one transaction at most ``window_s`` apart, as they match.

    Both sides carry a watermark, and the time range lets Spark drop a row from the join
    state once no partner within the range can still arrive.  The watermark stays a millisecond
    behind the newest time, since Spark takes a row with exactly its time for late.
    """
    pays = orders.filter(F.col("tx_id") != "").select(
        "tx_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts")) \
        .withWatermark("order_ts", delay)
    rcpts = receipts.select(F.col("tx_id").alias("r_tx_id"), F.col("seq").alias("receipt_seq"),
                            F.col("ts").alias("receipt_ts")).withWatermark("receipt_ts", delay)
    cond = (F.col("tx_id") == F.col("r_tx_id")) & \
        (F.col("receipt_ts") >= F.col("order_ts") - F.expr(f"INTERVAL {window_s} SECONDS")) & \
        (F.col("receipt_ts") <= F.col("order_ts") + F.expr(f"INTERVAL {window_s} SECONDS"))
    return pays.join(rcpts, cond, "inner").select(
        "tx_id", "order_seq", "receipt_seq", "order_ts", "receipt_ts")


def start_reconcile_interval_stream(orders: DataFrame, receipts: DataFrame, output: str,
                                    checkpoint: str) -> StreamingQuery:
    return append_table(reconcile_interval_stream(orders, receipts), output, checkpoint)


def start_order_status_merge(orders: DataFrame, table: str, checkpoint: str,
                             compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep an order-status table up to date; ``read_status_table`` returns its rows."""
    return per_batch(orders, checkpoint,
                     lambda batch, i: merge_order_times(batch, i, table, compact_every))


def merge_order_times(batch: DataFrame, batch_id: int, table: str,
                      compact_every: int = COMPACT_EVERY) -> None:
    """Merge one micro-batch of order events into the table.

    The batch's earliest create and pay per order go to a folder of their own; readers take the
    minimum over all folders, so a replayed batch changes nothing and no earlier row is ever
    rewritten.  Every ``compact_every`` batches the minima so far are written to a new folder,
    and readers switch to it once it is complete.  Folders it replaces are left in place.
    """
    write_batch(order_times(batch), f"{table}/changes", batch_id)
    if batch_id % compact_every == compact_every - 1:
        compact_order_times(batch.sparkSession, table, batch_id)


def compact_order_times(spark: SparkSession, table: str, batch_id: int) -> None:
    if _compacted_up_to(spark, table) >= batch_id:
        return  # readers may be using this very folder
    write_batch(_merged_times(spark, table), f"{table}/compacted", batch_id)
    write_batch(spark.range(1), f"{table}/switches", batch_id)


def _compacted_up_to(spark: SparkSession, table: str) -> int:
    """The last batch whose compacted folder is complete, or -1."""
    switches = read_if_written(spark, f"{table}/switches")
    return -1 if switches is None else switches.agg(F.max("batch_id")).first()[0]


def _merged_times(spark: SparkSession, table: str) -> DataFrame:
    done = _compacted_up_to(spark, table)
    times = spark.read.parquet(f"{table}/changes").filter(F.col("batch_id") > done).drop("batch_id")
    if done >= 0:
        times = times.unionByName(spark.read.parquet(batch_folder(f"{table}/compacted", done)))
    return times.groupBy("order_id").agg(F.min("create_ts").alias("create_ts"),
                                         F.min("pay_ts").alias("pay_ts"))


def read_status_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per order seen so far, with the columns of the batch job's order status."""
    return with_payment_status(_merged_times(spark, table))


class PairQueues(StatefulProcessor):
    """Two inputs sharing keyed state: pays and receipts of one transaction wait in their
    own queue; each arrival pairs with the oldest waiting row of the other side, and both leave
    the state.  Within a micro-batch rows are taken in (ts, seq) order.

    So the n-th pay meets the n-th receipt, and only one side can be waiting afterwards.
    """

    schema = "tx_id string, pay_seq long, receipt_seq long"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.queues = handle.getMapState("waiting", "tx_id string", "pays array<long>, receipts array<long>")

    def handleInputRows(self, key, rows, timerValues):
        arrived: dict[str, tuple[list, list]] = {}
        for _, seq, tx_id, is_receipt in sorted(events(rows, ["ts_us", "seq", "key", "is_receipt"])):
            arrived.setdefault(tx_id, ([], []))[is_receipt].append(seq)
        pairs = []
        for tx_id, (pays, receipts) in arrived.items():
            held = self.queues.getValue((tx_id,))
            if held:
                pays, receipts = [*held[0], *pays], [*held[1], *receipts]
            n = min(len(pays), len(receipts))
            pairs += [(tx_id, *pair) for pair in zip(pays, receipts)]
            if len(pays) > n or len(receipts) > n:
                self.queues.updateValue((tx_id,), (pays[n:], receipts[n:]))
            elif held:
                self.queues.removeKey((tx_id,))
        if pairs:
            yield table(pairs, self.schema)

    def close(self) -> None:
        pass


def match_unbounded_stream(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays and receipts of one transaction matched with no time limit, each row once."""
    sides = [side.select(F.col("tx_id").alias("key"), "seq", F.unix_micros("ts").alias("ts_us"),
                         F.lit(is_receipt).alias("is_receipt"))
             for side, is_receipt in ((orders.filter(F.col("tx_id") != ""), False),
                                      (receipts.filter("tx_id is not null"), True))]
    return process_buckets(sides[0].unionByName(sides[1]), PairQueues(), PairQueues.schema, "None")


def start_match_unbounded_stream(orders: DataFrame, receipts: DataFrame, output: str,
                                 checkpoint: str) -> StreamingQuery:
    return append_table(match_unbounded_stream(orders, receipts), output, checkpoint)
