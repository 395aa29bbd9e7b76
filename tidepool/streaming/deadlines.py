"""Keyed processes that wait for something that may never come: a payment, a sensor's next reading."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidepool.functions.timecols import plus_seconds, seconds_between
from tidepool.session import pickle_by_value, ship_package
from tidepool.streaming.buckets import BucketProcess, SettledKeys, as_key, events, process_buckets, table
from tidepool.streaming.sinks import per_batch, write_batch

US = 1_000_000
PAY_WITHIN_S = 900


def _micros(ts: pd.Series) -> list[int]:
    return (pd.to_datetime(ts, utc=True).astype("datetime64[us, UTC]").astype("int64")).tolist()


def _times(us: list[int | None]) -> pd.Series:
    return pd.to_datetime(pd.Series(us, dtype="Int64"), unit="us", utc=True)


def _due_ms(us: int) -> int:
    return -(-us // 1000)


class OrderDeadlines(BucketProcess):
    """Decides each order once: paid, or not paid within the limit of its first creation.

    Rows come in any order until the watermark passes them, so an order is decided when it
    passes the payment or the deadline.  Until then the state holds its first creation and the
    payments that may still turn out to follow it; afterwards only that it is decided.
    """

    schema = "key string, create_us long, pay_us long"

    def __init__(self, within_s: float):
        self.within_us = int(within_s * US)

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.settled = SettledKeys(handle)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        waiting = self.waiting()
        arrived = events(rows, ["key", "event_type", "ts_us", "seq"])
        decided = self.settled.among({event[0] for event in arrived} - waiting.keys())
        for order, kind, ts_us, seq in arrived:
            if order not in decided and kind in ("create", "pay"):
                creates, pays = waiting.setdefault(order, [[], []])
                (creates if kind == "create" else pays).append((ts_us, seq))
        return self._decide(waiting, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._decide(self.waiting(), timerValues.getCurrentWatermarkInMs() * 1000)

    def _decide(self, waiting: dict[str, list], watermark_us: int) -> Iterator[pd.DataFrame]:
        out, left, wake_us = [], {}, []
        for order, (creates, pays) in waiting.items():
            start = min(map(tuple, creates), default=None)
            pays = sorted(set(map(tuple, pays)))
            paid = next((p for p in pays if start and p > start), None)
            if start:
                deadline = start[0] + self.within_us
                due = min(paid[0], deadline) if paid else deadline
                if watermark_us >= due:
                    out.append((order, start[0], paid[0] if paid and paid[0] < deadline else None))
                    self.settled.add(order)
                    continue
                wake_us.append(due)
            # A creation that is yet to come lies after the watermark, and its payment after that.
            needed = [p for p in pays if p == paid or p[0] > watermark_us]
            if start or needed:
                left[order] = [[start] if start else [], needed]
        self.keep(left)
        if wake_us:
            self.handle.registerTimer(_due_ms(min(wake_us)))
        if out:
            yield table(out, self.schema)


def decided_orders_stream(orders: DataFrame, delay: str = "5 seconds", within_s: float = PAY_WITHIN_S) -> DataFrame:
    """Every created order once it is decided: order_id, create_ts and pay_ts, null where no payment
    came less than ``within_s`` after the creation."""
    rows = orders.withWatermark("ts", delay).select(
        "ts", as_key("order_id"), F.unix_micros("ts").alias("ts_us"), "seq", "event_type")
    return process_buckets(rows, OrderDeadlines(within_s), OrderDeadlines.schema).select(
        F.col("key").try_cast("long").alias("order_id"), F.timestamp_micros("create_us").alias("create_ts"),
        F.timestamp_micros("pay_us").alias("pay_ts"))


def start_order_timeouts(orders: DataFrame, output: str, checkpoint: str, delay: str = "5 seconds",
                         within_s: float = PAY_WITHIN_S) -> StreamingQuery:
    """Unpaid orders go to ``output/timeouts``, paid ones with the seconds they took to
    ``output/paid``; each micro-batch has its own folders, so a restart repeats none."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.filter("pay_ts is null").select(
                "order_id", "create_ts", plus_seconds("create_ts", within_s).alias("timeout_ts")),
                f"{output}/timeouts", batch_id)
            write_batch(batch.filter("pay_ts is not null").withColumn(
                "took_s", seconds_between("pay_ts", "create_ts")), f"{output}/paid", batch_id)
        finally:
            batch.unpersist()
    return per_batch(decided_orders_stream(orders, delay, within_s), checkpoint, write)


class Silences(StatefulProcessor):
    """Reports a key from which nothing arrived within the limit after its latest row, by Spark's own clock.

    The deadline is a timer, so it needs no further row of any key.
    """

    def __init__(self, limit_s: float):
        self.limit_us = int(limit_s * US)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "us long")

    def _alerts(self, key, latest: list[int]) -> Iterator[pd.DataFrame]:
        if latest:
            yield pd.DataFrame({"sensor_id": [key[0]] * len(latest), "last_arrived_at": _times(latest),
                                "alert_at": _times([us + self.limit_us for us in latest])})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrivals = {us for batch in rows for us in _micros(batch["arrived_at"])}
        if self.latest.exists():
            arrivals.add(self.latest.get()[0])
        arrivals = sorted(arrivals)
        self.latest.update((arrivals[-1],))
        self.handle.registerTimer((arrivals[-1] + self.limit_us) // 1000 + 1)
        return self._alerts(key, [a for a, b in zip(arrivals, arrivals[1:]) if b - a > self.limit_us])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        if not self.latest.exists() or self.latest.get()[0] + self.limit_us >= now_ms * 1000:
            return iter([])  # a later row has set a later deadline
        latest = self.latest.get()[0]
        self.latest.clear()
        return self._alerts(key, [latest])

    def close(self) -> None:
        pass


def silence_alerts_stream(readings: DataFrame, limit_s: float = 10, wall_clock: bool = False) -> DataFrame:
    """One row per silence of a sensor: sensor_id, last_arrived_at and alert_at, ``limit_s`` later.

    With ``wall_clock`` alerts come as soon as the machine's clock reaches them, even if no sensor
    sends any more; else the newest ``arrived_at`` of all sensors is the clock, which makes a replay
    repeatable.  By that clock a silence is the end of a session window, so no row visits Python.
    """
    rows = readings.select("sensor_id", "arrived_at")
    if wall_clock:
        ship_package(readings.sparkSession)
        pickle_by_value(__name__)
        return rows.groupBy("sensor_id").transformWithStateInPandas(
            Silences(limit_s), "sensor_id string, last_arrived_at timestamp, alert_at timestamp", "Append", "ProcessingTime")
    # Rows at exactly the newest time are still to come.  One that arrives exactly at a session's end
    # still belongs to it, so the limit itself is in time.
    session = F.session_window("arrived_at", f"{int(limit_s * US)} microseconds").alias("session")
    return rows.withWatermark("arrived_at", "1 millisecond").groupBy("sensor_id", session).count().select(
        "sensor_id", plus_seconds("session.end", -limit_s).alias("last_arrived_at"),
        F.col("session.end").alias("alert_at"))
