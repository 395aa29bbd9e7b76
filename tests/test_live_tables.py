"""Live tables, deadlines and count windows on streams of a few rows made up here."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from tidepool.operators.event_time import with_policy
from tidepool.schemas import ORDER_LOG, RECEIPT_LOG, SENSOR_READINGS
from tidepool.streaming import counted, deadlines, merged
from tidepool.streaming.payments import start_reconcile_interval_stream
from tidepool.streaming.replay import Replay
from tidepool.streaming.sinks import append_table

T0 = dt.datetime(2024, 3, 4)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def replayed(spark, schema, batches, start):
    """Run a query over batches of rows, restarting it after each one."""
    replay = Replay(spark, "made-up-rows")
    replay.run([{"input": spark.createDataFrame(rows, schema)} for rows in batches],
               lambda r: start(r.stream(schema), r.output, r.checkpoint))
    return replay.output


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_replayed_batches_change_no_merged_table(spark, tmp_path, compact_every):
    table = merged.MergedTable(str(tmp_path / str(compact_every)), lambda rows: rows.groupBy("k").agg(
        F.sum("n").alias("n")), compact_every)
    for i in (0, 0, 1, 1, 2):
        table.add(spark.createDataFrame([("a", 1), ("b", i)], "k string, n long"), i)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 3), ("b", 3)]


@pytest.mark.parametrize("stopped_at", ["changes", "compacted", "switches"])
def test_merged_table_survives_a_stop(spark, tmp_path, monkeypatch, stopped_at):
    table = merged.MergedTable(str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), 1)
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    table.add(one, 0)
    write = merged.write_batch

    def stop(df, path, batch_id):
        if path.endswith(stopped_at):
            raise OSError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(merged, "write_batch", stop)
    with pytest.raises(OSError):
        table.add(one, 1)
    monkeypatch.undo()
    table.add(one, 1)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 2)]


def test_each_order_is_decided_once(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(25), rng.choice(["create", "pay"]), rng.randrange(3000)) for _ in range(90)]
    rows = [(i, order, kind, "", at(t + i * 20)) for i, (order, kind, t) in enumerate(rows)]
    edge = [(200, 90, "create", "", at(5000)), (201, 90, "pay", "", at(5900)),      # 900 s are too many
            (202, 91, "create", "", at(5000)), (203, 91, "pay", "", at(5899)),
            (204, 92, "pay", "", at(5000)), (205, 92, "create", "", at(5000)), (206, 92, "create", "", at(5100))]
    flush = [(999, -1, "flush", "", at(10 ** 6))]
    out = replayed(spark, ORDER_LOG, [rows[:40], rows[40:], edge, flush, [(1000, 92, "create", "", at(10 ** 6 + 9))], flush],
                   lambda *a: deadlines.start_order_timeouts(*a, delay="2 hours"))
    events, want, paid = sorted((r[1], r[4], r[0], r[2]) for r in rows + edge), {}, {}
    for order in {e[0] for e in events}:
        own = [e for e in events if e[0] == order]
        start = next((e for e in own if e[3] == "create"), None)
        pay = next((e for e in own if start and e[3] == "pay" and e[1:3] > start[1:3]), None)
        if start and pay and pay[1] - start[1] < dt.timedelta(seconds=900):
            paid[order] = (pay[1] - start[1]).seconds
        elif start:
            want[order] = start[1]
    got = spark.read.parquet(f"{out}/timeouts").collect()
    assert {r["order_id"]: r["create_ts"] for r in got} == want and len(got) == len(want)
    assert all(r["timeout_ts"] - r["create_ts"] == dt.timedelta(seconds=900) for r in got)
    assert {r["order_id"]: r["took_s"] for r in spark.read.parquet(f"{out}/paid").collect()} == paid


def test_silence_is_noticed_by_the_clock_alone(spark):
    """One reading and no further input: the alert comes once the machine's clock says so."""
    replay = Replay(spark, "silence")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    replay.land(spark.createDataFrame([(1, "s1", now, 1.0, now)], SENSOR_READINGS))
    query = append_table(deadlines.silence_alerts_stream(replay.stream(SENSOR_READINGS), 2, wall_clock=True),
                         replay.output, replay.checkpoint, available_now=False, processing_time="1 second")
    try:
        until, found = time.time() + 90, []
        while not found and time.time() < until:
            time.sleep(1)
            found = spark.read.schema("sensor_id string, last_arrived_at timestamp, alert_at timestamp") \
                .parquet(replay.output).collect() if query.lastProgress else []
    finally:
        query.stop()
    assert [tuple(r) for r in found] == [("s1", now, now + dt.timedelta(seconds=2))]


def test_silences_by_arrival_time_need_no_python(spark):
    batches = [[("a", 0), ("b", 0), (None, 5), ("a", 10)], [("a", 10), ("a", 20.000001), (None, 30)], [("end", 10 ** 6)]]
    plans = []

    def start(rows, output, checkpoint):
        alerts = deadlines.silence_alerts_stream(rows)
        plans.append(alerts._jdf.queryExecution().analyzed().toString())
        return append_table(alerts, output, checkpoint)

    out = replayed(spark, SENSOR_READINGS, [[(i, sensor, T0, None, at(s)) for i, (sensor, s) in enumerate(rows)]
                                            for rows in batches], start)
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert got == {(sensor, at(s), at(s + 10)) for sensor, s in
                   [("a", 10), ("a", 20.000001), ("b", 0), (None, 5), (None, 30)]}
    assert not any("InPySpark" in plan or "InPandas" in plan for plan in plans)


def test_count_windows_carry_over_restarts(spark):
    levels = {"a": [5.0, 1.0, None, 9.0, 2.0, 2.0, 7.0], "b": [3.0, 4.0, 1.0]}
    rows = sorted((i * 3 + (s == "b"), s, T0, level, T0) for s, own in levels.items() for i, level in enumerate(own))
    out = replayed(spark, SENSOR_READINGS, [rows[:3], rows[3:4], rows[4:]],
                   lambda s, o, c: append_table(counted.spike_filter_stream(s), o, c))
    want = []
    for sensor in levels:
        own = [(r[0], r[3]) for r in rows if r[1] == sensor and r[3] is not None]
        want += [(own[i][0], sensor, own[i][1], sorted(level for _, level in own[i - 2:i + 1])[1]) for i in range(2, len(own))]
    assert sorted((r["seq"], r["sensor_id"], r["level"], r["filtered"]) for r in spark.read.parquet(out).collect()) == sorted(want)


def test_equal_times_in_two_batches_are_not_late(spark):
    replay = Replay(spark, "equal-times")
    pays = [[(1, 10, "pay", "t", at(50))], [(2, 11, "pay", "u", at(50))]]
    receipts = [[(1, "t", "card", at(50))], [(2, "u", "card", at(50))]]
    replay.run([{"orders": spark.createDataFrame(o, ORDER_LOG), "receipts": spark.createDataFrame(r, RECEIPT_LOG)}
                for o, r in zip(pays, receipts)], lambda r: start_reconcile_interval_stream(
                    r.stream(ORDER_LOG, "orders"), r.stream(RECEIPT_LOG, "receipts"), r.output, r.checkpoint))
    assert {r["tx_id"] for r in spark.read.parquet(replay.output).collect()} == {"t", "u"}


def test_ascending_policy_keeps_rows_at_the_newest_time(spark):
    out = replayed(spark, "id long, ts timestamp", [[(1, at(5))], [(2, at(5))], [(3, at(4))]], lambda s, o, c: append_table(
        with_policy(s, "ts", "ascending").dropDuplicates(["id", "ts"]), o, c))
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == [1, 2]
