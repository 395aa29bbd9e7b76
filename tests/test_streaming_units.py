"""Per-batch sink logic of the streaming jobs, replayed on purpose.  Rows are made up."""

import datetime as dt

import pytest

from tidepool import schemas
from tidepool.streaming import ads, payments
from tidepool.streaming.topics import land_batch

T0 = dt.datetime(2024, 3, 4)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def status(spark, table):
    return sorted((r["order_id"], r["status"]) for r in payments.read_status_table(spark, table).collect())


@pytest.fixture
def order_batches(spark):
    rows = [[(1, 10, "create", "", at(0)), (2, 11, "pay", "t", at(5))],
            [(3, 10, "pay", "u", at(100)), (4, 12, "create", "", at(9))],
            [(5, 12, "pay", "v", at(2000))]]
    return [spark.createDataFrame(r, schemas.ORDER_LOG) for r in rows]


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_status_merge_replay_changes_nothing(spark, tmp_path, order_batches, compact_every):
    table = str(tmp_path / "status")
    for i, batch in enumerate(order_batches):
        for _ in range(2):
            payments.merge_order_times(batch, i, table, compact_every)
    assert status(spark, table) == [(10, "paid"), (11, "missing_create"), (12, "paid_late")]


@pytest.mark.parametrize("stopped_at", ["changes", "compacted", "switches"])
def test_status_merge_survives_a_stop(spark, tmp_path, order_batches, monkeypatch, stopped_at):
    table = str(tmp_path / "status")
    payments.merge_order_times(order_batches[0], 0, table, 1)
    write = payments.write_batch

    def stop(df, path, batch_id):
        if path.endswith(stopped_at):
            raise OSError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(payments, "write_batch", stop)
    with pytest.raises(OSError):
        payments.merge_order_times(order_batches[1], 1, table, 1)
    assert {o for o, _ in status(spark, table)} >= {10, 11}
    monkeypatch.undo()
    payments.merge_order_times(order_batches[1], 1, table, 1)
    assert status(spark, table) == [(10, "paid"), (11, "missing_create"), (12, "unpaid")]


def test_failed_read_stops_the_merge(spark, tmp_path, order_batches, monkeypatch):
    table = str(tmp_path / "status")
    payments.merge_order_times(order_batches[0], 0, table, 1)

    def fail(*_):
        raise OSError("storage is away")

    monkeypatch.setattr(payments, "read_if_written", fail)
    with pytest.raises(OSError):
        payments.merge_order_times(order_batches[1], 1, table, 1)
    monkeypatch.undo()
    payments.merge_order_times(order_batches[1], 1, table, 1)
    assert status(spark, table) == [(10, "paid"), (11, "missing_create"), (12, "unpaid")]


def test_topic_landing_replay_adds_nothing(spark, tmp_path):
    readings, quarantine = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    batch = spark.createDataFrame([
        ("sensor_raw", 0, 1, "s1", "s1,1709510400,2.5", at(0)),
        ("sensor_raw", 0, 1, "s1", "s1,1709510400,2.5", at(0)),      # delivered twice
        ("sensor_raw", 1, 7, None, "s2, 1709510401 ,3", at(1)),
        ("sensor_raw", 1, 8, None, '{"reading": s2,1709510402,3}', at(2)),
        ("sensor_raw", 1, 8, None, '{"reading": s2,1709510402,3}', at(2))],
        schemas.TOPIC_RECORDS)
    land_batch(batch, 0, readings, quarantine)
    land_batch(batch, 0, readings, quarantine)
    landed = sorted((r["partition"], r["offset"], r["sensor_id"], r["level"])
                    for r in spark.read.parquet(readings).collect())
    assert landed == [(0, 1, "s1", 2.5), (1, 7, "s2", 3.0)]
    assert spark.read.parquet(quarantine).count() == 1
    land_batch(batch, 1, readings, quarantine)                       # delivered again later
    assert spark.read.parquet(readings).count() == 2
    assert spark.read.parquet(quarantine).count() == 1


def test_late_clicks_continue_their_day(spark, tmp_path):
    day, out = 86400, str(tmp_path / "clicks")
    batches = [[(1, 7, 1, "p", "A", at(0)), (2, 7, 1, "p", None, at(1)), (3, 7, 1, "p", "A", at(2))],
               [(4, 7, 1, "p", "A", at(9 * day))],
               [(5, 7, 1, "p", "A", at(3)), (6, 7, 1, "p", None, at(4)), (7, 7, 1, "p", "A", at(5))]]
    for i, rows in enumerate(batches):
        for _ in range(2):                                           # every batch is replayed
            ads.number_batch(spark.createDataFrame(rows, schemas.AD_CLICK_LOG), i, out, limit=3)
    main = {r["seq"]: r["click_no"] for r in spark.read.parquet(f"{out}/main").collect()}
    blocked = {r["seq"]: r["click_no"] for r in spark.read.parquet(f"{out}/blocked").collect()}
    assert main == {1: 1, 2: 1, 3: 2, 4: 1, 6: 2}
    assert blocked == {5: 3, 7: 4}
