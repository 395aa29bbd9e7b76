"""Main and side outputs share no row and together hold every row."""

import pytest

from tidepool.operators.lateness import lateness_outputs
from tidepool.plans import ads, orders, sensors
from tidepool.schemas import SENSOR_READINGS
from tidepool.streaming.replay import Replay
from tidepool.streaming.sensors import periodic_watermark_windows
from tidepool.streaming.sinks import append_table


@pytest.mark.parametrize("read, split, key", [
    (ads.clicks, ads.blacklist_outputs, "seq"),
    (orders.order_events, orders.payment_status_outputs, "order_id"),
    (sensors.readings, sensors.threshold_outputs, "seq"),
    (sensors.readings, lambda df: lateness_outputs(df, size_s=5, delay_s=3, lateness_s=3), "seq"),
], ids=["blacklist", "order status", "threshold", "lateness"])
def test_outputs_are_disjoint_and_complete(spark, medium_dir, read, split, key):
    rows = read(spark, medium_dir)
    outputs = [out.select(key) for out in split(rows).values()]
    assert all(out.count() for out in outputs)
    both = outputs[0].unionByName(outputs[1])
    want = rows.select(key).distinct()
    assert both.count() == want.count() == both.join(want, key).count()


@pytest.mark.parametrize("policy, closed", [("punctuated", 1), ("bounded", 0)])
def test_watermark_policy_decides_when_a_window_closes(spark, policy, closed):
    def reading(seq, second):
        return spark.sql(f"SELECT {seq}L seq, 's' sensor_id, timestamp_seconds({second}) ts, 1D level, "
                         f"timestamp_seconds({second}) arrived_at")

    replay = Replay(spark, "policy")
    replay.run([{"input": reading(1, 0).union(reading(2, 6))}, {"input": reading(3, 7)}],
               lambda r: append_table(periodic_watermark_windows(r.stream(SENSOR_READINGS), policy=policy),
                                      r.output, r.checkpoint))
    written = spark.read.schema("sensor_id string, readings long").parquet(replay.output)
    assert written.count() == closed
