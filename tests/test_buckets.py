"""Keyed processes that serve many keys in one call, driven without Spark.  All rows are made up."""

import random
from types import SimpleNamespace

import pandas as pd

from tidepool.streaming.deadlines import OrderDeadlines
from tidepool.streaming.payments import PairQueues

S = 1_000_000


class Value:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


class Map(dict):
    containsKey, getValue, updateValue = dict.__contains__, dict.get, dict.__setitem__
    removeKey = dict.__delitem__


class Bucket:
    """One bucket's state and watermark, and the result rows of its calls."""

    def __init__(self, processor):
        self.processor, self.out = processor, []
        processor.init(SimpleNamespace(getValueState=lambda *_: Value(), getMapState=lambda *_: Map(),
                                       registerTimer=lambda ms: None))

    def call(self, columns, rows, watermark_us):
        before = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)
        after = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark_us // 1000)
        found = list(self.processor.handleInputRows((0,), iter([pd.DataFrame(rows, columns=columns)]), before))
        if hasattr(self.processor, "handleExpiredTimer"):
            found += self.processor.handleExpiredTimer((0,), after, None)
        self.out += [tuple(None if pd.isna(v) else v for v in row)
                     for frame in found for row in frame.itertuples(index=False)]


def test_order_deadlines_of_many_orders_in_one_call():
    bucket = Bucket(OrderDeadlines(900))
    columns = ["key", "event_type", "ts_us", "seq"]
    bucket.call(columns, [("1", "create", 10 * S, 1), ("2", "create", 10 * S, 2), ("2", "pay", 20 * S, 3),
                          ("3", "pay", 500 * S, 4), ("4", "create", 10 * S, 5)], 100 * S)
    assert bucket.out == [("2", 10 * S, 20 * S)]
    bucket.call(columns, [("2", "create", 150 * S, 6), ("3", "create", 200 * S, 7), ("4", "pay", 910 * S, 8)], 2000 * S)
    assert sorted(bucket.out) == [("1", 10 * S, None), ("2", 10 * S, 20 * S), ("3", 200 * S, 500 * S),
                                  ("4", 10 * S, None)]


def test_pays_meet_receipts_of_many_transactions_in_one_call():
    bucket = Bucket(PairQueues())
    columns = ["key", "ts_us", "seq", "is_receipt"]
    bucket.call(columns, [("a", 2, 1, False), ("a", 1, 2, False), ("b", 1, 3, True), ("c", 1, 4, True),
                          ("c", 1, 5, False)], 0)
    bucket.call(columns, [("a", 3, 6, True), ("b", 3, 7, False), ("a", 4, 8, True), ("a", 5, 9, True)], 0)
    assert sorted(bucket.out) == [("a", 1, 8), ("a", 2, 6), ("b", 7, 3), ("c", 5, 4)]
    assert dict(bucket.processor.queues) == {("a",): ([], [9])}
