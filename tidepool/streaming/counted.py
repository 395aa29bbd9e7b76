"""Count windows on streams: the last rows of a key, after every so many of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidepool.session import pickle_by_value, ship_package

WindowFunction = Callable[[dict[str, np.ndarray], np.ndarray], dict[str, np.ndarray]]


class CountWindows(StatefulProcessor):
    """Calls ``function`` on the last ``size`` rows after every ``slide``-th row of a key.

    The state holds the last ``size - 1`` rows and the number of rows so far, however far apart
    the rows are.  All windows that a micro-batch completes are handed over at once.
    """

    def __init__(self, size: int, slide: int, order: str, fields: dict[str, str], function: WindowFunction):
        self.size, self.slide, self.order, self.fields, self.function = size, slide, order, fields, function

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getListState("kept", ", ".join(f"{n} {t}" for n, t in self.fields.items()))
        self.seen = handle.getValueState("seen", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        names = list(self.fields)
        new = pd.concat([batch[names] for batch in rows]).sort_values(self.order)
        kept = pd.DataFrame([tuple(row) for row in self.kept.get()], columns=names)
        seen = self.seen.get()[0] if self.seen.exists() else 0
        both = pd.concat([kept, new], ignore_index=True) if len(kept) else new.reset_index(drop=True)
        self.seen.update((seen + len(new),))
        self.kept.clear()
        if self.size > 1:
            last = both.tail(self.size - 1)
            self.kept.put(list(zip(*[last[name].tolist() for name in names])))
        ends = len(kept) + np.arange(len(new))
        ends = ends[(seen + 1 + np.arange(len(new))) % self.slide == 0]
        if len(ends):
            at = ends[:, None] + np.arange(1 - self.size, 1)
            windows = {name: both[name].to_numpy()[np.maximum(at, 0)] for name in names}
            out = pd.DataFrame(self.function(windows, at >= 0))
            out.insert(0, "key", key[0])
            yield out

    def close(self) -> None:
        pass


def count_windows_stream(rows: DataFrame, key: str, order: str, values: list[str], size: int, slide: int,
                         function: WindowFunction, schema: str) -> DataFrame:
    """Apply ``function`` to count windows of each ``key``; rows must arrive in ``order``.

    It gets each of ``order`` and ``values`` as an array with a row per window and ``size``
    columns, and a mask that is false where a key hasn't had so many rows yet.  It returns the
    columns of ``schema`` with a value (or masked-out row left away) per window.
    """
    ship_package(rows.sparkSession)
    pickle_by_value(__name__)
    fields = {name: kind for name, kind in rows.dtypes if name in (order, *values)}
    kind = dict(rows.dtypes)[key]
    return rows.groupBy(key).transformWithStateInPandas(
        CountWindows(size, slide, order, fields, function), f"key {kind}, {schema}", "Append", "None") \
        .withColumnRenamed("key", key)


def _readings(readings: DataFrame) -> DataFrame:
    return readings.filter("level is not null").select("sensor_id", "seq", "level", F.unix_micros("ts").alias("ts_us"))


def spike_filter_stream(readings: DataFrame) -> DataFrame:
    """Each reading from a sensor's third on, with the median of its last three levels."""
    def median(windows: dict[str, np.ndarray], present: np.ndarray) -> dict[str, np.ndarray]:
        full = present.all(axis=1)
        level = windows["level"][full].astype(float)
        return {"seq": windows["seq"][full, -1], "ts_us": windows["ts_us"][full, -1], "level": level[:, -1],
                "filtered": np.sort(level, axis=1)[:, 1]}  # NaN sorts last
    found = count_windows_stream(_readings(readings), "sensor_id", "seq", ["level", "ts_us"], 3, 1, median,
                                 "seq long, ts_us long, level double, filtered double")
    return found.select("seq", "sensor_id", F.timestamp_micros("ts_us").alias("ts"), "level", "filtered")


def level_sums_stream(readings: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """After every ``slide``-th reading of a sensor, the sum of its last ``size`` readings at most."""
    def sums(windows: dict[str, np.ndarray], present: np.ndarray) -> dict[str, np.ndarray]:
        rows = np.arange(len(present))
        return {"first_seq": windows["seq"][rows, present.argmax(axis=1)], "last_seq": windows["seq"][:, -1],
                "readings": present.sum(axis=1),
                "level_sum": np.where(present, windows["level"].astype(float), 0).sum(axis=1)}
    return count_windows_stream(_readings(readings), "sensor_id", "seq", ["level"], size, slide, sums,
                                "first_seq long, last_seq long, readings long, level_sum double")
