"""Generic operators on small rows made up for the tests."""

import datetime as dt
import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tidepool.operators.event_time import assign_event_time, processing_time_windows
from tidepool.operators.joins import interval_join
from tidepool.operators.routing import select_tag, split_outputs, with_tags
from tidepool.operators.sequence import neighbor, running_aggs, time_bucket
from tidepool.operators.udf import (MeanAggregate, map_with_task_setup, mergeable_aggregate,
                                    vectorized, window_apply)
from tidepool.operators.windows import sliding_counts

T0 = dt.datetime(2024, 3, 4)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_sliding_counts_match_brute_force(spark):
    data = [(k % 3, k * 7) for k in range(200)]
    df = spark.createDataFrame([(k, at(s)) for k, s in data], "k long, ts timestamp")
    for size in (60, 10, 5):
        want = Counter((k, at(s // 5 * 5 + 5 * j)) for k, s in data for j in range(1, size // 5 + 1))
        got = {(r["k"], r["window_end"]): r["cnt"] for r in sliding_counts(df, "ts", size, 5, ["k"]).collect()}
        assert got == want


def test_task_tear_down_runs_once_a_task_even_on_failure(spark, tmp_path):
    closed = tmp_path / "closed"
    closed.mkdir()

    def work(batch, task):
        if (batch["id"] == 99).any():
            raise ValueError("made up for the test")
        return batch

    def run(n):
        map_with_task_setup(spark.range(0, n, 1, 4), "id long", lambda ctx: f"{n}-{ctx.partitionId()}", work,
                            lambda task: (closed / f"{task}-{uuid.uuid4().hex}").touch()).collect()

    run(40)
    assert sorted(f.name[:4] for f in closed.iterdir()) == ["40-0", "40-1", "40-2", "40-3"]
    with pytest.raises(PythonException):
        run(100)
    assert any(f.name.startswith("100-3") for f in closed.iterdir())


def test_running_and_neighbors_match_brute_force(spark):
    data = [(i % 2, at((i * 37) % 500), i, float((i * 13) % 7)) for i in range(300)]
    df = spark.createDataFrame(data, "k long, ts timestamp, seq long, v double")
    got = running_aggs(df, [("s", "sum", F.col("v")), ("m", "max", F.col("v"))], ["k"],
                       [F.col("ts"), F.col("seq")], time_bucket("ts", 60))
    got = neighbor(got, ["k"], ["ts", "seq"], time_bucket("ts", 60), ["seq"])
    got = {r["seq"]: (r["s"], r["m"], r["prev_seq"]) for r in got.collect()}
    pdf = pd.DataFrame(data, columns=["k", "ts", "seq", "v"]).sort_values(["k", "ts", "seq"])
    for _, g in pdf.groupby("k"):
        prev, total, peak = None, 0.0, None
        for row in g.itertuples():
            total += row.v
            peak = row.v if peak is None else max(peak, row.v)
            assert got[row.seq] == (total, peak, prev)
            prev = row.seq


def test_mergeable_mean_and_window_apply(spark):
    df = spark.createDataFrame([("a", at(i), float(i) if i % 4 else None) for i in range(20)],
                               "sensor string, ts timestamp, level double").repartition(5)
    means = mergeable_aggregate(df, ["sensor"], MeanAggregate("level"), ["string"]).collect()
    vals = [float(i) for i in range(20) if i % 4]
    assert means[0]["avg_value"] == sum(vals) / len(vals) and means[0]["n"] == len(vals)

    def spread(pdf):
        return pd.DataFrame({"window_start": [pdf["window_start"].iloc[0]],
                             "spread": [pdf["level"].max() - pdf["level"].min()]})
    out = window_apply(df, ["sensor"], "ts", 5, spread, "window_start timestamp, spread double")
    assert sorted(r["spread"] for r in out.collect()) == [2.0, 4.0, 4.0, 4.0]


def test_tags_side_outputs_and_vectorized(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 6.0), (3, 9.0)], "seq long, level double")
    tagged = with_tags(df, [("high", F.col("level") > 5), ("critical", F.col("level") > 8)])
    assert [r["seq"] for r in select_tag(tagged, "high").orderBy("seq").collect()] == [2, 3]
    outs = split_outputs(df, F.when(F.col("level") > 5, "high").otherwise("main"), ("main", "high"))
    assert outs["main"].count() == 1 and outs["high"].count() == 2
    doubled = vectorized(lambda s: s * 2, "double")
    assert [r[0] for r in df.select(doubled("level")).orderBy("seq").collect()] == [2.0, 12.0, 18.0]


def test_event_time_assignment_and_clock_windows(spark):
    df = spark.createDataFrame([(1709510400, 1709510400123, at(3))], "s long, ms long, arr timestamp")
    row = assign_event_time(assign_event_time(df, "t1", seconds="s"), "t2", millis="ms").first()
    assert row["t1"] == dt.datetime(2024, 3, 4) and row["t2"].microsecond == 123000
    w = processing_time_windows(df, 5, arrival="arr").first()
    assert (w["window_start"], w["window_end"]) == (at(0), at(5))


def test_null_keys_are_keys_like_others(spark):
    rows = [(i, [None, "a"][i % 2], None, at(i * 40)) for i in range(8)]
    df = spark.createDataFrame(rows, "seq long, k string, j string, ts timestamp")
    total = running_aggs(df, [("n", "sum", F.lit(1))], ["k", "j"], [F.col("seq")], time_bucket("ts"))
    assert sorted((r["seq"], r["n"]) for r in total.collect()) == [(i, i // 2 + 1) for i in range(8)]
    near = neighbor(df, ["k", "j"], ["seq"], time_bucket("ts"), ["seq"])
    assert sorted((r["seq"], r["prev_seq"]) for r in near.collect()) == [(i, i - 2 if i > 1 else None) for i in range(8)]


def test_interval_join_finds_each_pair_once(spark):
    left = [(i, "hot" if i % 3 else None, at(i * 7 % 100 - 30)) for i in range(60)]
    right = [(i, "hot", at(i * 11 % 90 - 40)) for i in range(60)]
    frames = [spark.createDataFrame(rows, f"{s} long, {s}_key string, {s}_ts timestamp") for s, rows in (("l", left), ("r", right))]
    for lower, upper in ((-10, 10), (0, 0), (3, 40)):
        got = interval_join(*frames, F.col("l_key") == F.col("r_key"), "l_ts", "r_ts", lower, upper).collect()
        want = [(i, j) for i, k, t in left for j, _, u in right if k and lower <= (u - t).total_seconds() <= upper]
        assert sorted((r["l"], r["r"]) for r in got) == sorted(want)
