"""Micro-batches that run again after a failure change nothing.  All rows are made up."""

import datetime as dt

from tidepool.schemas import AD_CLICK_LOG, USER_BEHAVIOR
from tidepool.streaming.ads import count_regions, read_region_counts
from tidepool.streaming.visitors import add_visitors

T0 = dt.datetime(2024, 3, 4, 10)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_region_counts_leave_out_blocked_clicks_and_count_replays_once(spark, tmp_path):
    out = str(tmp_path / "regions")
    batches = [[(1, 1, 7, "p", "c", at(0)), (2, 2, 7, "p", "c", at(1))],
               [(3, 3, 7, "p", "c", at(2)), (4, 3, 8, "p", "c", at(7200))]]
    for i in (0, 0, 1, 1):
        count_regions(spark.createDataFrame(batches[i], AD_CLICK_LOG), i, out, limit=3)
    got = [(r["window_end"], r["ad_id"], r["cnt"]) for r in read_region_counts(spark, out).collect()]
    want = [(at(5 * k), 7, 2) for k in range(1, 721)] + [(at(7200 + 5 * k), 8, 1) for k in range(1, 721)]
    assert sorted(got) == want


def test_visitors_appear_once_an_hour(spark, tmp_path):
    out = str(tmp_path / "visitors")
    batches = [[(1, 1, 5, 5, "pv", at(0)), (2, 2, 5, 5, "buy", at(1))],
               [(3, 1, 5, 5, "pv", at(2)), (4, 3, 5, 5, "pv", at(3)), (5, 1, 5, 5, "pv", at(3600))],
               [(6, 4, 5, 5, "pv", at(4))]]                      # its hour has closed
    for i in (0, 0, 1, 1, 2):
        add_visitors(spark.createDataFrame(batches[i], USER_BEHAVIOR), i, out)
    rows = spark.read.parquet(f"{out}/visitors").collect()
    assert sorted((r["user_id"], r["first_seq"], r["first_ts"]) for r in rows) == [
        (1, 1, at(0)), (1, 5, at(3600)), (2, 2, at(1)), (3, 4, at(3))]
