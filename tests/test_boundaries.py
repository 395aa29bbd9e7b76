"""Boundary cases on small tables built here.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.plans import ads, ingest, orders, sensors, traffic

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture
def tables(spark, tmp_path):
    """Write the given rows as raw tables of a fresh data folder and return the folder."""
    def write(**rows):
        for name, data in rows.items():
            spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(
                str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_row_on_window_end_and_ties(spark, tables):
    d = tables(user_behavior=[
        (1, 1, 30, 1, "pv", at(3600)),        # exactly on the end of [0:00, 1:00)
        (2, 2, 20, 1, "pv", at(10)), (3, 3, 10, 1, "pv", at(20)),
        (4, 4, 40, 1, "pv", at(30)), (5, 5, 40, 1, "PV", at(40)), (6, 6, 50, 1, "pv ", at(50))])
    out = rows(traffic.hot_items(spark, d), "window_end", "rnk", "item_id", "cnt")
    first = [r[1:] for r in out if r[0] == at(300)]
    assert first == [(1, 10, 1), (2, 20, 1), (3, 40, 1)]    # tie at rank 3 broken by item_id
    assert all(r[2] != 30 for r in out if r[0] <= at(3600))
    assert [r[1:] for r in out if r[0] == at(3900)] == [(1, 30, 1)]   # fewer than 3 items


def test_empty_input_gives_no_rows(spark, tables):
    d = tables(user_behavior=[])
    assert traffic.page_views(spark, d).count() == 0
    assert traffic.hot_items(spark, d).count() == 0


def test_bitmap_collision_and_exact_count(spark, tables):
    d = tables(user_behavior=[(1, 15, 1, 1, "pv", at(5)), (2, 20, 1, 1, "buy", at(6)),
                              (3, 15, 1, 1, "pv", at(3700)),
                              (4, 98765432109876, 1, 1, "pv", at(3800))])
    assert rows(traffic.unique_visitors(spark, d), "window_end", "uv") == \
        [(at(3600), 2), (at(7200), 2)]
    assert rows(traffic.unique_visitors_bitmap(spark, d), "window_end", "uv") == \
        [(at(3600), 1), (at(7200), 2)]


def test_blacklist_limit_midnight_and_city_with_underscore(spark, tables):
    clicks = [(i, 7, 9, "p", "east_harbor", at(i)) for i in range(1, 101)]
    clicks.append((101, 7, 9, "p", "east_harbor", at(86400)))     # next UTC day restarts
    d = tables(ad_click_log=clicks)
    got = {r["seq"]: (r["click_no"], r["blocked"]) for r in ads.ad_click_blacklist(spark, d).collect()}
    assert got[1] == (1, False) and got[2] == (2, False)
    assert got[99] == (99, False) and got[100] == (100, True)
    assert got[101] == (1, False)
    first = {r["seq"]: r["blocked"] for r in ads.ad_click_blacklist_first(spark, d).collect()}
    assert first[1] and not first[2] and first[100] and first[101]
    alerts = ads.ad_blacklist_alerts(spark, d).collect()
    assert [(a["alert_seq"], a["clicks"], a["blocked"]) for a in alerts] == [(100, 100, 1)]


def test_order_status_boundaries(spark, tables):
    d = tables(order_log=[
        (1, 100, "create", "", at(0)), (2, 100, "pay", "a", at(900)),
        (3, 101, "create", "", at(0)), (4, 101, "pay", "b", at(901)),
        (5, 102, "pay", "c", at(10)), (6, 102, "create", "", at(20)),
        (7, 103, "create", "", at(0)), (8, 103, "create", "", at(5)),
        (9, 104, "pay", "d", at(0))])
    status = {r["order_id"]: (r["status"], r["elapsed_s"])
              for r in orders.order_payment_status(spark, d).collect()}
    assert status == {100: ("paid", 900), 101: ("paid_late", 901), 102: ("paid", 10),
                      103: ("unpaid", None), 104: ("missing_create", None)}
    pattern = {r["order_id"]: (r["timed_out"], r["elapsed_s"])
               for r in orders.order_timeout_pattern(spark, d).collect()}
    assert pattern == {100: (True, None), 101: (True, None), 102: (True, None),
                       103: (True, None)}


def test_reconcile_bounds_and_empty_ids(spark, tables):
    d = tables(order_log=[(1, 1, "pay", "t1", at(1000)), (2, 2, "pay", "t2", at(1000)),
                          (3, 3, "create", "", at(1000))],
               receipt_log=[(10, "t1", "w", at(1300)), (11, "t1", "w", at(700)),
                            (12, "t2", "w", at(1301)), (13, "", "w", at(1000))])
    pairs = rows(orders.reconcile_interval(spark, d), "order_seq", "receipt_seq")
    assert pairs == [(1, 10), (1, 11)]
    matched = rows(orders.reconcile_unbounded(spark, d), "pay_seq", "receipt_seq")
    assert matched == [(1, 11), (2, 12)]
    lone = rows(orders.reconcile_unmatched(spark, d), "side", "seq")
    assert lone == [("receipt", 10), ("receipt", 13)]


def test_sensor_alert_rules(spark, tables):
    d = tables(sensor_readings=[
        (1, "a", at(0), 3.0, at(0)), (2, "a", at(1), 3.0, at(1)),   # equal: cancels 1
        (3, "a", at(2), 2.0, at(2)),                                # drop: cancels 2
        (4, "a", at(8), 1.0, at(8)),                                # after 5 s: 3 alerts
        (5, "b", at(0.5), 5.0, at(1)), (6, "b", at(1.5), 6.0, at(2))])
    alerts = rows(sensors.sensor_rising_alert(spark, d), "reading_seq", "alert_ts")
    assert alerts == [(3, at(7)), (4, at(13)), (5, at(5.5)), (6, at(6.5))]
    routes = {r["seq"]: r["route"] for r in sensors.sensor_threshold_split(spark, d).collect()}
    assert routes[5] == "normal" and routes[6] == "high"


def test_count_windows_and_sessions(spark, tables):
    d = tables(sensor_readings=[(i, "s", at(2 * i), float(i), at(2 * i)) for i in range(1, 8)])
    groups = rows(sensors.sensor_count_window(spark, d), "group_no", "level_sum")
    assert groups == [(0, 6.0), (1, 15.0)]                 # reading 7 is an incomplete group
    sliding = rows(sensors.sensor_count_window_sliding(spark, d), "p", "readings", "level_sum")
    assert sliding == [(2, 2, 3.0), (4, 3, 9.0), (6, 3, 15.0)]
    sessions = rows(sensors.sensor_sessions(spark, d), "session_start", "readings")
    assert sessions == [(at(2), 7)]                        # exactly 2 s apart share a session


def test_access_log_parsing(spark, tables):
    d = tables(access_log_lines=[
        (1, "1.2.3.4 - - 04/03/2024:00:00:01 +0000 GET /a"),
        (2, "1.2.3.4 7 - 04/03/24:00:00:02 +0000 get /b?q=1"),
        (3, "1.2.3.4 - - 04/03/2024:00:00:03 +0000 GET"),
        (4, "1.2.3.4  - 04/03/2024:00:00:04 +0000 GET /c"),      # empty user field
        (5, "1.2.3.4 - - 31/02/2024:00:00:05 +0000 GET /d"),
        (6, "1.2.3.4 - - 04/03/2024:00:00:06 +0000 GET /e ")])
    parsed = rows(ingest.parse_access_log(spark, d), "seq", "ts", "method", "url")
    assert parsed == [(1, at(1), "GET", "/a"), (2, at(2), "get", "/b?q=1"),
                      (4, at(4), "GET", "/c"), (6, at(6), "GET", "/e")]


def test_landing_quarantine_reasons(spark, tables):
    d = tables(landing_lines=[
        ("sensors/x.csv", 1, "wl-1, 1709510400 ,2.5\r"), ("sensors/x.csv", 1, "wl-1, 1709510400 ,2.5\r"),
        ("sensors/x.csv", 2, "wl-1,17x,2.5"), ("sensors/x.csv", 3, "wl-1,1709510400"),
        ("sensors/x.csv", 4, "wl-1,1709510400,1e3"), ("other/y.csv", 1, "a,b")])
    good = rows(ingest.parse_sensor_files(spark, d), "line_no", "sensor_id", "level")
    assert good == [(1, "wl-1", 2.5)]
    bad = rows(ingest.landing_quarantine(spark, d), "file_name", "line_no", "reason")
    assert bad == [("other/y.csv", 1, "unknown_schema"), ("sensors/x.csv", 2, "bad_value"),
                   ("sensors/x.csv", 3, "field_count"), ("sensors/x.csv", 4, "bad_value")]


def test_lateness_labels(spark, tables):
    d = tables(sensor_readings=[
        (1, "s", at(20), 1.0, at(20)), (2, "s", at(16), 1.0, at(21)),   # wm 17 >= end 20? no
        (3, "s", at(13), 1.0, at(22)),                                  # wm 17: late, accepted
        (4, "s", at(9), 1.0, at(23))])                                  # wm 17 >= 10 + 3
    labels = rows(sensors.late_row_labels(spark, d), "seq", "label")
    assert labels == [(1, "on_time"), (2, "on_time"), (3, "late_accepted"), (4, "too_late")]
    counts = rows(sensors.window_counts_with_lateness(spark, d), "window_start", "cnt")
    assert counts == [(at(10), 1), (at(15), 1), (at(20), 1)]


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    def snapshot():
        return sorted(map(tuple, ads.ad_click_blacklist(spark, medium_dir).collect())), \
            sorted(map(tuple, sensors.sensor_window_average(spark, medium_dir).collect()))
    before = snapshot()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_a_failed_read_is_not_a_first_batch(spark, tmp_path):
    from tidepool.sources.tables import read_if_written
    assert read_if_written(spark, str(tmp_path / "missing")) is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"deliberately corrupted for this test")
    with pytest.raises(Exception):
        read_if_written(spark, str(broken))


def test_smallest_epoch_and_second_60(spark):
    from tidepool.functions.parsing import log_time
    from tidepool.streaming.topics import parse_sensor_messages
    row = ("t", 0, 1, "s,-9223372036854775808,1.0", None)
    got = parse_sensor_messages(spark.createDataFrame(
        [row], "topic string, partition int, offset long, value string, ts timestamp")).first()
    assert got["ts"] is None
    times = spark.createDataFrame([("04/03/2024:10:00:60",), ("04/03/2024:10:00:59",)], "t string")
    assert [r[0] is None for r in times.select(log_time(F.col("t"))).collect()] == [True, False]
