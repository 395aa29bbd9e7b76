import pytest

from tidepool.plans import sensors as S
from tests.oracle import assert_same

CASES = [
    (S.sensor_level_sum, S.SENSOR_LEVEL_SUM_SQL),
    (S.sensor_running_stats, S.SENSOR_RUNNING_STATS_SQL),
    (S.sensor_running_reduce, S.SENSOR_RUNNING_REDUCE_SQL),
    (S.sensor_rising_alert, S.SENSOR_RISING_ALERT_SQL),
    (S.sensor_rising_sustained, S.SENSOR_RISING_SUSTAINED_SQL),
    (S.sensor_threshold_split, S.SENSOR_THRESHOLD_SPLIT_SQL),
    (S.sensor_level_tags, S.SENSOR_LEVEL_TAGS_SQL),
    (S.sensor_sessions, S.SENSOR_SESSIONS_SQL),
    (S.sensor_window_sum, S.SENSOR_WINDOW_SUM_SQL),
    (S.sensor_window_collect, S.SENSOR_WINDOW_COLLECT_SQL),
    (S.sensor_window_average, S.SENSOR_WINDOW_AVERAGE_SQL),
    (S.sensor_count_window, S.SENSOR_COUNT_WINDOW_SQL),
    (S.sensor_count_window_sliding, S.SENSOR_COUNT_WINDOW_SLIDING_SQL),
    (S.arrival_time_window_counts, S.ARRIVAL_TIME_WINDOW_COUNTS_SQL),
    (S.late_row_labels, S.LATE_ROW_LABELS_SQL),
    (S.window_counts_with_lateness, S.WINDOW_COUNTS_WITH_LATENESS_SQL),
    (S.window_updates_with_lateness, S.WINDOW_UPDATES_WITH_LATENESS_SQL),
    (S.sensor_regular_series, S.SENSOR_REGULAR_SERIES_SQL),
    (S.sensor_peaks, S.SENSOR_PEAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert assert_same(job(spark, medium_dir), sql, medium_dir) > 0


def test_window_updates_and_too_late_readings_hold_every_row(spark, medium_dir, tmp_path):
    side = str(tmp_path / "too_late")
    fired = S.window_updates_with_lateness(spark, medium_dir, too_late=side)
    last = fired.groupBy("sensor_id", "window_start").agg({"cnt": "max"}).agg({"max(cnt)": "sum"}).first()[0]
    late = spark.read.parquet(side).count()
    assert late > 0
    assert last + late == S.readings(spark, medium_dir).count()
