import pytest

from tidepool.plans import ingest as I
from tidepool.plans import words as W
from tidepool.sources.landing import load_landed, load_log
from tests.oracle import assert_same

CASES = [
    (I.parse_behavior_files, I.PARSE_BEHAVIOR_FILES_SQL),
    (I.parse_ad_click_files, I.PARSE_AD_CLICK_FILES_SQL),
    (I.parse_login_files, I.PARSE_LOGIN_FILES_SQL),
    (I.parse_order_files, I.PARSE_ORDER_FILES_SQL),
    (I.parse_receipt_files, I.PARSE_RECEIPT_FILES_SQL),
    (I.parse_sensor_files, I.PARSE_SENSOR_FILES_SQL),
    (I.landing_quarantine, I.LANDING_QUARANTINE_SQL),
    (I.load_landed_files, I.LOAD_LANDED_FILES_SQL),
    (I.all_login_events, I.ALL_LOGIN_EVENTS_SQL),
    (I.parse_access_log, I.PARSE_ACCESS_LOG_SQL),
    (I.hot_urls, I.HOT_URLS_SQL),
    (W.word_count, W.WORD_COUNT_SQL),
    (W.word_count_running, W.WORD_COUNT_RUNNING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert assert_same(job(spark, medium_dir), sql, medium_dir) > 0


def test_loading_in_several_runs_adds_every_line_once(spark, small_dir, tmp_path):
    lines, tables = I.landing(spark, small_dir), str(tmp_path / "tables")
    load_landed(lines.filter("line_no % 2 = 0"), tables)
    # What a run leaves behind that was stopped after its first tables.
    half = I.parse_behavior_files(spark, small_dir).filter("line_no % 3 = 0 and line_no % 2 = 1")
    half.write.mode("append").parquet(f"{tables}/behavior")
    for _ in range(2):
        load_landed(lines, tables)
    assert_same(load_log(spark, tables), I.LOAD_LANDED_FILES_SQL, small_dir)
    assert_same(spark.read.parquet(f"{tables}/behavior"), I.PARSE_BEHAVIOR_FILES_SQL, small_dir)
    assert_same(spark.read.parquet(f"{tables}/quarantine"), I.LANDING_QUARANTINE_SQL, small_dir)


def test_words_in_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("one two\r\nTwo  one\rone\ttab".encode())
    (tmp_path / "b.txt").write_bytes("one\n\n".encode())
    got = {r["word"]: r["cnt"] for r in W.word_count_in_files(spark, str(tmp_path)).collect()}
    assert got == {"one": 3, "two": 1, "Two": 1, "one\ttab": 1}
