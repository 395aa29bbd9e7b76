import datetime as dt

import pytest

from tests.oracle import assert_same
from tidepool.plans import shopping as S
from tidepool.schemas import AD_CLICK_LOG, USER_BEHAVIOR

T0 = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("job, sql", [
    (S.ad_purchase_attribution, S.AD_PURCHASE_ATTRIBUTION_SQL),
    (S.item_conversion, S.ITEM_CONVERSION_SQL),
    (S.daily_shop_summary, S.DAILY_SHOP_SUMMARY_SQL),
])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert assert_same(job(spark, medium_dir), sql, medium_dir) > 0


def test_purchase_takes_the_last_click_up_to_its_own_time(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    buys = spark.createDataFrame([(1, 7, 5, 0, "buy", at(0)), (2, 7, 5, 0, "buy", at(5000)),
                                  (3, 8, 5, 0, "buy", at(0))], USER_BEHAVIOR)
    clicks = spark.createDataFrame([(10, 7, 100, "p", "c", at(0)), (11, 7, 101, "p", "c", at(0)),
                                    (9, 7, 102, "p", "c", at(1)), (12, 8, 103, "p", "c", at(1))], AD_CLICK_LOG)
    got = {r["seq"]: (r["click_seq"], r["ad_id"]) for r in S.credited_clicks(buys, clicks).collect()}
    assert got == {1: (11, 101), 2: (9, 102), 3: (None, None)}
