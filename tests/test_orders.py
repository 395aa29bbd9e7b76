import pytest

from tidepool.plans import orders as O
from tests.oracle import assert_same

CASES = [
    (O.order_payment_status, O.ORDER_PAYMENT_STATUS_SQL),
    (O.order_timeout_pattern, O.ORDER_TIMEOUT_PATTERN_SQL),
    (O.order_settlement, O.ORDER_SETTLEMENT_SQL),
    (O.reconcile_interval, O.RECONCILE_INTERVAL_SQL),
    (O.reconcile_unbounded, O.RECONCILE_UNBOUNDED_SQL),
    (O.reconcile_unmatched, O.RECONCILE_UNMATCHED_SQL),
    (O.payment_event_feed, O.PAYMENT_EVENT_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert assert_same(job(spark, medium_dir), sql, medium_dir) > 0
