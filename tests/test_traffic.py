import pytest

from tidepool.plans import traffic as T
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (T.hot_items, T.HOT_ITEMS_SQL),
    (T.hot_items_per_category, T.HOT_ITEMS_PER_CATEGORY_SQL),
    (T.hot_categories, T.HOT_CATEGORIES_SQL),
    (T.hot_items_report, T.HOT_ITEMS_REPORT_SQL),
    (T.page_views, T.PAGE_VIEWS_SQL),
    (T.unique_visitors, T.UNIQUE_VISITORS_SQL),
    (T.unique_visitors_bitmap, T.UNIQUE_VISITORS_BITMAP_SQL),
    (T.new_visitors, T.NEW_VISITORS_SQL),
    (T.behavior_counts_hourly, T.BEHAVIOR_COUNTS_HOURLY_SQL),
    (T.uv_early_firing, T.UV_EARLY_FIRING_SQL),
    (T.dedupe_user_behavior, T.DEDUPE_USER_BEHAVIOR_SQL),
    (T.user_activity_sessions, T.USER_ACTIVITY_SESSIONS_SQL),
    (T.visitor_retention, T.VISITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert assert_same(job(spark, medium_dir), sql, medium_dir) > 0


def test_approx_visitors_within_bounds(spark, medium_dir):
    got = dict((r[0], r[1]) for r in rows_of_spark(T.unique_visitors_approx(spark, medium_dir)))
    exact = dict((r[0], r[1]) for r in rows_of_spark(T.unique_visitors(spark, medium_dir)))
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_bitmap_never_above_exact(spark, medium_dir):
    bitmap = dict((r[0], r[1]) for r in rows_of_spark(T.unique_visitors_bitmap(spark, medium_dir)))
    exact = dict((r[0], r[1]) for r in rows_of_spark(T.unique_visitors(spark, medium_dir)))
    assert all(bitmap[k] <= exact[k] for k in exact)
