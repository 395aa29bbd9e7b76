"""Fixed schemas of the raw tables.  Nothing is inferred."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(("seq", LongType()), ("user_id", LongType()), ("item_id", LongType()),
                        ("category_id", LongType()), ("behavior", StringType()),
                        ("ts", TimestampType()))
ACCESS_LOG_LINES = _schema(("seq", LongType()), ("line", StringType()))
AD_CLICK_LOG = _schema(("seq", LongType()), ("user_id", LongType()), ("ad_id", LongType()),
                       ("province", StringType()), ("city", StringType()), ("ts", TimestampType()))
LOGIN_LOG = _schema(("seq", LongType()), ("user_id", LongType()), ("ip", StringType()),
                    ("event_type", StringType()), ("ts", TimestampType()))
ORDER_LOG = _schema(("seq", LongType()), ("order_id", LongType()), ("event_type", StringType()),
                    ("tx_id", StringType()), ("ts", TimestampType()))
RECEIPT_LOG = _schema(("seq", LongType()), ("tx_id", StringType()),
                      ("pay_channel", StringType()), ("ts", TimestampType()))
MARKETING_LOG = _schema(("seq", LongType()), ("user_id", StringType()), ("behavior", StringType()),
                        ("channel", StringType()), ("ts", TimestampType()))
SENSOR_READINGS = _schema(("seq", LongType()), ("sensor_id", StringType()), ("ts", TimestampType()),
                          ("level", DoubleType()), ("arrived_at", TimestampType()))
LANDING_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))
TOPIC_RECORDS = _schema(("topic", StringType()), ("partition", IntegerType()),
                        ("offset", LongType()), ("key", StringType()), ("value", StringType()),
                        ("ts", TimestampType()))
DOCUMENTS = _schema(("doc_id", LongType()), ("text", StringType()), ("lang", StringType()),
                    ("source", StringType()), ("n_chars", LongType()))

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "access_log_lines": ACCESS_LOG_LINES,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "marketing_log": MARKETING_LOG,
    "sensor_readings": SENSOR_READINGS,
    "landing_lines": LANDING_LINES,
    "topic_records": TOPIC_RECORDS,
    "documents": DOCUMENTS,
}
