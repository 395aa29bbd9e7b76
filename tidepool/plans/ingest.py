"""Ingestion: landed CSV files, raw access-log lines, and merged login sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.windows import top_sliding_counts
from tidepool.session import new_run_dir
from tidepool.sources.access_log import access_log_outputs
from tidepool.sources.landing import load_landed, load_log, parse_landed, quarantine_all
from tidepool.sources.tables import read_table


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def parse_behavior_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed(landing(spark, data_dir), "behavior")["main"]


def parse_ad_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed(landing(spark, data_dir), "ad_clicks")["main"]


def parse_login_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed(landing(spark, data_dir), "logins")["main"]


def parse_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed(landing(spark, data_dir), "orders")["main"]


def parse_receipt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed(landing(spark, data_dir), "receipts")["main"]


def parse_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed(landing(spark, data_dir), "sensors")["main"]


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_all(landing(spark, data_dir))


def load_landed_files(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Load all landed files into the event tables under ``tables`` and return the load log.

    Run again, or as more files arrive, it adds only the new lines.  Without ``tables`` they
    go to a new folder under the shared one.
    """
    lines = landing(spark, data_dir)
    tables = tables or new_run_dir(spark, "landed_tables")
    load_landed(lines, tables)
    return load_log(spark, tables)


def all_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login log and the landed login files as one stream of events, duplicates kept."""
    cols = ["user_id", "ip", "event_type", "ts"]
    from_log = read_table(spark, data_dir, "login_log").select(F.lit("log").alias("source"), *cols)
    from_files = parse_login_files(spark, data_dir).select(F.lit("file").alias("source"), *cols)
    return from_log.unionByName(from_files)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log_outputs(read_table(spark, data_dir, "access_log_lines"))["main"]


def hot_urls(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 5,
             n: int = 3) -> DataFrame:
    """Top 3 URLs per 10 min window sliding by 5 s, from raw log lines; ties by URL."""
    requests = access_log_outputs(read_table(spark, data_dir, "access_log_lines"))["main"]
    return top_sliding_counts(requests, "ts", size_s, slide_s, "url", n) \
        .select("window_end", "rnk", "url", "cnt")


_SPLIT_FIELDS = r"""
WITH d AS (
  SELECT file_name, line_no, any_value(line) AS line FROM landing_lines
  WHERE split_part(file_name, '/', 1) = '{folder}' GROUP BY file_name, line_no),
s AS (
  SELECT *, list_transform(string_split(line, ','),
              lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS f
  FROM d)
"""


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END"


def _dec(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST({expr} AS DOUBLE) END")


def _landing_sql(folder: str, fields: list[tuple[str, str]]) -> str:
    sel, checks = [], [f"len(f) = {len(fields)}"]
    for i, (name, kind) in enumerate(fields, start=1):
        raw = f"f[{i}]"
        if kind == "text":
            sel.append(f"{raw} AS {name}")
            continue
        typed = _dec(raw) if kind == "decimal" else _int(raw)
        checks.append(f"{typed} IS NOT NULL")
        if kind == "epoch":
            sel.append(f"make_timestamp({typed} * 1000000) AS ts")
        else:
            sel.append(f"{typed} AS {name}")
    return (_SPLIT_FIELDS.format(folder=folder) + "SELECT file_name, line_no, " + ", ".join(sel)
            + " FROM s WHERE " + " AND ".join(checks))


def _landing_schemas() -> dict[str, list[tuple[str, str]]]:
    from tidepool.sources.landing import LANDING_SCHEMAS
    return LANDING_SCHEMAS


PARSE_BEHAVIOR_FILES_SQL = _landing_sql("behavior", _landing_schemas()["behavior"])
PARSE_AD_CLICK_FILES_SQL = _landing_sql("ad_clicks", _landing_schemas()["ad_clicks"])
PARSE_LOGIN_FILES_SQL = _landing_sql("logins", _landing_schemas()["logins"])
PARSE_ORDER_FILES_SQL = _landing_sql("orders", _landing_schemas()["orders"])
PARSE_RECEIPT_FILES_SQL = _landing_sql("receipts", _landing_schemas()["receipts"])
PARSE_SENSOR_FILES_SQL = _landing_sql("sensors", _landing_schemas()["sensors"])

ALL_LOGIN_EVENTS_SQL = """
SELECT 'log' AS source, user_id, ip, event_type, ts FROM login_log
UNION ALL
SELECT 'file' AS source, user_id, ip, event_type, ts FROM (""" + PARSE_LOGIN_FILES_SQL + ")"

_ACCESS = r"""
WITH s AS (SELECT seq, line, string_split(line, ' ') AS f FROM access_log_lines),
t AS (
  SELECT *, regexp_extract(f[4],
    '^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}):([0-9]{2}):([0-9]{2}):([0-9]{2})$',
    ['d', 'mo', 'y', 'h', 'mi', 's']) AS p
  FROM s WHERE len(f) >= 7),
u AS (
  SELECT *, try_cast(CASE WHEN length(p.y) = 2 THEN '20' || p.y ELSE p.y END || '-' || p.mo
                      || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s AS TIMESTAMP) AS ts
  FROM t WHERE p.d <> '')
"""

PARSE_ACCESS_LOG_SQL = _ACCESS + """
SELECT seq, f[1] AS ip, f[2] AS user_id, ts, f[6] AS method, f[7] AS url FROM u WHERE ts IS NOT NULL
"""

HOT_URLS_SQL = _ACCESS + """,
c AS (
  SELECT (epoch_us(ts) // 5000000 + j) * 5000000 AS end_us, f[7] AS url, count(*) AS cnt
  FROM u, range(1, 121) r(j) WHERE ts IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(end_us) AS window_end, CAST(rnk AS INTEGER) AS rnk, url, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, url) AS rnk FROM c)
WHERE rnk <= 3
"""


def _quarantine_sql() -> str:
    parts = []
    for folder, fields in _landing_schemas().items():
        checks = []
        for i, (_, kind) in enumerate(fields, start=1):
            if kind == "decimal":
                checks.append(f"{_dec(f'f[{i}]')} IS NULL")
            elif kind != "text":
                checks.append(f"{_int(f'f[{i}]')} IS NULL")
        bad = " OR ".join(checks) if checks else "false"
        parts.append(
            f"SELECT file_name, line_no, line, CASE WHEN len(f) <> {len(fields)} THEN "
            f"'field_count' ELSE 'bad_value' END AS reason FROM q "
            f"WHERE folder = '{folder}' AND (len(f) <> {len(fields)} OR {bad})")
    known = ", ".join(f"'{k}'" for k in _landing_schemas())
    head = r"""
WITH d AS (SELECT file_name, line_no, any_value(line) AS line FROM landing_lines
           GROUP BY file_name, line_no),
q AS (
  SELECT *, split_part(file_name, '/', 1) AS folder,
         list_transform(string_split(line, ','),
           lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS f
  FROM d)
"""
    return head + f"SELECT file_name, line_no, line, 'unknown_schema' AS reason FROM q " \
        f"WHERE folder NOT IN ({known})\nUNION ALL\n" + "\nUNION ALL\n".join(parts)


LANDING_QUARANTINE_SQL = _quarantine_sql()

LOAD_LANDED_FILES_SQL = f"""
WITH ok AS ({" UNION ALL ".join(f"SELECT file_name, line_no FROM ({_landing_sql(f, s)})"
                                for f, s in _landing_schemas().items())}),
every AS (SELECT DISTINCT file_name, line_no FROM landing_lines)
SELECT file_name, count(ok.line_no) AS loaded, count(*) - count(ok.line_no) AS rejected
FROM every LEFT JOIN ok USING (file_name, line_no) GROUP BY file_name
"""
