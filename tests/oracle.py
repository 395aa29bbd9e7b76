"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["user_behavior", "access_log_lines", "ad_click_log", "login_log", "order_log",
          "receipt_log", "marketing_log", "sensor_readings", "landing_lines", "topic_records",
          "documents"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", int(v.value // 1000))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=repr)


def _flat(schema) -> bool:
    from pyspark.sql.types import ArrayType, MapType, StructType
    return not any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in schema)


def _select_list(schema) -> str:
    from pyspark.sql.types import DoubleType, FloatType, TimestampType
    out = []
    for f in schema:
        name = f'"{f.name}"'
        if isinstance(f.dataType, TimestampType):
            out.append(f"epoch_us({name}) AS {name}")
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(f"round({name}, 6) AS {name}")
        else:
            out.append(name)
    return ", ".join(out)


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    """Rows of ``spark_df`` equal the rows of ``sql`` as multisets."""
    if _flat(spark_df.schema):
        return _assert_same_in_duckdb(spark_df, sql, data_dir)
    got = rows_of_spark(spark_df)
    want = rows_of_sql(duck(data_dir), sql, spark_df.columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)


def _assert_same_in_duckdb(spark_df, sql: str, data_dir: str) -> int:
    import tempfile
    out = tempfile.mkdtemp(prefix="tidepool-result-")
    spark_df.write.mode("overwrite").parquet(out)
    con = duck(data_dir)
    cols = _select_list(spark_df.schema)
    con.execute(f"CREATE VIEW got AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS SELECT {cols} FROM ({sql})")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) "
                        "LIMIT 5").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) "
                          "LIMIT 5").fetchall()
    if extra or missing or n_got != n_want:
        raise AssertionError(f"{n_got} rows vs {n_want} expected; unexpected {extra}; "
                             f"missing {missing}")
    return n_got
