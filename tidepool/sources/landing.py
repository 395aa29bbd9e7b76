"""Landed headerless CSV files, one row per line, typed by the folder's fixed schema.

The folder is the first part of the file name.  Lines are split at every comma; each field
is trimmed of white space (carriage returns included).  Ids and epochs must be signed 64-bit
base-10 integers and levels plain decimals; everything else is text.  A file that landed
twice gives each (file_name, line_no) twice; it is loaded once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import strict_decimal, strict_long, trim_space
from tidepool.sources.tables import read_if_written

# Folder -> fields in order with their kind: "long", "text", "decimal" or "epoch".
LANDING_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "behavior": [("user_id", "long"), ("item_id", "long"), ("category_id", "long"),
                 ("behavior", "text"), ("epoch", "epoch")],
    "ad_clicks": [("user_id", "long"), ("ad_id", "long"), ("province", "text"),
                  ("city", "text"), ("epoch", "epoch")],
    "logins": [("user_id", "long"), ("ip", "text"), ("event_type", "text"), ("epoch", "epoch")],
    "orders": [("order_id", "long"), ("event_type", "text"), ("tx_id", "text"),
               ("epoch", "epoch")],
    "receipts": [("tx_id", "text"), ("pay_channel", "text"), ("epoch", "epoch")],
    "sensors": [("sensor_id", "text"), ("epoch", "epoch"), ("level", "decimal")],
}

# Largest epoch second that still fits a microsecond timestamp.
_MAX_EPOCH_S = 9_223_372_036_853


def folder_of(file_name: F.Column) -> F.Column:
    return F.substring_index(file_name, "/", 1)


def once_per_line(df: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): files landed twice repeat every line exactly."""
    return df.select("file_name", "line_no", "line").distinct()


def _typed(field: F.Column, kind: str) -> F.Column:
    if kind in ("long", "epoch"):
        return strict_long(field)
    if kind == "decimal":
        return strict_decimal(field)
    return field


def _fields(line: F.Column) -> F.Column:
    return F.transform(F.split(line, ",", -1), trim_space)


def _reason(fields: F.Column, folder: str) -> F.Column:
    """Why a line does not fit its folder's schema; null when it does."""
    spec = LANDING_SCHEMAS[folder]
    typed = [_typed(F.get(fields, i), kind).isNotNull() for i, (_, kind) in enumerate(spec) if kind != "text"]
    return F.when(F.size(fields) != len(spec), "field_count") \
            .when(~reduce(lambda a, b: a & b, typed), "bad_value")


def parse_folder(df: DataFrame, folder: str) -> DataFrame:
    """Typed rows of one folder's lines, with ``valid`` and ``reason`` (null when valid)."""
    lines = df.filter(folder_of(F.col("file_name")) == folder)
    split = lines.select("file_name", "line_no", "line", _fields(F.col("line")).alias("_f"))
    cols = []
    for i, (name, kind) in enumerate(LANDING_SCHEMAS[folder]):
        value = _typed(F.get(F.col("_f"), i), kind)
        if kind == "epoch":
            value = F.when(value.between(-_MAX_EPOCH_S, _MAX_EPOCH_S), F.timestamp_seconds(value))
            name = "ts"
        cols.append(value.alias(name))
    return split.select("file_name", "line_no", "line", *cols, _reason(F.col("_f"), folder).alias("reason")) \
                .withColumn("valid", F.col("reason").isNull())


def parse_landed(df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Valid typed rows as the main output and failing lines as the quarantine."""
    parsed = parse_folder(once_per_line(df), folder)
    names = [n if k != "epoch" else "ts" for n, k in LANDING_SCHEMAS[folder]]
    return {"main": parsed.filter("valid").select("file_name", "line_no", *names),
            "quarantine": parsed.filter(~F.col("valid"))
                                .select("file_name", "line_no", "line", "reason")}


def quarantine_all(df: DataFrame) -> DataFrame:
    """Every landed line that fails its folder's schema, with the reason, in one pass."""
    folder = folder_of(F.col("file_name"))
    split = once_per_line(df).withColumn("_f", _fields(F.col("line")))
    reason = F.when(~folder.isin(*LANDING_SCHEMAS), "unknown_schema")
    for name in LANDING_SCHEMAS:
        reason = reason.when(folder == name, _reason(F.col("_f"), name))
    return split.select("file_name", "line_no", "line", reason.alias("reason")).filter("reason is not null")


def _append_new(rows: DataFrame, path: str) -> None:
    """Append the lines that the table does not hold yet.

    A run that was stopped halfway, even while files were being committed, is completed by the
    next one: only lines missing from the table are added.
    """
    written = read_if_written(rows.sparkSession, path)
    if written is not None:
        rows = rows.join(written.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    rows.write.mode("append").parquet(path)


def load_landed(df: DataFrame, tables: str) -> None:
    """Append valid lines as typed rows to ``tables/<folder>``, and the others to
    ``tables/quarantine``.  Lines loaded before are left alone, however often this runs."""
    lines = once_per_line(df).persist()
    try:
        for folder in LANDING_SCHEMAS:
            _append_new(parse_landed(lines, folder)["main"], f"{tables}/{folder}")
        _append_new(quarantine_all(lines), f"{tables}/quarantine")
    finally:
        lines.unpersist()


def load_log(spark: SparkSession, tables: str) -> DataFrame:
    """What each file gave so far: (file_name, loaded, rejected), counted in the tables themselves."""
    rows = [spark.read.parquet(f"{tables}/{name}").select("file_name", F.lit(name != "quarantine").alias("ok"))
            for name in (*LANDING_SCHEMAS, "quarantine")]
    return reduce(DataFrame.unionByName, rows).groupBy("file_name").agg(
        F.count_if("ok").alias("loaded"), F.count_if(~F.col("ok")).alias("rejected"))
