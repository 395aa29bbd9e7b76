"""Web-server access logs: ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import log_time

MIN_FIELDS = 7


def parse_access_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Split every line at each single space and type fields 0, 1, 3, 5 and 6.

    Adds ``valid``: at least 7 fields and a readable time (four-digit year, else two-digit
    meaning 2000 + yy, UTC).  Values are kept exactly as written.
    """
    f = F.split(F.col(line), " ", -1)
    ts = log_time(F.get(f, 3))
    return df.select(
        "*", F.get(f, 0).alias("ip"), F.get(f, 1).alias("user_id"), ts.alias("ts"),
        F.get(f, 5).alias("method"), F.get(f, 6).alias("url"),
        (F.coalesce(F.size(f) >= MIN_FIELDS, F.lit(False)) & ts.isNotNull()).alias("valid"))


def access_log_outputs(df: DataFrame) -> dict[str, DataFrame]:
    """Parsed requests as the main output; invalid lines with their seq as the quarantine."""
    parsed = parse_access_lines(df)
    return {
        "main": parsed.filter("valid").select("seq", "ip", "user_id", "ts", "method", "url"),
        "quarantine": parsed.filter(~F.col("valid")).select("seq", "line"),
    }
