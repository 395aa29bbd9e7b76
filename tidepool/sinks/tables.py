"""Tables and text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write a result as a parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one text column, one record per row (multi-line records stay whole)."""
    df.select(column).write.mode(mode).option("lineSep", "\n").text(path)
