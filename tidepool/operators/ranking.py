"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group in the given order, numbered from 1.

    ``row_number() <= n`` lets Catalyst insert a partial ``WindowGroupLimit`` before the
    shuffle, so each task sends at most ``n`` rows per group: a group as large as the whole
    input still reaches its final task as ``n`` rows per upstream task.  The order must break
    every tie for the result to be deterministic.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
