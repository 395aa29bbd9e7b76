"""Count windows: groups of a fixed number of consecutive rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequence import position


def tumbling_count_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                          bucket: Column, size: int) -> DataFrame:
    """Add ``group_no`` (from 0) and ``pos`` (from 1): rows ``size*g+1 .. size*g+size`` of a key
    form group ``g``.  Callers keep only groups holding ``size`` rows."""
    numbered = position(df, keys, order_by, bucket, "pos")
    return numbered.withColumn("group_no", F.expr(f"(pos - 1) div {size}"))


def sliding_count_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                         bucket: Column, size: int, slide: int) -> DataFrame:
    """After every ``slide``-th row ``p`` of a key, the group of rows ``max(1, p-size+1) .. p``.

    Each row is copied to the (at most ``size``) groups that cover it, and a group exists
    only when its last row ``p`` does, so no window function spans a whole key.  Adds
    ``p``: the number of the group's last row.
    """
    numbered = position(df, keys, order_by, bucket, "pos")
    candidates = F.filter(F.sequence(F.col("pos"), F.col("pos") + F.lit(size - 1)),
                          lambda p: p % F.lit(slide) == 0)
    return numbered.withColumn("p", F.explode(candidates))
