"""Side outputs: one operator feeding several named outputs.

A DataFrame has one output, so a side output is a route column plus one filter per route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_outputs(df: DataFrame, route: Column, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """One DataFrame per route value; each shares the upstream plan."""
    routed = df.withColumn("_route", route)
    return {n: routed.filter(F.col("_route") == n).drop("_route") for n in names}


def with_tags(df: DataFrame, rules: list[tuple[str, Column]], name: str = "tags") -> DataFrame:
    """Give each row every tag whose rule holds, in rule order (split and select)."""
    tags = F.array(*[F.when(rule, F.lit(tag)) for tag, rule in rules])
    return df.withColumn(name, F.filter(tags, lambda t: t.isNotNull()))


def select_tag(df: DataFrame, tag: str, name: str = "tags") -> DataFrame:
    return df.filter(F.array_contains(F.col(name), tag))
