"""Key-value hashes (such as a Redis hash): field/value upserts, last write wins."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...
    def close(self) -> None: ...


def last_values(df: DataFrame, field: Column, value: Column, order: Column) -> DataFrame:
    """The value each field holds after all writes: the one with the largest ``order``."""
    return df.select(field.alias("field"), value.alias("value"), order.alias("_order")) \
        .groupBy("field").agg(F.max_by("value", "_order").alias("value"))


def upsert_hash(df: DataFrame, name: str, client_factory: Callable[[], HashClient],
                batch_size: int = 500) -> None:
    """Write ``(field, value)`` rows into one hash, in pipelined batches per task.

    ``client_factory`` opens a connection inside each task (connections do not pickle).
    Each field appears once in ``df`` (see ``last_values``), so the order of tasks does not
    matter and a retried task rewrites the same values.
    """
    def write_partition(rows) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for r in rows:
                batch[r["field"]] = r["value"]
                if len(batch) >= batch_size:
                    client.hset_many(name, batch)
                    batch = {}
            if batch:
                client.hset_many(name, batch)
        finally:
            client.close()
    df.select("field", "value").foreachPartition(write_partition)
