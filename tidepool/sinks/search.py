"""Search indexes (such as Elasticsearch): bulk indexing under stable document ids."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BulkClient(Protocol):
    def bulk(self, body: str) -> None: ...
    def close(self) -> None: ...


def one_member_documents(df: DataFrame, doc_id: Column, name: Column, value: Column) -> DataFrame:
    """``(doc_id, source)`` rows where the source is the JSON document ``{name: value}``."""
    return df.select(doc_id.alias("doc_id"),
                     F.to_json(F.create_map(name, value), {"ignoreNullFields": "false"})
                     .alias("source"))


def bulk_body(rows: list[tuple[str, str]], index: str) -> str:
    """The newline-delimited bulk request that indexes each document under its id."""
    lines = []
    for doc_id, source in rows:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
        lines.append(source)
    return "\n".join(lines) + "\n"


def bulk_index(df: DataFrame, index: str, client_factory: Callable[[], BulkClient],
               batch_size: int = 1000) -> None:
    """Index ``(doc_id, source)`` rows in bulk requests from each task.

    Documents carry their own id, so a rerun or a retried task overwrites instead of
    duplicating: the sink is idempotent even though delivery is at least once.
    """
    def write_partition(rows) -> None:
        client = client_factory()
        try:
            batch: list[tuple[str, str]] = []
            for r in rows:
                batch.append((r["doc_id"], r["source"]))
                if len(batch) >= batch_size:
                    client.bulk(bulk_body(batch, index))
                    batch = []
            if batch:
                client.bulk(bulk_body(batch, index))
        finally:
            client.close()
    df.select("doc_id", "source").foreachPartition(write_partition)
