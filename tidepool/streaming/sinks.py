"""Streaming sinks with exactly-once results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_table(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a parquet table; the file sink's commit log makes it exactly once."""
    w = df.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def per_batch(df: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None],
              output_mode: str = "append", available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch (``foreachBatch``).

    ``fn`` must be idempotent per batch id (write to a folder named by it, overwrite), so a
    batch replayed after a failure changes nothing.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's own folder of a batch-partitioned table."""
    batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))
