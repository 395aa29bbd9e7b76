"""Event-time progress of jobs that work per micro-batch: the newest time of each batch, kept in a
small table keyed by batch id, so a replayed batch sees the same watermark as before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timecols import SECOND_US
from tidepool.sources.tables import read_if_written
from tidepool.streaming.sinks import write_batch


def note_progress(batch: DataFrame, path: str, batch_id: int, ts: str = "ts") -> None:
    write_batch(batch.agg(F.max(F.unix_micros(ts)).alias("newest_us")), path, batch_id)


def watermark_before(spark: SparkSession, path: str, batch_id: int | None = None, delay_s: float = 0) -> int | None:
    """The largest time of the batches before ``batch_id`` (default: of all) minus ``delay_s``, in
    epoch microseconds; None before the first row."""
    noted = read_if_written(spark, path)
    if noted is None:
        return None
    if batch_id is not None:
        noted = noted.filter(F.col("batch_id") < batch_id)
    newest = noted.agg(F.max("newest_us")).first()[0]
    return None if newest is None else newest - int(delay_s * SECOND_US)
