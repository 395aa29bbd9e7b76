"""Streaming first visits: each visitor of an hour once, and the hour's count in a key-value hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.plans.traffic import with_hour_end
from tidepool.sinks.keyvalue import HashClient, upsert_hash
from tidepool.sources.tables import read_if_written
from tidepool.streaming.progress import note_progress, watermark_before
from tidepool.streaming.sinks import per_batch, write_batch

HASH_NAME = "hourly_visitors"


def add_visitors(batch: DataFrame, batch_id: int, output: str,
                 client_factory: Callable[[], HashClient] | None = None) -> None:
    """Add the visitors that one micro-batch is the first to show in their hour.

    Hours that ended before the newest time of earlier batches are closed: their late rows are
    dropped, and visitors of earlier batches are only looked up for open hours.  The hash gets
    each touched hour's total, so writing it again after a restart changes nothing.
    """
    spark = batch.sparkSession
    visitors = f"{output}/visitors"
    closed = watermark_before(spark, f"{output}/progress", batch_id)
    rows = with_hour_end(batch)
    if closed is not None:
        rows = rows.filter(F.unix_micros("window_end") > closed)
    firsts = rows.groupBy("window_end", "user_id").agg(
        F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts"))
    earlier = read_if_written(spark, visitors)
    if earlier is not None:
        earlier = earlier.filter(F.col("batch_id") < batch_id)
        if closed is not None:
            earlier = earlier.filter(F.col("window_end") > F.timestamp_micros(F.lit(closed)))
        firsts = firsts.join(earlier.select("window_end", "user_id"), ["window_end", "user_id"], "left_anti")
    write_batch(firsts, visitors, batch_id)
    if client_factory:
        seen = spark.read.parquet(visitors).filter(F.col("batch_id") <= batch_id)
        hours = seen.filter(F.col("batch_id") == batch_id).select("window_end").distinct()
        counts = seen.join(hours, "window_end", "left_semi").groupBy("window_end").agg(F.count(F.lit(1)).alias("n"))
        upsert_hash(counts.select(F.unix_millis("window_end").cast("string").alias("field"),
                                  F.col("n").cast("string").alias("value")), HASH_NAME, client_factory)
    note_progress(batch, f"{output}/progress", batch_id)


def start_new_visitors_stream(behavior: DataFrame, output: str, checkpoint: str,
                              client_factory: Callable[[], HashClient] | None = None) -> StreamingQuery:
    """First visits per UTC hour go to ``output/visitors`` as they arrive, without waiting for the
    hour to close; times are taken to ascend."""
    return per_batch(behavior, checkpoint, lambda batch, i: add_visitors(batch, i, output, client_factory))
