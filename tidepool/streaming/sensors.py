"""Streaming sensor windows closed by a periodically refreshed watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.timecols import SECOND_US
from tidepool.operators.event_time import with_policy
from tidepool.operators.windows import with_tumbling_window
from tidepool.streaming.progress import note_progress, watermark_before
from tidepool.streaming.sinks import append_table, batch_folder, per_batch


def periodic_watermark_windows(readings: DataFrame, size: str = "5 seconds", policy: str = "bounded",
                               delay_s: float = 3) -> DataFrame:
    """Readings per sensor and tumbling window; a window is emitted once the watermark (by default
    the largest time seen minus ``delay_s``, see ``with_policy``) passes its end.  Spark refreshes the watermark between
    micro-batches, so the trigger interval is the refresh period."""
    return with_policy(readings, "ts", policy, delay_s) \
        .groupBy("sensor_id", F.window("ts", size)) \
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("level").alias("level_sum")) \
        .select("sensor_id", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "readings", "level_sum")


def start_periodic_watermark_windows(readings: DataFrame, output: str, checkpoint: str,
                                     refresh: str | None = None) -> StreamingQuery:
    """With ``refresh`` (such as ``'5 seconds'``) the query runs on that clock; without, it
    processes what is available and stops."""
    windows = periodic_watermark_windows(readings)
    if refresh:
        return append_table(windows, output, checkpoint, available_now=False,
                            processing_time=refresh)
    return append_table(windows, output, checkpoint)


def start_late_row_labels_stream(readings: DataFrame, output: str, checkpoint: str,
                                 size_s: float = 5, delay_s: float = 3,
                                 lateness_s: float = 3) -> StreamingQuery:
    """Label every reading on_time, late_accepted or too_late as it arrives; too-late rows
    go to the side output ``output/too_late``, the rest to ``output/main``.

    A micro-batch is judged against the watermark it starts with: the largest time of all
    earlier batches minus ``delay_s``, kept in a small table keyed by batch id (so a replayed
    batch sees the same watermark and rewrites the same folders).
    """
    progress = f"{output}/progress"

    def label(batch: DataFrame, batch_id: int) -> None:
        before = watermark_before(batch.sparkSession, progress, batch_id, delay_s)
        rows = with_tumbling_window(batch, "ts", size_s) \
            .withColumn("watermark", F.timestamp_micros(F.lit(before).cast("long")))
        wm, end = F.unix_micros("watermark"), F.unix_micros("window_end")
        labelled = rows.withColumn("label", F.when(F.col("watermark").isNull() | (wm < end), "on_time")
                                   .when(wm < end + F.lit(int(lateness_s * SECOND_US)), "late_accepted")
                                   .otherwise("too_late")).persist()
        try:
            cols = ["seq", "sensor_id", "ts", "window_end", "watermark", "label"]
            labelled.filter(F.col("label") != "too_late").select(*cols).write.mode("overwrite") \
                .parquet(batch_folder(f"{output}/main", batch_id))
            labelled.filter(F.col("label") == "too_late").select(*cols).write.mode("overwrite") \
                .parquet(batch_folder(f"{output}/too_late", batch_id))
            note_progress(labelled, progress, batch_id)
        finally:
            labelled.unpersist()
    return per_batch(readings, checkpoint, label)
