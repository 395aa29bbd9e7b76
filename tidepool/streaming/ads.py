"""Streaming ad clicks: a blacklist that numbers clicks in arrival order on top of earlier batches,
and counts of the clicks that pass it in sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.timecols import utc_day
from tidepool.operators.sequence import position, range_bucket
from tidepool.operators.windows import pane_counts, windows_from_panes
from tidepool.plans.ads import BLOCK_LIMIT, CITY_AD
from tidepool.sources.tables import read_if_written
from tidepool.streaming.progress import note_progress, watermark_before
from tidepool.streaming.sinks import batch_folder, per_batch, write_batch

WINDOW_S, SLIDE_S, DELAY_S = 3600, 5, 5


def number_batch(clicks: DataFrame, batch_id: int, output: str, limit: int = BLOCK_LIMIT) -> None:
    """Number one micro-batch's clicks within (city, ad, UTC day) and write both outputs.

    A click's number is its position by ``seq`` in the batch plus the clicks of earlier batches,
    which ``output/counts`` holds per batch.  Only counts of the days that the batch touches are
    looked up, so a late click gets its right number and no counter outlives its day otherwise.
    Positions are computed in ``seq`` ranges: a busy ad is spread over many tasks.
    """
    # Structs compare equal where both lack a city, so such clicks have a counter as well.
    keyed = clicks.select("seq", "city", "ad_id", "ts", utc_day("ts").alias("day")) \
                  .withColumn("key", F.struct("city", "ad_id", "day"))
    counts = keyed.groupBy("key", "day").agg(F.count(F.lit(1)).alias("n"))
    write_batch(counts, f"{output}/counts", batch_id)
    days = keyed.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    earlier = read_if_written(clicks.sparkSession, f"{output}/counts") \
        .filter((F.col("batch_id") < batch_id) & F.col("day").between(days["first"], days["last"])) \
        .groupBy("key").agg(F.sum("n").alias("earlier"))
    numbered = position(keyed, ["key"], [F.col("seq")], range_bucket(keyed, "seq"), "position") \
        .join(earlier, "key", "left") \
        .withColumn("click_no", F.col("position") + F.coalesce("earlier", F.lit(0))) \
        .select("seq", "city", "ad_id", "ts", "click_no", (F.col("click_no") >= limit).alias("blocked"))
    numbered = numbered.persist()
    try:
        write_batch(numbered.filter(~F.col("blocked")), f"{output}/main", batch_id)
        write_batch(numbered.filter("blocked"), f"{output}/blocked", batch_id)
    finally:
        numbered.unpersist()


def start_blacklist_stream(clicks: DataFrame, output: str, checkpoint: str,
                           limit: int = BLOCK_LIMIT) -> StreamingQuery:
    """Passing clicks go to ``output/main``, blocked ones to the side output
    ``output/blocked``, each micro-batch in its own folder (idempotent on replay)."""
    return per_batch(clicks, checkpoint, lambda batch, i: number_batch(batch, i, output, limit))


def _region_windows(spark: SparkSession, output: str, after_us: int | None, up_to_us: int | None = None,
                    last_batch: int | None = None) -> DataFrame:
    """Windows that end after ``after_us`` and at most at ``up_to_us``, from the panes they cover."""
    panes = spark.read.parquet(f"{output}/panes")
    if last_batch is not None:
        panes = panes.filter(F.col("batch_id") <= last_batch)
    if after_us is not None:
        panes = panes.filter(F.col("_pane") > after_us - WINDOW_S * 1_000_000 - SLIDE_S * 1_000_000)
    panes = panes.groupBy(*CITY_AD, "_pane").agg(F.sum("_c").alias("_c"))
    windows = windows_from_panes(panes, WINDOW_S, SLIDE_S, CITY_AD)
    end = F.unix_micros("window_end")
    if after_us is not None:
        windows = windows.filter(end > after_us)
    if up_to_us is not None:
        windows = windows.filter(end <= up_to_us)
    return windows.select("window_end", F.col("city").alias("region"), "ad_id", "cnt")


def count_regions(clicks: DataFrame, batch_id: int, output: str, limit: int = BLOCK_LIMIT) -> None:
    """Number one micro-batch's clicks, count those that pass, and emit the windows that end.

    A window is final once the watermark, the newest time of all clicks minus 5 s, reaches its
    end; clicks that come later still are left out of it.  All writes go to folders named by the
    batch id, so a replayed batch changes nothing.
    """
    spark = clicks.sparkSession
    number_batch(clicks, batch_id, output, limit)
    passing = spark.read.schema("city string, ad_id long, ts timestamp").parquet(
        batch_folder(f"{output}/main", batch_id))
    write_batch(pane_counts(passing, "ts", SLIDE_S, CITY_AD), f"{output}/panes", batch_id)
    note_progress(clicks, f"{output}/progress", batch_id)
    before = watermark_before(spark, f"{output}/progress", batch_id, DELAY_S)
    now = watermark_before(spark, f"{output}/progress", batch_id + 1, DELAY_S)
    if now is not None and now != before:
        write_batch(_region_windows(spark, output, before, now, batch_id), f"{output}/windows", batch_id)


def start_region_counts_stream(clicks: DataFrame, output: str, checkpoint: str,
                               limit: int = BLOCK_LIMIT) -> StreamingQuery:
    """Unblocked clicks per city and ad in one-hour windows sliding by 5 s: ``output/windows``
    gets each window once, ``output/blocked`` the clicks that the blacklist stops."""
    return per_batch(clicks, checkpoint, lambda batch, i: count_regions(batch, i, output, limit))


def read_region_counts(spark: SparkSession, output: str) -> DataFrame:
    """All windows so far: the final ones, and those still open with their counts up to now."""
    still_open = _region_windows(spark, output, watermark_before(spark, f"{output}/progress", delay_s=DELAY_S))
    final = read_if_written(spark, f"{output}/windows")
    return still_open if final is None else final.drop("batch_id").unionByName(still_open)
