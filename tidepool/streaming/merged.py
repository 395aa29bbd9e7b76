"""Tables that micro-batches add summaries to, and that readers see merged."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_if_written
from tidepool.streaming.sinks import batch_folder, write_batch


@dataclass(frozen=True)
class MergedTable:
    """A table under ``path`` that grows by one small summary per micro-batch.

    ``merge`` combines the rows of any number of summaries into rows of the same columns; merging
    what it has merged before must be harmless (sums of sums, largest of largest).  Every summary
    has a folder named by its batch, so a replayed batch changes nothing.  After ``compact_every``
    batches the rows so far are merged into a new folder, which readers use once it is complete,
    so neither readers nor later batches go through the whole past.  Replaced folders stay.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 100

    def add(self, summary: DataFrame, batch_id: int) -> None:
        write_batch(summary, f"{self.path}/changes", batch_id)
        spark = summary.sparkSession
        if batch_id % self.compact_every == self.compact_every - 1 \
                and self._compacted_up_to(spark) < batch_id:
            write_batch(self._rows(spark, batch_id), f"{self.path}/compacted", batch_id)
            write_batch(spark.range(1), f"{self.path}/switches", batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows of all batches so far; there must have been one."""
        return self._rows(spark)

    def _compacted_up_to(self, spark: SparkSession) -> int:
        """The last batch whose compacted folder is complete, or -1."""
        switches = read_if_written(spark, f"{self.path}/switches")
        return -1 if switches is None else switches.agg(F.max("batch_id")).first()[0]

    def _rows(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        done = self._compacted_up_to(spark)
        rows = spark.read.parquet(f"{self.path}/changes").filter(F.col("batch_id") > done)
        if last is not None:
            rows = rows.filter(F.col("batch_id") <= last)
        rows = rows.drop("batch_id")
        if done >= 0:
            rows = rows.unionByName(spark.read.parquet(batch_folder(f"{self.path}/compacted", done)))
        return self.merge(rows)
