"""Replay a table as a stream: land it in arrival-ordered chunks, run the query after each.

Landing folder, checkpoint and output live in a fresh folder under ``spark.checkpoint.dir``,
so they survive executor loss.  Each chunk is written in parallel; the query is then
started from its checkpoint with ``availableNow`` and stopped when it has caught up, so
every chunk after the first also exercises a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.session import apply_runtime_conf, new_run_dir


def arrival_bounds(df: DataFrame, chunks: int, seq: str = "seq") -> list[float]:
    """``chunks - 1`` approximate quantiles of ``seq``: the cut points between chunks."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    return sorted(set(df.approxQuantile(seq, probs, 0.001)))


def arrival_chunks(df: DataFrame, bounds: list[float], seq: str = "seq") -> list[DataFrame]:
    """The rows of each seq range, in arrival order of the ranges."""
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(seq) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(seq) < F.lit(hi))
        out.append(df.filter(cond))
    return out


class Replay:
    """Folders of one replayed run: ``landing/<source>``, ``checkpoint`` and ``output``."""

    def __init__(self, spark: SparkSession, name: str):
        apply_runtime_conf(spark)
        self.spark = spark
        self.base = new_run_dir(spark, name)
        self.checkpoint = f"{self.base}/checkpoint"
        self.output = f"{self.base}/output"

    def landing(self, source: str = "input") -> str:
        return f"{self.base}/landing/{source}"

    def land(self, df: DataFrame, source: str = "input") -> None:
        df.write.mode("append").parquet(self.landing(source))

    def stream(self, schema: StructType, source: str = "input",
               max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.landing(source))

    def run(self, landings: list[dict[str, DataFrame]],
            start: Callable[["Replay"], StreamingQuery]) -> None:
        """Land each step's DataFrames (by source name), then run the query to catch up."""
        for step in landings:
            for source, df in step.items():
                self.land(df, source)
            query = start(self)
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
