"""Running word counts over a text stream, in update mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.sources.text import words
from tidepool.streaming.sinks import per_batch, write_batch


def word_count_updates(texts: DataFrame, text: str = "text") -> DataFrame:
    """Counts of the words changed by each micro-batch (update mode)."""
    return texts.select(F.explode(words(F.col(text))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count_stream(texts: DataFrame, output: str, checkpoint: str,
                            text: str = "text") -> StreamingQuery:
    """Append every update, tagged by its batch, to a table of updates."""
    return per_batch(word_count_updates(texts, text), checkpoint,
                     lambda b, i: write_batch(b, output, i), output_mode="update")


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every word: its update from the latest batch."""
    updates = spark.read.parquet(output)
    return updates.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))
