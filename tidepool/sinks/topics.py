"""Message topics (Kafka): string keys and values.

Spark's Kafka connector must be on the class path for the read and write calls; building the
messages needs nothing beyond Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def messages(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """One ``(key, value)`` string message per row."""
    return df.select(key.cast("string").alias("key"), value.cast("string").alias("value"))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``(key, value)`` rows to a topic (batch)."""
    df.select("key", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def write_topic_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a stream of ``(key, value)`` rows to a topic."""
    return df.select("key", "value").writeStream.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic) \
        .option("checkpointLocation", checkpoint).start()


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """A topic as a stream of records with string key and value, like a topic dump table."""
    raw = spark.readStream.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic) \
        .option("startingOffsets", starting_offsets).load()
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("ts"))
