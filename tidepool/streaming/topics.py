"""Land sensor messages from a topic: parse, quarantine, and land each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.parsing import strict_decimal, strict_long, trim_space
from tidepool.sources.tables import read_if_written
from tidepool.streaming.sinks import per_batch, write_batch

RECORD_KEY = ["topic", "partition", "offset"]
_MAX_EPOCH_S = 9_223_372_036_853


def parse_sensor_messages(records: DataFrame) -> DataFrame:
    """``value`` is ``sensor_id,epoch_s,level``: exactly three trimmed fields, an integer
    epoch and a plain decimal level.  Adds ``valid``."""
    f = F.transform(F.split(F.col("value"), ",", -1), trim_space)
    epoch = strict_long(F.get(f, 1))
    level = strict_decimal(F.get(f, 2))
    valid = (F.size(f) == 3) & epoch.isNotNull() & level.isNotNull()
    return records.select(
        *RECORD_KEY, F.get(f, 0).alias("sensor_id"),
        F.when(epoch.between(-_MAX_EPOCH_S, _MAX_EPOCH_S), F.timestamp_seconds(epoch)).alias("ts"),
        level.alias("level"), F.col("ts").alias("broker_ts"), "value",
        F.coalesce(valid, F.lit(False)).alias("valid"))


def land_once(batch: DataFrame, table: str, batch_id: int | None = None) -> DataFrame:
    """The batch's records not yet in ``table``: a record redelivered within the batch or
    after an earlier batch is dropped by its (topic, partition, offset).  The table is
    partitioned by topic and partition, and only offsets from the batch's lowest one up are
    compared.  Rows that the table has from ``batch_id`` itself do not count as landed."""
    fresh = batch.dropDuplicates(RECORD_KEY)
    spark = batch.sparkSession
    landed = read_if_written(spark, table)
    if landed is None:
        return fresh
    if batch_id is not None:
        landed = landed.filter(F.col("batch_id") != batch_id)
    lows = fresh.groupBy("topic", "partition").agg(F.min("offset").alias("_low"))
    recent = landed.join(lows, ["topic", "partition"]).filter(F.col("offset") >= F.col("_low")) \
        .select(*RECORD_KEY)
    return fresh.join(recent, RECORD_KEY, "left_anti")


READING_COLUMNS = [*RECORD_KEY, "sensor_id", "ts", "level", "broker_ts"]


def land_batch(batch: DataFrame, batch_id: int, readings_table: str,
               quarantine_table: str) -> None:
    """Append a batch's new valid readings to the readings table and its malformed records
    to the quarantine.  A replayed batch finds its records already landed and adds nothing;
    its quarantine folder is overwritten with the same rows."""
    parsed = parse_sensor_messages(batch).persist()
    try:
        new = land_once(parsed.filter("valid").select(*READING_COLUMNS), readings_table)
        new = new.checkpoint(eager=True)
        new.write.mode("append").partitionBy("topic", "partition").parquet(readings_table)
        malformed = parsed.filter(~F.col("valid")).select(*RECORD_KEY, "value", "broker_ts")
        malformed = land_once(malformed, quarantine_table, batch_id).checkpoint(eager=True)
        write_batch(malformed, quarantine_table, batch_id)
    finally:
        parsed.unpersist()


def start_ingest_topic(records: DataFrame, readings_table: str, quarantine_table: str,
                       checkpoint: str) -> StreamingQuery:
    """Land every micro-batch with ``land_batch``; progress is in the checkpoint."""
    return per_batch(records, checkpoint,
                     lambda b, i: land_batch(b, i, readings_table, quarantine_table))
