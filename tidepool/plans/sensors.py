"""Water-level sensors: alerts, routing, windows, count windows and late readings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timecols import SECOND_US, plus_seconds
from tidepool.operators.count_windows import sliding_count_groups, tumbling_count_groups
from tidepool.operators.lateness import label_lateness, lateness_outputs
from tidepool.operators.routing import split_outputs, with_tags
from tidepool.operators.sequence import (neighbor, position, range_bucket, running_aggs,
                                        time_bucket)
from tidepool.operators.udf import MeanAggregate, mergeable_aggregate, window_apply
from tidepool.operators.windows import window_collect, with_tumbling_window
from tidepool.plans.traffic import gap_sessions
from tidepool.sinks.tables import write_table
from tidepool.sources.tables import read_table

ALERT_DELAY_S = 5
HIGH_LEVEL = 5.0


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def with_level(df: DataFrame) -> DataFrame:
    return df.filter(F.col("level").isNotNull())


def sensor_level_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each sensor's non-null levels and their number."""
    return readings(spark, data_dir).groupBy("sensor_id").agg(
        F.sum("level").alias("level_sum"), F.count("level").alias("readings"))


def sensor_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum, minimum and maximum per sensor in arrival order, one row per reading."""
    df = with_level(readings(spark, data_dir))
    lv = F.col("level")
    stats = running_aggs(df, [("running_sum", "sum", lv), ("running_min", "min", lv),
                              ("running_max", "max", lv)],
                         ["sensor_id"], [F.col("seq")], range_bucket(df, "seq"))
    return stats.select("seq", "sensor_id", "level", "running_sum", "running_min", "running_max")


def sensor_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak reading so far per sensor in arrival order; the earliest wins a tie."""
    df = with_level(readings(spark, data_dir))
    peak = F.struct(F.col("level").alias("level"), (-F.col("seq")).alias("neg_seq"),
                    F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    out = running_aggs(df, [("_peak", "max", peak)], ["sensor_id"], [F.col("seq")],
                       range_bucket(df, "seq"))
    return out.select("seq", "sensor_id", F.col("_peak.level").alias("peak_level"),
                      F.col("_peak.seq").alias("peak_seq"), F.col("_peak.ts").alias("peak_ts"))


def rising_alerts_from(df: DataFrame, delay_s: int = ALERT_DELAY_S) -> DataFrame:
    """A reading alerts ``delay_s`` after its time unless the sensor's next reading (by ts,
    then seq) comes by then and is not higher."""
    nxt = neighbor(with_level(df), ["sensor_id"], ["ts", "seq"], time_bucket("ts", 60),
                   ["ts", "level"], "next")
    deadline = plus_seconds("ts", delay_s)
    cancelled = F.col("next_ts").isNotNull() & (F.col("next_ts") <= deadline) & \
        (F.col("next_level") <= F.col("level"))
    return nxt.filter(~cancelled).select(
        "sensor_id", F.col("seq").alias("reading_seq"), F.col("ts").alias("reading_ts"),
        deadline.alias("alert_ts"))


def sensor_rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return rising_alerts_from(readings(spark, data_dir))


def sensor_rising_sustained(spark: SparkSession, data_dir: str,
                            hold_s: int = ALERT_DELAY_S) -> DataFrame:
    """One alert per run of rising levels that lasts at least ``hold_s`` seconds.

    A run starts at a reading that is not above its predecessor; it breaks at the next such
    reading, which starts the following run.  A run alerts when it does not break within
    ``hold_s`` of its start.
    """
    df = with_level(readings(spark, data_dir))
    prev = neighbor(df, ["sensor_id"], ["ts", "seq"], time_bucket("ts", 60), ["level"])
    starts = prev.filter(F.col("prev_level").isNull() | (F.col("level") <= F.col("prev_level")))
    runs = neighbor(starts, ["sensor_id"], ["ts", "seq"], time_bucket("ts", 3600), ["ts"], "next")
    deadline = plus_seconds("ts", hold_s)
    alerting = F.col("next_ts").isNull() | (F.col("next_ts") > deadline)
    return runs.filter(alerting).select("sensor_id", F.col("seq").alias("start_seq"),
                                        F.col("ts").alias("start_ts"), deadline.alias("alert_ts"))


def route_by_level(df: DataFrame, threshold: float = HIGH_LEVEL) -> DataFrame:
    return df.withColumn("route", F.when(F.col("level") > threshold, "high").otherwise("normal"))


def threshold_outputs(df: DataFrame, threshold: float = HIGH_LEVEL) -> dict[str, DataFrame]:
    """High readings as the side output; the rest, null levels included, as the main one."""
    return split_outputs(df, F.when(F.col("level") > threshold, "high").otherwise("main"),
                         ("main", "high"))


def sensor_threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_by_level(readings(spark, data_dir)).select(
        "seq", "sensor_id", "ts", "level", "route")


def level_tag_rules() -> list[tuple[str, F.Column]]:
    """Tags in output order with the rule that gives each."""
    level = F.col("level")
    return [("low", level < 2), ("high", level > 5), ("critical", level > 8),
            ("missing", level.isNull())]


def sensor_level_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level tag that applies to each reading; select with ``select_tag``."""
    return with_tags(readings(spark, data_dir), level_tag_rules()).select(
        "seq", "sensor_id", "level", "tags")


def sensor_sessions(spark: SparkSession, data_dir: str, gap_s: int = 2) -> DataFrame:
    """Sessions of each sensor's readings that end after a gap longer than ``gap_s``."""
    rows = gap_sessions(readings(spark, data_dir), "sensor_id", gap_s)
    return rows.groupBy("sensor_id", "session_start").agg(
        plus_seconds(F.max("ts"), gap_s).alias("session_end"),
        F.count(F.lit(1)).alias("readings"), F.max("level").alias("max_level"))


def sensor_window_sum(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    return with_tumbling_window(readings(spark, data_dir), "ts", size_s) \
        .groupBy("sensor_id", "window_start", "window_end") \
        .agg(F.sum("level").alias("level_sum"), F.count(F.lit(1)).alias("readings"))


def sensor_window_collect(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    return window_collect(readings(spark, data_dir), ["sensor_id"], "ts", size_s,
                          ["seq", "ts", "level"], ["ts", "seq"], out="readings")


def sensor_window_average(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Mean level per sensor and 5 s window through a user-defined mergeable aggregate."""
    keyed = with_tumbling_window(readings(spark, data_dir), "ts", size_s) \
        .select("sensor_id", "window_start", "level")
    return mergeable_aggregate(keyed, ["sensor_id", "window_start"],
                               MeanAggregate("level", out="avg_level"),
                               ["string", "timestamp"])


def sensor_count_window(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Sum of every complete group of ``size`` consecutive readings per sensor (by seq)."""
    df = with_level(readings(spark, data_dir))
    g = tumbling_count_groups(df, ["sensor_id"], [F.col("seq")], range_bucket(df, "seq"), size)
    return g.groupBy("sensor_id", "group_no").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.sum("level").alias("level_sum"), F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") == size).drop("_n")


def sensor_count_window_sliding(spark: SparkSession, data_dir: str, size: int = 3,
                                slide: int = 2) -> DataFrame:
    """After every ``slide``-th reading, the sum of the last ``size`` readings at most."""
    df = with_level(readings(spark, data_dir))
    g = sliding_count_groups(df, ["sensor_id"], [F.col("seq")], range_bucket(df, "seq"),
                             size, slide)
    return g.groupBy("sensor_id", "p").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("readings"), F.sum("level").alias("level_sum"),
        F.max("pos").alias("_last")) \
        .filter(F.col("_last") == F.col("p")).drop("_last")


def sensor_regular_series(spark: SparkSession, data_dir: str, step_s: int = 5,
                          outage_s: int = 60) -> DataFrame:
    """Levels on a regular grid: measured ones, and between readings at most ``outage_s`` apart
    the straight line from one to the next."""
    rows = with_level(readings(spark, data_dir)).groupBy("sensor_id", "ts") \
        .agg(F.max_by("level", "seq").alias("level"))
    pairs = neighbor(rows, ["sensor_id"], ["ts"], time_bucket("ts"), ["ts", "level"], "next")
    start, end, step = F.unix_micros("ts"), F.unix_micros("next_ts"), step_s * SECOND_US
    joined = F.coalesce(end - start <= outage_s * SECOND_US, F.lit(False))
    # Grid times from this reading on, up to but not at the next one.
    first, last = F.ceil(start / step) * step, F.when(joined, F.floor((end - 1) / step) * step).otherwise(start)
    grid = F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<bigint>"))
    points = pairs.withColumns({"start": start, "end": end, "at": F.explode(grid)})
    line = F.col("level") + (F.col("next_level") - F.col("level")) * (F.col("at") - F.col("start")) \
        / (F.col("end") - F.col("start"))
    measured = F.col("at") == F.col("start")
    return points.select("sensor_id", F.timestamp_micros("at").alias("ts"),
                         F.when(measured, F.col("level")).otherwise(line).alias("level"),
                         measured.alias("measured"))


def sensor_peaks(spark: SparkSession, data_dir: str, size_s: int = 60) -> DataFrame:
    """Readings above both of their neighbours in each sensor's minute, found by a user's function
    over the whole window."""
    def peaks(window: pd.DataFrame) -> pd.DataFrame:
        window = window.sort_values(["ts", "seq"])
        level = window["level"]
        found = window[(level > level.shift(1)) & (level > level.shift(-1))]
        return found[["sensor_id", "window_end", "seq", "ts", "level"]]
    rows = with_level(readings(spark, data_dir)).select("sensor_id", "seq", "ts", "level")
    return window_apply(rows, ["sensor_id"], "ts", size_s, peaks,
                        "sensor_id string, window_end timestamp, seq long, ts timestamp, level double")


def arrival_time_window_counts(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Readings per sensor in tumbling windows of arrival (gateway) time."""
    return with_tumbling_window(readings(spark, data_dir), "arrived_at", size_s) \
        .groupBy("sensor_id", "window_start", "window_end") \
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("level").alias("level_sum"))


def late_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading labelled on_time, late_accepted or too_late for its 5 s window."""
    return label_lateness(readings(spark, data_dir), size_s=5, delay_s=3, lateness_s=3) \
        .select("seq", "sensor_id", "ts", "window_end", "watermark", "label")


def window_counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final readings per sensor and 5 s window, leaving out rows beyond the lateness."""
    labelled = label_lateness(readings(spark, data_dir), size_s=5, delay_s=3, lateness_s=3)
    kept = labelled.filter(F.col("label") != "too_late")
    return kept.groupBy("sensor_id", "window_start", "window_end") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def window_updates_outputs(df: DataFrame) -> dict[str, DataFrame]:
    """Every firing of each sensor's 5 s windows as the main output, too-late readings as the
    side output.

    A window fires once for its on-time readings and again for each late reading that it still
    accepts, with the count so far.  Windows without on-time readings fire for late ones only.
    """
    outputs = lateness_outputs(df, size_s=5, delay_s=3, lateness_s=3)
    window = ["sensor_id", "window_start", "window_end"]
    on_time = outputs["main"].filter("label = 'on_time'").groupBy(*window).agg(F.count(F.lit(1)).alias("n"))
    late = position(outputs["main"].filter("label = 'late_accepted'"), window, [F.col("seq")],
                    range_bucket(df, "seq"), "k")
    first = on_time.select(*window, F.lit(1).cast("long").alias("firing"),
                           F.lit(None).cast("long").alias("late_seq"), F.col("n").alias("cnt"))
    again = late.join(on_time, window, "left").select(
        *window, (F.col("k") + F.when(F.col("n").isNull(), 0).otherwise(1)).alias("firing"),
        F.col("seq").alias("late_seq"), (F.coalesce("n", F.lit(0)) + F.col("k")).alias("cnt"))
    return {"main": first.unionByName(again), "too_late": outputs["too_late"]}


def window_updates_with_lateness(spark: SparkSession, data_dir: str, too_late: str | None = None) -> DataFrame:
    """Counts per sensor and 5 s window, updated by late readings; with ``too_late``, readings
    that no window accepts are written to that folder."""
    outputs = window_updates_outputs(readings(spark, data_dir))
    if too_late:
        write_table(outputs["too_late"], too_late)
    return outputs["main"]


SENSOR_LEVEL_SUM_SQL = """
SELECT sensor_id, sum(level) AS level_sum, count(level) AS readings
FROM sensor_readings GROUP BY sensor_id
"""

SENSOR_RUNNING_STATS_SQL = """
SELECT seq, sensor_id, level, sum(level) OVER w AS running_sum, min(level) OVER w AS running_min,
       max(level) OVER w AS running_max
FROM sensor_readings WHERE level IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_RUNNING_REDUCE_SQL = """
SELECT seq, sensor_id, p.level AS peak_level, p.seq AS peak_seq, p.ts AS peak_ts
FROM (SELECT seq, sensor_id,
             arg_max({'level': level, 'seq': seq, 'ts': ts}, (level, -seq)) OVER (
               PARTITION BY sensor_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
      FROM sensor_readings WHERE level IS NOT NULL)
"""

SENSOR_RISING_ALERT_SQL = """
SELECT sensor_id, seq AS reading_seq, ts AS reading_ts, ts + INTERVAL 5 SECOND AS alert_ts
FROM (SELECT *, lead(ts) OVER w AS n_ts, lead(level) OVER w AS n_level
      FROM sensor_readings WHERE level IS NOT NULL
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq))
WHERE NOT (n_ts IS NOT NULL AND n_ts <= ts + INTERVAL 5 SECOND AND n_level <= level)
"""

SENSOR_RISING_SUSTAINED_SQL = """
WITH p AS (
  SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS p_level
  FROM sensor_readings WHERE level IS NOT NULL),
s AS (
  SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS brk
  FROM p WHERE p_level IS NULL OR level <= p_level)
SELECT sensor_id, seq AS start_seq, ts AS start_ts, ts + INTERVAL 5 SECOND AS alert_ts
FROM s WHERE brk IS NULL OR brk > ts + INTERVAL 5 SECOND
"""

SENSOR_THRESHOLD_SPLIT_SQL = """
SELECT seq, sensor_id, ts, level, CASE WHEN level > 5 THEN 'high' ELSE 'normal' END AS route
FROM sensor_readings
"""

SENSOR_LEVEL_TAGS_SQL = """
SELECT seq, sensor_id, level,
       list_filter([CASE WHEN level < 2 THEN 'low' END, CASE WHEN level > 5 THEN 'high' END,
                    CASE WHEN level > 8 THEN 'critical' END,
                    CASE WHEN level IS NULL THEN 'missing' END], lambda x: x IS NOT NULL) AS tags
FROM sensor_readings
"""

SENSOR_SESSIONS_SQL = """
WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS p_ts
           FROM sensor_readings),
s AS (SELECT *, sum(CASE WHEN p_ts IS NULL OR ts > p_ts + INTERVAL 2 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS sid FROM o)
SELECT sensor_id, min(ts) AS session_start, max(ts) + INTERVAL 2 SECOND AS session_end,
       count(*) AS readings, max(level) AS max_level
FROM s GROUP BY sensor_id, sid
"""

_WINDOW5 = "(epoch_us(ts) // 5000000) * 5000000"

SENSOR_WINDOW_SUM_SQL = f"""
SELECT sensor_id, make_timestamp({_WINDOW5}) AS window_start,
       make_timestamp({_WINDOW5} + 5000000) AS window_end, sum(level) AS level_sum,
       count(*) AS readings
FROM sensor_readings GROUP BY ALL
"""

SENSOR_WINDOW_AVERAGE_SQL = f"""
SELECT sensor_id, make_timestamp({_WINDOW5}) AS window_start, avg(level) AS avg_level,
       count(level) AS n
FROM sensor_readings GROUP BY ALL
"""

SENSOR_WINDOW_COLLECT_SQL = f"""
SELECT sensor_id, make_timestamp({_WINDOW5}) AS window_start,
       make_timestamp({_WINDOW5} + 5000000) AS window_end,
       list({{'seq': seq, 'ts': ts, 'level': level}} ORDER BY ts, seq) AS readings
FROM sensor_readings GROUP BY ALL
"""

SENSOR_COUNT_WINDOW_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k
           FROM sensor_readings WHERE level IS NOT NULL)
SELECT sensor_id, (k - 1) // 3 AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(level) AS level_sum
FROM n GROUP BY ALL HAVING count(*) = 3
"""

SENSOR_COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k
           FROM sensor_readings WHERE level IS NOT NULL)
SELECT a.sensor_id, a.k AS p, min(b.seq) AS first_seq, max(b.seq) AS last_seq,
       count(*) AS readings, sum(b.level) AS level_sum
FROM n a JOIN n b ON a.sensor_id = b.sensor_id AND b.k BETWEEN a.k - 2 AND a.k
WHERE a.k % 2 = 0 GROUP BY a.sensor_id, a.k
"""

ARRIVAL_TIME_WINDOW_COUNTS_SQL = """
SELECT sensor_id, make_timestamp((epoch_us(arrived_at) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(arrived_at) // 5000000) * 5000000 + 5000000) AS window_end,
       count(*) AS readings, sum(level) AS level_sum
FROM sensor_readings GROUP BY ALL
"""

_LABELS = f"""
WITH w AS (
  SELECT *, make_timestamp({_WINDOW5}) AS window_start,
         make_timestamp({_WINDOW5} + 5000000) AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 3 SECOND AS watermark
  FROM sensor_readings),
l AS (
  SELECT *, CASE WHEN watermark IS NULL OR epoch_us(watermark) < epoch_us(window_end)
                 THEN 'on_time'
                 WHEN epoch_us(watermark) < epoch_us(window_end) + 3000000 THEN 'late_accepted'
                 ELSE 'too_late' END AS label
  FROM w)
"""

LATE_ROW_LABELS_SQL = _LABELS + """
SELECT seq, sensor_id, ts, window_end, watermark, label FROM l
"""

WINDOW_COUNTS_WITH_LATENESS_SQL = _LABELS + """
SELECT sensor_id, window_start, window_end, count(*) AS cnt
FROM l WHERE label <> 'too_late' GROUP BY ALL
"""


def tag_with_task(batch, task):
    """Row function of ``task_context_udf``: tags each reading with its task's identity."""
    return batch.assign(stage_id=task["stage_id"], partition_id=task["partition_id"],
                        attempt=task["attempt"])[
        ["seq", "sensor_id", "level", "stage_id", "partition_id", "attempt"]]


def _open_task(ctx) -> dict:
    return {"stage_id": ctx.stageId(), "partition_id": ctx.partitionId(),
            "attempt": ctx.attemptNumber()}


def _close_task(task: dict) -> None:
    task.clear()


def task_context_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged by a user's row function with per-task set-up and tear-down."""
    from tidepool.operators.udf import map_with_task_setup
    schema = "seq bigint, sensor_id string, level double, stage_id int, partition_id int, " \
             "attempt int"
    return map_with_task_setup(readings(spark, data_dir).select("seq", "sensor_id", "level"),
                               schema, _open_task, tag_with_task, _close_task)


WINDOW_UPDATES_WITH_LATENESS_SQL = f"""
WITH l AS ({LATE_ROW_LABELS_SQL}),
t AS (SELECT sensor_id, window_end, count(*) AS n FROM l WHERE label = 'on_time' GROUP BY ALL),
f AS (SELECT sensor_id, window_end, 1 AS firing, NULL AS late_seq, n AS cnt FROM t
      UNION ALL
      SELECT sensor_id, window_end, k + (n IS NOT NULL)::BIGINT, seq, coalesce(n, 0) + k
      FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, window_end ORDER BY seq) AS k
            FROM l WHERE label = 'late_accepted') LEFT JOIN t USING (sensor_id, window_end))
SELECT sensor_id, window_end - INTERVAL 5 SECOND AS window_start, window_end, firing, late_seq, cnt FROM f
"""

SENSOR_REGULAR_SERIES_SQL = """
WITH one AS (SELECT sensor_id, epoch_us(ts) AS a, arg_max(level, seq) AS p FROM sensor_readings
             WHERE level IS NOT NULL GROUP BY ALL),
pairs AS (SELECT *, lead(a) OVER w AS b, lead(p) OVER w AS q FROM one WINDOW w AS (PARTITION BY sensor_id ORDER BY a)),
grid AS (SELECT *, unnest(range((a + 4999999) // 5000000 * 5000000,
                                CASE WHEN b - a <= 60000000 THEN b ELSE a + 1 END, 5000000)) AS t FROM pairs)
SELECT sensor_id, make_timestamp(t) AS ts, CASE WHEN t = a THEN p ELSE p + (q - p) * (t - a) / (b - a) END AS level,
       t = a AS measured
FROM grid
"""

SENSOR_PEAKS_SQL = """
SELECT sensor_id, make_timestamp((minute + 1) * 60000000) AS window_end, seq, ts, level
FROM (SELECT *, lag(level) OVER w AS before, lead(level) OVER w AS after
      FROM (SELECT *, epoch_us(ts) // 60000000 AS minute FROM sensor_readings WHERE level IS NOT NULL)
      WINDOW w AS (PARTITION BY sensor_id, minute ORDER BY ts, seq))
WHERE level > before AND level > after
"""
