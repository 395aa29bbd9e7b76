"""Shop traffic from the user-behaviour log: hot items, page views, visitors and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.hashing import visitor_hash
from tidepool.functions.timecols import SECOND_US, plus_seconds, slot_end, to_micros, utc_day
from tidepool.operators.ranking import top_n
from tidepool.operators.sequence import neighbor, range_bucket, running_agg, time_bucket
from tidepool.operators.windows import sliding_counts
from tidepool.sources.tables import read_table

PAGE_VIEW = "pv"
HOUR_S = 3600


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def page_view_rows(df: DataFrame) -> DataFrame:
    """Page views are rows whose behaviour is exactly ``pv``: no trimming, case matters."""
    return df.filter(F.col("behavior") == PAGE_VIEW)


# --- hot items -------------------------------------------------------------------------------

def top_items(df: DataFrame, size_s: int = HOUR_S, slide_s: int = 300, n: int = 3,
              keys: tuple[str, ...] = ("item_id",), group: tuple[str, ...] = ()) -> DataFrame:
    """Top ``n`` keys by page views per sliding window (and per ``group``), ties by key."""
    views = page_view_rows(df)
    for k in (*group, *keys):
        views = views.filter(F.col(k).isNotNull())
    counts = sliding_counts(views, "ts", size_s, slide_s, [*group, *keys])
    ranked = top_n(counts, ["window_end", *group],
                   [F.col("cnt").desc(), *[F.col(k).asc() for k in keys]], n)
    return ranked.select("window_end", *group, "rnk", *keys, "cnt")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items by page views in every 1 h window sliding by 5 min (the flagship job)."""
    return top_items(behavior(spark, data_dir)).select("window_end", "rnk", "item_id", "cnt")


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items within each category per 1 h window sliding by 5 min."""
    return top_items(behavior(spark, data_dir), group=("category_id",)) \
        .select("window_end", "category_id", "rnk", "item_id", "cnt")


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 categories by page views per 1 h window sliding by 5 min."""
    return top_items(behavior(spark, data_dir), keys=("category_id",)) \
        .select("window_end", "rnk", "category_id", "cnt")


def ranking_report(ranked: DataFrame, key: str = "item_id") -> DataFrame:
    """One text block per window: a time line, one line per rank, then a rule of 16 '='."""
    line = F.format_string("item: %d, count: %d", F.col(key), F.col("cnt"))
    blocks = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rnk", line.alias("line")))).alias("_lines"))
    return blocks.select("window_end", F.concat_ws(
        "\n",
        F.concat(F.lit("time: "), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss.S")),
        F.array_join(F.transform("_lines", lambda r: r["line"]), "\n"),
        F.lit("=" * 16)).alias("report"))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items ranking of each window as the labelled text block the job prints."""
    return ranking_report(top_items(behavior(spark, data_dir)))


# --- page views and visitors -----------------------------------------------------------------

def with_hour_end(df: DataFrame) -> DataFrame:
    return df.withColumn("window_end", slot_end("ts", HOUR_S))


def page_views_from(df: DataFrame) -> DataFrame:
    return with_hour_end(page_view_rows(df)).groupBy("window_end") \
        .agg(F.count(F.lit(1)).alias("pv"))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per tumbling UTC hour; hours without page views are absent."""
    return page_views_from(behavior(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per UTC hour over all behaviours.

    The distinct count is planned as a shuffle on (hour, user) and then on hour, so a busy
    hour is spread over many tasks before its final count.
    """
    return with_hour_end(behavior(spark, data_dir)).groupBy("window_end") \
        .agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly visitor estimate of a 2^29-bit map indexed by the visitor hash.

    Each hour's bit set is built as 32,768-bit chunks (``bitmap_construct_agg``), which are
    merged map-side like any partial aggregate; the estimate is the number of set bits.  Each
    user is hashed once an hour.
    """
    visitors = with_hour_end(behavior(spark, data_dir)).select("window_end", "user_id").distinct()
    hashed = visitors.select("window_end", visitor_hash("user_id").alias("h"))
    chunks = hashed.groupBy("window_end", F.bitmap_bucket_number("h").alias("chunk")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("bits"))
    return chunks.groupBy("window_end") \
        .agg(F.sum(F.bitmap_count("bits")).cast("long").alias("uv"))


def unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct users per UTC hour in bounded memory (HyperLogLog++, about 2% error)."""
    return with_hour_end(behavior(spark, data_dir)).groupBy("window_end") \
        .agg(F.approx_count_distinct("user_id", rsd).alias("uv"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day are active on each later day."""
    active = behavior(spark, data_dir).select("user_id", utc_day("ts").alias("day")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    counts = active.join(cohorts, "user_id") \
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")) \
        .agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.filter("day_no = 0").select("cohort_day", F.col("active").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select("cohort_day", "day_no", "cohort_size", "active")


def new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each user in each UTC hour."""
    return with_hour_end(behavior(spark, data_dir)).groupBy("window_end", "user_id").agg(
        F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts"))


def behavior_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly funnel: rows per exact behaviour word, anything else as ``other``, and users."""
    b = F.col("behavior")
    words = ["pv", "cart", "fav", "buy"]
    return with_hour_end(behavior(spark, data_dir)).groupBy("window_end").agg(
        *[F.count_if(b == w).cast("long").alias(w) for w in words],
        F.count_if(~b.isin(*words) | b.isNull()).cast("long").alias("other"),
        F.count_distinct("user_id").alias("users"))


def uv_early_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the row's hour among rows that arrived up to it, for every row.

    A row raises the count when it is its user's first arrival in the hour; the count so far
    is a running sum of those marks in arrival order, computed in ``seq`` ranges so that a
    busy hour is not sorted in one task.
    """
    df = with_hour_end(behavior(spark, data_dir))
    firsts = df.groupBy("window_end", "user_id").agg(F.min("seq").alias("_first"))
    marked = df.join(firsts, ["window_end", "user_id"]) \
        .withColumn("_new", (F.col("seq") == F.col("_first")).cast("long"))
    running = running_agg(marked, F.col("_new"), "sum", ["window_end"], [F.col("seq")],
                          range_bucket(df, "seq"), "uv_so_far")
    return running.select("seq", "window_end", "uv_so_far")


# --- cleaning and sessions -------------------------------------------------------------------

def dedupe_behavior_from(df: DataFrame) -> DataFrame:
    """Keep the first arrival of each event; every other column is the event itself."""
    keys = ["user_id", "item_id", "category_id", "behavior", "ts"]
    return df.groupBy(*keys).agg(F.min("seq").alias("seq")) \
        .select("seq", "user_id", "item_id", "category_id", "behavior", "ts")


def dedupe_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour log without re-delivered copies."""
    return dedupe_behavior_from(behavior(spark, data_dir))


def gap_sessions(df: DataFrame, key: str, gap_s: int) -> DataFrame:
    """Add ``session_start`` to every row: a key's rows in ``ts`` order share a session until the
    next row comes more than ``gap_s`` seconds later.

    Rows in one slot of ``gap_s`` and a microsecond always share a session.  So only the slots of a
    key are put in order, whose number is bounded by time, and each row looks up its slot.
    """
    slot = to_micros("ts") - F.pmod(to_micros("ts"), F.lit(int(gap_s * SECOND_US) + 1))
    slots = df.groupBy(key, slot.alias("slot")).agg(F.max("ts").alias("last_ts"), F.min("ts").alias("first_ts"))
    bucket = time_bucket("first_ts", 1000 * (gap_s + 1))
    with_prev = neighbor(slots, [key], ["slot"], bucket, ["last_ts"])
    starts = F.when(F.col("prev_last_ts").isNull() |
                    (F.col("first_ts") > plus_seconds("prev_last_ts", gap_s)), F.col("first_ts"))
    found = running_agg(with_prev, starts, "max", [key], [F.col("slot")], bucket, "session_start") \
        .select(F.col(key).alias("_owner"), F.col("slot").alias("_slot"), "session_start")
    return df.join(found, F.col(key).eqNullSafe(F.col("_owner")) & (slot == F.col("_slot"))).drop("_owner", "_slot")


def user_activity_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Per user, sessions separated by more than ``gap_s`` seconds of inactivity."""
    rows = gap_sessions(behavior(spark, data_dir), "user_id", gap_s)
    return rows.groupBy("user_id", "session_start").agg(
        plus_seconds(F.max("ts"), gap_s).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == PAGE_VIEW).cast("long").alias("page_views"),
        F.count_distinct("item_id").alias("items"))


# --- reference SQL (DuckDB, tables as views under their names) --------------------------------

HOT_ITEMS_SQL = """
WITH c AS (
  SELECT (epoch_us(ts) // 300000000 + j) * 300000000 AS end_us, item_id, count(*) AS cnt
  FROM user_behavior, range(1, 13) r(j)
  WHERE behavior = 'pv' GROUP BY ALL)
SELECT make_timestamp(end_us) AS window_end, CAST(rnk AS INTEGER) AS rnk, item_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, item_id) AS rnk FROM c)
WHERE rnk <= 3
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT (epoch_us(ts) // 300000000 + j) * 300000000 AS end_us, category_id, item_id,
         count(*) AS cnt
  FROM user_behavior, range(1, 13) r(j)
  WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(end_us) AS window_end, category_id, CAST(rnk AS INTEGER) AS rnk, item_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY end_us, category_id
                                   ORDER BY cnt DESC, item_id) AS rnk FROM c)
WHERE rnk <= 3
"""

HOT_CATEGORIES_SQL = """
WITH c AS (
  SELECT (epoch_us(ts) // 300000000 + j) * 300000000 AS end_us, category_id, count(*) AS cnt
  FROM user_behavior, range(1, 13) r(j)
  WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(end_us) AS window_end, CAST(rnk AS INTEGER) AS rnk, category_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, category_id) AS rnk
      FROM c)
WHERE rnk <= 3
"""

HOT_ITEMS_REPORT_SQL = """
WITH c AS (
  SELECT (epoch_us(ts) // 300000000 + j) * 300000000 AS end_us, item_id, count(*) AS cnt
  FROM user_behavior, range(1, 13) r(j)
  WHERE behavior = 'pv' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, item_id) AS rnk FROM c)
SELECT make_timestamp(end_us) AS window_end,
       'time: ' || strftime(make_timestamp(end_us), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('item: ' || item_id || ', count: ' || cnt, chr(10) ORDER BY rnk) || chr(10) ||
       repeat('=', 16) AS report
FROM r WHERE rnk <= 3 GROUP BY end_us
"""

PAGE_VIEWS_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior GROUP BY 1
"""

UNIQUE_VISITORS_BITMAP_SQL = """
WITH RECURSIVE ids AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS s FROM user_behavior),
h(s, i, v) AS (
  SELECT s, 0, CAST(0 AS BIGINT) FROM ids
  UNION ALL
  SELECT s, i + 1, (v * 5 + unicode(substr(s, i + 1, 1))) % 536870912 FROM h WHERE i < length(s))
SELECT make_timestamp((epoch_us(b.ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT h.v) AS uv
FROM user_behavior b JOIN h ON h.s = CAST(b.user_id AS VARCHAR) AND h.i = length(h.s)
GROUP BY 1
"""

NEW_VISITORS_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end, user_id,
       min(seq) AS first_seq, arg_min(ts, seq) AS first_ts
FROM user_behavior GROUP BY 1, 2
"""

BEHAVIOR_COUNTS_HOURLY_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy'))
         AS other,
       count(DISTINCT user_id) AS users
FROM user_behavior GROUP BY 1
"""

UV_EARLY_FIRING_SQL = """
WITH h AS (
  SELECT seq, user_id, (epoch_us(ts) // 3600000000 + 1) * 3600000000 AS end_us FROM user_behavior),
f AS (SELECT *, seq = min(seq) OVER (PARTITION BY end_us, user_id) AS is_new FROM h)
SELECT seq, make_timestamp(end_us) AS window_end,
       sum(CAST(is_new AS BIGINT)) OVER (PARTITION BY end_us ORDER BY seq) AS uv_so_far
FROM f
"""

DEDUPE_USER_BEHAVIOR_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts
FROM user_behavior GROUP BY user_id, item_id, category_id, behavior, ts
"""

USER_ACTIVITY_SESSIONS_SQL = """
WITH o AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS prev_ts FROM user_behavior),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts > prev_ts + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts, seq) AS sid FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, sid
"""

VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM user_behavior),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM days)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_no,
       first(count(*)) OVER (PARTITION BY cohort_day ORDER BY day) AS cohort_size, count(*) AS active
FROM cohorts GROUP BY cohort_day, day
"""
