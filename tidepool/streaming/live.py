"""Live tables that are right at every moment: the hourly dashboard, "recently viewed" lists and the
visitor bitmap.  Late rows correct them, however late they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.hashing import visitor_hash
from tidepool.operators.ranking import top_n
from tidepool.plans.traffic import with_hour_end
from tidepool.streaming.merged import MergedTable
from tidepool.streaming.sinks import per_batch

FIGURES = ["page_views", "visitors", "ad_clicks", "failed_logins", "orders", "payments"]
RECENT_ITEMS = 10


def _counted(rows: DataFrame, figure: str, n: Column) -> DataFrame:
    return with_hour_end(rows).select("window_end", F.lit(figure).alias("figure"),
                                      F.lit(None).cast("string").alias("member"), n.cast("long").alias("n"))


def _distinct(rows: DataFrame, figure: str, member: str) -> DataFrame:
    return with_hour_end(rows).select("window_end", F.lit(figure).alias("figure"),
                                      F.col(member).cast("string").alias("member"), F.lit(1).cast("long").alias("n"))


def hourly_changes(behavior: DataFrame, clicks: DataFrame, logins: DataFrame, orders: DataFrame,
                   receipts: DataFrame) -> DataFrame:
    """What each arriving row adds to its hour: window_end, figure, member, n.

    Visitors, orders and payments count once an hour: Spark keeps those seen in its state.  All
    other figures need none.  A row that counts for nothing still shows that its hour exists.
    """
    counted = _counted(behavior, "page_views", F.col("behavior").eqNullSafe("pv")) \
        .union(_counted(clicks, "ad_clicks", F.lit(1))) \
        .union(_counted(logins, "failed_logins", F.col("event_type").eqNullSafe("fail"))) \
        .union(_counted(orders, "orders", F.lit(0)))
    distinct = _distinct(behavior, "visitors", "user_id") \
        .union(_distinct(orders.filter(F.col("event_type") == "create"), "orders", "order_id")) \
        .union(_distinct(receipts, "payments", "tx_id"))
    return counted.union(distinct.dropDuplicates(["window_end", "figure", "member"]))


def hourly_figures(table: str) -> MergedTable:
    """The dashboard's table: one row per hour."""
    return MergedTable(table, lambda rows: rows.groupBy("window_end").agg(
        *[F.sum(f).alias(f) for f in FIGURES]))


def start_hourly_figures(behavior: DataFrame, clicks: DataFrame, logins: DataFrame, orders: DataFrame,
                         receipts: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the hourly figures of all five logs up to date; ``hourly_figures`` reads them."""
    def add(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(F.when(F.col("figure") == f, F.col("n")).otherwise(0)).alias(f) for f in FIGURES]
        hourly_figures(table).add(batch.groupBy("window_end").agg(*sums), batch_id)
    return per_batch(hourly_changes(behavior, clicks, logins, orders, receipts), checkpoint, add)


def _latest_items(views: DataFrame) -> DataFrame:
    latest = views.groupBy("user_id", "item_id").agg(F.max("viewed_at").alias("viewed_at"))
    return top_n(latest, ["user_id"], [F.col("viewed_at").desc(), F.col("item_id")], RECENT_ITEMS)


def recently_viewed(table: str) -> MergedTable:
    """Each visitor's latest items: user_id, rnk, item_id, viewed_at.

    An item among the latest ten of all views is among the latest ten of its micro-batch too, so
    merging the lists of all batches gives the list over all views.
    """
    return MergedTable(table, lambda lists: _latest_items(lists.drop("rnk")))


def start_recently_viewed(behavior: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the "recently viewed" lists up to date while page views come in."""
    views = behavior.filter(F.col("behavior") == "pv").select("user_id", "item_id", F.col("ts").alias("viewed_at"))
    return per_batch(views, checkpoint, lambda batch, i: recently_viewed(table).add(_latest_items(batch), i))


def visitor_bitmaps(table: str) -> MergedTable:
    """The set bits of each hour's visitor bitmap, in chunks: window_end, chunk, bits."""
    return MergedTable(table, lambda rows: rows.groupBy("window_end", "chunk").agg(
        F.bitmap_or_agg("bits").alias("bits")))


def start_visitor_bitmaps(behavior: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the hourly visitor bitmaps up to date; ``bitmap_visitors`` counts their bits."""
    def add(batch: DataFrame, batch_id: int) -> None:
        seen = with_hour_end(batch).select("window_end", "user_id").distinct() \
            .select("window_end", visitor_hash("user_id").alias("h"))
        chunks = seen.groupBy("window_end", F.bitmap_bucket_number("h").alias("chunk")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("bits"))
        visitor_bitmaps(table).add(chunks, batch_id)
    return per_batch(behavior, checkpoint, add)


def bitmap_visitors(spark: SparkSession, table: str) -> DataFrame:
    """The visitor estimate of every hour so far: window_end, uv."""
    return visitor_bitmaps(table).read(spark).groupBy("window_end").agg(
        F.sum(F.bitmap_count("bits")).cast("long").alias("uv"))
