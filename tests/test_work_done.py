"""Jobs over many rows do not multiply or move more of them than they must.  All rows are made up."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.ranking import top_n
from tidepool.operators.windows import sliding_counts, top_sliding_counts
from tidepool.plans import ingest, traffic, words


def total(df, metric, operator=""):
    """Run ``df`` and add up one metric over its plan's operators of that name."""
    df.collect()
    todo, found = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif kind != "ReusedExchangeExec":
            if kind.startswith(operator) and node.metrics().contains(metric):
                found += node.metrics().apply(metric).value()
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_running_word_counts_move_texts_and_not_their_words(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(words, "RANGE_BYTES", 20_000, raising=False)
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(300)),
                                        lambda i: F.concat(F.lit("w"), F.pmod(i * i + F.col("id"), F.lit(20)))))
    spark.range(200).select((F.col("id") * F.col("id")).alias("doc_id"), text.alias("text")) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = words.word_count_running(spark, str(tmp_path))
    assert total(got, "shuffleRecordsWritten") < 200 * 300 / 2
    in_order = F.row_number().over(Window.partitionBy("word").orderBy("doc_id", "pos"))
    assert got.count() == 200 * 300
    assert got.filter("running_cnt < 1").isEmpty()
    assert got.withColumn("n", in_order).filter("n <> running_cnt").isEmpty()


def test_sessions_put_slots_in_order_and_not_rows(spark, tmp_path):
    def pick(n, salt):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))

    seconds = pick(40, 1) * 4000 + pick(23, 2) * 100  # pauses of 1800 s and a little more
    rows = spark.range(0, 20_000, 1, 1).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 50 > 0, pick(7, 3)).alias("user_id"), pick(5, 4).alias("item_id"),
        F.lit(1).cast("long").alias("category_id"), F.when(F.col("id") % 3 > 0, "pv").alias("behavior"),
        F.when(F.col("id") % 97 > 0, F.timestamp_seconds(seconds - 50_000)).alias("ts"))
    rows.write.parquet(f"{tmp_path}/user_behavior.parquet")
    got = traffic.user_activity_sessions(spark, str(tmp_path))
    assert total(got, "shuffleRecordsWritten") < 20_000 * 1.5
    own = Window.partitionBy("user_id").orderBy("ts", "seq")
    before = F.unix_micros(F.lag("ts").over(own))
    want = rows.filter("ts is not null") \
        .withColumn("start", F.when(before.isNull() | (F.unix_micros("ts") - before > 1_800_000_000), F.col("ts"))) \
        .withColumn("session_start", F.max("start").over(own)).groupBy("user_id", "session_start").agg(
            F.timestamp_micros(F.unix_micros(F.max("ts")) + 1_800_000_000), F.count("*"),
            F.count_if(F.col("behavior") == "pv"), F.count_distinct("item_id"))
    found = sorted(str(tuple(r)) for r in got.collect())
    assert found == sorted(str(tuple(r)) for r in want.collect()) and len(found) > 8


def test_rare_urls_are_dropped_before_their_windows_are_written_out(spark, tmp_path):
    start = datetime(2024, 3, 4, 10)
    lines = [(start + timedelta(seconds=20 * i), f"/top/{k}") for i in range(360) for k in range(3)]
    lines += [(start + timedelta(seconds=1800 + i), f"/rare/{i}") for i in range(2000)]
    spark.createDataFrame([(i, f"10.0.0.1 - - {at:%d/%m/%Y:%H:%M:%S} +0000 GET {url}")
                           for i, (at, url) in enumerate(lines)], "seq long, line string") \
        .write.parquet(f"{tmp_path}/access_log_lines.parquet")
    got = ingest.hot_urls(spark, str(tmp_path))
    assert total(got, "numOutputRows", "Generate") < 2000 * 120 / 2
    assert got.filter("cnt > 1 and url like '/rare/%'").isEmpty()


@pytest.mark.parametrize("block", [1, 7, 60])
def test_pruned_ranking_equals_the_full_one(spark, block):
    at = F.timestamp_micros(F.pmod(F.xxhash64("id"), F.lit(3_000_000_000)))
    key = F.when(F.col("id") % 50 > 0, F.concat(F.lit("/"), F.floor(F.sqrt(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(900))))))
    rows = spark.range(3000).select(at.alias("ts"), key.alias("url")).localCheckpoint()
    every = top_n(sliding_counts(rows, "ts", 600, 5, ["url"]), ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], 3)
    pruned = top_sliding_counts(rows, "ts", 600, 5, "url", 3, block=block).select(*every.columns)
    assert sorted(map(str, every.collect())) == sorted(map(str, pruned.collect()))
