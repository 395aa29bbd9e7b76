"""Word counts over a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table
from tidepool.sources.text import read_text, words

RANGE_BYTES = 1 << 22
MAX_RANGES = 1000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def word_counts_from(texts: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every word; counted map-side first, so a frequent word is not one
    task's work."""
    return texts.select(F.explode(words(F.col(text))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts_from(documents(spark, data_dir))


def word_count_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every word in a text file or a folder of them."""
    return word_counts_from(read_text(spark, path), "value")


def running_word_counts(docs: DataFrame) -> DataFrame:
    """The count of a word after each of its occurrences in ``docs`` (doc_id, text), in
    (doc_id, position) order.

    Documents are cut into ranges of doc_id with about equally many documents.  Each range starts
    from its words' counts in all earlier ranges, so neither a word nor the corpus is numbered in
    a single task.  Whole texts move, once; they are split into words only where they are counted.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(MAX_RANGES, size // RANGE_BYTES + 1)
    ends = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges + 1)], 10_000)).first()[0]
    docs = docs.withColumn("part", F.size(F.filter(F.lit(ends or [0]), lambda end: end < F.col("doc_id"))))
    totals = docs.select("part", F.explode(words(F.col("text"))).alias("word")) \
        .groupBy("word", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("word").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", "word", F.sum("n").over(earlier).alias("n")).filter("n is not null")
    # An earlier count is a row without a document, which sorts first.
    mixed = docs.unionByName(before, allowMissingColumns=True).repartition(ranges, "part")
    pieces = F.when(F.col("n").isNull(), words(F.col("text"))).otherwise(F.array("word"))
    counted = mixed.select("part", "doc_id", "n", F.posexplode(pieces).alias("pos", "word"))
    so_far = Window.partitionBy("word", "part").orderBy(F.col("n").isNull(), "doc_id", "pos") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("running_cnt", F.sum(F.coalesce("n", F.lit(1))).over(so_far)) \
        .filter("n is null").select("doc_id", F.col("pos").cast("long").alias("pos"), "word", "running_cnt")


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_word_counts(documents(spark, data_dir))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(text, '[\r\n ]')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_RUNNING_SQL = r"""
WITH d AS (
  SELECT doc_id, list_filter(regexp_split_to_array(text, '[\r\n ]'), lambda x: x <> '') AS arr
  FROM documents),
o AS (SELECT doc_id, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS word FROM d)
SELECT doc_id, CAST(pos AS BIGINT) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, pos) AS running_cnt
FROM o
"""
