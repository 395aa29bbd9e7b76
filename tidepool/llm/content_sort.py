"""Exact deduplication by sorting the corpus on its content.

Sampled splitters cut the normalised texts into ranges (``repartitionByRange``), each range is
sorted externally, and a single pass compares every text with its neighbour in full.  The
splitters hold a text's first bytes and a hash of all of it, so sampling them stays cheap for
long texts, and the document id, so a text that fills a third of the corpus spreads over several
ranges; runs that touch across a range border are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import cut, partitions
from tidepool.session import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
HEAD_BYTES = 32


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted range, and hash each run's text."""
    part, run, last, digest = TaskContext.get().partitionId(), -1, None, ""
    for batch in batches:
        texts = batch.column("content")
        if not len(texts):
            continue
        new = np.ones(len(texts), bool)
        new[0] = run < 0 or texts[0].as_py() != last
        if len(texts) > 1:
            new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)) \
                        .to_numpy(zero_copy_only=False)
        digests = [digest] + [hashlib.sha256(texts[int(i)].as_py()).hexdigest()
                              for i in np.flatnonzero(new)]
        at = np.cumsum(new)
        last, digest = texts[len(texts) - 1].as_py(), digests[-1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_points"), pa.array(np.array(digests)[at]),
             pa.array(np.full(len(texts), part, np.int64)), pa.array(at + run)],
            names=["doc_id", "n_points", "text_sha256", "part", "run"])
        run += int(at[-1])


def _joined_runs(runs: DataFrame) -> DataFrame:
    """Give runs of one text that touch across range borders a common key.

    Only a range's first and last run can touch another range, so the ordered pass sees two
    rows a range at most.
    """
    ends = Window.partitionBy("part")
    order = Window.orderBy("part", "run")
    edges = (runs.withColumn("_last", F.max("run").over(ends))
             .filter((F.col("run") == 0) | (F.col("run") == F.col("_last"))))
    steps = F.when(F.lag("text_sha256").over(order) == F.col("text_sha256"), 0).otherwise(1)
    chains = edges.select("part", "run", steps.alias("_step")) \
                  .withColumn("chain", F.sum("_step").over(order))
    return runs.join(chains.select("part", "run", "chain"), ["part", "run"], "left")


def dedupe_exact(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal once white space is removed.

    Of each group the row with the longest original text stays, then the one with the smallest
    doc_id.  Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of
    the normalised text).  A null text counts as empty; repeated rows of the kept doc_id are
    all marked kept; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.translate(text, WHITE_SPACE, "").cast("binary")
    ordered = (docs.select("doc_id", F.char_length(text).cast("long").alias("n_points"),
                           content.alias("content"))
               .withColumns({"head": F.substring("content", 1, HEAD_BYTES),
                             "hash": F.xxhash64("content")})
               .repartitionByRange(partitions(spark), "head", "hash", "doc_id")
               .sortWithinPartitions("head", "hash", "content", "doc_id")
               .drop("head", "hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = cut(ordered.mapInArrow(_runs, f"doc_id {id_type}, n_points long, text_sha256 string, "
                                         "part long, run long"))
    runs = rows.groupBy("part", "run").agg(
        F.first("text_sha256").alias("text_sha256"), F.count(F.lit(1)).alias("n"),
        F.min(F.struct((-F.col("n_points")).alias("short"), "doc_id")).alias("best"))
    runs = cut(_joined_runs(runs))
    chained = runs.filter("chain is not null").groupBy("chain").agg(
        F.sum("n").alias("chain_n"), F.min("best").alias("chain_best"))
    groups = runs.join(chained, "chain", "left").select(
        "part", "run", F.coalesce("chain_best", "best")["doc_id"].alias("keep_id"),
        F.coalesce("chain_n", "n").alias("group_size"))
    return rows.join(groups, ["part", "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
