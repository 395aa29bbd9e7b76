"""Corpus tables, and the lineage cut that the operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import apply_runtime_conf, shared_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``embeddings``, ``labels``) of a data folder."""
    apply_runtime_conf(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def other_columns_aside(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function from documents to documents see only the columns that it may use.

    All others travel in one struct, so none of them can clash with names used on the way.
    """
    @wraps(stage)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        used = [c for c in docs.columns if c in ("doc_id", "text", "lang", "source", "n_chars")]
        others = [c for c in docs.columns if c not in used]
        aside = [F.struct(*[f"`{c}`" for c in others]).alias("others")] if others else []
        done = stage(docs.select(*used, *aside), *args, **options)
        return done.select(*[F.col(c) if c in used else F.col("others")[c].alias(c)
                             for c in docs.columns])
    return run


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Two branches that read the result see the same rows, and a lost executor costs no
    recomputation of what came before.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def partitions(spark: SparkSession) -> int:
    """Partitions of one shuffle, as the session sets them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
