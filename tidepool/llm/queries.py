"""The operators applied to the corpus tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.content_sort import dedupe_exact
from tidepool.llm.jaccard import similar_documents
from tidepool.llm.language_model import judged_documents
from tidepool.llm.line_dedup import dedupe_lines
from tidepool.llm.mixing import mixed_sizes
from tidepool.llm.notices import license_labels
from tidepool.llm.packing import packed_pieces
from tidepool.llm.passages import repeats_summary
from tidepool.llm.tables import cut, read_corpus
from tidepool.llm.token_files import read_token_files, with_starts, write_token_files
from tidepool.llm.vectors import dedupe_vectors
from tidepool.llm.weighted_tree import place_documents
from tidepool.session import new_run_dir


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity, its bounds and the verdict for every document."""
    judged = judged_documents(read_corpus(spark, data_dir, "documents"),
                              read_corpus(spark, data_dir, "labels"))
    return judged.select("doc_id", "lang", F.col("_perplexity").alias("perplexity"),
                         F.col("_least").alias("least"), F.col("_most").alias("most"),
                         F.col("_kept").alias("kept"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have."""
    return dedupe_lines(read_corpus(spark, data_dir, "documents"), drop_emptied=False)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return place_documents(read_corpus(spark, data_dir, "documents"))


def mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixed_sizes(read_corpus(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return dedupe_exact(read_corpus(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return dedupe_vectors(read_corpus(spark, data_dir, "embeddings"))


def packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the tokenised documents and their places in training sequences."""
    return packed_pieces(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeats_summary(read_corpus(spark, data_dir, "documents"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(read_corpus(spark, data_dir, "documents"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal wording."""
    return similar_documents(read_corpus(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids, and report what the files hold."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, data_dir, "documents"), path)
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(cut(found)).select("doc_id", "start", "n_tokens", "ids_crc32")
