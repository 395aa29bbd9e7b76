"""Read the raw event tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidepool.schemas import TABLES
from tidepool.session import apply_runtime_conf


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as a batch DataFrame; the schema is fixed, so only named columns are read.

    Jobs work in UTC; reading a table pins the session clock to it.
    """
    apply_runtime_conf(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table that a job keeps up to date, or None before its first write.

    Only a missing path, or a folder in which no file was ever committed, counts as not yet
    written.  Any other failure is raised, so a read error never passes for a first batch.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of parquet files holding one raw table, read as a stream in file order."""
    apply_runtime_conf(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
