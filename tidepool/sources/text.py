"""Text input: files read line by line, and texts cut into lines and words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A line break is \r\n, \n or \r; words are separated by single spaces.  Empty pieces are
# dropped afterwards, so splitting at any of these characters gives the same words.
WORD_BREAK = r"[\r\n ]"
LINE_BREAK = r"\r\n|\n|\r"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder of files, one row per line (column ``value``)."""
    return spark.read.text(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def lines(text: Column) -> Column:
    """The lines of a text as an array (empty lines kept)."""
    return F.split(text, LINE_BREAK)


def words(text: Column) -> Column:
    """The non-empty space-separated words of a text, exactly as written, in order."""
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
