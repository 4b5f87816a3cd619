"""Text files read one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``value`` row per line.

    Lines split on ``\\n`` only, so a trailing carriage return stays part of
    its line; blank lines are kept.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder and stream the lines of each new text file."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)
