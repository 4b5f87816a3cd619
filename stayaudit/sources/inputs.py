"""The input-folder layout used by the batch entry points.

An inputs folder holds the three raw inputs of an audit as Parquet tables:

- ``bookings.parquet``: booking rows as read from the Avro booking folder, with
  ``source_file`` naming the file each row came from;
- ``hotel_weather_topic.parquet``: records of the hotel-weather topic in the
  Kafka connector's row shape (key, value, topic, partition, offset,
  timestamp, timestampType);
- ``weather_lines.parquet``: the lines of the loader's text files, one
  ``value`` per line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BOOKINGS = "bookings.parquet"
TOPIC = "hotel_weather_topic.parquet"
LINES = "weather_lines.parquet"


def _path(inputs_dir: str, name: str) -> str:
    return os.path.join(inputs_dir, name)


def booking_table(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every booking row of the folder, from every file, unfiltered."""
    return spark.read.parquet(_path(inputs_dir, BOOKINGS))


def topic_table(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every record of the hotel-weather topic, in the connector's row shape."""
    return spark.read.parquet(_path(inputs_dir, TOPIC))


def line_table(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every line of the loader's text files as a ``value`` column."""
    return spark.read.parquet(_path(inputs_dir, LINES))


def table_stream(spark: SparkSession, inputs_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one input table as they appear in the inputs folder.

    The schema is taken from the table as it is now. The table may be one file
    or a folder; new files of the folder are picked up by later micro-batches.
    """
    schema = spark.read.parquet(_path(inputs_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that only the table matches: a stream takes it for a file as well as for a folder of files.
    return reader.parquet(_path(inputs_dir, f"{name[:-1]}[{name[-1]}]"))
