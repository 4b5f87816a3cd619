"""Avro booking folders: the scan that skips stray files, and the yearly export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's built-in Avro file format under its class name; the short name
# "avro" is only registered when the spark-avro module is on the classpath.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_SUFFIX = ".avro"


def is_avro_file(source_file: Column | str) -> Column:
    """True for file names ending in ``.avro`` exactly (lower case).

    Partial copies such as ``.avro.tmp``, ``.avro._COPYING_`` or ``.avro.bak``
    and upper-case ``.AVRO`` names are not booking files.
    """
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return c.endswith(AVRO_SUFFIX)


def avro_rows(bookings: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Keep the rows of a booking table whose source file is an Avro file.

    Rows are returned unchanged, repeats and all; only the file name decides.
    """
    return bookings.where(is_avro_file(source_col))


def read_booking_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of Avro booking files with the files' own schema.

    Only names ending in ``.avro`` are read (the glob filter is case
    sensitive), and ``source_file`` records ``<folder name>/<file name>`` of
    each row so that file-level audits work on the result.
    """
    df = spark.read.format(AVRO).option("pathGlobFilter", "*" + AVRO_SUFFIX).load(folder)
    folder_name = folder.rstrip("/").rsplit("/", 1)[-1]
    file_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.withColumn("source_file", F.concat(F.lit(folder_name + "/"), file_name))


def write_yearly(df: DataFrame, path: str, partition_col: str, rebalance_cols: list[str] | None = None) -> None:
    """Replace ``path`` with ``df`` as Avro files, one subfolder per partition value.

    The whole folder is replaced (static overwrite), so partition values
    absent from ``df`` leave no subfolder, whatever the session's partition
    overwrite mode. Rows are rebalanced on the partition column first so each
    year is written by a bounded number of tasks in evenly sized files.
    """
    cols = rebalance_cols or [partition_col]
    out = df.hint("rebalance", *cols)
    (
        out.write.format(AVRO)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .save(path)
    )


def read_yearly(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export folder back with a fixed schema (an empty export has no files)."""
    return spark.read.format(AVRO).schema(schema).load(path)
