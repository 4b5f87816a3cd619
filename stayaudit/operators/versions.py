"""Tables kept as numbered versions, for idempotent micro-batch merges.

A merge job writes version ``k`` of a table from version ``k - 1`` and batch
``k``; writing version ``k`` again (after a stop, say) replaces it with the
same rows, so a re-run batch changes nothing. Each version is one partition
(``version=k``) of a Parquet table written with dynamic partition overwrite,
which leaves the other versions in place and swaps the new one in at commit.
The latest version is found from the table's file listing, without a job.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .buckets import read_rows, replace_partitions

_VERSION = re.compile(r"/version=(\d+)/")


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of the table at ``path``, ascending (empty when none)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted({int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m})


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return read_rows(spark, path).where(F.col("version") == version).drop("version")


def latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``before`` when given), or None."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    return read_version(spark, path, vs[-1]) if vs else None


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df``, which may be empty, as version ``version``, replacing that version only."""
    replace_partitions(df.withColumn("version", F.lit(version).cast("long")), path, "version", [version])
