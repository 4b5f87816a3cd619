"""Idempotent micro-batch refresh of a table kept by key bucket.

Keyed results (a hotel's gaps, a booking's current version, a hotel's latest
record) depend on every row ever seen for their key. Each batch therefore:

1. appends its rows to a history table partitioned by (bucket, batch),
   replacing only its own partitions, so a re-run batch writes the same rows;
2. recomputes the result for every key in the buckets the batch touched, from
   the history of those buckets alone (partition pruning), and replaces those
   buckets of the result table with dynamic partition overwrite.

The result never reads its own previous state, so it cannot drift: any batch
can be replayed, in any order, and the table stays equal to the result over
all rows seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
#: Column that is true in a partition's placeholder row and null in all others.
PLACEHOLDER = "_placeholder"


def key_bucket(key: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable bucket of a key; null keys share bucket -1."""
    return F.when(key.isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int")


def overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, leaving the others.

    Rows are brought together by partition first, or every task would write a
    small file to each; large partitions are still split over tasks.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in cols]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, col: str, values: list[int]) -> None:
    """Make ``df`` the content of the partitions ``col`` = ``values``; one that ``df`` has no rows for becomes empty.

    Each partition gets a placeholder row, so that the overwrite reaches the
    empty ones too; ``read_rows`` leaves these out.
    """
    each = F.explode(F.array(*[F.lit(v).cast(df.schema[col].dataType) for v in values]))
    places = df.sparkSession.range(1).select(each.alias(col), F.lit(True).alias(PLACEHOLDER))
    overwrite_partitions(df.unionByName(places, allowMissingColumns=True), path, [col])


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table written by ``replace_partitions``."""
    return spark.read.parquet(path).where(F.col(PLACEHOLDER).isNull()).drop(PLACEHOLDER)


def refresh_buckets(
    batch: DataFrame,
    batch_id: int,
    key: Column,
    history_path: str,
    result_path: str,
    compute: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> list[int]:
    """Append ``batch`` to the history and recompute the result of the buckets it touched.

    ``compute`` maps history rows (without bookkeeping columns) to result rows
    that still carry the key's columns; it must be a function of each key's
    rows alone. Returns the buckets refreshed.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("bucket", key_bucket(key, buckets)).withColumn("batch", F.lit(batch_id).cast("long"))
    rows = rows.persist()
    try:
        touched = sorted(r.bucket for r in rows.select("bucket").distinct().collect())
        if touched:
            overwrite_partitions(rows, history_path, ["bucket", "batch"])
    finally:
        rows.unpersist()
    if not touched:
        return []
    history = spark.read.parquet(history_path).where(F.col("bucket").isin(touched)).drop("bucket", "batch")
    result = compute(history).withColumn("bucket", key_bucket(key, buckets))
    replace_partitions(result, result_path, "bucket", touched)
    return touched


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    return read_rows(spark, result_path).drop("bucket")
