"""Spread a thinly partitioned input before CPU-heavy per-record work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    A topic written with one constant key lives in one Kafka partition, and a
    small file is one split; decoding such an input would run in one task.
    Inputs that already have enough partitions pass through untouched, so at
    scale this adds no shuffle.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
