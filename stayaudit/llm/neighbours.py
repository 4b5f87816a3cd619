"""The rows before and after each row in a total order, without one task that holds them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import reliable_checkpoint


def with_neighbours(keys: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``before`` and ``after``: the columns ``order`` of the neighbouring rows, or null at the ends.

    Rows are dealt out by ranges, and each range is ordered by itself. A range's
    outer neighbours come from a table of one row a range. Nulls come first.
    ``keys`` should be narrow: it is written once, so that ranges stay as they are.
    """
    ranged = reliable_checkpoint(keys.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    row, inside, across = F.struct(*order), Window.partitionBy("_range").orderBy(*order), Window.partitionBy(F.lit(0)).orderBy("_range")
    edges = ranged.groupBy("_range").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    edges = edges.select("_range", F.lag("last").over(across).alias("_last"), F.lead("first").over(across).alias("_first"))
    placed = ranged.withColumn("_lag", F.lag(row).over(inside)).withColumn("_lead", F.lead(row).over(inside))
    return placed.join(F.broadcast(edges), "_range").select(*keys.columns, F.coalesce("_lag", "_last").alias("before"), F.coalesce("_lead", "_first").alias("after"))
